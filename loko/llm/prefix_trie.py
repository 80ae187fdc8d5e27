"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the work of reading those
turns. A node of the tree is a distinct sequence of first turns; the result
tells who shares it and how many words are saved below it.

Conversations are sorted by their turns, so a task holds a run of neighbours in
the tree, however many begin alike. It inserts them, batch by batch, into a
z-fast trie: nodes without a branch are kept as one edge, and an edge is found
in a hash table by the prefix of its two-fattest depth, the depth in its range
that the most powers of two divide. A binary search over such depths takes few
steps to where a conversation leaves the trie, however long it is. At the end
edges are expanded to one row per node. Only nodes on the path between two
neighbouring tasks occur in both; small correction rows make their sums right.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.llm.mixing import word_count
from loko.operators.sizing import small_side
from loko.session import written

#: Bytes of a turn's digest and of a prefix's.
DIGEST = 16
#: Turns that one task holds at most on average.
SHARD_TURNS = 250_000
#: Conversation ids in one piece of text when the ids of a node are hashed by several tasks.
PIECE_IDS = 1 << 15
ROWS_AT_ONCE = 1 << 15


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the most powers of two divide."""
    return high & -1 << (low ^ high).bit_length() - 1


class Edge:
    """The nodes from below depth ``low`` to ``depth`` on the way of some conversation."""

    __slots__ = ("ids", "words", "low", "depth", "up", "ends", "count", "first", "branches", "leaves", "below")

    def __init__(self, ids: list[bytes], words: list[int], low: int, depth: int, up: Edge | None):
        self.ids, self.words, self.low, self.depth, self.up = ids, words, low, depth, up
        #: Conversations that end at its last node.
        self.ends: list[int] = []
        #: Conversations through it, the smallest id of them, edges and leaves below, words saved below.
        self.count, self.first, self.branches, self.leaves, self.below = 0, None, 0, 0, 0


class ZFastTrie:
    """Sequences given as digests of all their prefixes, the empty one included."""

    def __init__(self):
        self.root = Edge([b""], [0], -1, 0, None)
        self.edges = [self.root]
        #: Edges by the prefix of their two-fattest depth, and by their first one.
        self.handles: dict[bytes, Edge] = {}
        self.starts: dict[bytes, Edge] = {}

    def _add(self, edge: Edge) -> Edge:
        self.handles[edge.ids[fattest(edge.low, edge.depth)]] = edge
        self.starts[edge.ids[edge.low + 1]] = edge
        return edge

    def exit_edge(self, ids: list[bytes]) -> Edge:
        """The deepest edge that the sequence enters."""
        edge, low, high = self.root, 0, len(ids) - 1
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(ids[at])
            if found is None:
                high = at - 1
            elif found.depth < len(ids) and found.ids[found.depth] == ids[found.depth]:
                edge, low = found, found.depth
            else:
                return found
        return self.starts.get(ids[low + 1], edge) if low + 1 < len(ids) else edge

    def insert(self, ids: list[bytes], words: list[int], conv_id: int) -> None:
        """Add a conversation; ``words`` are those of each prefix."""
        edge, last = self.exit_edge(ids), len(ids) - 1
        shared, beyond = edge.low + 1, min(edge.depth, last) + 1
        while beyond - shared > 1:
            middle = (shared + beyond) // 2
            if edge.ids[middle] == ids[middle]:
                shared = middle
            else:
                beyond = middle
        if shared < edge.depth:
            edge = self._split(edge, shared)
        if shared < last:
            edge = self._add(Edge(ids, words, shared, last, edge))
            self.edges.append(edge)
        edge.ends.append(conv_id)

    def _split(self, edge: Edge, depth: int) -> Edge:
        """Cut ``edge`` below ``depth``; return its upper part."""
        del self.handles[edge.ids[fattest(edge.low, edge.depth)]]
        upper = self._add(Edge(edge.ids, edge.words, edge.low, depth, edge.up))
        edge.low, edge.up = depth, upper
        self._add(edge)
        self.edges.append(upper)
        return upper

    def sum_up(self) -> None:
        """Fill in what each edge knows of all below it."""
        for edge in sorted(self.edges, key=lambda e: -e.depth):
            edge.count += len(edge.ends)
            edge.first = min((x for x in (edge.first, *edge.ends[:1]) if x is not None), default=None)
            edge.leaves = edge.leaves or 1
            if edge.up is not None:
                up = edge.up
                up.count += edge.count
                up.first = edge.first if up.first is None else min(up.first, edge.first)
                up.branches += 1
                up.leaves += edge.leaves
                up.below += edge.below + (edge.count - 1) * (edge.words[edge.depth] - edge.words[edge.low])

    def nodes(self) -> Iterator[tuple]:
        """Every edge expanded: id, parent's id, depth, smallest conversation, that of the
        parent, conversations, children, leaves, words saved, digest of the ids that end there."""
        for edge in self.edges:
            ids, words = edge.ids, edge.words
            for d in range(edge.low + 1, edge.depth + 1):
                at_end = d == edge.depth
                saved = edge.below + (edge.count - 1) * (words[edge.depth] - words[max(d - 1, 0)])
                parent = edge.first if d > edge.low + 1 else edge.up and edge.up.first
                yield (
                    ids[d], ids[d - 1] if d else None, d, edge.first, parent, edge.count, edge.branches if at_end else 1, edge.leaves, saved,
                    sha256(id_text(edge.ends)).hexdigest() if at_end and edge.ends else None,
                )


def id_text(conv_ids: list[int]) -> bytes:
    return ",".join(map(str, conv_ids)).encode()


def prefixes(path: bytes, turn_words: list[int]) -> tuple[list[bytes], list[int]]:
    """Digest and words of every prefix of a conversation, given its turns' digests one after another."""
    ids, words = [b""], [0]
    for i, n in enumerate(turn_words):
        ids.append(blake2b(ids[-1] + path[i * DIGEST : (i + 1) * DIGEST], digest_size=DIGEST).digest())
        words.append(words[-1] + n)
    return ids, words


NODES = (
    "id BINARY, parent BINARY, depth INT, conv_id LONG, parent_conv_id LONG, n_convs LONG, n_children LONG, n_leaves LONG, "
    "saved_tokens LONG, ends_sha256 STRING"
)
#: A task's output also holds its first and last conversation (``border`` 1 and 2) and pieces of id lists (3).
OUTPUT = f"border INT, shard INT, {NODES}, ids ARRAY<BINARY>, words ARRAY<LONG>, piece INT, text BINARY"
ARROW = {"INT": pa.int32(), "LONG": pa.int64(), "BINARY": pa.binary(), "STRING": pa.string(), "ARRAY<BINARY>": pa.list_(pa.binary()), "ARRAY<LONG>": pa.list_(pa.int64())}
OUTPUT_FIELDS = [field.split() for field in OUTPUT.split(", ")]


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    arrays = [pa.array(columns.get(name, [None] * rows), ARROW[kind]) for name, kind in OUTPUT_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in OUTPUT_FIELDS])


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one task's conversations, which come in order."""
    trie, shard = ZFastTrie(), TaskContext.get().partitionId()
    first = last = None
    for batch in batches:
        for path, words, conv_id in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id"))):
            last = prefixes(path, words)
            trie.insert(*last, conv_id)
            first = first or last
    if first is None:
        return
    # The next task may hold more conversations equal to these two.
    for ids in {first[0][-1]: first[0], last[0][-1]: last[0]}.values():
        edge = trie.exit_edge(ids)
        pieces = [edge.ends[i : i + PIECE_IDS] for i in range(0, len(edge.ends), PIECE_IDS)]
        n = len(pieces)
        yield _batch({"border": [3] * n, "shard": [shard] * n, "id": [ids[-1]] * n, "piece": list(range(n)), "text": [id_text(p) for p in pieces]})
    yield _batch({"border": [1, 2], "shard": [shard] * 2, "ids": [first[0], last[0]], "words": [first[1], last[1]]})
    trie.sum_up()
    names = [field.split()[0] for field in NODES.split(", ")]
    rows: list[tuple] = []
    border_ends = {first[0][-1], last[0][-1]}
    for node in trie.nodes():
        rows.append((*node[:-1], None) if node[0] in border_ends else node)
        if len(rows) == ROWS_AT_ONCE:
            yield _batch({"border": [0] * len(rows)} | dict(zip(names, map(list, zip(*rows)))))
            rows = []
    if rows:
        yield _batch({"border": [0] * len(rows)} | dict(zip(names, map(list, zip(*rows)))))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every node's pieces, which come in order."""
    now, digest = None, None
    for batch in batches:
        for node, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            if node != now:
                if digest is not None:
                    yield pa.RecordBatch.from_pydict({"id": [now], "ends_sha256": [digest.hexdigest()]})
                now, digest = node, sha256(text)
            else:
                digest.update(b"," + text)
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"id": [now], "ends_sha256": [digest.hexdigest()]})


def _corrections(parts: DataFrame) -> DataFrame:
    """What the nodes on the path between neighbouring tasks were counted too often.

    With the empty prefix first, the common prefixes of two conversations are
    as many as the digests they have in common.
    """
    edges = parts.where("border in (1, 2)").groupBy("shard").agg(
        *[F.max_by(c, "border").alias(f"last_{c}") for c in ("ids", "words")], F.min_by("ids", "border").alias("first_ids")
    )
    # One row per task.
    pairs = edges.withColumn("next_ids", F.lead("first_ids").over(Window.orderBy("shard"))).where("next_ids is not null")
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("last_ids", "next_ids")) - 1)
    nodes = pairs.withColumn("depth", F.explode(F.sequence(F.lit(0), "shared")))

    def words(depth: Column) -> Column:
        return F.get("last_words", depth)

    return nodes.select(
        F.get("last_ids", F.col("depth")).alias("id"),
        F.when(F.col("depth") < F.col("shared"), -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("shared") == F.size("last_ids") - 1, -1).otherwise(0).cast("long").alias("n_leaves"),
        (words(F.col("shared")) - words(F.greatest(F.col("depth") - 1, F.lit(0)))).alias("saved_tokens"),
    )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its turns' digests, joined, and their words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    steps = turns.select(
        "conv_id", F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), digest.alias("digest"), word_count(text).alias("words")).alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    held = steps.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(F.array_join(F.transform("steps", lambda s: s["digest"]), ""))
    return held.select("conv_id", path.alias("path"), F.transform("steps", lambda s: s["words"]).alias("words"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name
    conversations that have no turns. Columns: ``conv_id``, the smallest
    conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, the same of the beginning one turn shorter (null at
    depth 0); ``n_convs`` that begin so; ``n_children``, beginnings one turn
    longer; ``n_leaves``, those below (itself included) that none continues;
    ``saved_tokens``, words that need not be read again, summed below;
    ``ends_sha256``, digest of the ids of conversations that end there, in
    ascending order with commas between.

    Turns go by ``turn``, null first; equal ones by their content. Null roles
    and texts count as empty, repeated rows as repeated turns. Rows without a
    ``conv_id`` take no part; other columns are ignored. No conversations give
    no rows. One conversation's digests (16 bytes a turn) must fit in a task.
    """
    spark = turns.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns.count() // SHARD_TURNS))
    sorted_paths = conversation_paths(turns, conversations).repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = written(sorted_paths.mapInArrow(_shard_nodes, OUTPUT), "prefix-nodes")
    nodes, fixes = parts.where("border = 0"), written(_corrections(parts), "prefix-corrections")
    pieces = parts.where("border = 3").select("id", "shard", "piece", "text").repartition("id").sortWithinPartitions("id", "shard", "piece")
    ends = pieces.select("id", "text").mapInArrow(_hash_pieces, "id BINARY, ends_sha256 STRING")

    merged = nodes.unionByName(fixes, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True).groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")],
        *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    # A node in several tasks can have its smallest conversation in any of them.
    split = small_side(fixes.select(F.col("id").alias("parent")).distinct())
    firsts = nodes.withColumnRenamed("parent", "above").withColumnRenamed("id", "parent").join(split, "parent").groupBy("parent").agg(
        F.min("conv_id").alias("first")
    )
    return merged.join(small_side(firsts, derived=True), "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("first", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
