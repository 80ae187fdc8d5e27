"""Approximate nearest neighbours with a small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's graph has layers,
every layer a sample of the one below, and is stored in flat arrays of
neighbour numbers. Building and searching follow many vectors through the
graph at once, so a step is one array operation for all of them. The shards'
nearest are merged. Vectors that occur more than once are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loko.session import written

#: Distinct vectors per shard, on average.
SHARD_VECTORS = 8192
#: Links of a node per layer; the lowest layer has twice as many.
LINKS = 16
#: Candidates followed when building, and when searching.
BREADTH, SEARCH_BREADTH = 48, 96
#: Queries searched at a time.
QUERY_BLOCK = 1024


def _distances(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its row of ``ids``; -1 is infinitely far."""
    found = vectors[ids]
    found -= queries[:, None, :]
    far = np.einsum("qkd,qkd->qk", found, found)
    far[ids < 0] = np.inf
    return far


def _search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries at once.

    Returns up to ``breadth`` node numbers per query, nearest first, padded
    with -1, and their squared distances.
    """
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), breadth), -1, np.int32)
    ids[:, : entry.shape[1]] = entry[:, :breadth]
    far = _distances(vectors, queries, ids)
    seen = ids < 0
    active = np.arange(len(queries))
    while len(active):
        waiting = np.where(seen[active], np.inf, far[active])
        at = waiting.argmin(axis=1)
        going = np.isfinite(waiting[np.arange(len(active)), at])
        active, at = active[going], at[going]
        if not len(active):
            break
        seen[active, at] = True
        near = links[ids[active, at]]
        known = (near[:, :, None] == ids[active][:, None, :]).any(axis=2)
        near = np.where(known, -1, near)
        new_far = _distances(vectors, queries[active], near)
        all_ids = np.concatenate((ids[active], near), axis=1)
        all_far = np.concatenate((far[active], new_far), axis=1)
        all_seen = np.concatenate((seen[active], near < 0), axis=1)
        keep = np.argpartition(all_far, breadth - 1, axis=1)[:, :breadth]
        mine = rows[: len(active)]
        ids[active], far[active], seen[active] = all_ids[mine, keep], all_far[mine, keep], all_seen[mine, keep]
    order = np.argsort(far, axis=1, kind="stable")
    return ids[rows, order], far[rows, order]


def _spread(vectors: np.ndarray, ids: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` candidates per row that point in different directions.

    ``ids`` are sorted by ``far``. A candidate is taken unless it lies nearer
    to one taken before than to the node itself; free places go to the nearest
    of the others.
    """
    found = vectors[ids]
    norms = np.einsum("qkd,qkd->qk", found, found)
    between = norms[:, :, None] + norms[:, None, :] - 2 * (found @ found.transpose(0, 2, 1))
    usable = np.isfinite(far) & (ids >= 0)
    taken = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        shadowed = (taken & (between[:, j] < far[:, j, None])).any(axis=1)
        taken[:, j] = usable[:, j] & ~shadowed & (taken.sum(axis=1) < most)
    rank = np.where(taken, 0, np.where(usable, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
    order = np.argsort(rank, axis=1)[:, :most]
    rows = np.arange(len(ids))[:, None]
    return np.where(usable[rows, order], ids[rows, order], -1)


class Graph:
    """A layered small-world graph over the rows of ``vectors``.

    Every layer is an array of neighbour numbers by node. The node with the
    number 0 is in all layers and every search starts there.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        # Differences matter alone, so the mean is taken off before precision is
        # reduced. A last row stands for "no node".
        centred = vectors - vectors.mean(axis=0)
        self.vectors = np.concatenate((centred, centred[:1] * 0)).astype(np.float32)
        self.mean, self.layers = vectors.mean(axis=0), layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, breadth: int = BREADTH, seed: int = 3) -> Graph:
        """Add the vectors in blocks, each linked to what the graph and its own block hold."""
        n = len(vectors)
        height = np.random.default_rng(seed).geometric(1 - 1 / links, n) - 1
        height[0] = height.max()
        layers = [np.full((n + 1, 2 * links if level == 0 else links), -1, np.int32) for level in range(height[0] + 1)]
        graph, at = cls(vectors, layers), 1
        while at < n:
            new = np.arange(at, min(n, at + min(max(at // 2, 1), 512)))
            graph._add(new, height, breadth)
            at = int(new[-1]) + 1
        return graph

    def _add(self, new: np.ndarray, height: np.ndarray, breadth: int) -> None:
        entry = np.zeros((len(new), 1), np.int32)
        for level in range(len(self.layers) - 1, -1, -1):
            links, members = self.layers[level], height[new] >= level
            width = breadth if members.any() else 1
            ids, far = _search_layer(self.vectors, links, self.vectors[new], entry, width)
            entry = ids[:, :1]
            if not members.any():
                continue
            nodes = new[members]
            # Nodes added together are candidates for each other.
            own = self.vectors[nodes]
            norms = (own * own).sum(axis=1)
            beside = np.maximum(norms[:, None] + norms - 2 * own @ own.T, 0)
            np.fill_diagonal(beside, np.inf)
            nearest = np.argsort(beside, axis=1)[:, : links.shape[1]]
            ids = np.concatenate((ids[members], nodes[nearest]), axis=1).astype(np.int32)
            far = np.concatenate((far[members], np.take_along_axis(beside, nearest, axis=1)), axis=1)
            order = np.argsort(far, axis=1)[:, :breadth]
            rows = np.arange(len(nodes))[:, None]
            chosen = _spread(self.vectors, ids[rows, order], far[rows, order], links.shape[1])
            links[nodes] = chosen
            self._link_back(links, np.repeat(nodes, chosen.shape[1]), chosen.ravel())

    def _link_back(self, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        """Give each target a link to its source, and thin out lists that are too long."""
        real = target >= 0
        order = np.argsort(target[real], kind="stable")
        source, target = source[real][order], target[real][order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        width = links.shape[1]
        for part in range(0, int(place.max(initial=-1)) + 1, width):
            here = (place >= part) & (place < part + width)
            nodes, row = np.unique(target[here], return_inverse=True)
            extra = np.full((len(nodes), width), -1, np.int32)
            extra[row, place[here] - part] = source[here]
            old = links[nodes]
            extra[(extra[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            ids = np.concatenate((old, extra), axis=1)
            far = _distances(self.vectors, self.vectors[nodes], ids)
            by_far = np.argsort(far, axis=1)
            ids, far = np.take_along_axis(ids, by_far, axis=1), np.take_along_axis(far, by_far, axis=1)
            long = ids[:, width] >= 0
            links[nodes[~long]] = ids[~long, :width]
            links[nodes[long]] = _spread(self.vectors, ids[long], far[long], width)

    def search(self, queries: np.ndarray, most: int, breadth: int = SEARCH_BREADTH) -> np.ndarray:
        """Node numbers of up to ``most`` near vectors per query, padded with -1."""
        queries = (queries - self.mean).astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int32)
        for level in range(len(self.layers) - 1, 0, -1):
            entry = _search_layer(self.vectors, self.layers[level], queries, entry, 1)[0]
        return _search_layer(self.vectors, self.layers[0], queries, entry, max(breadth, most))[0][:, :most]


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are null, empty and zero vectors and those with a null or
    non-finite component, and rows without an id.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
    )


#: A shard's graph (block 0), or a block of queries that it is to answer.
SHARD = (
    "width int, shard int, block long, ids array<long>, ends array<long>, vectors array<double>, links array<binary>"
)


def build_shards(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard with its graph in flat arrays, written to the shared folder.

    ``vectors`` has ``vec_id`` and ``vector``. Of equal vectors the
    ``copies`` smallest ids are kept, which is all that a search for fewer
    neighbours can return. Vectors of different lengths never share a shard.
    """
    of_vector = Window.partitionBy("vector").orderBy("vec_id")
    nodes = written(
        vectors.withColumn("place", F.dense_rank().over(of_vector))
        .where(F.col("place") <= copies)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids")),
        "distinct-vectors",
    ).withColumn("width", F.size("vector"))
    sizes = nodes.groupBy("width").agg(F.ceil(F.count("*") / F.lit(shard_vectors)).alias("shards"))
    dealt = nodes.join(sizes, "width").withColumn("shard", F.pmod(F.xxhash64("ids"), F.col("shards")).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort([ids[0] for ids in rows["ids"]], kind="stable")]
        exact = np.stack(rows["vector"].to_numpy())
        graph = Graph.build(exact)
        return pd.DataFrame(
            {
                "width": [rows["width"].iloc[0]],
                "shard": [rows["shard"].iloc[0]],
                "block": [0],
                "ids": [np.concatenate(rows["ids"].to_numpy())],
                "ends": [np.cumsum([len(ids) for ids in rows["ids"]])],
                "vectors": [exact.ravel()],
                "links": [[layer.astype("<i4").tobytes() for layer in graph.layers]],
            }
        )

    # Building takes long for few bytes, so the shards are spread over a set
    # number of tasks instead of one by the size of their data.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt.select("width", "shard", "ids", "vector").repartition(tasks, "width", "shard")
    return written(spread.groupBy("width", "shard").applyInPandas(build, SHARD), "graphs")


def _answer(graph: Graph, exact: np.ndarray, ids: np.ndarray, ends: np.ndarray, asked: np.ndarray, queries: np.ndarray, most: int) -> pd.DataFrame:
    """Each query's nearest ids in one shard, with exact distances."""
    nodes = graph.search(queries, most + 1)
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    score = np.sqrt(((exact[node] - queries[query]) ** 2).sum(axis=1))
    starts = np.concatenate(([0], ends[:-1]))
    copies = (ends - starts)[node]
    at = np.repeat(starts[node] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
    found = pd.DataFrame({"query_id": np.repeat(asked[query], copies), "vec_id": ids[at], "score": np.repeat(score, copies)})
    found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"])
    return found.groupby("query_id").head(most)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, most: int = 10, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The ``most`` nearest vectors found for every query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, as from
    ``usable_vectors``. Columns returned: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Equal
    distances are in order of id. A query does not find rows of its own id.
    Rows that repeat an id and vector count once. Only vectors of the query's length are
    compared. With fewer candidates all are returned; empty tables give an
    empty result.
    """
    shards = build_shards(vectors, most + 1, shard_vectors)
    asked = queries.distinct().withColumn("width", F.size("vector"))
    blocks = asked.groupBy("width").agg(F.ceil(F.count("*") / F.lit(QUERY_BLOCK)).alias("blocks"))
    dealt = (
        asked.join(blocks, "width")
        .groupBy("width", (F.pmod(F.xxhash64("vec_id"), F.col("blocks")) + 1).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("q"))
        .select("width", "block", F.col("q.vec_id").alias("ids"), F.flatten("q.vector").alias("vectors"))
    )
    to_all = dealt.join(shards.select("width", "shard"), "width").select(
        "width", "shard", "block", "ids", F.array().cast("array<long>").alias("ends"), "vectors",
        F.array().cast("array<binary>").alias("links"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard's graph comes first and stays while its query blocks pass.
        shard = None
        for batch in batches:
            for row in range(batch.num_rows):
                width, block = batch["width"][row].as_py(), batch["block"][row].as_py()
                ids, ends, flat = (np.asarray(batch[name][row].values) for name in ("ids", "ends", "vectors"))
                exact = flat.reshape(-1, width)
                if block == 0:
                    layers = [np.frombuffer(x, "<i4").reshape(len(exact) + 1, -1) for x in batch["links"][row].as_py()]
                    shard = Graph(exact, layers), exact, ids, ends
                else:
                    found = _answer(*shard, ids, exact, most)
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = (
        shards.unionByName(to_all)
        .repartition("width", "shard")
        .sortWithinPartitions("width", "shard", "block")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score"
    )
