"""Near-duplicates by SimHash, found by exact comparison in tiles.

Every distinct fingerprint is put in a tile of fingerprints with the same
number of set bits. Two fingerprints within ``radius`` bits of each other
differ in that number by ``radius`` at most, so only such pairs of tiles are
compared, each as one task-sized piece of work with exclusive-or and bit
counts. Within a pair, the set bits of the four quarters rule out most of the
rest. The comparison misses nothing. Its work still grows with the square
of the number of distinct fingerprints; tiles keep memory and task size the
same at every size, and are large (2 MB) because each is sent to every tile
that it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.llm.components import component_roots, local_roots
from loko.llm.tables import keep_rows
from loko.session import written

#: Most fingerprints in a tile, on average of its hash parts.
TILE = 262144
#: Links held in a task before they are reduced to a spanning forest.
LINKS = 1 << 20


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit set if set in over half the shingle hashes."""
    words = text.lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: -shingle] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [digest(joined[i:j], 42) for i, j in zip(starts.tolist(), ends[shingle - 1 :].tolist())],
        np.uint64,
        len(words) - shingle + 1,
    )
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a signed long; null counts as empty.

    Words are runs without ASCII white space, A-Z in lower case. Repeated
    shingles count each time. A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [fingerprint_of(x.as_buffer().to_pybytes(), shingle) for x in batch]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _by_counts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``x`` in classes of equal set bits in each quarter: its values in that
    order, the classes' counts, and where each class starts and the last one ends."""
    quarters = x[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF)
    counts, found = np.unique(np.bitwise_count(quarters).astype(np.int64), axis=0, return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(np.bincount(found.ravel(), minlength=len(counts)))))
    return x[np.argsort(found.ravel(), kind="stable")], counts, starts


def linked_roots(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest over two tiles' fingerprints within ``radius``.

    Close fingerprints differ by ``radius`` at most in the set bits of their
    quarters, summed up, so only classes that do are compared, each pair in
    full. Instead of all links, each fingerprint is linked to one of its
    component, so a large group of near copies gives no more links than it has
    members.
    """
    a, counts_a, starts_a = _by_counts(a)
    b, counts_b, starts_b = _by_counts(b)
    nodes = np.concatenate((a, b))
    left, right, held = [], [], 0

    def reduced() -> tuple[list, list, int]:
        root = local_roots(len(nodes), np.concatenate(left), np.concatenate(right))
        at = np.flatnonzero(root != np.arange(len(nodes)))
        return [at], [root[at]], 0

    for k, counts in enumerate(counts_a):
        classes = np.flatnonzero(np.abs(counts_b - counts).sum(axis=1) <= radius)
        if not len(classes):
            continue
        cols = np.concatenate([np.arange(starts_b[c], starts_b[c + 1]) for c in classes])
        for j in range(0, len(cols), 4096):
            col = cols[j : j + 4096]
            block = b[col]
            for i in range(starts_a[k], starts_a[k + 1], 32):
                part = a[i : min(i + 32, starts_a[k + 1]), None]
                near = np.bitwise_count(part ^ block) <= radius
                if near.any():
                    x, y = np.nonzero(near)
                    left.append(x + i)
                    right.append(col[y] + len(a))
                    held += len(x)
                    if held > LINKS:
                        left, right, held = reduced()
    if not left:
        return nodes[:0], nodes[:0]
    left, right, _ = reduced()
    return nodes[left[0]], nodes[right[0]]


def near_links(fingerprints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a - b`` that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one long column ``fingerprint`` of distinct values.
    The links span the same components as all close pairs do.
    """
    spark = fingerprints.sparkSession
    ones = F.bit_count("fingerprint")
    rows = fingerprints.select("fingerprint", ones.alias("ones"))
    # One row per number of set bits: 65 at most.
    parts = rows.groupBy("ones").agg(F.ceil(F.count("*") / F.lit(tile)).alias("parts"))
    tiles = written(
        rows.join(F.broadcast(parts), "ones")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
        .groupBy("ones", "part")
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    ids = tiles.select("ones", "part")
    other = ids.select(F.col("ones").alias("ones_b"), F.col("part").alias("part_b"))
    pairs = (
        ids.withColumn("ones_b", F.explode(F.sequence(F.col("ones"), F.col("ones") + F.lit(radius))))
        .join(other, "ones_b")
        .where("ones_b > ones or part_b >= part")
    )
    second = tiles.select(F.col("ones").alias("ones_b"), F.col("part").alias("part_b"), F.col("members").alias("members_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                a, b = (np.asarray(v.values, dtype=np.int64).view(np.uint64) for v in (x, y))
                left, right = linked_roots(a, b, radius)
                yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (left, right)], ["a", "b"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return (
        pairs.join(tiles, ["ones", "part"])
        .join(second, ["ones_b", "part_b"])
        .select("members", "members_b")
        .repartition(tasks)
        .mapInArrow(compare, "a long, b long")
    )


def _fingerprint_roots(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``fingerprint`` of every row; and per fingerprint its smallest id, ``first``, and its component's ``root``."""
    prints = written(
        docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("fingerprint")), "simhash"
    )
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = component_roots(near_links(classes.select("fingerprint"), radius))
    linked = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    return prints, linked


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and component.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``radius`` differing bits.
    Texts without words have fingerprint 0 and are linked like any other. Null
    ids are returned but give no component its id. Other columns are ignored;
    an empty table gives an empty result.
    """
    prints, linked = _fingerprint_roots(docs, shingle, radius, id_col, text_col)
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest id.

    A group whose rows all lack an id keeps one row. Ids need not be unique:
    rows are matched by id and fingerprint, which belongs to one group only.
    """
    _, linked = _fingerprint_roots(docs, shingle, radius, id_col, text_col)
    by_id = F.struct(F.col("first").isNull(), "first", "fingerprint")
    first = linked.groupBy("root").agg(F.min_by(F.struct("first", "fingerprint"), by_id).alias("kept"))
    return keep_rows(
        docs, first.select("kept.*"), {"first": F.col(id_col), "fingerprint": simhash(F.col(text_col), shingle)}
    )
