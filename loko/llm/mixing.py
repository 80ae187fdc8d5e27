"""Mixing sources to target weights by fitting each source's word budget.

Every source gets a target number of words. Whole copies of the source fill
most of it; the rest is a subset-sum problem over its documents, solved on
counts of documents by exact length: first the same share of every band of
similar lengths, so the choice looks like the source, then bounded-knapsack
dynamic programming for what is left. Which lengths of a band are taken is
drawn by a seed, and which documents of a length follows from a seeded hash of
their ids, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.session import written

WORD = r"[^\x20\x09-\x0D]+"
#: Ids are dealt into so many parts per source and length, so that even a
#: length that a third of all documents share is ranked in small groups.
PARTS = 256
#: Bands of similar lengths for each doubling of the length.
BANDS = 4
#: Words of remaining budget that the dynamic programme covers; more where documents are longer.
KNAPSACK_WORDS = 1 << 15
#: Steps of the dynamic programme at most. Beyond so many words a step is several words.
KNAPSACK_STEPS = 1 << 18


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words of each source, from one row per source.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order,
    null last, take ``weights`` in turn and share ``share`` times all words.
    No target exceeds ``most`` times its source's size; the excess is shared
    by weight among the others. In order of size by weight the capped sources
    come first, so running sums give the one level that solves this.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    wheel = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(wheel, (F.row_number().over(by_name) - 1) % len(weights)))
    room = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    levels = weighed.withColumn("ratio", room / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return levels.withColumn("free", level).select(
        "source", "source_size", F.least(room, F.coalesce(F.col("free") * F.col("weight"), room)).alias("target")
    )


def knapsack(sizes: np.ndarray, counts: np.ndarray, width: int, order: np.ndarray) -> np.ndarray:
    """How many documents of each length to take for the largest sum up to ``width``."""
    # Bit s of `reached` says that some choice of documents has s words;
    # `added` remembers the length that first reached s, `times` how many
    # documents of it were added at once. Copies are added in powers of two.
    take = np.zeros(len(sizes), dtype=np.int64)
    reached, mask = 1, (1 << (width + 1)) - 1
    added, times = np.full(width + 1, -1, dtype=np.int64), np.zeros(width + 1, dtype=np.int64)
    for i in order:
        size = int(sizes[i])
        copies, together = min(int(counts[i]), width // size) if size else 0, 1
        while copies > 0:
            together = min(together, copies)
            front = (reached << size * together) & mask & ~reached
            if front:
                bits = np.unpackbits(
                    np.frombuffer(front.to_bytes(width // 8 + 1, "little"), dtype=np.uint8), bitorder="little"
                )
                at = np.flatnonzero(bits)
                added[at], times[at] = i, together
                reached |= front
            copies -= together
            together *= 2
        if reached >> width & 1:
            break
    at = reached.bit_length() - 1
    while at > 0:
        take[added[at]] += times[at]
        at -= int(sizes[added[at]] * times[at])
    return take


def draw_share(sizes: np.ndarray, counts: np.ndarray, share: float, rng: np.random.Generator) -> np.ndarray:
    """How many documents of each length a draw of ``share`` of all documents takes.

    Every band of similar lengths gives its share to within one document, and
    every document of a band is as likely to be taken.
    """
    band = np.floor(BANDS * np.log2(np.maximum(sizes, 1)))
    order = np.lexsort((rng.random(len(sizes)), band))
    upto = np.floor(np.cumsum(counts[order] * share) + rng.random()).astype(np.int64)
    take = np.zeros(len(sizes), dtype=np.int64)
    take[order] = np.diff(upto, prepend=0)
    return np.minimum(take, counts)


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 7) -> np.ndarray:
    """How many documents of each length to take so their words fit ``budget``.

    ``sizes`` are distinct and ascending, so that equal seeds take the same.
    The result never exceeds the budget, and no document that is left would
    still fit, so the budget is missed by less than the longest document.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(sizes), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    rng = np.random.default_rng(seed)
    take = np.where(sizes > 0, 0, np.floor(counts * (budget / total))).astype(np.int64)
    while True:
        left = budget - int((sizes * take).sum())
        free = np.where((sizes > 0) & (sizes <= left), counts - take, 0)
        if not free.any():
            return take
        longest = int(sizes[free > 0].max())
        width = max(KNAPSACK_WORDS, 4 * longest)
        # Room for two of the longest documents is left to the exact fit.
        aim = left - 2 * longest
        while aim > 0 and free.any():
            drawn = draw_share(sizes, free, min(1.0, aim / int((sizes * free).sum())), rng)
            words = int((sizes * drawn).sum())
            if words > left - longest:
                aim //= 2
                continue
            take += drawn
            free -= drawn
            left -= words
            if left <= width:
                break
            aim = left - 2 * longest
        step = -(-width // KNAPSACK_STEPS)
        if step > 1:  # short documents fill what rounding leaves, in the next turn
            free[sizes < 256 * step] = 0
        more = knapsack(-(-sizes // step), free, left // step, rng.permutation(len(sizes)))
        if not more.any() and free.any():
            more[np.flatnonzero((free > 0) & (sizes <= left))[:1]] = 1
        take += more


def _fit_source(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    lengths = lengths.sort_values("size")
    size, count = lengths["size"].to_numpy(np.int64), lengths["documents"].to_numpy(np.int64)
    target, total = float(lengths["target"].iloc[0]), int((size * count).sum())
    copies = int(target // total) if total else 0
    extra = fit_budget(size, count, round(target - copies * total), seed)
    return lengths[["source", "size"]].assign(copies=copies, extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's, in words), ``copies`` (times
    the document is taken), ``taken`` (its words, repeats counted) and
    ``text_hash``. A null
    source is a source of its own. Null and empty texts have size 0; they
    take no words and are copied as often as their source is as a whole.
    Documents are taken whole, so a source misses its target by less than its
    longest document, and by a word or so where it has short ones.
    Ids may be null or shared. Rows that agree in id, source and text are
    interchangeable. Other columns
    are ignored; an empty table gives an empty result.
    """
    h = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    sized = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(text_col)).alias("text_hash"),
            h.alias("draw"),
            F.pmod(h, F.lit(PARTS)).cast("int").alias("part"),
        ),
        "sized",
    )
    by_part = written(sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "length-counts")
    by_length = by_part.groupBy("source", "size").agg(F.sum("n").alias("documents"))
    sources = by_part.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = written(source_targets(sources, weights, share, most), "targets")

    t = targets.withColumnRenamed("source", "target_source")
    plan = written(
        by_length.join(t, F.col("source").eqNullSafe(F.col("target_source")))
        .select("source", "size", "documents", "target")
        .groupBy("source")
        .applyInPandas(lambda lengths: _fit_source(lengths, seed), "source string, size long, copies long, extra long"),
        "length-plan",
    )
    # The extra documents of a length come from its parts in order; at most
    # one part is taken in part.
    p = plan.select(F.col("source").alias("ps"), F.col("size").alias("pz"), "copies", "extra")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(p, F.col("source").eqNullSafe(F.col("ps")) & (F.col("size") == F.col("pz")))
        .join(t, F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            F.col("source").alias("qs"), F.col("size").alias("qz"), F.col("part").alias("qp"), "copies",
            F.greatest(F.lit(0), F.col("extra") - F.col("before")).alias("from_part"), "source_size", "target",
        )
    )
    draw = Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id", "text_hash")
    ranked = sized.withColumn("rank", F.row_number().over(draw))
    chosen = ranked.join(
        quota,
        F.col("source").eqNullSafe(F.col("qs")) & (F.col("size") == F.col("qz")) & (F.col("part") == F.col("qp")),
    )
    copies = F.col("copies") + F.when(F.col("rank") <= F.col("from_part"), 1).otherwise(0)
    return chosen.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "text_hash"
    )


def take_mix(
    docs: DataFrame, weights: list[float], share: float = 1.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings
) -> DataFrame:
    """The mix itself: every row of ``docs`` repeated as often as it is taken.

    Ids may be null or shared: a row is known by its id, source and text. Of
    rows that agree in these one is returned, as often as all of them are
    taken. An empty table gives an empty result.
    """
    plan = mix_sources(docs, weights, share, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    keys = {"doc_id": F.col(id_col), "source": F.col(source_col), "text_hash": F.xxhash64(F.col(text_col))}
    times = plan.groupBy(*[F.col(k).alias(f"__its_{k}") for k in keys]).agg(F.sum("copies").alias("__copies")).where("__copies > 0")
    rows = docs.select(F.struct("*").alias("__row"), *[column.alias(f"__{k}") for k, column in keys.items()])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"__{k}").eqNullSafe(F.col(f"__its_{k}"))
    return (
        rows.join(times, same)
        .dropDuplicates([f"__{k}" for k in keys])
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
        .select("__row.*")
    )
