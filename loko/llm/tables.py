"""Helpers for texts, samples and acting on decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: First bits of a draw by which a class is counted.
DRAW_BITS = 12
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    # Without multi-byte characters lower() changes A-Z only, and is faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    )


def keep_rows(docs: DataFrame, keep: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` whose keys occur in ``keep``, one row per key.

    ``keys`` maps each column of ``keep`` to the expression over ``docs``
    that it is compared with; nulls equal nulls. Columns of ``docs`` are
    returned unchanged, whatever their names. Of repeated rows with equal
    keys one stays.
    """
    names = {f"__key{i}": (column, expr) for i, (column, expr) in enumerate(keys.items())}
    whole = docs.select(F.struct("*").alias("__row"), *[expr.alias(k) for k, (_, expr) in names.items()])
    chosen = keep.select(*[F.col(column).alias(f"{k}_kept") for k, (column, _) in names.items()])
    same = F.lit(True)
    for k in names:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_kept"))
    return whole.join(chosen, same, "left_semi").dropDuplicates(list(names)).select("__row.*")


def sample_per_class(rows: DataFrame, class_col: str, draw: Column, most: int) -> DataFrame:
    """At most ``most`` rows of each class, those with the smallest ``draw``, a 64-bit hash.

    Rows of one class with equal draws count once and one of them is taken,
    so copies do not crowd out the rest. Draws are counted by their first
    bits, and ranked only where a class reaches ``most``, so no task sees a
    whole class; the rows themselves are filtered where they lie.
    """
    drawn = rows.withColumn("__draw", draw)
    draws = drawn.select(F.col(class_col).alias("__class"), "__draw", F.shiftright("__draw", 64 - DRAW_BITS).alias("__bits")).distinct()
    by_class = Window.partitionBy("__class")
    counts = draws.groupBy("__class", "__bits").agg(F.count("*").alias("__n")).withColumn("__upto", F.sum("__n").over(by_class.orderBy("__bits")))
    # The first bits at which a class reaches ``most``, or its last ones.
    last = F.min(F.when(F.col("__upto") >= most, F.col("__bits"))).over(by_class)
    edges = counts.withColumn("__edge", F.coalesce(last, F.max("__bits").over(by_class))).where("__bits = __edge").select(
        F.col("__class").alias("__of"), "__edge", (most - F.col("__upto") + F.col("__n")).alias("__left")
    )
    # One row per class, so neither draws nor texts need to move.
    ranked = draws.join(F.broadcast(edges), (F.col("__class") == F.col("__of")) & (F.col("__bits") == F.col("__edge")))
    limits = (
        ranked.withColumn("__place", F.row_number().over(by_class.orderBy("__draw")))
        .where(F.col("__place") <= F.col("__left"))
        .groupBy("__class").agg(F.max("__draw").alias("__limit"))
    )
    return (
        drawn.join(F.broadcast(limits), (F.col(class_col) == F.col("__class")) & (F.col("__draw") <= F.col("__limit")))
        .dropDuplicates([class_col, "__draw"])
        .select(*rows.columns)
    )
