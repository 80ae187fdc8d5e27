"""Distributed row positions for sorted outputs.

A global ``row_number()`` moves every row into one task. Instead rows are cut
into buckets that follow the sort order (for example by day), each bucket is
numbered on its own, and a bucket's offset is the number of rows in the
buckets before it, computed on the small table of bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.operators.sizing import small_side


def with_positions(df: DataFrame, order: list[Column], bucket: Column, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's rank in ``order``.

    ``bucket`` must agree with the order: every row of a smaller bucket sorts
    before every row of a larger one. Each bucket must fit in one task; rows
    of a day of one series do.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The counts table has one row per bucket, so this window is small.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    joined = numbered.join(small_side(offsets, derived=True), "_bucket")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_bucket", "_offset", "_rn")
