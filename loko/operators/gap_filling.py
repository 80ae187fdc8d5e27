"""Estimates for hours without readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of
from loko.operators.sizing import join_null_safe
from loko.schema import SERIES_KEY

#: Days with readings that an estimate looks at, before and after its own.
NEAR_DAYS = 3


def from_near_days(value: str, keys: list[str], near_days: int = NEAR_DAYS) -> Column:
    """Mean of ``value`` over the nearest other days that have it, weighted by one over their distance.

    Rows must hold one ``_day`` each per ``keys``. Null if no other day has a value.
    """
    by_day = Window.partitionBy(*keys).orderBy("_day")
    seen = f"IF({value} IS NOT NULL, struct(_day AS day, {value} AS value), NULL)"
    near = F.array(*[
        F.expr(f"{side}({seen}, {i}) IGNORE NULLS").over(by_day) for side in ("lag", "lead") for i in range(1, near_days + 1)
    ])
    weighted = F.transform(F.array_compact(near), lambda d: F.struct(
        (F.lit(1.0) / F.abs(F.date_diff(d["day"], F.col("_day")))).alias("weight"), d["value"].alias("value")
    ))
    total = F.aggregate(weighted, F.lit(0.0), lambda t, d: t + d["weight"] * d["value"])
    return F.try_divide(total, F.aggregate(weighted, F.lit(0.0), lambda t, d: t + d["weight"]))


def fill_gaps(hourly: DataFrame) -> DataFrame:
    """Every hour of every series with an estimate judged from other days, which fills in where readings lack.

    ``hourly`` has a row for each hour from a series' first to its last
    (``step_start``, ``n``, ``mean_value``); it is read twice. An hour is
    estimated from the same hour on the nearest days before and after, so the
    daily rhythm and the season both show. Where no other day has readings in
    that hour, the means of the nearest days serve. The estimate is null only
    if the series has readings on a single day.

    Windows hold one row per day of a series, never all its hours.
    """
    hours = hourly.select(
        *SERIES_KEY, F.col("step_start").alias("hour"), "n", "mean_value",
        day_of(F.col("step_start")).alias("_day"), F.hour("step_start").alias("_clock"),
    )
    days = hours.groupBy(*SERIES_KEY, "_day").agg(F.avg("mean_value").alias("_level"))
    levels = days.select(*SERIES_KEY, "_day", from_near_days("_level", SERIES_KEY).alias("_near_level"))
    same_hour = hours.withColumn("_near_hour", from_near_days("mean_value", [*SERIES_KEY, "_clock"]))
    estimated = join_null_safe(same_hour, levels, [*SERIES_KEY, "_day"]).withColumn(
        "estimate", F.coalesce("_near_hour", "_near_level")
    )
    return estimated.select(
        *SERIES_KEY, "hour", "n", "mean_value", "estimate", F.coalesce("mean_value", "estimate").alias("filled")
    )
