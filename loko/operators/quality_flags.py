"""A quality flag on every reading: out of range, spike, stuck or good.

Readings are compared with their neighbours in the series. As elsewhere, a
series is cut into days: neighbours within a day come from a window, those
across days from a small table with a row per series and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of, seconds_between
from loko.operators.sizing import join_null_safe, small_side
from loko.schema import SERIES_KEY
from loko.session import written

#: A spike stands out from both neighbours by more than this.
SPIKE = {"temperature": 3.0, "oxygen": 3.0, "pH": 1.0}
#: Neighbours further away say nothing about a spike.
NEAR_SECONDS = 3 * 3600
#: A logger is stuck if so many equal readings in a row span so much time.
STUCK_READINGS, STUCK_SECONDS = 12, 24 * 3600
TINY = 1e-9

TIME = "date_time_hst"


def _day_bounds(rows: DataFrame) -> DataFrame:
    """First and last reading of every series and day."""
    reading = F.struct(TIME, "value")
    return rows.groupBy(*SERIES_KEY, "_day").agg(F.min(reading).alias("_first"), F.max(reading).alias("_last"))


def _with_neighbours(rows: DataFrame, bounds: DataFrame, n_days: int) -> DataFrame:
    """Add the previous and next reading of the series as ``_before`` and ``_after``."""
    reading = F.struct(TIME, "value")
    in_day = Window.partitionBy(*SERIES_KEY, "_day").orderBy(TIME)
    by_day = Window.partitionBy(*SERIES_KEY).orderBy("_day")
    days = bounds.select(
        *SERIES_KEY, "_day", F.lag("_last").over(by_day).alias("_day_before"), F.lead("_first").over(by_day).alias("_day_after")
    )
    near = rows.withColumn("_before", F.lag(reading).over(in_day)).withColumn("_after", F.lead(reading).over(in_day))
    joined = join_null_safe(near, small_side(days, rows_at_most=n_days), [*SERIES_KEY, "_day"])
    return joined.withColumn("_before", F.coalesce("_before", "_day_before")).withColumn("_after", F.coalesce("_after", "_day_after")).drop(
        "_day_before", "_day_after"
    )


def _is_spike() -> Column:
    most = F.coalesce(*[F.when(F.col("variable") == v, F.lit(limit)) for v, limit in SPIKE.items()])
    near = (seconds_between(F.col(f"_before.{TIME}"), F.col(TIME)) <= NEAR_SECONDS) & (
        seconds_between(F.col(TIME), F.col(f"_after.{TIME}")) <= NEAR_SECONDS
    )
    up, down = F.col("value") - F.col("_before.value"), F.col("value") - F.col("_after.value")
    return near & ((F.least(up, down) > most + TINY) | (F.greatest(up, down) < -most - TINY))


def _with_run(rows: DataFrame, n_days: int) -> DataFrame:
    """Add ``_run``: the time at which the run of equal readings began."""
    opened = F.when(F.col("_before").isNull() | (F.col("_before.value") != F.col("value")), F.col(TIME))
    upto = Window.partitionBy(*SERIES_KEY, "_day").orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*SERIES_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*SERIES_KEY, "_day").agg(F.max(opened).alias("_opened")).select(
        *SERIES_KEY, "_day", F.max("_opened").over(earlier).alias("_opened_before")
    )
    opened_in_day = rows.withColumn("_run", F.max(opened).over(upto))
    joined = join_null_safe(opened_in_day, small_side(days, rows_at_most=n_days), [*SERIES_KEY, "_day"])
    return joined.withColumn("_run", F.coalesce("_run", "_opened_before")).drop("_opened_before")


def flag_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per reading with ``flag``, the first that applies: ``range``, ``spike``, ``stuck``, ``good``.

    ``readings`` has one row per time and series, where a null location is a
    series of its own. Neighbours count whatever their own flags. Series
    without limits are never out of range.

    ``readings`` are read three times. What is known per day and the stuck runs
    are small next to them and joined by broadcast, so each time the readings are shuffled at most once.
    """
    dated = readings.select(TIME, *SERIES_KEY, "value", day_of(F.col(TIME)).alias("_day"))
    bounds = written(_day_bounds(dated), "day-bounds")
    n_days = bounds.count()
    rows = _with_run(_with_neighbours(dated, bounds, n_days), n_days)
    # A reading that differs from both neighbours is no run.
    in_run = (F.col("_before.value") == F.col("value")) | (F.col("_after.value") == F.col("value"))
    runs = rows.where(in_run).groupBy(*SERIES_KEY, "_run").agg(F.count(F.lit(1)).alias("_n"), F.max(TIME).alias("_end"))
    stuck = runs.where((F.col("_n") >= STUCK_READINGS) & (seconds_between(F.col("_run"), F.col("_end")) >= STUCK_SECONDS))
    stuck = small_side(stuck.select(*SERIES_KEY, "_run", F.lit(True).alias("_stuck")), derived=True)
    found = join_null_safe(rows, stuck, [*SERIES_KEY, "_run"], "left")
    ranges = small_side(limits.dropDuplicates(["site", "variable"]))
    outside = (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    flag = F.when(outside, "range").when(_is_spike(), "spike").when(F.col("_stuck"), "stuck").otherwise("good")
    return found.join(ranges, ["site", "variable"], "left").select(TIME, *SERIES_KEY, "value", flag.alias("flag"))
