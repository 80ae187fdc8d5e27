"""Finding when a temperature logger was in the water from its readings alone.

A logger records before it is put in the water and after it is taken out.
Water keeps close to its level of the day; air is mostly warmer and spreads
widely. So every reading speaks for water or for air, more or less strongly,
and the time in the water is the run of readings whose evidence for water sums
to the most. A few hot or cold readings under water do not end a run, as
hundreds of others outweigh them.

The sum along a deployment is taken day by day: within each day in one task,
then over the small table of days, so no task holds a whole deployment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of
from loko.operators.sizing import small_side
from loko.operators.stacking import is_present

#: Mean distance of a water reading from the level of its day, in degrees C.
WATER_SPREAD = 1.5
#: Share of readings under water that lie anywhere else.
STRAY_SHARE = 0.02
#: Air readings lie from this far below to this far above the level of the water.
AIR_BELOW, AIR_ABOVE = 2.0, 18.0
#: Width of the range in which stray readings can lie.
STRAY_RANGE = 60.0
#: Days on either side whose medians also count for the level of a day.
LEVEL_DAYS = 2


def water_evidence(above_level: Column) -> Column:
    """How much a reading speaks for water (positive) or air, as the logarithm of
    the ratio of its likelihoods."""
    near = (1 - STRAY_SHARE) / (2 * WATER_SPREAD)
    water = F.lit(near) * F.exp(-F.abs(above_level) / F.lit(WATER_SPREAD)) + F.lit(STRAY_SHARE / STRAY_RANGE)
    in_air = (above_level > -AIR_BELOW) & (above_level < AIR_ABOVE)
    air = F.when(in_air, math.log((1 - STRAY_SHARE) / (AIR_BELOW + AIR_ABOVE))).otherwise(math.log(STRAY_SHARE / STRAY_RANGE))
    return F.log(water) - air


def _with_level(rows: DataFrame) -> DataFrame:
    """Rows with the ``_level`` of the water on their day.

    It is the median of the medians of the days around, as the first and last
    day may lie mostly in the air.
    """
    # Rounded values are few, which bounds the memory that a median takes.
    daily = rows.groupBy("deployment_id", "_day").agg(F.median(F.round("value", 1)).alias("_median"))
    around = Window.partitionBy("deployment_id").orderBy("_day").rowsBetween(-LEVEL_DAYS, LEVEL_DAYS)
    medians = F.array_sort(F.collect_list("_median").over(around))
    # The lower one of two middle values, as water is mostly colder.
    middle = F.get(medians, ((F.size(medians) - 1) / 2).cast("int"))
    levels = daily.select("deployment_id", "_day", middle.alias("_level"))
    return rows.join(levels, ["deployment_id", "_day"])


def _in_water(rows: DataFrame) -> DataFrame:
    """Per deployment, the first and last time of the run with the most evidence.

    With C the evidence summed up to a reading, the run that ends there gains
    most by starting after the lowest earlier C.
    """
    order = [F.col("date_time_hst"), F.col("value")]
    in_day = Window.partitionBy("deployment_id", "_day").orderBy(*order)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_sum", F.sum(water_evidence(F.col("value") - F.col("_level"))).over(upto)).withColumn(
        "_before", F.coalesce(F.lag("_sum").over(in_day), F.lit(0.0))
    )
    # Where a run can start: the reading before which the sum was lowest.
    start = F.struct(F.col("_before").alias("low"), F.col("date_time_hst").alias("at"))
    summed = summed.withColumn("_start", F.min(start).over(upto))

    days = summed.groupBy("deployment_id", "_day").agg(
        F.max_by("_sum", F.struct(*order)).alias("_total"), F.min(start).alias("_lowest")
    )
    earlier = Window.partitionBy("deployment_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)))
    lowest = F.struct((F.col("_offset") + F.col("_lowest.low")).alias("low"), F.col("_lowest.at").alias("at"))
    days = days.select("deployment_id", "_day", "_offset", F.min(lowest).over(earlier).alias("_earlier_start"))

    own = F.struct((F.col("_offset") + F.col("_start.low")).alias("low"), F.col("_start.at").alias("at"))
    runs = summed.join(days, ["deployment_id", "_day"]).withColumn("_from", F.least(own, F.col("_earlier_start")))
    gain = F.col("_offset") + F.col("_sum") - F.col("_from.low")
    # Of equal runs the earliest counts.
    best = F.max_by(F.struct(F.col("_from.at").alias("start_ts"), F.col("date_time_hst").alias("end_ts")), F.struct(gain, -F.unix_date("_day")))
    return runs.groupBy("deployment_id").agg(best.alias("_run")).select("deployment_id", "_run.*")


def propose_trim_windows(readings: DataFrame, deployments: DataFrame, variable: str = "temperature") -> DataFrame:
    """Per deployment with ``variable`` readings: its first and last reading in the
    water, and whether the deployment list has it.

    The list is not used to find the times. Readings without a time or value
    do not count; a deployment with no others gets null times. Repeated rows
    count once.
    """
    mine = readings.where(F.col("variable") == F.lit(variable))
    usable = mine.where(F.col("date_time_hst").isNotNull() & is_present(F.col("value")))
    rows = usable.select("deployment_id", "date_time_hst", "value", day_of(F.col("date_time_hst")).alias("_day")).distinct()
    found = _in_water(_with_level(rows))
    listed = deployments.select("deployment_id").distinct().withColumn("_listed", F.lit(True))
    return (
        mine.select("deployment_id").distinct()
        .join(found, "deployment_id", "left")
        .join(small_side(listed), "deployment_id", "left")
        .select("deployment_id", "start_ts", "end_ts", F.coalesce("_listed", F.lit(False)).alias("listed"))
    )
