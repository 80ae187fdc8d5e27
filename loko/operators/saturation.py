"""Oxygen as a share of what the water can hold at its temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of, wall_micros
from loko.operators.sizing import dealt

#: Coefficients of the logarithm of the oxygen (mg/L) that fresh water holds at
#: sea level, by powers of one over the temperature in kelvin.
HELD_OXYGEN = [-139.34411, 1.575701e5, -6.642308e7, 1.2438e10, -8.621949e11]
#: Temperatures of water, in degrees C; others were read in the air.
WATER_LOWEST, WATER_HIGHEST = 0.0, 40.0
HOUR = 3600 * 1_000_000


def held_oxygen(celsius: Column) -> Column:
    """Oxygen in mg/L that fresh water at this temperature holds at sea level."""
    kelvin = celsius + F.lit(273.15)
    return F.exp(sum((F.lit(c) / F.pow(kelvin, F.lit(float(i))) for i, c in enumerate(HELD_OXYGEN)), F.lit(0.0)))


def oxygen_saturation(df: DataFrame, rows: int = 0) -> DataFrame:
    """Every oxygen reading with the water temperature nearest in time and its percentage of saturation.

    The temperature is the mean over the site's locations at the nearest time
    with readings, at most an hour away, the earlier of two; without one, both
    are null. Readings without a site do not count.

    Oxygen and temperature times are put in order day by day, in tasks that hold
    a bounded number of them; times within an hour of midnight count in both days.
    ``rows`` tells about how many rows there are.
    """
    here = df.where(F.col("site").isNotNull())
    time = F.col("date_time_hst")
    water = here.where((F.col("variable") == "temperature") & F.col("value").between(WATER_LOWEST, WATER_HIGHEST))
    water = water.groupBy("site", "date_time_hst").agg(F.avg("value").alias("celsius"))
    near_days = F.array_distinct(F.array(*[day_of(time + F.expr(f"INTERVAL {h} HOUR")) for h in (-1, 0, 1)]))
    water = water.withColumn("_water", F.struct(wall_micros(time).alias("at"), "celsius")).select(
        "site", "date_time_hst", F.explode(near_days).alias("_day"), "_water"
    )
    oxygen = here.where(F.col("variable") == "oxygen").select("site", "date_time_hst", day_of(time).alias("_day"), "site_specific", "value")

    met = dealt(oxygen.unionByName(water, allowMissingColumns=True), [F.col("site"), F.col("_day")], rows)
    # At one time, temperatures come first. Looking ahead is looking back in the reverse order, where
    # each row adds to the result of the one before.
    same_day = Window.partitionBy("site", "_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_oxygen, last_water = F.col("_water").isNull(), F.last("_water", ignorenulls=True)
    both = met.select(
        "*",
        last_water.over(same_day.orderBy(time.asc(), is_oxygen.asc())).alias("_before"),
        last_water.over(same_day.orderBy(time.desc(), is_oxygen.desc())).alias("_after"),
    ).where(is_oxygen)
    before, after = wall_micros(time) - F.col("_before.at"), F.col("_after.at") - wall_micros(time)
    near_before, near_after = F.coalesce(before <= HOUR, F.lit(False)), F.coalesce(after <= HOUR, F.lit(False))
    celsius = F.when(near_before & (~near_after | (before <= after)), F.col("_before.celsius")).when(near_after, F.col("_after.celsius"))
    return both.withColumn("water_temperature", celsius).select(
        "date_time_hst", "site", "site_specific", "value", "water_temperature",
        (F.col("value") * 100 / held_oxygen(F.col("water_temperature"))).alias("saturation_pct"),
    )
