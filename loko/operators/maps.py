"""Site maps: sensor positions, clicks resolved to sensors, snapshots.

Sensor positions are a small configuration table. To resolve points, each
site's sensors are gathered into one array (a few entries per site) and
joined to the points by site; the nearest sensor is then chosen within each
row, so no pair table of points and sensors is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.operators.sizing import small_side


def sensor_table(sensors: DataFrame) -> DataFrame:
    """The mapped sensors: site, location, position and click radius."""
    return sensors.select("site", "site_specific", "x", "y", "radius")


def _sensor_arrays(sensors: DataFrame) -> DataFrame:
    per_site = sensors.groupBy(F.col("site").alias("_s_site")).agg(
        F.collect_list(F.struct("site_specific", "x", "y", "radius")).alias("_sensors")
    )
    return small_side(per_site, rows_at_most=sensors.count())


def _nearest(x: Column, y: Column) -> Column:
    """Nearest sensor within its radius from the row's ``_sensors`` array: struct(distance, site_specific)."""

    def scored(s: Column) -> Column:
        dx = x - s.getField("x")
        dy = y - s.getField("y")
        dist = F.sqrt(dx * dx + dy * dy)
        return F.struct(dist.alias("distance"), s.getField("site_specific").alias("site_specific"), s.getField("radius").alias("radius"))

    hits = F.filter(F.transform(F.col("_sensors"), scored), lambda c: c.getField("distance") <= c.getField("radius"))
    best = F.array_min(F.transform(hits, lambda c: F.struct(c.getField("distance").alias("distance"), c.getField("site_specific").alias("site_specific"))))
    return F.when(x.isNotNull() & y.isNotNull(), best)


def _points_with_sensor(points: DataFrame, sensors: DataFrame) -> DataFrame:
    joined = points.join(_sensor_arrays(sensors), F.col("site") == F.col("_s_site"), "left")
    best = _nearest(F.col("x"), F.col("y"))
    return joined.select(
        "point_id",
        "site",
        best.getField("site_specific").alias("site_specific"),
        best.getField("distance").alias("distance"),
    )


def nearest_sensor(points: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per point: the nearest sensor of its site within that sensor's radius, and the distance.

    Ties go to the smaller location name in binary order.
    """
    return _points_with_sensor(points, sensors).drop("site")


def sensor_snapshot(readings: DataFrame, sensors: DataFrame, site: str, ts: Column, variable: str = "temperature") -> DataFrame:
    """Every mapped sensor of ``site`` with its reading at exactly ``ts`` (null when none)."""
    at_ts = readings.where(
        (F.col("site") == F.lit(site)) & (F.col("variable") == F.lit(variable)) & (F.col("date_time_hst") == ts)
    ).select(F.col("site_specific").alias("_loc"), "value")
    mapped = sensors.where(F.col("site") == F.lit(site))
    # At one instant a site has at most one reading per location, so this side is small.
    joined = mapped.join(small_side(at_ts), F.col("site_specific") == F.col("_loc"), "left")
    return joined.select("site", "site_specific", "x", "y", "value")


def point_latest_reading(points: DataFrame, sensors: DataFrame, readings: DataFrame, variable: str = "temperature") -> DataFrame:
    """Per point: its sensor and that sensor's latest reading time and value."""
    chosen = _points_with_sensor(points, sensors)
    latest = readings.where(F.col("variable") == F.lit(variable)).groupBy(
        F.col("site").alias("_site"), F.col("site_specific").alias("_loc")
    ).agg(F.max("date_time_hst").alias("at"), F.max_by("value", "date_time_hst").alias("value"))
    cond = (F.col("site") == F.col("_site")) & (F.col("site_specific") == F.col("_loc"))
    joined = chosen.join(small_side(latest, derived=True), cond, "left")
    return joined.select("point_id", "site_specific", "at", "value")
