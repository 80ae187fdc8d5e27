"""Selecting and shaping series of the sensor table for charts and maps.

A series is one (site, site_specific, variable) in time order. All filters
here are plain column predicates on the published table, so Spark prunes the
(variable, site) folders and pushes time bounds into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of, ntz_literal
from loko.functions.units import reading_class, to_fahrenheit
from loko.operators.ordering import with_positions
from loko.schema import SENSOR_KEY


def series_filter(df: DataFrame, site: str, site_specific: str, variable: str) -> DataFrame:
    """Rows of one series, compared exactly; a null site never matches."""
    return df.where(
        (F.col("variable") == F.lit(variable))
        & (F.col("site") == F.lit(site))
        & (F.col("site_specific") == F.lit(site_specific))
    )


def exclude_locations(df: DataFrame, site: str, names: Sequence[str], variable: str = "temperature") -> DataFrame:
    """A site's series of ``variable`` without the listed locations (exact, case-sensitive)."""
    listed = F.coalesce(F.col("site_specific").isin(list(names)), F.lit(False))
    return df.where((F.col("variable") == F.lit(variable)) & (F.col("site") == F.lit(site)) & ~listed)


def latest_time(df: DataFrame, site: str, variable: str = "temperature") -> Column:
    """Scalar subquery: the latest reading time of ``variable`` at ``site``."""
    rows = df.where((F.col("variable") == F.lit(variable)) & (F.col("site") == F.lit(site)))
    return rows.agg(F.max("date_time_hst")).scalar()


def at_instant(df: DataFrame, site: str, ts: Column | str) -> DataFrame:
    """Readings of one site at exactly one time, any variable and location."""
    when = ntz_literal(ts) if isinstance(ts, str) else ts
    return df.where((F.col("site") == F.lit(site)) & (F.col("date_time_hst") == when))


def time_range(df: DataFrame, lo: Column | str, hi: Column | str) -> DataFrame:
    """Closed range ``lo <= t <= hi``; a date alone means its midnight."""
    lo_c = ntz_literal(lo) if isinstance(lo, str) else lo
    hi_c = ntz_literal(hi) if isinstance(hi, str) else hi
    return df.where((F.col("date_time_hst") >= lo_c) & (F.col("date_time_hst") <= hi_c))


def draw_order(location: str) -> Column:
    """2 for the chosen location, 1 for the others (the chosen one is drawn last)."""
    return F.when(F.col("site_specific") == F.lit(location), F.lit(2)).otherwise(F.lit(1)).cast("int")


def highlight_location(df: DataFrame, site: str, location: str, variable: str = "temperature") -> DataFrame:
    """A site's ``variable`` rows with ``draw_order`` marking the chosen location."""
    rows = df.where((F.col("variable") == F.lit(variable)) & (F.col("site") == F.lit(site)))
    return rows.withColumn("draw_order", draw_order(location))


def focus_series(df: DataFrame, site: str, location: str, fahrenheit: bool = False) -> DataFrame:
    """A site's temperature series for the detail chart, chosen location last.

    Sorted by draw order, time and location; ``position`` is the rank in that
    order. The unit is chosen while building the plan.
    """
    rows = exclude_locations(df, site, ["General"])
    value = to_fahrenheit(F.col("value")) if fahrenheit else F.col("value")
    shaped = rows.select(
        "date_time_hst", "site_specific", value.alias("value"), draw_order(location).alias("draw_order")
    )
    bucket = F.struct(F.col("draw_order"), day_of(F.col("date_time_hst")))
    order = [F.col("date_time_hst"), F.col("site_specific")]
    ranked = with_positions(shaped, order, bucket)
    return ranked.select("position", "date_time_hst", "site_specific", "value", "draw_order")


def ordered_series(df: DataFrame, site: str, site_specific: str, variable: str) -> DataFrame:
    """One series as time and value, with its 1-based position in time order."""
    rows = series_filter(df, site, site_specific, variable).select("date_time_hst", "value")
    ranked = with_positions(rows, [F.col("date_time_hst")], day_of(F.col("date_time_hst")))
    return ranked.select("position", "date_time_hst", "value")


def fahrenheit_rows(df: DataFrame) -> DataFrame:
    """Temperature rows with the value in degrees Fahrenheit."""
    rows = df.where(F.col("variable") == F.lit("temperature"))
    return rows.select("date_time_hst", "site", "site_specific", to_fahrenheit(F.col("value")).alias("value_f"))


def classify_readings(df: DataFrame) -> DataFrame:
    """Oxygen and pH rows with their class (see ``loko.functions.units``)."""
    rows = df.where(F.col("variable").isin("oxygen", "pH"))
    return rows.select(*SENSOR_KEY, "value", reading_class(F.col("variable"), F.col("value")).alias("class"))
