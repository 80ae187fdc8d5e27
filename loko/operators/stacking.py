"""From parsed readings to the long sensor table.

The hand-kept deployment list decides which readings were taken in the water
(its windows) and in which order deployments are stacked (its priority). The
stacked rows are reshaped, cleared of missing values and reduced to one row
per key: the row of the earliest-stacked deployment, then the earliest line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.functions.timefmt import month_of
from loko.operators.sizing import dealt, small_side
from loko.schema import SENSOR_KEY

MEASURES = ["oxygen", "pH", "temperature"]
DEFAULT_LOCATION = "General"


def in_window(time: Column, start: Column, end: Column) -> Column:
    """Closed window test; a null time or bound never matches."""
    return time.isNotNull() & start.isNotNull() & end.isNotNull() & (time >= start) & (time <= end)


def _windows(deployments: DataFrame, included_only: bool) -> DataFrame:
    entries = deployments
    if included_only:
        entries = entries.where(F.col("include"))
    return entries.select(
        F.col("deployment_id").alias("_dep_id"),
        F.col("start_ts").alias("_start"),
        F.col("end_ts").alias("_end"),
        F.col("priority").alias("_priority"),
    ).where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") <= F.col("_end")))


def _window_join(readings: DataFrame, deployments: DataFrame, how: str, included_only: bool) -> DataFrame:
    windows = small_side(_windows(deployments, included_only))
    cond = (F.col("deployment_id") == F.col("_dep_id")) & in_window(
        F.col("date_time_hst"), F.col("_start"), F.col("_end")
    )
    return readings.join(windows, cond, how)


def trim_to_deployments(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Readings inside some window of their deployment, each kept row once.

    Every entry counts here, included or not; repeats in the input stay.
    """
    return _window_join(readings, deployments, "left_semi", included_only=False)


def union_deployments(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Stack the trimmed readings of included entries, one copy per entry.

    Each copy carries its entry's ``priority``, the stacking position.
    """
    joined = _window_join(readings, deployments, "inner", included_only=True)
    return joined.select(*[F.col(c) for c in readings.columns], F.col("_priority").alias("priority"))


def union_variables(stacked: DataFrame) -> DataFrame:
    """Wide table: each row's value under the column named by its variable."""
    return stacked.select(
        "date_time_hst",
        "site",
        "site_specific",
        "priority",
        "line_no",
        *[
            F.when(F.col("variable") == F.lit(m), F.col("value")).cast("double").alias(m)
            for m in MEASURES
        ],
    )


def to_long(wide: DataFrame) -> DataFrame:
    """Unpivot the three measure columns to ``variable, value``, keeping nulls."""
    ids = [c for c in wide.columns if c not in MEASURES]
    return wide.unpivot(ids, ["oxygen", "temperature", "pH"], "variable", "value")


def is_present(value: Column) -> Column:
    """True for a real measurement: neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def drop_missing(df: DataFrame) -> DataFrame:
    """Remove rows whose value is null or NaN (logger event lines)."""
    return df.where(is_present(F.col("value")))


def fill_location(df: DataFrame, default: str = DEFAULT_LOCATION) -> DataFrame:
    """Set a missing location to ``default``; other locations are untouched."""
    return df.withColumn("site_specific", F.coalesce(F.col("site_specific"), F.lit(default)))


def stack_rank(priority: Column, line_no: Column) -> Column:
    """One long that orders rows by priority, then line number.

    Both are 32-bit integers, so ``priority * 2^32 + (line_no + 2^31)`` keeps
    their order and fits a signed long. A single fixed-width rank keeps the
    deduplication inside Spark's hash aggregation.
    """
    return priority.cast("long") * F.lit(4294967296) + (line_no.cast("long") + F.lit(2147483648))


def stack_order(priority: Column, line_no: Column, value: Column) -> Column:
    """One number that orders rows by ``stack_rank``, then by a hash of the value.

    Two uploads of one deployment can hold different values on the same line;
    the hash makes the choice between them the same in every run. A decimal has a
    fixed width too.
    """
    room = 10**18
    rank = stack_rank(priority, line_no).cast("decimal(19,0)")
    return rank * F.lit(Decimal(room)) + F.pmod(F.xxhash64(value), F.lit(room)).cast("decimal(18,0)")


#: Rows of a table up to which all those of a variable, site and month go to one task.
ROWS_BY_MONTH = 20_000_000


def _period(ts: Column, rows: int) -> Column:
    """First day of the time's month or, in a table of more ``rows``, of a part of it."""
    days = max(1, 31 * ROWS_BY_MONTH // max(rows, ROWS_BY_MONTH))
    if days == 31:
        return month_of(ts)
    return F.date_add(month_of(ts), (F.floor((F.dayofmonth(ts) - 1) / days) * days).cast("int"))


def dedupe_first(stacked: DataFrame, keep: list[str] | None = None, rows: int = 0) -> DataFrame:
    """One row per key (time, site, location, variable), nulls equal.

    The row with the lowest priority, then the lowest line number, wins (see
    ``stack_order`` for ties); the result keeps that row's value, priority and line number.
    ``keep`` names extra columns to carry from the winning row, ``rows`` tells about how many
    rows there are.

    Few rows share a key, so they are shuffled as they are and grouped afterwards, in tasks that
    hold a bounded number of them. All rows of a variable, site and month meet in one task, as
    the published table stores them; in huge tables a month is split by days.
    """
    keep = keep or []
    rank = stack_rank(F.col("priority"), F.col("line_no"))
    order = stack_order(F.col("priority"), F.col("line_no"), F.col("value"))
    aggs = [F.min(rank).alias("_rank"), F.min_by(F.col("value"), order).alias("value")]
    aggs += [F.min_by(F.col(c), order).alias(c) for c in keep]
    needed = stacked.select(*SENSOR_KEY, "value", "priority", "line_no", *keep, _period(F.col("date_time_hst"), rows).alias("_period"))
    met = dealt(needed, [F.col("variable"), F.col("site"), F.col("_period")], rows)
    out = met.groupBy(*SENSOR_KEY, "_period").agg(*aggs)
    return out.select(
        *SENSOR_KEY,
        "value",
        *keep,
        F.shiftright(F.col("_rank"), 32).cast("int").alias("priority"),
        (F.col("_rank").bitwiseAND(F.lit(4294967295)) - F.lit(2147483648)).cast("int").alias("line_no"),
    )


def ranked_sensor_rows(stacked: DataFrame, rows: int = 0) -> DataFrame:
    """Stacked rows (about ``rows``) -> published rows with their rank (priority, line_no)."""
    return fill_location(dedupe_first(drop_missing(stacked), rows=rows))


def sensor_rows(stacked: DataFrame) -> DataFrame:
    """Stacked rows -> published rows: drop missing, dedupe, fill location."""
    return ranked_sensor_rows(stacked).select(*SENSOR_KEY, "value")


def build_sensor_data(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """The long sensor table from parsed readings and the deployment list."""
    return sensor_rows(union_deployments(readings, deployments))
