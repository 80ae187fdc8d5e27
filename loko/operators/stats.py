"""Summaries of the sensor table: extents, means, thresholds, gaps, episodes.

Every summary is a grouped aggregate with partial aggregation before the
shuffle. Where a result needs an order within a series (gaps, episodes), the
series is cut into days so no task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions.timefmt import day_of, month_of, ntz_literal, seconds_between, wall_micros
from loko.functions.units import HEALTHY, HYPOXIC
from loko.operators.sizing import join_null_safe, small_side
from loko.operators.stacking import is_present
from loko.schema import SERIES_KEY


def _count() -> Column:
    return F.count(F.lit(1))


def _share(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def percent_missing(stacked: DataFrame) -> DataFrame:
    """Per series of stacked rows: rows, missing values and their percentage."""
    missing = F.sum(F.when(is_present(F.col("value")), 0).otherwise(1)).cast("long")
    out = stacked.groupBy(*SERIES_KEY).agg(_count().alias("n"), missing.alias("n_missing"))
    return out.withColumn("pct_missing", _share(F.col("n_missing"), F.col("n")))


def time_extent(df: DataFrame, keys: Sequence[str] = tuple(SERIES_KEY)) -> DataFrame:
    """First and last time, span in seconds and row count per ``keys``: of every
    series, or without keys of the whole table (always one row)."""
    out = df.groupBy(*keys).agg(
        F.min("date_time_hst").alias("first"), F.max("date_time_hst").alias("last"), _count().alias("n")
    )
    return out.select(
        *keys, "first", "last", seconds_between(F.col("first"), F.col("last")).alias("span_seconds"), "n"
    )


def period_mean(df: DataFrame, site: str, site_specific: str, variable: str, lo: str, hi: str) -> DataFrame:
    """Count and mean of one series over a closed period: always one row."""
    rows = df.where(
        (F.col("variable") == F.lit(variable))
        & (F.col("site") == F.lit(site))
        & (F.col("site_specific") == F.lit(site_specific))
        & (F.col("date_time_hst") >= ntz_literal(lo))
        & (F.col("date_time_hst") <= ntz_literal(hi))
    )
    return rows.agg(_count().alias("n"), F.avg("value").alias("mean_value"))


def summary_stats(df: DataFrame, keys: Sequence[str] = ("site", "variable")) -> DataFrame:
    """Mean, minimum, maximum and count for any grouping."""
    return df.groupBy(*keys).agg(
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        _count().alias("n"),
    )


def count_below(df: DataFrame, threshold: float = HYPOXIC, variable: str = "oxygen", location: str = "General") -> DataFrame:
    """Per site: readings strictly below ``threshold`` and all readings."""
    rows = df.where((F.col("variable") == F.lit(variable)) & (F.col("site_specific") == F.lit(location)))
    return rows.groupBy("site").agg(
        F.count_if(F.col("value") < F.lit(threshold)).alias("n_below"), _count().alias("n")
    )


def percent_below(df: DataFrame, threshold: float = HYPOXIC, variable: str = "oxygen") -> DataFrame:
    """Per site: percentage of its ``variable`` readings below ``threshold``."""
    rows = df.where(F.col("variable") == F.lit(variable))
    out = rows.groupBy("site").agg(F.count_if(F.col("value") < F.lit(threshold)).alias("_b"), _count().alias("_n"))
    return out.select("site", _share(F.col("_b"), F.col("_n")).alias("pct_below"))


def site_mean(df: DataFrame, variable: str = "temperature") -> DataFrame:
    """Per site: mean of all its ``variable`` readings, pooled over locations."""
    rows = df.where(F.col("variable") == F.lit(variable))
    return rows.groupBy("site").agg(F.avg("value").alias("mean_value"), _count().alias("n"))


def extreme_reading(df: DataFrame) -> DataFrame:
    """Per series: the highest value and the earliest time it was reached.

    Two hash aggregates: the per-series maximum (one row per series), then
    the earliest time among rows equal to it. Both aggregate partially
    before shuffling, so no series is ever gathered in one task.
    """
    peaks = df.groupBy(*SERIES_KEY).agg(F.max("value").alias("max_value"))
    hits = join_null_safe(df, small_side(peaks, derived=True), SERIES_KEY).where(
        F.col("value") == F.col("max_value")
    )
    return hits.groupBy(*SERIES_KEY).agg(F.max("max_value").alias("max_value"), F.min("date_time_hst").alias("at"))


def preview(df: DataFrame, order: list[Column], max_rows: int = 5, show_all_upto: int = 10) -> DataFrame:
    """All rows if there are at most ``show_all_upto``, else the first ``max_rows``.

    Each row carries its 1-based ``position`` and the ``total`` row count.
    Only ``show_all_upto`` rows are ever sorted in one place.
    """
    top = df.orderBy(*order).limit(max(show_all_upto, max_rows))
    total = df.agg(_count().alias("total"))
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    joined = numbered.crossJoin(F.broadcast(total))
    keep = (F.col("total") <= F.lit(show_all_upto)) | (F.col("position") <= F.lit(max_rows))
    return joined.where(keep)


def collection_gaps(df: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Breaks longer than ``min_gap_seconds`` between consecutive readings of a series.

    Time is cut into steps of that length. Two readings in one step are never
    that far apart, so a gap lies between the last reading of a step and the
    first one of the series' next step with readings. Only a step's first and last times
    are shuffled and put in order, however many readings it has.
    """
    step = F.floor(wall_micros(F.col("date_time_hst")) / F.lit(max(min_gap_seconds, 1) * 1_000_000))
    steps = df.where(F.col("date_time_hst").isNotNull()).groupBy(*SERIES_KEY, step.alias("_step")).agg(
        F.min("date_time_hst").alias("gap_end"), F.max("date_time_hst").alias("_last")
    )
    by_series = Window.partitionBy(*SERIES_KEY).orderBy("_step")
    pairs = steps.withColumn("gap_start", F.lag("_last").over(by_series))
    with_len = pairs.withColumn("gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end")))
    return with_len.where(F.col("gap_seconds") > F.lit(min_gap_seconds)).select(
        *SERIES_KEY, "gap_start", "gap_end", "gap_seconds"
    )


def time_at_fraction(df: DataFrame, fractions: Sequence[float] = (0.1, 0.25, 0.29)) -> DataFrame:
    """Per series and fraction f: first + floor(f * span seconds) seconds."""
    ext = time_extent(df)
    fs = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("f")
    per = ext.select(*SERIES_KEY, "first", "span_seconds", fs)
    offset = F.floor(F.col("f") * F.col("span_seconds").cast("double")).cast("long")
    return per.select(*SERIES_KEY, "f", F.timestamp_add("SECOND", offset, F.col("first")).alias("t"))


def hypoxia_monthly(df: DataFrame) -> DataFrame:
    """Monthly oxygen counts per site: readings, hypoxic, healthy, hypoxic share."""
    rows = df.where(F.col("variable") == F.lit("oxygen"))
    out = rows.groupBy("site", month_of(F.col("date_time_hst")).alias("month")).agg(
        _count().alias("n"),
        F.count_if(F.col("value") < F.lit(HYPOXIC)).alias("n_hypoxic"),
        F.count_if(F.col("value") > F.lit(HEALTHY)).alias("n_healthy"),
    )
    return out.withColumn("pct_hypoxic", _share(F.col("n_hypoxic"), F.col("n")))


def daily_summary(df: DataFrame) -> DataFrame:
    """Per series and wall-clock day: count, minimum, mean and maximum."""
    return df.groupBy(*SERIES_KEY, day_of(F.col("date_time_hst")).alias("day")).agg(
        _count().alias("n"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def pond_comparison_monthly(df: DataFrame) -> DataFrame:
    """Monthly mean per (variable, site) and the site's rank among sites.

    The ranking window runs over the small per-month table, one row per site.
    """
    rows = df.where(F.col("site").isNotNull())
    monthly = rows.groupBy("variable", month_of(F.col("date_time_hst")).alias("month"), "site").agg(
        F.avg("value").alias("mean_value"), _count().alias("n")
    )
    w = Window.partitionBy("variable", "month").orderBy(F.col("mean_value").desc())
    return monthly.withColumn("site_rank", F.rank().over(w).cast("int"))


def diel_range_daily(df: DataFrame, min_readings: int = 12, variable: str = "temperature") -> DataFrame:
    """Daily swing (max - min) per location on days with at least ``min_readings``."""
    rows = df.where(F.col("variable") == F.lit(variable))
    out = rows.groupBy("site", "site_specific", day_of(F.col("date_time_hst")).alias("day")).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), _count().alias("n")
    )
    return out.where(F.col("n") >= F.lit(min_readings)).select(
        "site", "site_specific", "day", "min_value", "max_value",
        (F.col("max_value") - F.col("min_value")).alias("diel_range"), "n",
    )


def series_percentiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per series (rank error ~1/accuracy)."""
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = df.groupBy(*SERIES_KEY).agg(_count().alias("n"), q.alias("_q"))
    return out.select(*SERIES_KEY, "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def active_days_approx(df: DataFrame) -> DataFrame:
    """Distinct reading days and rows per (site, variable).

    Rows are counted per day first, which is exact and leaves few rows to count days in.
    """
    per_day = df.groupBy("site", "variable", day_of(F.col("date_time_hst")).alias("_day")).agg(_count().alias("_n"))
    return per_day.groupBy("site", "variable").agg(F.count("_day").alias("days"), F.sum("_n").alias("n"))


def out_of_range_report(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Per limits row with readings: rows, rows outside [lo, hi] and their share."""
    lim = small_side(limits.dropDuplicates(["site", "variable"]))
    rows = df.join(lim, ["site", "variable"], "inner")
    outside = (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    out = rows.groupBy("site", "variable").agg(_count().alias("n"), F.count_if(outside).alias("n_outside"))
    return out.withColumn("pct_outside", _share(F.col("n_outside"), F.col("n")))


def mask_out_of_range(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Null the values outside their (site, variable) limits; ``masked`` tells which.

    Series without limits pass unchanged. The stored table is not touched.
    """
    lim = small_side(
        limits.dropDuplicates(["site", "variable"]).select(
            F.col("site").alias("_l_site"), F.col("variable").alias("_l_var"), "lo", "hi"
        )
    )
    cond = (F.col("site") == F.col("_l_site")) & (F.col("variable") == F.col("_l_var"))
    joined = df.join(lim, cond, "left")
    outside = F.coalesce((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.lit(False))
    return joined.select(
        "date_time_hst", "site", "site_specific", "variable",
        F.when(outside, F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        outside.alias("masked"),
    )


def hypoxic_episodes(df: DataFrame, threshold: float = HYPOXIC) -> DataFrame:
    """Maximal runs of consecutive oxygen readings below ``threshold`` per series.

    A reading opens a run when its predecessor in the series is not below
    the threshold. Predecessors are found within (series, day) and, for a
    day's first reading, from the small per-day table. Runs are then labelled
    by the time of their opening reading, found as the latest opening at or
    before each low reading; that lookup again works day by day: the last
    opening of earlier days comes from a per-day table.
    """
    key = ["site", "site_specific"]
    rows = df.where(F.col("variable") == F.lit("oxygen")).select(
        *key, "date_time_hst", "value", day_of(F.col("date_time_hst")).alias("_day")
    )
    low = F.col("value") < F.lit(threshold)
    in_day = Window.partitionBy(*key, "_day").orderBy("date_time_hst")
    rows = rows.withColumn("_low", low).withColumn("_prev_low", F.lag("_low").over(in_day))

    # The last reading of each day, to serve as predecessor of the next day's first.
    day_last = rows.groupBy(*key, "_day").agg(
        F.max_by(F.col("_low").cast("int"), F.col("date_time_hst")).alias("_last_low")
    )
    by_series = Window.partitionBy(*key).orderBy("_day")
    carried = day_last.select(*key, "_day", F.lag("_last_low").over(by_series).alias("_prev_day_low"))
    rows = join_null_safe(rows, carried, [*key, "_day"], "left")
    # A day's first reading takes the previous day's last reading as predecessor.
    prev_low = F.coalesce(F.col("_prev_low"), F.col("_prev_day_low").cast("boolean"), F.lit(False))
    rows = rows.withColumn("_opens", F.col("_low") & ~prev_low)
    # Latest opening at or before each row, within the day...
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_open_in_day", F.max(F.when(F.col("_opens"), F.col("date_time_hst"))).over(upto))
    # ...or, when the run began on an earlier day, the latest opening before this day.
    return _episodes_from_openings(rows, key)


def _episodes_from_openings(rows: DataFrame, key: list[str]) -> DataFrame:
    # Latest opening on earlier days: a running max over the per-day openings.
    day_open = rows.groupBy(*key, "_day").agg(
        F.max(F.when(F.col("_opens"), F.col("date_time_hst"))).alias("_opened")
    )
    earlier = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_open = day_open.select(*key, "_day", F.max("_opened").over(earlier).alias("_opened_before"))
    low_rows = join_null_safe(rows.where(F.col("_low")), day_open, [*key, "_day"], "left")
    run = F.coalesce(F.col("_open_in_day"), F.col("_opened_before"))
    labelled = low_rows.withColumn("start", run)
    return labelled.groupBy(*key, "start").agg(
        F.max("date_time_hst").alias("end"), _count().alias("n_readings"), F.min("value").alias("min_value")
    )


def exceedance_days(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Per limits row and month with readings: days with readings, days with at
    least one reading outside [lo, hi], and readings outside."""
    lim = small_side(limits.dropDuplicates(["site", "variable"]))
    rows = df.join(lim, ["site", "variable"], "inner").select(
        "site", "variable", day_of(F.col("date_time_hst")).alias("_day"),
        ((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("_out"),
    )
    per_day = rows.groupBy("site", "variable", "_day").agg(
        F.count_if("_out").alias("_n_out")
    )
    return per_day.groupBy("site", "variable", F.trunc("_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("_n_out") > 0).alias("days_outside"),
        F.sum("_n_out").cast("long").alias("n_outside"),
    )


EPOCH = "1970-01-01 00:00:00"


def series_resample(df: DataFrame, step_seconds: int = 1800) -> DataFrame:
    """Every series averaged over fixed steps of wall-clock time, empty steps included.

    Steps are counted from 1970-01-01 00:00, so they line up across series.
    Readings are aggregated per (series, step) and joined to the full list of
    steps between each series' first and last reading, both sides hashed on
    (series, step), so a long series is spread over many tasks.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    step = F.floor(wall_micros(F.col("date_time_hst")) / F.lit(step_seconds * 1_000_000)).cast("long")
    stepped = df.select(*SERIES_KEY, step.alias("_k"), "value")
    per_step = stepped.groupBy(*SERIES_KEY, "_k").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value")
    )
    spans = stepped.groupBy(*SERIES_KEY).agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    steps = spans.select(*SERIES_KEY, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_k"))
    joined = join_null_safe(steps, per_step, [*SERIES_KEY, "_k"], "left")
    start = F.timestamp_add("SECOND", F.col("_k") * F.lit(step_seconds), epoch)
    return joined.select(
        *SERIES_KEY,
        start.alias("step_start"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean_value",
    )
