"""Checks of the hand-kept deployment list against the readings and exports.

All reports are grouped aggregates keyed by deployment id or list entry; the
list itself is small and joined by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loko.functions.timefmt import wall_micros
from loko.operators.sizing import dealt, small_side
from loko.operators.stacking import in_window, is_present, stack_rank, union_deployments
from loko.schema import SENSOR_KEY
from loko.sources.exports import MEASURE_FOLDERS, deployment_id

HST_OFFSET_SECONDS = 10 * 3600


def reconcile_deployments(deployments: DataFrame, readings: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (deployment_id, issue): no_entry, no_file, listed_twice, excluded,
    bad_window, repeated_file, with a count."""
    export_ids = files.where(F.col("folder").isin(*MEASURE_FOLDERS)).select(
        deployment_id(F.col("file_name")).alias("deployment_id")
    )
    known = readings.select("deployment_id").unionByName(export_ids).distinct()
    bad = F.col("end_ts").isNull() | (F.col("end_ts") < F.col("start_ts"))
    entries = deployments.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(~F.col("include")).alias("n_excluded"),
        F.count_if(bad).alias("n_bad"),
    )
    file_counts = export_ids.groupBy("deployment_id").agg(F.count(F.lit(1)).alias("n_files"))
    no_entry = known.join(entries, "deployment_id", "left_anti").select(
        "deployment_id", F.lit("no_entry").alias("issue"), F.lit(0).cast("long").alias("n")
    )
    no_file = entries.join(known, "deployment_id", "left_anti").select(
        "deployment_id", F.lit("no_file").alias("issue"), F.col("n_entries").alias("n")
    )
    twice = entries.where(F.col("n_entries") >= 2).select(
        "deployment_id", F.lit("listed_twice").alias("issue"), F.col("n_entries").alias("n")
    )
    excluded = entries.where(F.col("n_excluded") > 0).select(
        "deployment_id", F.lit("excluded").alias("issue"), F.col("n_excluded").alias("n")
    )
    bad_window = entries.where(F.col("n_bad") > 0).select(
        "deployment_id", F.lit("bad_window").alias("issue"), F.col("n_bad").alias("n")
    )
    repeated = file_counts.where(F.col("n_files") >= 2).select(
        "deployment_id", F.lit("repeated_file").alias("issue"), F.col("n_files").alias("n")
    )
    out = no_entry
    for part in (no_file, twice, excluded, bad_window, repeated):
        out = out.unionByName(part)
    return out.select("deployment_id", "issue", F.col("n").cast("long").alias("n"))


def deployment_quality_report(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per parsed deployment: rows, unparsed times, missing values, rows in an included
    window, list entries and status (ok, excluded or unlisted)."""
    per_id = readings.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date_time_hst").isNull()).alias("n_null_time"),
        F.count_if(~is_present(F.col("value"))).alias("n_missing"),
    )
    included = deployments.where(F.col("include"))
    windows = small_side(
        included.select(F.col("deployment_id").alias("_id"), F.col("start_ts").alias("_s"), F.col("end_ts").alias("_e"))
    )
    inside = readings.join(
        windows, (F.col("deployment_id") == F.col("_id")) & in_window(F.col("date_time_hst"), F.col("_s"), F.col("_e")), "left_semi"
    )
    in_counts = inside.groupBy("deployment_id").agg(F.count(F.lit(1)).alias("n_in_window"))
    entries = deployments.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(F.col("include")).alias("_n_included")
    )
    out = per_id.join(in_counts, "deployment_id", "left").join(entries, "deployment_id", "left")
    n_entries = F.coalesce(F.col("n_entries"), F.lit(0))
    status = (
        F.when(n_entries == 0, F.lit("unlisted"))
        .when(F.coalesce(F.col("_n_included"), F.lit(0)) == 0, F.lit("excluded"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "deployment_id", "n_rows", "n_null_time", "n_missing",
        F.coalesce(F.col("n_in_window"), F.lit(0)).cast("long").alias("n_in_window"),
        n_entries.cast("long").alias("n_entries"),
        status.alias("status"),
    )


def deployment_coverage_report(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per list entry: valid readings inside its window, their first and last time,
    and readings with a time outside it."""
    entries = small_side(
        deployments.select(
            F.col("priority"), F.col("deployment_id").alias("_id"), F.col("start_ts").alias("_s"), F.col("end_ts").alias("_e")
        )
    )
    paired = readings.join(entries, F.col("deployment_id") == F.col("_id"))
    inside = in_window(F.col("date_time_hst"), F.col("_s"), F.col("_e"))
    counted = inside & is_present(F.col("value"))
    per_entry = paired.groupBy("priority").agg(
        F.count_if(counted).alias("n_in"),
        F.min(F.when(counted, F.col("date_time_hst"))).alias("first_in"),
        F.max(F.when(counted, F.col("date_time_hst"))).alias("last_in"),
        F.count_if(F.col("date_time_hst").isNotNull() & ~inside).alias("n_out"),
    )
    all_entries = deployments.select("priority", "deployment_id")
    out = all_entries.join(per_entry, "priority", "left")
    return out.select(
        "priority", "deployment_id",
        F.coalesce(F.col("n_in"), F.lit(0)).cast("long").alias("n_in"),
        "first_in", "last_in",
        F.coalesce(F.col("n_out"), F.lit(0)).cast("long").alias("n_out"),
    )


def _claims(readings: DataFrame, deployments: DataFrame, *columns: str) -> DataFrame:
    """Key, deployment and ``columns`` of the stacked rows with a value, those of a key in one task.

    Few rows share a key, so grouping them before the shuffle would only cost memory.
    """
    stacked = union_deployments(readings, deployments).where(is_present(F.col("value")))
    claims = stacked.select(*SENSOR_KEY, "deployment_id", *columns)
    return dealt(claims, [F.col(c) for c in SENSOR_KEY], readings.count())


def duplicate_key_report(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Keys claimed by more than one stacked row: rows, deployments, the winner and
    how far the claimed values spread.

    Rows are first combined per key and deployment, then per key.
    """
    rows = _claims(readings, deployments, "value", "priority", "line_no")
    rank = stack_rank(F.col("priority"), F.col("line_no"))
    per_dep = rows.groupBy(*SENSOR_KEY, "deployment_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(rank).alias("_rank"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    out = per_dep.groupBy(*SENSOR_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_deployments"),
        F.min_by("deployment_id", "_rank").alias("kept_deployment"),
        (F.max("_hi") - F.min("_lo")).alias("value_spread"),
    )
    return out.where(F.col("n_rows") >= 2)


def deployment_overlaps(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Pairs of deployments claiming common keys: how many, first and last.

    Keys are first grouped by the set of deployments claiming them, and pairs
    are formed once per distinct set rather than once per key.
    """
    rows = _claims(readings, deployments)
    claims = rows.groupBy(*SENSOR_KEY).agg(F.array_sort(F.collect_set("deployment_id")).alias("deps"))
    shared = claims.where(F.size("deps") >= 2)
    by_set = shared.groupBy("deps").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date_time_hst").alias("_first"),
        F.max("date_time_hst").alias("_last"),
    )
    pairs = F.flatten(
        F.transform(
            F.col("deps"),
            lambda a, i: F.transform(F.slice(F.col("deps"), i + 2, F.size(F.col("deps"))), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    exploded = by_set.select(F.explode(pairs).alias("p"), "_n", "_first", "_last")
    return exploded.groupBy(F.col("p.a").alias("deployment_a"), F.col("p.b").alias("deployment_b")).agg(
        F.sum("_n").alias("n_shared"), F.min("_first").alias("first_shared"), F.max("_last").alias("last_shared")
    )


def late_arrivals_report(files: DataFrame, deployments: DataFrame, late_days: float = 90.0) -> DataFrame:
    """Per export file with a listed end: days from the deployment's end (Hawaii time)
    to the file's arrival, and whether that exceeds ``late_days``."""
    ended = deployments.where(F.col("end_ts").isNotNull()).groupBy(F.col("deployment_id").alias("_id")).agg(
        F.max("end_ts").alias("_end")
    )
    with_id = files.select("file_id", "received_at", deployment_id(F.col("file_name")).alias("deployment_id"))
    joined = with_id.join(small_side(ended, derived=True), F.col("deployment_id") == F.col("_id"))
    ended_micros = wall_micros(F.col("_end")) + F.lit(HST_OFFSET_SECONDS * 1_000_000)
    lag_days = (F.unix_micros(F.col("received_at")) - ended_micros).cast("double") / F.lit(86400.0 * 1_000_000)
    return joined.select("file_id", "deployment_id", lag_days.alias("lag_days"), (lag_days > F.lit(late_days)).alias("late"))
