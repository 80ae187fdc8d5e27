"""Taking deployments out of the published store.

The store holds only the winning row of each key, so the readings that a
withdrawn deployment had overruled are derived again, for the keys it had won
and no others. Only the (variable, site, month) folders of these keys are
rewritten, in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loko.operators.sizing import small_side
from loko.operators.stacking import DEFAULT_LOCATION, union_deployments
from loko.schema import SENSOR_KEY
from loko.sources.store import partition_filter, read_stored, replace_partitions, store_month
from loko.streaming.merge import ranked_candidates, touched_partitions


def _of_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``rows`` to published keys, where nulls are equal."""
    same = F.coalesce("site_specific", F.lit(DEFAULT_LOCATION)).eqNullSafe(F.col("_k_site_specific"))
    for name in SENSOR_KEY:
        if name != "site_specific":
            same = same & F.col(name).eqNullSafe(F.col(f"_k_{name}"))
    return rows.join(keys.select(*[F.col(k).alias(f"_k_{k}") for k in SENSOR_KEY]), same, how)


def withdraw_from_store(
    spark: SparkSession, path: str, readings: DataFrame, withdrawn: DataFrame, remaining: DataFrame
) -> int:
    """Remove the rows of the ``withdrawn`` list entries from the store at ``path``.

    ``readings`` are all readings the store was made from, ``remaining`` the
    entries that stay. Entries are told apart by their priority, so a
    deployment listed twice loses only the entry withdrawn. Where one had won a
    key, the best reading of the remaining entries takes its place; without
    any, the key goes. Returns the number of folders rewritten: none if the
    entries have no rows in the store, as after an earlier withdrawal.
    """
    entries = withdrawn.select(F.col("priority").alias("_withdrawn")).distinct()
    lost = read_stored(spark, path).join(small_side(entries), F.col("priority") == F.col("_withdrawn"), "left_semi")
    keys = lost.select(*SENSOR_KEY).distinct().checkpoint()
    parts = touched_partitions(keys)
    if not parts:
        return 0
    # Readings outside this time cannot come back; the scan skips them. Those of other folders
    # are left out before the join, so they are not shuffled.
    first, last, lost_keys = keys.agg(F.min("date_time_hst"), F.max("date_time_hst"), F.count(F.lit(1))).first()
    near = readings.where(F.col("date_time_hst").between(first, last))
    near = near.withColumn("month", store_month(F.col("date_time_hst"))).where(partition_filter(parts)).drop("month")
    overruled = _of_keys(union_deployments(near, remaining), keys, "left_semi")
    stored = read_stored(spark, path).where(partition_filter(parts)).drop("month")
    untouched = _of_keys(stored, keys, "left_anti")
    replace_partitions(untouched.unionByName(ranked_candidates(overruled, lost_keys)), path, parts, count=stored.count())
    return len(parts)
