"""Building and publishing the sensor table.

The job stacks the trimmed readings of every included deployment, writes
them as one table per variable (``stacked/variable=...``), then reads that
back, deduplicates and publishes the sensor table partitioned by variable and
site. Writing the stacked rows cuts the lineage: a lost executor re-reads
written files instead of re-running the trim.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loko.operators.stacking import ranked_sensor_rows, union_deployments
from loko.schema import STACKED
from loko.session import lasting_folder
from loko.sources import versions
from loko.sources.store import publish_sensor_table, read_sensor_store
from loko.sources.tables import Tables, tables_state


def write_stacked(stacked: DataFrame, path: str) -> None:
    """Publish stacked rows as one table per variable, in place of an earlier version."""
    versions.replace_table(stacked, path, ("variable",))


def read_stacked(spark: SparkSession, path: str) -> DataFrame:
    return versions.read_table_version(spark, path, STACKED)


def publish_stacked(spark: SparkSession, stacked_path: str, store_path: str, source: str = "") -> None:
    """Deduplicate the stacked rows at ``stacked_path`` and publish them as the table at ``store_path``."""
    stacked = read_stacked(spark, stacked_path)
    publish_sensor_table(ranked_sensor_rows(stacked, stacked.count()), store_path, source, deduplicated=True)


def publish_sensor_data(
    spark: SparkSession, readings: DataFrame, deployments: DataFrame, folder: str, source: str = ""
) -> str:
    """Trim, stack, write per-variable tables, deduplicate and publish.

    Returns the path of the published store under ``folder``.
    """
    stacked_path = os.path.join(folder, "stacked")
    store_path = os.path.join(folder, "sensor_data")
    write_stacked(union_deployments(readings, deployments), stacked_path)
    publish_stacked(spark, stacked_path, store_path, source)
    return store_path


def _store_folder(spark: SparkSession, tables_dir: str) -> str:
    return lasting_folder(spark, "sensor-store", tables_dir.rstrip("/"))


def rebuild_store(spark: SparkSession, tables_dir: str) -> str:
    """Build the sensor table of ``tables_dir`` and publish it in place of the earlier one."""
    t = Tables(spark, tables_dir)
    source = tables_state(spark, tables_dir, "logger_readings", "deployments")
    return publish_sensor_data(spark, t.logger_readings, t.deployments, _store_folder(spark, tables_dir), source)


def published_store(spark: SparkSession, tables_dir: str) -> str:
    """Path of the sensor store published from ``tables_dir``.

    It may have been published by another application. It is built first
    when there is none, or when its tables changed since.
    """
    path = os.path.join(_store_folder(spark, tables_dir), "sensor_data")
    last = versions.current(spark, path)
    if last is not None and last.source == tables_state(spark, tables_dir, "logger_readings", "deployments"):
        return path
    return rebuild_store(spark, tables_dir)


def sensor_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published sensor table for ``tables_dir`` (built on first use)."""
    return read_sensor_store(spark, published_store(spark, tables_dir))
