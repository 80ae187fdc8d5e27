"""Publishing, merging into and reopening the sensor store.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from loko.plans import sensor_data
from loko.schema import DEPLOYMENTS, LOGGER_READINGS, RANKED_SENSOR_DATA
from loko.sources import store, versions

MAY = dt.datetime(2024, 5, 1, 12)
JUNE = dt.datetime(2024, 6, 1, 12)


def _ranked(spark, *rows):
    """Rows of (time, site, value, priority)."""
    return spark.createDataFrame([(t, site, "Dock", "oxygen", v, p, 1) for t, site, v, p in rows], RANKED_SENSOR_DATA)


def _values(spark, path):
    return {(r["date_time_hst"], r["site"]): r["value"] for r in store.read_sensor_store(spark, path).collect()}


def test_questions_reuse_the_store_until_its_tables_change(spark, tmp_path):
    tables = str(tmp_path)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))

    write("deployments", [("d", "pH", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), True, 1)], DEPLOYMENTS)
    write("logger_readings", [("d", 1, MAY, "Pond", None, "pH", 7.0)], LOGGER_READINGS)
    path = sensor_data.published_store(spark, tables)
    assert sensor_data.published_store(spark, tables) == path
    assert versions.current(spark, path).number == 0
    write("logger_readings", [("d", 2, JUNE, "Pond", None, "pH", 7.5)], LOGGER_READINGS)
    assert sensor_data.sensor_data(spark, tables).count() == 2
    assert versions.current(spark, path).number == 1


def test_any_table_survives_the_csv_export(spark, tmp_path):
    schema = T.StructType(
        [T.StructField("when", T.TimestampNTZType()), T.StructField("note", T.StringType()), T.StructField("n", T.LongType())]
    )
    rows = [(MAY, "", 2**60), (None, " a, b", None)]
    store.write_clean_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    got = store.read_clean_csv(spark, str(tmp_path / "out"), schema).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
