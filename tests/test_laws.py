"""Laws of jobs whose output has no single exact form: approximate summaries,
serialised rows, round trips, streaming upkeep and failure on bad input."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from frames import diff_bags, spark_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loko.operators import stacking
from loko.plans import export_jobs
from loko.plans.sensor_data import sensor_data
from loko.schema import DEPLOYMENTS, LOGGER_READINGS
from loko.sources import exports, store

KEY = ["date_time_hst", "site", "site_specific", "variable"]


@pytest.fixture(scope="module")
def table(spark, sf001):
    return sensor_data(spark, sf001)


def test_writing_again_replaces(spark, table, tmp_path):
    path = str(tmp_path / "store")
    store.publish_sensor_table(table, path)
    store.publish_sensor_table(table, path)
    assert store.read_sensor_store(spark, path).count() == table.count()
    csv = str(tmp_path / "csv")
    store.write_clean_csv(table, csv)
    store.write_clean_csv(table, csv)
    assert store.read_clean_csv(spark, csv).count() == table.count()


def test_unsupported_files_fail_the_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    with pytest.raises(exports.UnsupportedFileFormat, match="Unsupported file format"):
        export_jobs.read_exports(spark, folder, "raw_conductivity")


def _split_stream(spark, table_dir, tmp_path, parts):
    readings = spark.read.parquet(os.path.join(table_dir, "logger_readings.parquet"))
    incoming = str(tmp_path / "incoming")
    readings.withColumn("_b", F.abs(F.hash("deployment_id", "line_no")) % parts).write.partitionBy("_b").parquet(incoming)
    return incoming


T = dt.datetime
row = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(1, 5),
    st.sampled_from([T(2024, 1, 1), T(2024, 1, 1, 1), None]),
    st.sampled_from(["S", None]),
    st.sampled_from(["L", None]),
    st.sampled_from(["pH", "oxygen"]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 40)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=25), st.randoms())
def test_build_ignores_row_order_and_keys_are_unique(spark, rows, rnd):
    # Rows that agree on (deployment_id, line_no) are copies, as in real exports.
    canon = {}
    for r in rows:
        canon.setdefault((r[0], r[1]), r)
    rows = [canon[(r[0], r[1])] for r in rows]
    deps = spark.createDataFrame(
        [("a", "pH", T(2023, 1, 1), T(2025, 1, 1), True, 2), ("b", "pH", T(2023, 1, 1), T(2025, 1, 1), True, 1)], DEPLOYMENTS
    )
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    one = stacking.build_sensor_data(spark.createDataFrame(rows, LOGGER_READINGS), deps)
    two = stacking.build_sensor_data(spark.createDataFrame(shuffled, LOGGER_READINGS), deps)
    a, b = spark_rows(one, [*KEY, "value"]), spark_rows(two, [*KEY, "value"])
    assert diff_bags(a, b) == []
    keys = [r[:4] for r in a]
    assert len(keys) == len(set(keys))


cell = st.text(alphabet=st.sampled_from(list('ab, "x1')), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(cell, min_size=1, max_size=5))
def test_quoted_csv_cells_split_back(spark, cells):
    line = ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    got = spark.createDataFrame([(line,)], "line string").select(exports.csv_cells(F.col("line"))).collect()[0][0]
    assert got == cells
