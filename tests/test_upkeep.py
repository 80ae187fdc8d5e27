"""Withdrawing deployments, sharing the store with other processes, replacing exports.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from loko.operators import stacking
from loko.reader import _submit_args, read_in_new_process
from loko.schema import DEPLOYMENTS, LOGGER_READINGS, RANKED_SENSOR_DATA, SENSOR_DATA, STACKED
from loko.sources import cleaned_csv, store, versions
from loko.streaming.withdrawal import withdraw_from_store

MAY = dt.datetime(2024, 5, 1, 12)
JUNE = dt.datetime(2024, 6, 1, 12)


def _bag(df):
    return sorted(map(str, map(tuple, df.collect())))


def _entry(name, priority, include=True):
    return (name, "pH", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), include, priority)


def test_withdrawal_brings_back_what_was_overruled(spark, tmp_path):
    def reading(name, line, time, value, location="Dock", site="Pond"):
        return (name, line, time, site, location, "pH", value)

    readings = spark.createDataFrame(
        [
            reading("out", 1, MAY, 1.0), reading("late", 5, MAY, 2.0), reading("late", 4, MAY, 3.0), reading("last", 1, MAY, 4.0),
            reading("out", 2, MAY, 1.0, None), reading("late", 6, MAY, 5.0, "General"),  # two keys that look alike once published
            reading("out", 3, MAY, 1.0, site=None), reading("late", 7, MAY, 6.0, site=None),
            reading("out", 4, MAY, 1.0, "Gate"),  # a key of its own
            reading("twice", 1, MAY, 7.0, "Weir"), reading("late", 8, MAY, 8.0, "Weir"),
            reading("late", 9, JUNE, 9.0), reading("last", 2, JUNE, 9.5),
        ],
        LOGGER_READINGS,
    )
    entries = [_entry("out", 1, False), _entry("twice", 2, False), _entry("late", 3), _entry("last", 4), _entry("twice", 5)]
    entries = spark.createDataFrame(entries, DEPLOYMENTS)
    everyone = entries.withColumn("include", F.lit(True))
    path = str(tmp_path / "store")
    store.publish_sensor_table(stacking.ranked_sensor_rows(stacking.union_deployments(readings, everyone)), path)
    split = (entries.where("not include"), entries.where("include"))
    assert withdraw_from_store(spark, path, readings, *split) == 2  # May of the pond and of no pond
    assert _bag(store.read_sensor_store(spark, path)) == _bag(stacking.build_sensor_data(readings, entries))
    after = versions.current(spark, path)
    assert {key.split(store.KEY_SEPARATOR)[2] for key in after.moved} == {"2024-05"}
    assert withdraw_from_store(spark, path, readings, *split) == 0
    assert versions.current(spark, path) == after


def test_only_the_newest_commit_is_read(spark, tmp_path):
    path = str(tmp_path / "table")
    for number in range(12):
        versions.commit(spark, path, f"v{number}")
    for number in range(11):
        (tmp_path / "table" / "commits" / f"number={number}" / "part-unreadable.json").write_text("no commit")
    assert versions.current(spark, path) == (11, "v11", {}, "")


def test_another_process_reads_the_last_whole_version(spark, tmp_path, monkeypatch):
    def rows(value):
        keys = [(MAY, ""), (MAY, None), (MAY, " pad "), (dt.datetime(2024, 3, 10, 2, 30), "Pond")]
        return spark.createDataFrame([(t, site, "Dock", "pH", value, 1, 1) for t, site in keys], RANKED_SENSOR_DATA)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    path = str(tmp_path / "store")
    store.publish_sensor_table(rows(1.0), path)
    store.publish_sensor_table(rows(2.0), path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(versions, "commit", stop)
        store.publish_sensor_table(rows(3.0), path)
    assert _bag(read_in_new_process(spark, path)) == _bag(rows(2.0).select(*SENSOR_DATA.names))
    with pytest.raises(RuntimeError, match="no sensor table was published"):
        read_in_new_process(spark, str(tmp_path / "nothing"))


REPLACE = """
import sys
from loko.session import local_session
from loko.sources import cleaned_csv
spark = local_session(2)
stacked = spark.read.parquet(sys.argv[1])
cleaned_csv.export_cleaned_tables(stacked.where("site is null"), sys.argv[2])
"""


def test_cleaned_tables_keep_texts_and_are_replaced_by_another_process(spark, tmp_path):
    sites = ["", " pad ", None, "a, b", 'say "hi"', "back\\slash", 'end\\"', "Kāneʻohe"]
    values = [("oxygen", 0.1), ("pH", float("nan")), ("temperature", None), ("salinity", 3.0)]
    rows = [("d", i, MAY, site, site, variable, value, 1) for i, site in enumerate(sites) for variable, value in values]
    stacked = spark.createDataFrame(rows + rows[:1], STACKED)
    folder = str(tmp_path / "csv")
    cleaned_csv.export_cleaned_tables(stacked, folder)
    got = cleaned_csv.read_cleaned_tables(spark, folder)
    want = []
    for site in sites + sites[:1]:
        want += [("oxygen_joined", MAY, site, None, 0.1, None, None), ("master_data", MAY, site, site, 0.1, None, None)]
    for site in sites:
        want += [("pH_joined", MAY, site, None, None, None, None), ("temp_joined", MAY, site, site, None, None, None)]
        want += [("master_data", MAY, site, site, None, None, None)] * 2
    assert _bag(got) == sorted(map(str, want))
    headers = {open(os.path.join(store.csv_folder(spark, f"{folder}/pH_joined"), f)).readline() for f in os.listdir(store.csv_folder(spark, f"{folder}/pH_joined")) if f.endswith(".csv")}
    assert headers == {"date_time_hst,pH,site\n"}

    stacked.write.parquet(str(tmp_path / "stacked"))
    library = os.path.dirname(os.path.dirname(os.path.abspath(store.__file__)))
    subprocess.run(
        [sys.executable, "-c", REPLACE, str(tmp_path / "stacked"), folder], check=True, capture_output=True,
        env=os.environ | {"PYTHONPATH": os.path.dirname(library)},
    )
    assert cleaned_csv.read_cleaned_tables(spark, folder).groupBy("file").count().orderBy("file").collect() == [
        ("master_data", 3), ("oxygen_joined", 1), ("pH_joined", 1), ("temp_joined", 1),
    ]


def test_a_reader_asks_no_cluster_for_executors():
    settings = [("spark.master", "spark://made-up:7077"), ("spark.executor.cores", "4"), ("spark.sql.session.timeZone", "UTC")]
    args = _submit_args(settings)
    assert "--master local" in args and "spark.sql.session.timeZone=UTC" in args
    assert "made-up" not in args and "spark.executor" not in args
