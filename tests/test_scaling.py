"""How jobs over many readings are carried out: what they shuffle and how they write."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loko.functions.timefmt import ntz_text
from loko.operators import deployments, quality_flags, review, saturation, stacking, stats
from loko.schema import DEPLOYMENTS, LIMITS, LOGGER_READINGS, SENSOR_DATA, STACKED
from loko.sources import store

START = datetime(2024, 1, 31, 22, 0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_shuffled_once(spark):
    rows = [("d", i, START + timedelta(hours=i), "Pond", None, "pH", 7.0, 1) for i in range(5)]
    ranked = stacking.ranked_sensor_rows(spark.createDataFrame(rows, STACKED))
    plan = _plan(store._stored_form(ranked, deduplicated=True))
    assert plan.count("Exchange ") == 1
    assert "rangepartitioning" not in plan


def test_more_rows_make_more_tasks(spark):
    rows = spark.createDataFrame([("d", 1, START, "Pond", None, "pH", 7.0, 1)], STACKED)
    assert ", 200)" in _plan(stacking.dedupe_first(rows, rows=100_000_000))


def test_gaps_shuffle_steps_and_not_readings(spark):
    # Across midnight and across steps of six hours; one gap is exactly six hours long.
    hours = [0, 1, 7, 13.5, 13.5, 40]
    rows = [(START + timedelta(hours=h), None, "General", "pH", 7.0) for h in hours]
    gaps = stats.collection_gaps(spark.createDataFrame(rows, SENSOR_DATA), 6 * 3600)
    assert sorted((r["gap_start"], r["gap_seconds"]) for r in gaps.collect()) == [
        (START + timedelta(hours=7), 23400), (START + timedelta(hours=13.5), 95400),
    ]
    first_shuffle = _plan(gaps).rsplit("Exchange ", 1)[1]
    assert "partial_min(date_time_hst" in first_shuffle


def _two_loggers(spark):
    """Readings of two loggers at the same times, and their list entries."""
    rows = [(d, i, START + timedelta(hours=i), "Pond", None, "pH", 7.0 + i) for d in ("a", "b") for i in range(3)]
    listed = [(d, "pH", START, START + timedelta(days=1), True, k) for k, d in enumerate("ab")]
    return spark.createDataFrame(rows, LOGGER_READINGS), spark.createDataFrame(listed, DEPLOYMENTS)


def test_repeated_keys_are_shuffled_once(spark):
    report = deployments.duplicate_key_report(*_two_loggers(spark))
    assert _plan(report).count("Exchange hashpartitioning") == 1
    assert [(r["n_rows"], r["n_deployments"], r["kept_deployment"]) for r in report.collect()] == [(2, 2, "a")] * 3


def test_overlaps_gather_deployments_after_the_shuffle(spark):
    overlaps = deployments.deployment_overlaps(*_two_loggers(spark))
    assert "collect_set" not in _plan(overlaps).rsplit("Exchange hashpartitioning", 1)[1]
    assert [(r["deployment_a"], r["deployment_b"], r["n_shared"]) for r in overlaps.collect()] == [("a", "b", 3)]


def test_flags_need_no_shuffled_join(spark):
    rows = [(START + timedelta(hours=h), "Pond", "General", "pH", 7.0) for h in range(30)]
    limits = spark.createDataFrame([("Pond", "pH", 5.0, 9.0)], LIMITS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = quality_flags.flag_readings(spark.createDataFrame(rows, SENSOR_DATA), limits)
        assert "SortMergeJoin" not in _plan(flagged)
        assert [r["flag"] for r in flagged.collect()] == ["stuck"] * 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_time_texts_are_cut_from_the_plain_form(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-09 01:02:03.456' AS t")
    text = times.select(ntz_text(F.col("t"), sep="T", suffix="Z").alias("text"))
    assert text.first()["text"] == "2024-03-09T01:02:03Z"
    assert "substring(cast(t" in text._jdf.queryExecution().analyzed().toString()


def test_nearest_temperatures_are_found_in_one_pass(spark):
    rows = [(START + timedelta(minutes=m), "Pond", "General", v, 7.0) for m, v in ((0, "temperature"), (9, "oxygen"), (20, "temperature"))]
    plan = _plan(saturation.oxygen_saturation(spark.createDataFrame(rows, SENSOR_DATA), 100_000_000))
    assert "unboundedfollowing" not in plan  # would go through the rest of the day for every reading
    assert ", 200)" in plan


def test_reviewed_readings_are_dealt_to_more_tasks(spark):
    rows = spark.createDataFrame([("d", 1, START, "Pond", None, "pH", 7.0, 1)], STACKED)
    changes = _plan(review.review_changes(rows, rows, 100_000_000))
    assert ", 200)" in changes.rsplit("Exchange hashpartitioning", 1)[1]


def test_months_of_huge_tables_are_split(spark, monkeypatch):
    monkeypatch.setattr(stacking, "ROWS_BY_MONTH", 10)
    rows = [("d", i, START + timedelta(days=i // 2), "Pond", None, "pH", float(i), 1) for i in range(40)]
    kept = stacking.dedupe_first(spark.createDataFrame(rows, STACKED), rows=40)
    assert sorted(r["value"] for r in kept.collect()) == [float(i) for i in range(0, 40, 2)]
    # All but the first two readings fall in February.
    places = kept.where("value > 1").select(F.spark_partition_id().alias("task")).distinct()
    assert places.count() > 1


def test_replaced_folders_are_dealt_to_more_tasks(spark):
    rows = spark.createDataFrame([(START, "Pond", None, "pH", 7.0)], SENSOR_DATA)
    assert ", 200)" in _plan(store._stored_form(rows, count=100_000_000))


def test_months_are_split_before_they_fill_a_task(spark):
    rows = [("d", i, START + timedelta(days=i), "Pond", None, "pH", float(i), 1) for i in range(1, 29)]  # all in February
    kept = stacking.dedupe_first(spark.createDataFrame(rows, STACKED), rows=65_000_000)
    assert kept.count() == 28
    assert kept.select(F.spark_partition_id()).distinct().count() > 1
