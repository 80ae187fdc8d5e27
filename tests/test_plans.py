"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from loko.operators import stacking
from loko.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
EXPORT_JOBS = ["parse_timestamps", "clean_headers", "select_measure", "parse_with_formats"]


def test_trim_broadcasts_the_checked_list(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(stacking.union_deployments(t.logger_readings, t.deployments))
    assert "BroadcastHashJoin" in plan


def test_dedupe_is_a_hash_aggregate(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(stacking.build_sensor_data(t.logger_readings, t.deployments))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Window" not in plan


def test_lists_over_the_limit_are_not_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    # Only the size-checked hint may broadcast here, not Spark's own estimate.
    settings = {"loko.broadcast.maxRows": "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = stacking.union_deployments(t.logger_readings, t.deployments)
        plan = _plan(df)
        rows = df.count()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert rows == stacking.union_deployments(t.logger_readings, t.deployments).count()
