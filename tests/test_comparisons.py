"""Loggers, variables and ponds compared, against results worked out by hand.

All ponds, deployments and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loko.operators import logger_checks, quality_flags, saturation
from loko.operators.review import review_changes
from loko.operators.trim_windows import propose_trim_windows
from loko.schema import DEPLOYMENTS, LIMITS, LOGGER_READINGS, SENSOR_DATA, STACKED
from loko.sources.tables import Tables

T = dt.datetime
D = dt.date
DAY = T(2024, 3, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _hours(site, variable, values, location="General"):
    return [(DAY + dt.timedelta(hours=h), site, location, variable, v) for h, v in values]


def test_review_counts_added_and_changed_rows(spark):
    def row(value, priority, hours=0, location="Jetty", site="Mirrorpond"):
        return ("d", 1, DAY + dt.timedelta(hours=hours), site, location, "pH", value, priority)

    published = [row(7.0, 5), row(7.1, 5, 1), row(7.2, 5, 2), row(7.3, 5, 3, None), row(float("nan"), 5, 4)]
    received = [row(8.0, 9), row(8.0, 1, 1), row(7.2, 1, 2), row(8.0, 1, 3, "General"), row(8.0, 1, 4), row(None, 1, 5), row(8.0, 1, 24 * 40, site=None)]
    frames = [spark.createDataFrame(rows, STACKED) for rows in (published, received)]
    assert _rows(review_changes(*frames)) == [
        ("pH", "Mirrorpond", D(2024, 3, 1), 4, 6, 2, 1), ("pH", None, D(2024, 4, 1), 0, 1, 1, 0),
    ]
    assert _rows(review_changes(frames[0], frames[1].limit(0))) == [("pH", "Mirrorpond", D(2024, 3, 1), 4, 4, 0, 0)]


def _logged(name, times, values):
    return [(name, i, t, "Mirrorpond", "Jetty", "temperature", float(v)) for i, (t, v) in enumerate(zip(times, values))]


def test_time_in_water_is_found_in_the_readings(spark):
    rng = np.random.default_rng(4)
    times = [T(2024, 3, 1, 9) + dt.timedelta(minutes=10 * i) for i in range(900)]
    water = 25 + 1.5 * np.sin(np.arange(900) * 2 * np.pi / 144) + rng.normal(0, 0.3, 900)
    water[rng.choice(np.arange(60, 840), 12, replace=False)] += 12  # stray readings under water
    wet = water.copy()
    wet[:25], wet[-12:] = rng.uniform(30, 41, 25), rng.uniform(30, 41, 12)
    rows = _logged("moved", times, wet) + _logged("wet", times, water) + _logged("one", times[:1], [25])
    rows += [("none", 1, None, None, None, "temperature", 25.0), ("none", 2, times[0], None, None, "temperature", None), ("pH", 1, times[0], None, None, "pH", 7.0)]
    # A window in the list says nothing about the readings.
    entries = spark.createDataFrame([("moved", "temperature", times[500], times[600], True, 1)], DEPLOYMENTS)
    readings = spark.createDataFrame(rows, LOGGER_READINGS)
    want = [
        ("moved", times[25], times[-13], True), ("none", None, None, False), ("one", times[0], times[0], False), ("wet", times[0], times[-1], False),
    ]
    assert _rows(propose_trim_windows(readings, entries)) == want
    assert _rows(propose_trim_windows(readings.union(readings).orderBy(F.rand(3)), entries)) == want
    assert _rows(propose_trim_windows(readings.limit(0), entries)) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_proposed_windows_meet_the_listed_ones(spark, data_root, scale):
    t = Tables(spark, os.path.join(data_root, scale))
    listed = t.deployments.groupBy("deployment_id").agg(
        F.min("start_ts").alias("s"), F.max("end_ts").alias("e"), F.countDistinct(F.struct("start_ts", "end_ts")).alias("n")
    ).where("n = 1 and s <= e")
    hour = dt.timedelta(hours=1)
    rows = propose_trim_windows(t.logger_readings, t.deployments).join(listed, "deployment_id").collect()
    near = [abs(r["start_ts"] - r["s"]) <= hour and abs(r["end_ts"] - r["e"]) <= hour for r in rows]
    assert len(near) >= 4 and sum(near) >= 0.9 * len(near)


def test_saturation_takes_the_nearest_water_temperature(spark):
    def row(variable, minutes, value, location="General", site="Mirrorpond"):
        return (T(2024, 3, 1, 23, 30) + dt.timedelta(minutes=minutes), site, location, variable, value)

    rows = [
        row("temperature", 0, 24.0), row("temperature", 0, 26.0, "Jetty"), row("temperature", 40, 20.0), row("temperature", 41, 45.0),
        row("oxygen", 0, 8.0), row("oxygen", 20, 4.0), row("oxygen", 21, 4.0), row("oxygen", 100, 4.0), row("oxygen", 101, 4.0),
        row("oxygen", -60, 4.0), row("oxygen", -61, 4.0), row("oxygen", 0, 4.0, site="Lake"), row("oxygen", 0, 4.0, site=None),
    ]
    got = saturation.oxygen_saturation(spark.createDataFrame(rows, SENSOR_DATA)).collect()
    assert {(r["site"], round((r["date_time_hst"] - T(2024, 3, 1, 23, 30)).total_seconds() / 60)): r["water_temperature"] for r in got} == {
        ("Mirrorpond", 0): 25.0, ("Mirrorpond", 20): 25.0, ("Mirrorpond", 21): 20.0, ("Mirrorpond", 100): 20.0, ("Mirrorpond", 101): None,
        ("Mirrorpond", -60): 25.0, ("Mirrorpond", -61): None, ("Lake", 0): None,
    }
    full = next(r for r in got if r["value"] == 8.0)
    assert full["saturation_pct"] == pytest.approx(100 * 8 / 8.263, rel=1e-3)


def test_clocks_off_by_hours_are_found(spark):
    times = [DAY + dt.timedelta(hours=h) for h in range(60)]

    def rhythm(name, shift, flat=False, hours=60, site="Mirrorpond"):
        wave = [5.0 if flat else 25 + 3 * math.sin((t.hour - shift) * math.pi / 12) + math.cos((t.hour - shift) * math.pi / 6) for t in times]
        return [(name, i, t, site, "Jetty", "temperature", v) for i, (t, v) in enumerate(zip(times[:hours], wave))]

    rows = rhythm("a", 0) + rhythm("b", 0) + rhythm("utc", 10) + rhythm("alone", 0, site="Lake")
    rows += rhythm("other", 0, site="Weir") + rhythm("flat", 0, True, site="Weir") + rhythm("short", 0, hours=20, site="Weir")
    entries = [(name, "temperature", DAY, DAY + dt.timedelta(5), True, i) for i, name in enumerate(("a", "b", "utc", "alone", "other", "flat", "short", "a"))]
    got = {r["deployment_id"]: r for r in logger_checks.clock_errors(spark.createDataFrame(rows + rows[:9], LOGGER_READINGS), spark.createDataFrame(entries, DEPLOYMENTS)).collect()}
    assert got["utc"]["shift_hours"] == 10 and got["utc"]["correlation"] > 0.99 > got["utc"]["correlation_unshifted"]
    assert abs(got["a"]["shift_hours"]) <= 2
    assert all(tuple(got[name])[3:] == (None, None, None) for name in ("flat", "short", "alone"))


def test_quality_flags_and_their_order(spark):
    def series(location, values, minutes=60, start=DAY):
        return [(start + dt.timedelta(minutes=minutes * i), "Mirrorpond", location, "pH", v) for i, v in enumerate(values)]

    limits = spark.createDataFrame([("Mirrorpond", "pH", 6.0, 10.0)], LIMITS)
    cases = {
        "spike": ([7.0, 8.5, 7.0, 7.0, 8.0, 7.0, 5.0, 7.0], 60, "gsggggrg"),  # a rise of just 1 is none
        "far": ([7.0, 8.5, 7.0], 181, "ggg"),
        "step": ([7.0, 8.5, 8.5, 7.0], 60, "gggg"),
        "stuck": ([7.1] + [7.0] * 13 + [7.1], 120, "g" + "t" * 13 + "g"),  # 24 hours, over midnight
        "short": ([7.0] * 13, 119, "g" * 13),
        "few": ([7.0] * 11, 600, "g" * 11),
        None: ([7.0] * 40, 60, "t" * 40),
        "General": ([7.0], 60, "g"),
    }
    rows = [r for location, (values, minutes, _) in cases.items() for r in series(location, values, minutes)]
    found = {}
    for r in quality_flags.flag_readings(spark.createDataFrame(rows, SENSOR_DATA), limits).orderBy("date_time_hst").collect():
        found[r["site_specific"]] = found.get(r["site_specific"], "") + {"good": "g", "spike": "s", "range": "r", "stuck": "t"}[r["flag"]]
    assert found == {location: flags for location, (_, _, flags) in cases.items()}
