"""Gap filling, tides and salinity against plain versions and the rules they keep.

All ponds, files and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loko.operators import gap_filling, stats, tides
from loko.operators.salinity import practical_salinity
from loko.plans import export_jobs
from loko.schema import EXPORT_FILES, EXPORT_LINES, NAME_TAGS, SENSOR_DATA

T = dt.datetime
DAY = T(2024, 3, 1)


def _series(times_values, location="Jetty", variable="pH", site="Mirrorpond"):
    return [(t, site, location, variable, float(v)) for t, v in times_values]


def _filled(spark, rows):
    hourly = stats.series_resample(spark.createDataFrame(rows, SENSOR_DATA), 3600)
    return {(r["site_specific"], r["hour"]): r for r in gap_filling.fill_gaps(hourly).collect()}


def test_gaps_take_the_same_hour_of_near_days(spark):
    def at(day, hour, minute=0):
        return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)

    rows = _series([(at(0, 6), 4.0), (at(0, 7), 1.0), (at(0, 7, 30), 3.0), (at(3, 7), 8.0), (at(4, 9), 5.0)])
    rows += _series([(at(0, 1), 4.0), (at(0, 3), 5.0)], "One day")
    rows += _series([(at(0, 1), 4.0), (at(1, 3), 6.0)], None, site=None)
    got = _filled(spark, rows)
    assert len(got) == 4 * 24 + 4 + 3 + 27
    # Two days after the first and one before the last of two equal hours.
    gap = got["Jetty", at(2, 7)]
    assert (gap["n"], gap["mean_value"]) == (0, None)
    assert gap["estimate"] == gap["filled"] == pytest.approx((2.0 / 2 + 8.0) / 1.5)
    # An hour's own day has no part in its estimate.
    assert tuple(got["Jetty", at(0, 7)])[4:] == (2, 2.0, 8.0, 2.0)
    # No other day has readings at nine: the days' means 3, 8 at distances 4 and 1.
    assert got["Jetty", at(4, 9)]["estimate"] == pytest.approx((3.0 / 4 + 8.0) / 1.25)
    assert all(got["One day", at(0, h)]["estimate"] is None for h in (1, 2, 3))
    assert got["One day", at(0, 2)]["filled"] is None
    assert got[None, at(0, 1)]["estimate"] == 6.0 and got[None, at(1, 3)]["estimate"] == 4.0


def test_own_day_does_not_influence_estimates(spark):
    times = [DAY + dt.timedelta(hours=h) for h in range(24 * 9) if h % 5]
    changed = DAY.date() + dt.timedelta(4)
    before = _filled(spark, _series((t, t.hour) for t in times))
    after = _filled(spark, _series((t, 1e6 if t.date() == changed else t.hour) for t in times))
    on_day = [k for k in before if k[1].date() == changed]
    assert len(on_day) == 24 and all(before[k]["estimate"] == after[k]["estimate"] for k in on_day)


def _plain_amplitudes(readings):
    hours = np.array([(t - DAY).total_seconds() / 3600 + 1000 for t, _ in readings])
    waves = [f(2 * np.pi * hours / period) for period in (24, 12, 12.4206) for f in (np.sin, np.cos)]
    fit = np.linalg.lstsq(np.stack([np.ones(len(hours)), *waves], 1), np.array([v for _, v in readings]), rcond=None)[0]
    return math.hypot(*fit[1:3]), math.hypot(*fit[5:7])


def test_tides_match_a_plain_fit(spark):
    rng = np.random.default_rng(1)

    def level(t):
        h = (t - DAY).total_seconds() / 3600
        return 25 + 2 * math.sin(h * math.pi / 12) + 0.7 * math.cos(2 * math.pi * h / 12.4206 + 1) + rng.normal()

    every = [DAY + dt.timedelta(minutes=20 * i) for i in range(31 * 72)]
    cases = {
        "whole": every,
        "uneven": [t for t in every if rng.random() < 0.1 or t.day < 4],
        "mornings": [t for t in every if 6 <= t.hour < 12],
        "few days": [t for t in every if t.day < 15],
        "few hours": [t for t in every if 6 <= t.hour < 11],
    }
    readings = {name: [(t, level(t)) for t in times] for name, times in cases.items()}
    rows = [r for name, values in readings.items() for r in _series(values, name)]
    got = {r["site_specific"]: r for r in tides.tidal_influence(spark.createDataFrame(rows, SENSOR_DATA)).collect()}
    for name, values in readings.items():
        assert (got[name]["month"], got[name]["n"]) == (DAY.date(), len(values))
        found = got[name]["daily_amplitude"], got[name]["tidal_amplitude"]
        assert found == ((None, None) if name.startswith("few") else pytest.approx(_plain_amplitudes(values), abs=1e-7))
    assert got["whole"]["daily_amplitude"] == pytest.approx(2, abs=0.2) and got["whole"]["tidal_amplitude"] == pytest.approx(0.7, abs=0.2)


def test_fits_without_a_single_answer_give_no_amplitude():
    hours = np.repeat(np.arange(6.0) * 4, 5)  # as few different times as there are can't tell seven terms apart
    terms = np.stack([np.ones(30), *[f(2 * np.pi * hours / p) for p in tides.PERIODS for f in (np.sin, np.cos)], hours], 1)
    assert np.isnan(tides.amplitudes((terms.T @ terms)[None])).all()
    assert tides.amplitudes(np.zeros((0, 8, 8))).shape == (0, 3)


def test_sea_water_has_salinity_35(spark):
    row = spark.range(1).select(practical_salinity(F.lit(53087.0)), practical_salinity(F.lit(0.0))).first()
    assert row[0] == pytest.approx(35.0, abs=0.01) and row[1] == pytest.approx(0.012)


def test_salinity_of_conductivity_exports(spark, tmp_path):
    at = T(2024, 5, 1)
    files = [
        (1, "raw_conductivity", "Data_cond_mirrorpond_1.v2.csv", at), (2, "raw_conductivity", "cond_2.txt", at),
        (3, "raw_conductivity", "cond_3.xlsx", at), (4, "raw_conductivity", "cond_4.csv", at), (5, "raw_pH", "ph_5.csv", at),
    ]
    header = "#,Date-Time (HST),Specific Conductance (uS/cm),Temperature (C)"
    lines = {
        1: [header, "1,2024-05-05 12:14:00,53087,27.4", "2,2024-05-05 12:29:00,-1,27.4", "3,2024-05-05 12:44:00,,27.4", "4,never,100,27.4",
            "5,2024-05-05 13:00:00,0,27.4", "5,2024-05-05 13:00:00,0,27.4"],
        2: ["Serial Number: 7", "Date\tTime\tConductance", "05/13/24\t9:00:00\t53087"],
        3: ["PK", header, "1,2024-05-05 12:14:00,5,27.4"],
        4: ["#,Date,Conductance high,Conductance low", "1,2024-05-05 12:14:00,5,6"],
        5: [header, "1,2024-05-05 12:14:00,5,27.4"],
    }
    folder = str(tmp_path)
    tables = {
        "export_files": (files, EXPORT_FILES), "name_tags": ([("site", 1, "mirrorpond", "Mirrorpond")], NAME_TAGS),
        "export_lines": ([(f, i, text) for f, texts in lines.items() for i, text in enumerate(texts, 1)], EXPORT_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    for _ in range(2):  # the second run replaces the table
        got = sorted(tuple(r)[:6] for r in export_jobs.ingest_salinity_exports(spark, folder).collect())
        assert got == [
            (1, 2, "data_cond_mirrorpond_1", T(2024, 5, 5, 12, 14), "Mirrorpond", 53087.0),
            (1, 6, "data_cond_mirrorpond_1", T(2024, 5, 5, 13), "Mirrorpond", 0.0),
            (1, 7, "data_cond_mirrorpond_1", T(2024, 5, 5, 13), "Mirrorpond", 0.0),
            (2, 3, "cond_2", T(2024, 5, 13, 9), None, 53087.0),
        ]
