"""Operators against results worked out by hand on small inputs.

All ponds, deployments and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loko.operators import deployments, maps, stacking, stats
from loko.schema import (
    ALIASES,
    DEPLOYMENTS,
    EXPORT_FILES,
    LIMITS,
    LOGGER_READINGS,
    POINTS,
    REQUESTS,
    SENSOR_DATA,
    SENSORS,
    STACKED,
)

T = dt.datetime
D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _series(spark, times_and_values, site="Mirrorpond", location="General", variable="oxygen"):
    return spark.createDataFrame([(t, site, location, variable, v) for t, v in times_and_values], SENSOR_DATA)


def test_gaps_are_strictly_longer_than_the_least(spark):
    times = [T(2024, 3, 1, 0), T(2024, 3, 1, 6), T(2024, 3, 1, 12, 0, 1), T(2024, 3, 4, 1), T(2024, 3, 4, 2)]
    got = _rows(stats.collection_gaps(_series(spark, [(t, 5.0) for t in times])))
    key = ("Mirrorpond", "General", "oxygen")
    assert got == [
        (*key, T(2024, 3, 1, 12, 0, 1), T(2024, 3, 4, 1), 219599),
        (*key, T(2024, 3, 1, 6), T(2024, 3, 1, 12, 0, 1), 21601),
    ]


def test_episodes_run_across_days_and_end_at_two(spark):
    readings = [
        (T(2024, 3, 1, 22), 1.5), (T(2024, 3, 1, 23), 1.0), (T(2024, 3, 2, 1), 0.5), (T(2024, 3, 4, 1), 1.9),
        (T(2024, 3, 4, 2), 2.0), (T(2024, 3, 4, 3), 1.0),
    ]
    got = _rows(stats.hypoxic_episodes(_series(spark, readings)))
    assert got == [
        ("Mirrorpond", "General", T(2024, 3, 1, 22), T(2024, 3, 4, 1), 4, 0.5),
        ("Mirrorpond", "General", T(2024, 3, 4, 3), T(2024, 3, 4, 3), 1, 1.0),
    ]


def test_overall_extent_of_two_series_and_of_nothing(spark):
    both = _series(spark, [(T(2024, 3, 1), 5.0)]).union(_series(spark, [(T(2024, 3, 2), 5.0)], site=None))
    assert _rows(stats.time_extent(both, keys=())) == [(T(2024, 3, 1), T(2024, 3, 2), 86400, 2)]
    assert _rows(stats.time_extent(both.where("false"), keys=())) == [(None, None, None, 0)]


def test_exceedance_days(spark):
    readings = [(T(2024, 3, 1, 1), 0.0), (T(2024, 3, 1, 2), 30.0), (T(2024, 3, 2), 5.0), (T(2024, 4, 1), 1.0)]
    limits = spark.createDataFrame([("Mirrorpond", "oxygen", 1.0, 20.0)], LIMITS)
    got = stats.exceedance_days(_series(spark, readings), limits)
    assert sorted(tuple(r[c] for c in got.columns if isinstance(r[c], int)) for r in got.collect()) == [(1, 0, 0), (2, 1, 2)]


def test_nearest_sensor_with_ties_and_radius(spark):
    sensors = spark.createDataFrame(
        [("Mirrorpond", "Sluice", 0.0, 0.0, 5.0), ("Mirrorpond", "Jetty", 6.0, 0.0, 5.0), ("Mirrorpond", "Palm", 0.0, 50.0, 1.0)],
        SENSORS,
    )
    points = [(1, "Mirrorpond", 3.0, 0.0), (2, "Mirrorpond", 0.0, 4.0), (3, "Mirrorpond", 0.0, 48.0), (4, None, 0.0, 0.0)]
    got = _rows(maps.nearest_sensor(spark.createDataFrame(points, POINTS), sensors))
    assert got == [(1, "Jetty", 3.0), (2, "Sluice", 4.0), (3, None, None), (4, None, None)]


def _deployment(name, priority, include=True, start=T(2024, 3, 1), end=T(2024, 3, 2)):
    return (name, "oxygen", start, end, include, priority)


def _reading(name, line, value, time=T(2024, 3, 1, 5)):
    return (name, line, time, "Mirrorpond", "General", "oxygen", value)


def test_deployment_list_issues(spark):
    entries = [
        _deployment("a", 1), _deployment("a", 2, include=False), _deployment("b", 3, end=None), _deployment("c", 4),
    ]
    files = [(1, "raw_oxygen", "C.csv", T(2024, 4, 1)), (2, "raw_pH", "c.v2.csv", T(2024, 4, 1)), (3, "other", "b.csv", T(2024, 4, 1))]
    got = deployments.reconcile_deployments(
        spark.createDataFrame(entries, DEPLOYMENTS),
        spark.createDataFrame([_reading("a", 1, 5.0), _reading("d", 1, 5.0)], LOGGER_READINGS),
        spark.createDataFrame(files, EXPORT_FILES),
    )
    assert _rows(got) == [
        ("a", "excluded", 1), ("a", "listed_twice", 2), ("b", "bad_window", 1), ("b", "no_file", 1),
        ("c", "repeated_file", 2), ("d", "no_entry", 0),
    ]


def test_keys_claimed_twice(spark):
    entries = spark.createDataFrame([_deployment("a", 2), _deployment("b", 1), _deployment("c", 3)], DEPLOYMENTS)
    later = T(2024, 3, 1, 6)
    readings = spark.createDataFrame(
        [_reading("a", 1, 5.0), _reading("b", 9, 7.5), _reading("b", 10, 7.0), _reading("a", 2, 5.0, later), _reading("b", 11, None, later)],
        LOGGER_READINGS,
    )
    key = (T(2024, 3, 1, 5), "Mirrorpond", "General", "oxygen")
    claimed = deployments.duplicate_key_report(readings, entries)
    names = ["n_rows", "n_deployments", "kept_deployment", "value_spread"]
    assert _rows(claimed.select("date_time_hst", "site", "site_specific", "variable", *names)) == [(*key, 3, 2, "b", 2.5)]
    assert _rows(deployments.deployment_overlaps(readings, entries)) == [("a", "b", 1, key[0], key[0])]


def test_equal_ranks_give_one_value_in_any_row_order(spark):
    rows = [(*_reading("a", 1, v), 1) for v in (5.0, 6.0, 7.0, 8.0)]
    found = {
        stacking.dedupe_first(spark.createDataFrame(order, STACKED).repartition(n)).first()["value"]
        for n, order in ((1, rows), (1, rows[::-1]), (3, rows[2:] + rows[:2]))
    }
    assert len(found) == 1


def _all_days(periods):
    days = []
    for unit, start in periods:
        day = start
        while True:
            days.append(day)
            day += dt.timedelta(1)
            if unit == "day" or day.month != start.month:
                break
    return days


@pytest.fixture(scope="module")
def asked(spark):
    """Requests on one reading every 12 hours from March 2022 to February 2024, but none in June 2023."""
    times = [T(2022, 3, 1) + dt.timedelta(hours=12 * i) for i in range(1430)]
    readings = [(t, float(i % 7)) for i, t in enumerate(times) if (t.year, t.month) != (2023, 6)]
    ranges = {
        1: (T(2020, 1, 1), T(2030, 1, 1)), 2: (T(2022, 5, 3, 12), T(2023, 8, 9)), 3: (T(2022, 5, 3, 1), T(2022, 5, 3, 11)),
        4: (T(2023, 6, 2), T(2023, 6, 20)), 5: (T(2025, 1, 1), T(2025, 2, 1)), 6: (T(2023, 1, 2), T(2023, 1, 1)), 7: (T(2023, 1, 1), None),
    }
    rows = [(i, "mirror pond", None, "O2", lo, hi) for i, (lo, hi) in ranges.items()]
    rows += [(8, "nowhere", None, "O2", *ranges[1]), (9, "Mirrorpond", None, "pH", *ranges[1])]
    aliases = [("site", "mirror-pond", "Mirrorpond"), ("variable", "o2", "oxygen"), ("variable", "acidity", "pH")]
    inside = {i: [r for r in readings if hi and lo <= r[0] <= hi] for i, (lo, hi) in ranges.items()}
    return spark.createDataFrame(rows, REQUESTS), spark.createDataFrame(aliases, ALIASES), _series(spark, readings), inside
