"""Summaries and series of a small table, against values worked out by hand.

All ponds and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loko.operators import series, stats
from loko.schema import LIMITS, SENSOR_DATA

T = dt.datetime
D = dt.date
MAR, APR = T(2024, 3, 31, 23), T(2024, 4, 1, 1)


@pytest.fixture(scope="module")
def table(spark):
    """Oxygen in two ponds and one without a name, temperature at three spots of one."""
    rows = [
        (MAR, "Mirrorpond", "General", "oxygen", 1.0), (MAR + dt.timedelta(minutes=10), "Mirrorpond", "General", "oxygen", 2.0),
        (APR, "Mirrorpond", "General", "oxygen", 6.0), (APR + dt.timedelta(minutes=40), "Mirrorpond", "General", "oxygen", 5.0),
        (MAR, "Lake", "General", "oxygen", 4.0), (APR, "Lake", "General", "oxygen", 5.5), (APR, None, "General", "oxygen", 0.5),
        (MAR, "Mirrorpond", "Jetty", "temperature", 24.0), (APR, "Mirrorpond", "Jetty", "temperature", 26.0),
        (APR + dt.timedelta(hours=1), "Mirrorpond", "Jetty", "temperature", 26.0),
        (APR, "Mirrorpond", "Weir", "temperature", 20.0), (APR, "Mirrorpond", "General", "temperature", 30.0),
    ]
    return spark.createDataFrame(rows, SENSOR_DATA)


def _by(df, *keys):
    """Rows as a dictionary from their key to the rest."""
    rest = [c for c in df.columns if c not in keys]
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(r[c] for c in rest) for r in rows}
    assert len(found) == len(rows)
    return found


def test_statistics_by_pond(table):
    assert _by(stats.summary_stats(table), "site", "variable") == {
        ("Mirrorpond", "oxygen"): (3.5, 1.0, 6.0, 4), ("Lake", "oxygen"): (4.75, 4.0, 5.5, 2), (None, "oxygen"): (0.5, 0.5, 0.5, 1),
        ("Mirrorpond", "temperature"): (25.2, 20.0, 30.0, 5),
    }
    # Two is not below two.
    assert _by(stats.count_below(table), "site") == {("Mirrorpond",): (1, 4), ("Lake",): (0, 2), (None,): (1, 1)}
    assert _by(stats.percent_below(table), "site") == {("Mirrorpond",): (25.0,), ("Lake",): (0.0,), (None,): (100.0,)}
    assert _by(stats.site_mean(table), "site") == {("Mirrorpond",): (25.2, 5)}


def test_mean_of_a_period_with_both_ends(table):
    def mean(lo, hi):
        return tuple(stats.period_mean(table, "Mirrorpond", "General", "oxygen", lo, hi).first())

    assert mean("2024-03-31 23:10:00", "2024-04-01 01:00:00") == (2, 4.0)
    assert mean("2024-03-01", "2024-04-01") == (2, 1.5)  # a date alone is its midnight
    assert mean("2025-01-01", "2025-02-01") == (0, None)


def test_highest_values_and_when_first_reached(table):
    got = _by(stats.extreme_reading(table), "site", "site_specific", "variable")
    assert got["Mirrorpond", "Jetty", "temperature"] == (26.0, APR) and got[None, "General", "oxygen"] == (0.5, APR)
    assert len(got) == 6


def test_months_and_days(table):
    march, april = D(2024, 3, 1), D(2024, 4, 1)
    assert _by(stats.hypoxia_monthly(table), "site", "month") == {
        ("Mirrorpond", march): (2, 1, 0, 50.0), ("Mirrorpond", april): (2, 0, 1, 0.0), ("Lake", march): (1, 0, 0, 0.0),
        ("Lake", april): (1, 0, 1, 0.0), (None, april): (1, 1, 0, 100.0),
    }
    oxygen = table.where("variable = 'oxygen'")
    daily = _by(stats.daily_summary(oxygen).drop("site_specific", "variable"), "site", "day")
    assert daily["Mirrorpond", D(2024, 3, 31)] == (2, 1.0, 1.5, 2.0) and len(daily) == 5
    # Equal means share a rank; ponds without a name have none.
    ranks = _by(stats.pond_comparison_monthly(oxygen).select("month", "site", "mean_value", "n", "site_rank"), "month", "site")
    assert ranks == {
        (march, "Lake"): (4.0, 1, 1), (march, "Mirrorpond"): (1.5, 2, 2), (april, "Lake"): (5.5, 1, 1), (april, "Mirrorpond"): (5.5, 2, 1),
    }
    assert _by(stats.diel_range_daily(table, 2), "site_specific") == {("Jetty",): ("Mirrorpond", april, 26.0, 26.0, 0.0, 2)}


def test_limits_include_their_ends(spark, table):
    limits = spark.createDataFrame([("Mirrorpond", "oxygen", 2.0, 5.0), ("Weir", "pH", 1.0, 2.0)], LIMITS)
    assert [tuple(r) for r in stats.out_of_range_report(table, limits).collect()] == [("Mirrorpond", "oxygen", 4, 2, 50.0)]
    masked = stats.mask_out_of_range(table, limits)
    assert masked.count() == 12
    assert {(r["value"], r["date_time_hst"]) for r in masked.where("masked").collect()} == {(None, MAR), (None, APR)}


def test_labels_at_fractions_of_a_span(table):
    rows = table.where("site = 'Mirrorpond' and variable = 'oxygen'")
    # 160 minutes in all.
    assert _by(stats.time_at_fraction(rows, (0.25, 0.333)).select("f", "t"), "f") == {
        (0.25,): (MAR + dt.timedelta(minutes=40),), (0.333,): (MAR + dt.timedelta(seconds=3196),)
    }


def test_series_for_charts(table):
    later = APR + dt.timedelta(hours=1)
    got = [tuple(r) for r in series.focus_series(table, "Mirrorpond", "Jetty").orderBy("position").collect()]
    assert got == [(1, APR, "Weir", 20.0, 1), (2, MAR, "Jetty", 24.0, 2), (3, APR, "Jetty", 26.0, 2), (4, later, "Jetty", 26.0, 2)]
    warm = series.focus_series(table, "Mirrorpond", "Jetty", fahrenheit=True).where("position = 1").first()
    assert warm["value"] == pytest.approx(68.0)
    ordered = [tuple(r) for r in series.ordered_series(table, "Mirrorpond", "Jetty", "temperature").orderBy("position").collect()]
    assert ordered == [(1, MAR, 24.0), (2, APR, 26.0), (3, later, 26.0)]
    left = series.exclude_locations(table, "Mirrorpond", ["Jetty", "weir"]).collect()
    assert sorted(r["site_specific"] for r in left) == ["General", "Weir"]
    marked = series.highlight_location(table, "Mirrorpond", "Weir").collect()
    assert sorted((r["site_specific"], r["draw_order"]) for r in marked) == [("General", 1), ("Jetty", 1), ("Jetty", 1), ("Jetty", 1), ("Weir", 2)]
