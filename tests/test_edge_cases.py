"""Edge cases of single operators on small hand-built inputs.

All file names, header cells and lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loko.operators import maps, series, stacking, stats
from loko.plans import ingest, sql_views
from loko.schema import DEPLOYMENTS, EXPORT_FILES, EXPORT_LINES, LOGGER_READINGS, NAME_TAGS, SENSORS, STACKED
from loko.sources import exports

T = dt.datetime


def _files(spark, rows):
    return spark.createDataFrame(
        [(i, folder, name, T(2024, 1, 1)) for i, (folder, name) in enumerate(rows, start=1)], EXPORT_FILES
    )


def _lines(spark, per_file):
    rows = [(fid, n, text) for fid, lines in per_file.items() for n, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, EXPORT_LINES)


# Ranks run against the order of the rows and of the alphabet.
TAGS = [("site", 9, "fen", "Fen"), ("site", 3, "tarn", "Tarn"), ("location", 8, "in", "Inlet"), ("location", 2, "out", "Outlet"), ("location", 5, "mid", "Middle")]


def test_repeated_header_names_get_suffixes(spark):
    files = _files(spark, [("raw_oxygen", "a.csv")])
    lines = _lines(spark, {1: ['"#","Date","Date","DO"', "1,x,y,2"]})
    names = ingest.header_names(files, lines).orderBy("position").collect()
    assert [r["clean"] for r in names] == ["number", "date", "date_2", "do"]


def test_csv_cells_keep_quoted_commas_and_empty_cells(spark):
    df = spark.createDataFrame([('1,"Date Time, GMT-10:00",,"a""b"',), ("",), (",x",)], "line string")
    got = [r[0] for r in df.select(exports.csv_cells(F.col("line"))).collect()]
    assert got == [["1", "Date Time, GMT-10:00", "", 'a"b'], [""], ["", "x"]]


def test_deployment_id_and_extension(spark):
    df = spark.createDataFrame([("Data_X.v2.csv",), ("noext",), ("a.CSV",)], "n string")
    got = df.select(exports.deployment_id(F.col("n")), exports.extension(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [("data_x", "csv"), ("noext", ""), ("a", "CSV")]


@pytest.mark.parametrize(
    ("folder", "name", "site", "location"),
    [
        ("raw_temperature", "FEN-Out.txt", "Fen", "Outlet"),  # case does not matter
        ("raw_temperature", "fen tarn in mid out.csv", "Tarn", "Outlet"),  # the lowest rank wins wherever it stands
        ("raw_temperature", "offense_winter.csv", "Fen", "Inlet"),  # inside longer words
        ("raw_temperature", "moor_7.csv", None, None),
        ("tarn_mid", "moor_8.csv", None, "no row"),  # the folder says nothing, and only temperature has locations
        ("raw_pH", "tarn_mid.csv", "Tarn", "no row"),
    ],
)
def test_tags(spark, folder, name, site, location):
    files, tags = _files(spark, [(folder, name)]), spark.createDataFrame(TAGS, NAME_TAGS)
    assert ingest.tag_site(files, tags).first()["site"] == site
    found = [r["site_specific"] for r in ingest.tag_location(files, tags).collect()]
    assert found == ([] if location == "no row" else [location])


def test_resolve_columns_fails_clearly(spark):
    files = _files(spark, [("raw_oxygen", "a.csv"), ("raw_oxygen", "b.csv"), ("raw_temperature", "c.txt")])
    lines = _lines(
        spark,
        {
            1: ['"#","Date Time","DO conc","DO sat"', "1,01/01/24 00:00:00,1,2"],
            2: ['"#","Date Time","Temp, °C"', "1,01/01/24 00:00:00,25"],
            3: ["Temperature\tTime\tDate", "25\t00:00:00\t01/01/24"],
        },
    )
    facts = exports.header_facts(files, lines)
    got = {r["file_id"]: tuple(r)[1:] for r in ingest.resolve_columns(facts, ingest.header_names(files, lines, facts)).collect()}
    assert got[1] == (None, None, None, "several measure columns")
    assert got[2] == (None, None, None, "no measure column")
    assert got[3] == (3, 2, 1, None)


def _parse(spark, texts, folder="raw_temperature", name="tarn_out.csv"):
    files = _files(spark, [(folder, name)])
    lines = _lines(spark, {1: ['"#","Date Time","Temp"'] + [f"{i},{t},25.0" for i, t in enumerate(texts, start=1)]})
    tags = spark.createDataFrame(TAGS, NAME_TAGS)
    rows = ingest.parsed_lines(files, lines, tags).orderBy("line_no").collect()
    return [r["date_time_hst"] for r in rows], rows


def test_month_day_order_is_voted_per_file(spark):
    got, _ = _parse(spark, ["05/02/24 08:00:00", "05/13/24 10:00:00"])
    assert got == [T(2024, 5, 2, 8), T(2024, 5, 13, 10)]
    got, _ = _parse(spark, ["02-05-24 08:00:00", "13-05-24 10:00:00"])
    assert got == [T(2024, 5, 2, 8), T(2024, 5, 13, 10)]


def test_twelve_hour_clock(spark):
    got, rows = _parse(spark, ["01/02/24 12:05:00 AM", "01/02/24 12:05:00 pm"])
    assert rows[0]["twelve_hour"]
    assert got == [T(2024, 1, 2, 0, 5), T(2024, 1, 2, 12, 5)]


def test_clock_fallback_needs_more_than_half_failing(spark):
    got, rows = _parse(spark, ["01/02/24 1:00:00 PM", "01/02/24 14:00:00", "01/02/24 15:00:00", "01/02/24 16:00:00"])
    assert rows[0]["fallback"] and None not in got
    got, rows = _parse(spark, ["01/02/24 1:00:00 PM", "01/02/24 2:00:00 PM", "01/02/24 14:00:00", "01/02/24 15:00:00"])
    assert not rows[0]["fallback"] and got.count(None) == 2


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got, _ = _parse(spark, ["03/10/24 02:30:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [T(2024, 3, 10, 2, 30)]


def _readings(spark, rows):
    return spark.createDataFrame(rows, LOGGER_READINGS)


def _deps(spark, rows):
    return spark.createDataFrame(rows, DEPLOYMENTS)


def test_trim_keeps_both_bounds_and_drops_null_times(spark):
    r = _readings(
        spark,
        [
            ("d", 1, T(2024, 1, 1, 0, 0), "S", None, "pH", 7.0),
            ("d", 2, T(2024, 1, 2, 0, 0), "S", None, "pH", 7.0),
            ("d", 3, T(2024, 1, 2, 0, 0, 1), "S", None, "pH", 7.0),
            ("d", 4, None, "S", None, "pH", 7.0),
        ],
    )
    d = _deps(spark, [("d", "pH", T(2024, 1, 1), T(2024, 1, 2), True, 1)])
    assert sorted(r["line_no"] for r in stacking.trim_to_deployments(r, d).collect()) == [1, 2]


def test_lower_priority_wins_and_missing_values_never_win(spark):
    r = _readings(
        spark,
        [
            ("late", 1, T(2024, 1, 1), "S", None, "pH", None),
            ("late", 2, T(2024, 1, 1, 1), "S", None, "pH", 8.0),
            ("early", 9, T(2024, 1, 1, 1), "S", None, "pH", 7.0),
            ("early", 3, T(2024, 1, 1), "S", None, "pH", 6.0),
        ],
    )
    d = _deps(spark, [("early", "pH", T(2023, 1, 1), T(2025, 1, 1), True, 2), ("late", "pH", T(2023, 1, 1), T(2025, 1, 1), True, 1)])
    got = {r["date_time_hst"]: (r["value"], r["site_specific"]) for r in stacking.build_sensor_data(r, d).collect()}
    assert got == {T(2024, 1, 1): (6.0, "General"), T(2024, 1, 1, 1): (8.0, "General")}


def test_dedupe_is_idempotent(spark):
    r = _readings(spark, [("a", i, T(2024, 1, 1, i % 3), "S", None, "pH", float(i)) for i in range(12)])
    d = _deps(spark, [("a", "pH", T(2023, 1, 1), T(2025, 1, 1), True, 1)])
    once = stacking.dedupe_first(stacking.union_deployments(r, d))
    twice = stacking.dedupe_first(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_percent_missing_counts_nulls_and_nans(spark):
    rows = [("a", i, T(2024, 1, 1, i), "S", None, "pH", v, 1) for i, v in enumerate([1.0, None, 2.0, 3.0])]
    got = stats.percent_missing(spark.createDataFrame(rows, STACKED))
    assert got.collect()[0]["pct_missing"] == 25.0
    rows[0] = rows[0][:6] + (float("nan"), 1)
    got = stats.percent_missing(spark.createDataFrame(rows, STACKED))
    assert got.collect()[0]["pct_missing"] == 50.0


def _sensor_rows(spark, rows):
    return spark.createDataFrame(rows, "date_time_hst timestamp_ntz, site string, site_specific string, variable string, value double")


def test_snapshot_keeps_unread_sensors_and_drops_unmapped(spark):
    s = _sensor_rows(
        spark,
        [
            (T(2024, 1, 1), "Mirrorpond", "Gate", "temperature", 25.0),
            (T(2024, 1, 1), "Mirrorpond", "Sluice", "temperature", 26.0),
            (T(2024, 1, 1), "Stonebasin", "Weir", "temperature", 27.0),
        ],
    )
    sensors = spark.createDataFrame(
        [("Mirrorpond", "Gate", 1.0, 1.0, 0.5), ("Mirrorpond", "Weir", 2.0, 2.0, 0.5), ("Stonebasin", "Weir", 3.0, 3.0, 0.5)],
        SENSORS,
    )
    got = {r["site_specific"]: r["value"] for r in maps.sensor_snapshot(s, sensors, "Mirrorpond", F.lit(T(2024, 1, 1))).collect()}
    assert got == {"Gate": 25.0, "Weir": None}


def test_date_only_upper_bound_means_midnight(spark):
    s = _sensor_rows(spark, [(T(2023, 8, 31, 0, 0), "S", "L", "pH", 1.0), (T(2023, 8, 31, 0, 10), "S", "L", "pH", 1.0)])
    got = series.time_range(s, "2023-08-01", "2023-08-31").collect()
    assert [r["date_time_hst"] for r in got] == [T(2023, 8, 31)]


def test_oxygen_classes_and_fahrenheit(spark):
    s = _sensor_rows(spark, [(T(2024, 1, 1, i), "S", "General", "oxygen", v) for i, v in enumerate([1.99, 2.0, 5.0, 5.01])])
    got = [r["class"] for r in series.classify_readings(s).orderBy("date_time_hst").collect()]
    assert got == ["hypoxic", "intermediate", "intermediate", "healthy"]
    t = _sensor_rows(spark, [(T(2024, 1, 1, i), "S", "L", "temperature", v) for i, v in enumerate([0.0, 25.0, None])])
    assert [r["value_f"] for r in series.fahrenheit_rows(t).orderBy("date_time_hst").collect()] == [32.0, 77.0, None]


@pytest.mark.parametrize("n,expected", [(10, 10), (11, 5)])
def test_preview_shows_all_up_to_ten(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "k")
    got = stats.preview(df, [F.col("k")]).collect()
    assert len(got) == expected and all(r["total"] == n for r in got)
    assert sorted(r["position"] for r in got) == list(range(1, expected + 1))


@pytest.mark.parametrize("text", ["DROP TABLE sensor_data", "WITH x AS (SELECT 1) INSERT INTO y SELECT * FROM x", "SET a = 1", "SELECT 1; SELECT 2"])
def test_only_single_queries_run(spark, text):
    with pytest.raises(sql_views.QueryRejected):
        sql_views.run_query(spark, text)


def test_a_trailing_semicolon_is_fine(spark):
    assert sql_views.run_query(spark, "SELECT 1 AS one;").collect()[0]["one"] == 1


def test_bad_query_keeps_the_titled_view(spark):
    sql_views.define_titled_view(spark, "SELECT 1 AS one", "First")
    with pytest.raises(sql_views.QueryRejected):
        sql_views.define_titled_view(spark, "SELEC nonsense", "Second")
    assert spark.table("current_view").collect()[0]["title"] == "First"
