"""Large merges, long cells, clock changes, and text that only looks like one query.

All readings, lines and queries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loko.functions.timefmt import seconds_between
from loko.operators import stats
from loko.plans import sql_views
from loko.schema import SENSOR_DATA
from loko.sources import exports, store


def test_long_junk_line_is_split(spark):
    line = "1," + "x" * 200_000 + ',"a,b","open'
    df = spark.createDataFrame([(line,)], "line string")
    cells = df.select(exports.csv_raw_cells(F.col("line"))).first()[0]
    assert [len(c) for c in cells] == [1, 200_000, 5, 5]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_durations_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql(
            "select timestamp_ntz'2024-03-09 20:30:00' as a, timestamp_ntz'2024-03-10 02:30:00' as b, "
            "timestamp_ntz'2024-03-10 03:30:01.5' as c"
        )
        got = df.select(seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("b"), F.col("c"))).first()
        assert tuple(got) == (21600, 3601)
        readings = spark.sql(
            "select timestamp_ntz'2024-03-10 01:45:00' + make_dt_interval(0, 0, 30 * id) as date_time_hst, 'Pond' as site, "
            "'Dock' as site_specific, 'pH' as variable, 7.0D as value from range(4)"
        )
        steps = stats.series_resample(readings).select(F.col("step_start").cast("string"), "n").orderBy("step_start").collect()
        assert [tuple(r) for r in steps] == [
            ("2024-03-10 01:30:00", 1), ("2024-03-10 02:00:00", 1), ("2024-03-10 02:30:00", 1), ("2024-03-10 03:00:00", 1)
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text", ["SELECT 1 AS a) AS x, (SELECT 2 AS b", "DROP TABLE t", "SELECT 1; SELECT 2", "SET a=b"])
def test_text_that_is_not_one_query_is_rejected(spark, text):
    with pytest.raises(sql_views.QueryRejected):
        sql_views.run_query(spark, text)


def test_csv_export_keeps_every_text(spark, tmp_path):
    t = dt.datetime(2024, 5, 1, 12)
    rows = [(t, site, "Dock", "pH", 7.5) for site in ("", " pad ", None, "a, b", 'say "hi"')]
    store.write_clean_csv(spark.createDataFrame(rows, SENSOR_DATA), str(tmp_path / "out"))
    got = store.read_clean_csv(spark, str(tmp_path / "out")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
