"""Wall-clock time helpers that never consult the session time zone.

Times are stored as ``TIMESTAMP_NTZ`` holding Hawaii local time. Some Spark
functions (``date_format``, ``date_trunc``) pass NTZ values through the
session zone and shift times that fall in its daylight-saving gap, so these
helpers work from the extracted fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HST_ZONE = "Pacific/Honolulu"


def ntz_text(ts: Column, sep: str = " ", suffix: str = "") -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss<suffix>`` text of an NTZ time; null stays null."""
    plain = ts.cast("string")
    short = F.concat(F.substring(plain, 1, 10), F.lit(sep), F.substring(plain, 12, 8), F.lit(suffix))
    # Years of other than four digits have a sign in Spark's own text.
    long = F.format_string(
        f"%04d-%02d-%02d{sep}%02d:%02d:%02d{suffix}",
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.second(ts).cast("int"),
    )
    return F.when(F.year(ts).between(0, 9999), short).when(ts.isNotNull(), long)


def hour_floor(ts: Column) -> Column:
    """The time cut to its hour, as NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_of(ts: Column) -> Column:
    """Calendar date of the wall-clock time."""
    return F.to_date(ts)


def month_of(ts: Column) -> Column:
    """First day of the wall-clock time's month."""
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))


def wall_micros(ts: Column) -> Column:
    """Microseconds on the wall clock from 1970-01-01 00:00 to an NTZ time."""
    whole = F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock."""
    return ((wall_micros(end) - wall_micros(start)) / F.lit(1_000_000)).cast("long")


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def to_utc_text(ts: Column) -> Column:
    """Hawaii wall-clock time -> ``yyyy-MM-ddTHH:mm:ssZ`` UTC text."""
    utc = F.convert_timezone(F.lit(HST_ZONE), F.lit("UTC"), ts)
    return ntz_text(utc, sep="T", suffix="Z")


def from_utc_text(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` UTC text -> Hawaii wall-clock NTZ time."""
    utc = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(HST_ZONE), utc)


def ntz_literal(text: str) -> Column:
    """A wall-clock literal; a date alone means its midnight."""
    return F.to_timestamp_ntz(F.lit(text))
