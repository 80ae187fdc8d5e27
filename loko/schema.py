"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_KEY = ["date_time_hst", "site", "site_specific", "variable"]
SERIES_KEY = ["site", "site_specific", "variable"]

SENSOR_DATA = T.StructType(
    [
        T.StructField("date_time_hst", T.TimestampNTZType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_specific", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Published rows also keep their rank, so later merges can compare with them.
RANKED_SENSOR_DATA = T.StructType(
    SENSOR_DATA.fields
    + [
        T.StructField("priority", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

# As stored: the ranked rows plus the month folder they live in ('yyyy-MM').
STORED_SENSOR_DATA = T.StructType(RANKED_SENSOR_DATA.fields + [T.StructField("month", T.StringType())])

LOGGER_READINGS = T.StructType(
    [
        T.StructField("deployment_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("date_time_hst", T.TimestampNTZType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_specific", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

STACKED = T.StructType(LOGGER_READINGS.fields + [T.StructField("priority", T.IntegerType())])

DEPLOYMENTS = T.StructType(
    [
        T.StructField("deployment_id", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("include", T.BooleanType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSORS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("site_specific", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("radius", T.DoubleType()),
    ]
)

LIMITS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

ALIASES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

NAME_TAGS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_specific", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("lo", T.TimestampNTZType()),
        T.StructField("hi", T.TimestampNTZType()),
    ]
)

TABLES = {
    "logger_readings": LOGGER_READINGS,
    "deployments": DEPLOYMENTS,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "sensors": SENSORS,
    "limits": LIMITS,
    "aliases": ALIASES,
    "name_tags": NAME_TAGS,
    "points": POINTS,
    "requests": REQUESTS,
}
