"""The published sensor store and its exports.

The store is a Parquet table partitioned by ``variable`` and ``site`` so that
filters on either skip whole folders, with a ``month`` level below them so
that late data rewrites only the months it falls in. Rows keep their rank
(``priority``, ``line_no``) so later merges can tell which row of a key
wins. Inside each folder rows are sorted by time, which lets Parquet
row-group statistics skip data for time filters too. Every change is
published in one step (``loko.sources.versions``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loko.functions.timefmt import from_utc_text, ntz_text, to_utc_text
from loko.operators.sizing import dealt
from loko.schema import RANKED_SENSOR_DATA, SENSOR_DATA, SENSOR_KEY, STORED_SENSOR_DATA
from loko.sources import versions

PARTITION_COLUMNS = ("variable", "site", "month")

#: Folder names cannot hold an empty text (it would read back as null).
EMPTY_TEXT = "\u0003"

#: Joins the folder columns into one key, with a mark for null.
KEY_SEPARATOR = "\u0001"
NO_VALUE = "\u0002"

Partition = tuple["str | None", "str | None", "str | None"]


def store_month(ts: Column) -> Column:
    """The month folder of a reading time: ``yyyy-MM``."""
    # Years of other than four digits have a sign in Spark's own text.
    return F.when(F.year(ts).between(0, 9999), F.substring(F.to_date(ts).cast("string"), 1, 7)).when(
        ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts))
    )


def to_folder_names(df: DataFrame) -> DataFrame:
    """``df`` with empty sites in the form that folder names can hold."""
    return df.withColumn("site", F.when(F.col("site") == "", F.lit(EMPTY_TEXT)).otherwise(F.col("site")))


def from_folder_names(df: DataFrame) -> DataFrame:
    """Undo ``to_folder_names``."""
    return df.withColumn("site", F.when(F.col("site") == EMPTY_TEXT, F.lit("")).otherwise(F.col("site")))


def partition_key(part: Partition) -> str:
    """One text for a (variable, site, month) folder."""
    return KEY_SEPARATOR.join(NO_VALUE if value is None else value for value in part)


def _row_partition_key() -> Column:
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(F.col(c), F.lit(NO_VALUE)) for c in PARTITION_COLUMNS])


def partition_filter(parts: list[Partition]) -> Column:
    """Rows of the listed folders; Spark prunes the others before reading.

    One flat membership test on the joined folder columns, so the filter's
    depth does not grow with the number of folders.
    """
    return _row_partition_key().isin([partition_key(part) for part in parts])


def _stored_form(df: DataFrame, deduplicated: bool = False, count: int = 0) -> DataFrame:
    """Rows as stored, each folder's in one task and in time order.

    A site with many readings is spread over tasks by month, and each folder
    gets one file (a few in huge tables); ``count`` tells about how many rows there are. Rows that ``dedupe_first`` just
    ``deduplicated`` lie in this way already.
    """
    cols = [F.col(c) for c in SENSOR_KEY] + [F.col("value")]
    for name in ("priority", "line_no"):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast("int").alias(name))
    cols.append(store_month(F.col("date_time_hst")).alias("month"))
    rows = to_folder_names(df.select(*cols))
    if not deduplicated:
        rows = dealt(rows, [F.col(c) for c in PARTITION_COLUMNS], count)
    return rows.sortWithinPartitions(*PARTITION_COLUMNS, "date_time_hst")


def publish_sensor_table(df: DataFrame, path: str, source: str = "", deduplicated: bool = False) -> None:
    """Make ``df`` the sensor table at ``path``, in place of an earlier one.

    ``source`` is kept with the table, to tell which input it was made from.
    ``deduplicated`` rows come straight from ``dedupe_first`` and are not shuffled again.
    """
    versions.replace_table(_stored_form(df, deduplicated), path, PARTITION_COLUMNS, source)


def replace_partitions(
    df: DataFrame, path: str, parts: list[Partition], deduplicated: bool = False, count: int = 0
) -> None:
    """Replace the listed (variable, site, month) folders by the rows of ``df`` (about ``count``).

    Used by merges, whose rows for a folder include every row it held before
    that is still current. ``df`` may read the table itself: its present rows
    stay where they are.
    """
    spark = df.sparkSession
    version = versions.write_version(_stored_form(df, deduplicated, count), path, PARTITION_COLUMNS)
    last = versions.current(spark, path)
    if last is None:
        versions.commit(spark, path, version)
        return
    moved = last.moved | {partition_key(part): version for part in parts}
    versions.commit(spark, path, last.base, moved, last.source)


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a sensor table was published to ``path``."""
    return versions.current(spark, path) is not None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with their rank and month folder columns."""
    last = versions.current(spark, path)
    if last is None:
        raise FileNotFoundError(f"no sensor table was published to {path}")
    if not last.moved:
        return from_folder_names(spark.read.schema(STORED_SENSOR_DATA).parquet(versions.version_folder(path, last.base)))
    schema = T.StructType(STORED_SENSOR_DATA.fields + [T.StructField("version", T.StringType())])
    folders = [versions.version_folder(path, v) for v in sorted({last.base, *last.moved.values()})]
    rows = from_folder_names(spark.read.schema(schema).option("basePath", os.path.join(path, "rows")).parquet(*folders))
    # Both tests use folder columns only, so replaced folders are not read.
    newer = [KEY_SEPARATOR.join((version, key)) for key, version in last.moved.items()]
    is_current = F.when(F.col("version") == last.base, ~_row_partition_key().isin(list(last.moved))).otherwise(
        F.concat_ws(KEY_SEPARATOR, F.col("version"), _row_partition_key()).isin(newer)
    )
    return rows.where(is_current).drop("version")


def read_ranked_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with their rank columns."""
    return read_stored(spark, path).select(*[f.name for f in RANKED_SENSOR_DATA.fields])


def read_sensor_store(spark: SparkSession, path: str) -> DataFrame:
    """The published sensor table: ``date_time_hst, site, site_specific, variable, value``.

    The declared schema keeps the partition columns as text, whatever their
    folder names look like.
    """
    return read_ranked_store(spark, path).select(*[f.name for f in SENSOR_DATA.fields])


def open_table(spark: SparkSession, path: str, view: str = "sensor_data") -> DataFrame:
    """Register the store as ``view``; return one row per (variable, site) with its row count."""
    table = read_sensor_store(spark, path)
    table.createOrReplaceTempView(view)
    return table.groupBy("variable", "site").agg(F.count(F.lit(1)).alias("n"))


def convert_zone(df: DataFrame) -> DataFrame:
    """Key columns plus the time as UTC text, the form used in exported files."""
    return df.select(*SENSOR_KEY, to_utc_text(F.col("date_time_hst")).alias("date_time_utc"))


CSV_COLUMNS = ["date_time_hst", "site", "site_specific", "variable", "value"]


#: Quotes in a text are doubled, as most programs that read CSV expect.
CSV_FORMAT = {"header": True, "nullValue": "NA", "escape": '"'}


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Export any table of plain columns as CSV with a header, ``NA`` for nulls and
    NaN, and reading times as UTC text, in place of the export at ``path``.

    Numbers are written in their shortest form that reads back to the same
    value. Any process may replace an export; readers keep the earlier one
    until the new one is whole. Other programs find the files in
    ``csv_folder``.
    """

    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampNTZType):
            return to_utc_text(value)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value)
        return value.cast("string")

    out = df.select(*[text(f).alias(f.name) for f in df.schema.fields])
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    version = versions.new_version()
    out.write.options(**CSV_FORMAT, **blanks).csv(versions.version_folder(path, version))
    versions.commit(df.sparkSession, path, version)


def csv_folder(spark: SparkSession, path: str) -> str:
    """The folder with the CSV files of the export last written to ``path``."""
    last = versions.current(spark, path)
    if last is None:
        raise FileNotFoundError(f"nothing was exported to {path}")
    return versions.version_folder(path, last.base)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType = SENSOR_DATA) -> DataFrame:
    """Read an export back into a table of ``schema`` (inverse of ``write_clean_csv``).

    The text ``NA`` comes back as null.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_FORMAT).schema(text).csv(csv_folder(spark, path))
    return raw.select(
        *[
            (from_utc_text(F.col(f.name)) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_clean_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of an export as text fields (for inspecting what was written)."""
    lines = spark.read.text(csv_folder(spark, path))
    header = ",".join(CSV_COLUMNS)
    fields = F.split(F.col("value"), ",", -1)
    return lines.where(F.col("value") != F.lit(header)).select(
        fields.getItem(0).alias("date_time_utc"),
        fields.getItem(1).alias("site"),
        fields.getItem(2).alias("site_specific"),
        fields.getItem(3).alias("variable"),
        fields.getItem(4).alias("value_text"),
    )


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, nulls written as ``null``, doubles at full precision."""
    cols = [
        ntz_text(F.col(c), sep="T").alias(c) if c == "date_time_hst" else F.col(c)
        for c in df.columns
    ]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))
