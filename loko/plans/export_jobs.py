"""Jobs over the raw export tables: one function per question, ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loko.functions.timestamps import FORMATS, first_format, with_format_times
from loko.operators.review import review_changes
from loko.operators.salinity import practical_salinity
from loko.operators.stacking import union_deployments
from loko.plans import ingest
from loko.plans.sensor_data import publish_stacked, published_store, read_stacked, write_stacked
from loko.session import lasting_folder
from loko.sources import exports, store
from loko.sources.tables import Tables
from loko.sources.versions import read_table_version, replace_table
from loko.streaming.exports import skip_reason

FOLDER = "raw_temperature"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def list_exports(spark: SparkSession, tables_dir: str, folder: str = FOLDER) -> DataFrame:
    """Export files of one folder with extension and line count."""
    t = _t(spark, tables_dir)
    return exports.list_exports(t.export_files, t.export_lines, folder)


def read_logger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and cells of every data line of csv exports."""
    t = _t(spark, tables_dir)
    return exports.read_logger_files(t.export_files, t.export_lines, kind="csv")


def read_logger_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and cells of every data line of tab-separated exports."""
    t = _t(spark, tables_dir)
    return exports.read_logger_files(t.export_files, t.export_lines, kind="txt")


def read_exports(spark: SparkSession, tables_dir: str, folder: str = FOLDER) -> DataFrame:
    """Data lines of one raw folder; fails on any unsupported file type."""
    t = _t(spark, tables_dir)
    return exports.read_exports(t.export_files, t.export_lines, folder)


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snake_case names of every export header cell."""
    t = _t(spark, tables_dir)
    return ingest.header_names(t.export_files, t.export_lines).select("file_id", "position", "raw", "clean")


def drop_matching_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names left in oxygen and pH exports after dropping temperature columns."""
    t = _t(spark, tables_dir)
    return ingest.drop_matching_columns(ingest.header_names(t.export_files, t.export_lines))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, time and measure column positions of every measure export, or why not."""
    t = _t(spark, tables_dir)
    facts = exports.header_facts(t.export_files, t.export_lines)
    return ingest.resolve_columns(facts, ingest.header_names(t.export_files, t.export_lines, facts))


def tag_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pond of every export, from its file name."""
    t = _t(spark, tables_dir)
    return ingest.tag_site(t.export_files, t.name_tags)


def tag_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location of every temperature export, from its file name."""
    t = _t(spark, tables_dir)
    return ingest.tag_location(t.export_files, t.name_tags)


def deployment_id_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployment id of every export, from its file name."""
    files = _t(spark, tables_dir).export_files
    return files.select("file_id", exports.deployment_id(F.col("file_name")).alias("deployment_id"))


def _measure_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest.measure_lines(t.export_files, t.export_lines, t.name_tags)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest.parsed_lines(t.export_files, t.export_lines, t.name_tags)


def _resolved_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    table = ingest.measure_file_table(t.export_files, t.export_lines, t.name_tags)
    return table.where(F.col("error").isNull())


def select_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure value of every data line of resolved measure exports."""
    rows = _measure_lines(spark, tables_dir)
    return rows.select("file_id", "line_no", "variable", "site", "site_specific", "value")


def combine_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date text (date and time cells joined) of every data line."""
    return _measure_lines(spark, tables_dir).select("file_id", "line_no", "date_text")


def detect_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each measure export uses a 12-hour clock."""
    return ingest.detect_clock(_measure_lines(spark, tables_dir), _resolved_files(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading time of every data line, by the file's voted date order and clock."""
    return _parsed(spark, tables_dir).select("file_id", "line_no", "date_time_hst")


def clock_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure export: lines failing its clock style and whether the other filled in."""
    return ingest.clock_fallback(_parsed(spark, tables_dir), _resolved_files(spark, tables_dir))


def parse_with_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First explicit date format each data line fits, and its time."""
    rows = _measure_lines(spark, tables_dir).select("file_id", "line_no", "date_text")
    times = with_format_times(rows, "date_text")
    no, when = first_format([F.col(f"_f{i}") for i in range(1, len(FORMATS) + 1)])
    return times.select("file_id", "line_no", no.alias("format_no"), when.alias("date_time_hst"))


def unparsed_time_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose time did not parse, written to a side table and read back."""
    rows = _parsed(spark, tables_dir).where(F.col("date_time_hst").isNull())
    out = rows.select("file_id", "line_no", "date_text")
    path = os.path.join(lasting_folder(spark, "quarantine", tables_dir.rstrip("/")), "unparsed_times")
    replace_table(out, path)
    return read_table_version(spark, path, out.schema)


def file_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout, header width, data lines and line endings of every export."""
    t = _t(spark, tables_dir)
    return exports.file_layout_profile(t.export_files, t.export_lines)


def logger_serial_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial number from each export's title or header, checked against its name."""
    t = _t(spark, tables_dir)
    return exports.logger_serial_registry(t.export_files, t.export_lines)


def logger_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger events recorded in csv exports."""
    t = _t(spark, tables_dir)
    return exports.logger_event_log(t.export_files, t.export_lines)


def ingest_variable_exports(spark: SparkSession, tables_dir: str, folder: str = FOLDER) -> DataFrame:
    """One raw folder -> its trimmed per-variable table, written and read back.

    Files whose columns do not resolve are written to a report beside it.
    """
    t = _t(spark, tables_dir)
    out = ingest.ingest_variable_exports(t.export_files, t.export_lines, t.deployments, t.name_tags, folder)
    work = lasting_folder(spark, "ingest", tables_dir.rstrip("/"), folder)
    in_folder = t.export_files.where(F.col("folder") == F.lit(folder))
    replace_table(ingest.unresolved_files(in_folder, t.export_lines, t.name_tags), os.path.join(work, "unresolved_files"))
    path = os.path.join(work, ingest.MEASURE_FOLDERS.get(folder, folder))
    write_stacked(out, path)
    return read_stacked(spark, path).select(*out.columns)


def rebuild_sensor_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every raw folder, stack with parsed readings, build and publish from scratch."""
    t = _t(spark, tables_dir)
    work = lasting_folder(spark, "rebuild", tables_dir.rstrip("/"))
    replace_table(exports.unsupported_files(t.export_files), os.path.join(work, "unsupported_files"))
    measure = t.export_files.where(F.col("folder").isin(*ingest.MEASURE_FOLDERS))
    exports.require_supported(measure)
    replace_table(ingest.unresolved_files(measure, t.export_lines, t.name_tags), os.path.join(work, "unresolved_files"))
    listed = ingest.listed_files(measure, t.deployments)
    from_exports = union_deployments(ingest.readings_from_exports(listed, t.export_lines, t.name_tags), t.deployments)
    stacked = union_deployments(t.logger_readings, t.deployments).unionByName(from_exports)
    stacked_path = os.path.join(work, "stacked")
    write_stacked(stacked, stacked_path)
    store_path = os.path.join(work, "sensor_data")
    publish_stacked(spark, stacked_path, store_path)
    return store.read_sensor_store(spark, store_path)


def review_new_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What taking in the received exports would add to the published table and change in it.

    The table stays as it is. Files that would be skipped are written to a
    report, with the reason.
    """
    t = _t(spark, tables_dir)
    published = read_stacked(spark, os.path.join(os.path.dirname(published_store(spark, tables_dir)), "stacked"))
    files = t.export_files.withColumn("error", skip_reason(F.col("file_name"), F.col("folder")))
    usable = files.where("error is null").drop("error")
    skipped = files.where("error is not null").select("file_id", "folder", "file_name", "error")
    unresolved = ingest.unresolved_files(usable, t.export_lines, t.name_tags)
    report = os.path.join(lasting_folder(spark, "review", tables_dir.rstrip("/")), "skipped_files")
    replace_table(skipped.unionByName(unresolved), report)
    listed = ingest.listed_files(usable, t.deployments)
    received = union_deployments(ingest.readings_from_exports(listed, t.export_lines, t.name_tags), t.deployments)
    return review_changes(published, received, published.count() + t.export_lines.count())


CONDUCTIVITY = {"raw_conductivity": "conductance"}


def ingest_salinity_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conductivity exports -> the salinity table, written in place of the earlier one and read back.

    Readings are not trimmed, as the deployment list has no conductivity
    loggers. Files of an unsupported type and files whose columns do not
    resolve give no rows; both are written to a report beside the table, with the reason.
    """
    t = _t(spark, tables_dir)
    files = t.export_files.where(F.col("folder").isin(*CONDUCTIVITY))
    work = lasting_folder(spark, "salinity", tables_dir.rstrip("/"))
    unsupported = exports.unsupported_files(files).select(
        "file_id", "folder", "file_name", F.lit("unsupported file type").alias("error")
    )
    unresolved = ingest.unresolved_files(files, t.export_lines, t.name_tags, CONDUCTIVITY)
    replace_table(unsupported.unionByName(unresolved), os.path.join(work, "skipped_files"))
    parsed = ingest.parsed_lines(files, t.export_lines, t.name_tags, CONDUCTIVITY)
    out = parsed.where(F.col("date_time_hst").isNotNull() & (F.col("value") >= 0)).select(
        "file_id", "line_no", "deployment_id", "date_time_hst", "site",
        F.col("value").alias("conductance"), practical_salinity(F.col("value")).alias("salinity"),
    )
    path = os.path.join(work, "salinity")
    replace_table(out, path)
    return read_table_version(spark, path, out.schema)
