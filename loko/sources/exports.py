"""Logger export files, one text line per row.

Exports arrive as ``export_files`` (one row per file) and ``export_lines``
(one row per line). Everything that depends on a whole file (its extension,
whether a title or serial line precedes the header, the header cells) is a
small per-file table computed from the file table and the first two lines.
It is joined back to the lines with a size-checked broadcast, so the lines
themselves are never grouped by file and a very large file is spread over
many tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.operators.sizing import small_side

SUPPORTED = ["csv", "txt"]
MEASURE_FOLDERS = {"raw_temperature": "temperature", "raw_pH": "pH", "raw_oxygen": "oxygen"}

# A CSV cell after a separating comma: quoted runs (commas inside stay),
# other characters, or an unterminated quote running to the end of the line.
# The quantifiers never give back what they took, so long cells need no stack.
CSV_CELL = ',((?:"[^"]*+"|[^,"]++|"[^"]*+$)*+)'


def extension(file_name: Column) -> Column:
    """Text after the last dot, case kept; empty when there is no dot."""
    return F.when(file_name.contains("."), F.substring_index(file_name, ".", -1)).otherwise(F.lit(""))


def deployment_id(file_name: Column) -> Column:
    """Lower-cased file name cut before its first dot (``Data_X.v2.csv`` -> ``data_x``)."""
    return F.lower(F.substring_index(file_name, ".", 1))


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def unquote(cell: Column) -> Column:
    """A CSV cell without its enclosing quotes, ``""`` read as ``"``."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def csv_raw_cells(line: Column) -> Column:
    """Split on commas outside double quotes, cells still quoted."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL), 1)


def csv_cells(line: Column) -> Column:
    """Split on commas outside double quotes; enclosing quotes removed, ``""`` -> ``"``."""
    return F.transform(csv_raw_cells(line), unquote)


def tsv_cells(line: Column) -> Column:
    """Split on tab characters only, keeping empty cells."""
    return F.split(line, "\t", -1)


def split_cells(kind: Column, line: Column) -> Column:
    return F.when(kind == F.lit("csv"), csv_cells(line)).when(kind == F.lit("txt"), tsv_cells(line))


def split_raw_cells(kind: Column, line: Column) -> Column:
    """Cells of a line, csv cells still quoted (see ``cell_at``)."""
    return F.when(kind == F.lit("csv"), csv_raw_cells(line)).when(kind == F.lit("txt"), tsv_cells(line))


def cell_at(kind: Column, raw_cells: Column, pos: Column) -> Column:
    """The cell at a 1-based position of ``split_raw_cells`` output, unquoted; null past the end.

    Taking single cells this way keeps the per-line work free of lambda
    functions, so it stays inside whole-stage code generation.
    """
    cell = F.get(raw_cells, pos - 1)
    return F.when(kind == F.lit("csv"), unquote(cell)).otherwise(cell)


def file_facts(files: DataFrame) -> DataFrame:
    """Per file: folder, name, extension, kind (csv, txt or null) and deployment id."""
    ext = extension(F.col("file_name"))
    return files.select(
        "file_id",
        "folder",
        "file_name",
        "received_at",
        ext.alias("extension"),
        F.when(ext.isin(*SUPPORTED), ext).alias("kind"),
        deployment_id(F.col("file_name")).alias("deployment_id"),
    )


def header_facts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: its first line, header line number and header cells.

    A csv file's header is line 2 when line 1 starts with ``"Plot Title``, a
    txt file's when line 1 starts with ``Serial``; otherwise line 1.
    Unsupported files get no header.
    """
    first_two = lines.where(F.col("line_no") <= 2).select("file_id", "line_no", clean_line(F.col("line")).alias("text"))
    heads = first_two.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("line1"),
        F.max(F.when(F.col("line_no") == 2, F.col("text"))).alias("line2"),
    )
    facts = file_facts(files).join(heads, "file_id", "left")
    preamble = (
        (F.col("kind") == "csv") & F.col("line1").startswith('"Plot Title')
    ) | ((F.col("kind") == "txt") & F.col("line1").startswith("Serial"))
    header_no = F.when(F.col("kind").isNull(), F.lit(None)).when(preamble, F.lit(2)).otherwise(F.lit(1))
    facts = facts.withColumn("header_line_no", header_no.cast("int")).withColumn(
        "has_preamble", F.coalesce(preamble, F.lit(False))
    )
    header_text = F.when(F.col("header_line_no") == 2, F.col("line2")).when(F.col("header_line_no") == 1, F.col("line1"))
    return facts.withColumn("header", split_cells(F.col("kind"), header_text))


def data_lines(files: DataFrame, lines: DataFrame, facts: DataFrame | None = None, unquoted: bool = True) -> DataFrame:
    """Every line after a supported file's header, with the file's facts and its cells.

    With ``unquoted`` the line gets ``cells``; otherwise ``raw_cells`` (csv
    cells still quoted), for callers that take single cells with ``cell_at``.
    The per-file table has at most one row per file, so its size is bounded
    by counting the file table, not by computing it.
    """
    if facts is None:
        facts = header_facts(files, lines)
    per_file = small_side(facts.where(F.col("kind").isNotNull()), rows_at_most=files.count())
    joined = lines.join(per_file, "file_id").where(F.col("line_no") > F.col("header_line_no"))
    text = clean_line(F.col("line"))
    if unquoted:
        return joined.withColumn("cells", split_cells(F.col("kind"), text))
    return joined.withColumn("raw_cells", split_raw_cells(F.col("kind"), text))


def read_logger_files(files: DataFrame, lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Header and cells of every data line of csv and/or txt files."""
    chosen = files if kind is None else files.where(extension(F.col("file_name")) == F.lit(kind))
    out = data_lines(chosen, lines)
    return out.select("file_id", "line_no", "header", "cells")


def unsupported_files(files: DataFrame) -> DataFrame:
    """Files whose extension is not exactly csv or txt."""
    return files.where(~extension(F.col("file_name")).isin(*SUPPORTED))


class UnsupportedFileFormat(ValueError):
    """A folder holds a file that is neither csv nor txt."""


def require_supported(files: DataFrame) -> None:
    """Fail naming the first unsupported file, if there is one."""
    bad = unsupported_files(files).select("folder", "file_name").orderBy("folder", "file_name").limit(1).collect()
    if bad:
        raise UnsupportedFileFormat(f"Unsupported file format: {bad[0]['file_name']} in {bad[0]['folder']}")


def read_exports(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Read one raw folder, choosing the reader by extension; abort on any other type."""
    in_folder = files.where(F.col("folder") == F.lit(folder))
    require_supported(in_folder)
    return read_logger_files(in_folder, lines)


def list_exports(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Files in one folder with their extension and line count."""
    in_folder = files.where(F.col("folder") == F.lit(folder))
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    out = in_folder.join(counts, "file_id", "left")
    return out.select(
        "file_id",
        "file_name",
        extension(F.col("file_name")).alias("extension"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def file_layout_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Layout, header width, data line count and line-ending style of every file."""
    facts = header_facts(files, lines)
    per_line = lines.groupBy("file_id").agg(
        F.count_if(F.col("line_no") > 1).alias("_after1"),
        F.count_if(F.col("line_no") > 2).alias("_after2"),
        F.bool_or(F.col("line").endswith("\r")).alias("_crlf"),
    )
    out = facts.join(per_line, "file_id", "left")
    layout = (
        F.when(F.col("kind").isNull(), F.lit("unsupported"))
        .when((F.col("kind") == "csv") & F.col("has_preamble"), F.lit("titled_csv"))
        .when(F.col("kind") == "csv", F.lit("csv"))
        .when(F.col("has_preamble"), F.lit("serial_txt"))
        .otherwise(F.lit("txt"))
    )
    n_data = (
        F.when(F.col("kind").isNull(), F.lit(0))
        .when(F.col("header_line_no") == 2, F.coalesce(F.col("_after2"), F.lit(0)))
        .otherwise(F.coalesce(F.col("_after1"), F.lit(0)))
    )
    width = F.when(F.col("kind").isNotNull(), F.coalesce(F.size(F.col("header")), F.lit(0)))
    return out.select(
        "file_id",
        layout.alias("layout"),
        width.cast("int").alias("header_width"),
        n_data.cast("long").alias("n_data_lines"),
        F.coalesce(F.col("_crlf"), F.lit(False)).alias("crlf"),
    )


def logger_serial_registry(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Serial number from the title, preamble or header, checked against the file name."""
    facts = header_facts(files, lines)
    line1 = F.col("line1")
    from_title = F.regexp_extract(line1, "Plot Title: ([0-9]+)", 1)
    from_serial = F.regexp_extract(line1, "Serial Number:[\\t ]*([0-9]+)", 1)
    header_line = F.when(F.col("has_preamble"), F.col("line2")).otherwise(F.col("line1"))
    from_header = F.regexp_extract(header_line, "LGR S/N: ([0-9]+)", 1)
    pick = (
        F.when(from_title != "", from_title)
        .when(from_serial != "", from_serial)
        .when(from_header != "", from_header)
    )
    name_part = F.substring_index(F.col("file_name"), ".", 1)
    name_serial = F.regexp_extract(name_part, "([0-9]+)[^0-9]*$", 1)
    header_serial = pick.try_cast("bigint")
    name_num = F.when(name_serial != "", name_serial).try_cast("bigint")
    return facts.where(F.col("line1").isNotNull()).select(
        "file_id",
        header_serial.alias("header_serial"),
        name_num.alias("name_serial"),
        F.coalesce(header_serial == name_num, F.lit(False)).alias("matches"),
    )


def logger_event_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Logger events: every ``Logged`` cell of a csv data line, named by its header cell."""
    rows = read_logger_files(files, lines, kind="csv")
    cells = rows.select("file_id", "line_no", "header", "cells", F.posexplode("cells").alias("pos", "cell"))
    hits = cells.where(F.col("cell") == F.lit("Logged"))
    event = F.substring_index(F.get(F.col("header"), F.col("pos")), " (", 1)
    return hits.select(
        "file_id", "line_no", event.alias("event"), F.get(F.col("cells"), F.lit(1)).alias("time_text")
    )
