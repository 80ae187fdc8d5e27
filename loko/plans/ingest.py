"""Raw logger exports -> trimmed per-variable readings.

Per file (small tables, one row per file): clean the header names, drop the
water-temperature columns of oxygen and pH files, resolve which columns hold
the date, the time and the measure, and tag the pond and location from the
file name. Per line (the large table): split cells, join the date and time
texts, take the measure, and parse the time with the month-day order and
clock style voted per file. The vote is a per-file aggregate over the lines,
computed with partial aggregation, then joined back by a size-checked
broadcast, so a very large file never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.functions import timestamps as ts
from loko.functions.headers import clean_name
from loko.operators.sizing import small_side
from loko.operators.stacking import union_deployments
from loko.sources.exports import (
    MEASURE_FOLDERS,
    cell_at,
    data_lines,
    deployment_id,
    header_facts,
    require_supported,
)

# The substring that marks the measure column in each folder's files.
MEASURE_MARK = {"raw_oxygen": "do", "raw_pH": "p_h", "raw_temperature": "temp", "raw_conductivity": "conductance"}
# Folders whose files carry a water-temperature column beside their measure.
DROP_TEMP_FOLDERS = ["raw_oxygen", "raw_pH"]
NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _folder_map(mapping: dict[str, str], folder: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(folder == F.lit(k), F.lit(v)) if out is None else out.when(folder == F.lit(k), F.lit(v))
    return out


# --- per-file work ----------------------------------------------------------


def header_names(files: DataFrame, lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """One row per header cell of csv and txt files: file_id, folder, position, raw, clean.

    Repeated names in one file get ``_2``, ``_3``, ... in header order.
    """
    if facts is None:
        facts = header_facts(files, lines)
    cells = facts.where(F.col("kind").isNotNull()).select(
        "file_id", "folder", F.posexplode("header").alias("_pos", "raw")
    )
    named = cells.withColumn("_base", clean_name(F.col("raw")))
    nth = F.row_number().over(Window.partitionBy("file_id", "_base").orderBy("_pos"))
    clean = F.when(nth >= 2, F.concat(F.col("_base"), F.lit("_"), nth.cast("string"))).otherwise(F.col("_base"))
    return named.select(
        "file_id", "folder", (F.col("_pos") + 1).cast("int").alias("position"), "raw", clean.alias("clean")
    )


def _is_dropped(folder: Column, clean: Column) -> Column:
    return folder.isin(*DROP_TEMP_FOLDERS) & F.lower(clean).contains("temp")


def drop_matching_columns(names: DataFrame) -> DataFrame:
    """Per oxygen or pH file: the cleaned names left after dropping water-temperature columns."""
    rows = names.where(F.col("folder").isin(*DROP_TEMP_FOLDERS))
    kept = F.array_sort(F.collect_list(F.when(~_is_dropped(F.col("folder"), F.col("clean")), F.struct("position", "clean"))))
    per_file = rows.groupBy("file_id").agg(kept.alias("_kept"))
    return per_file.select("file_id", F.transform("_kept", lambda s: s.getField("clean")).alias("kept"))


def measure_files(facts: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS) -> DataFrame:
    """csv and txt files of the folders that hold measures (by default temperature, pH and oxygen)."""
    return facts.where(F.col("kind").isNotNull() & F.col("folder").isin(*folders))


def resolve_columns(facts: DataFrame, names: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS) -> DataFrame:
    """Per measure file: 1-based positions of the date, time and measure columns, or an error."""
    usable = names.where(F.col("folder").isin(*folders) & ~_is_dropped(F.col("folder"), F.col("clean")))
    mark = _folder_map(MEASURE_MARK, F.col("folder"))
    is_date = F.col("clean").contains("date")
    is_measure = F.col("clean").contains(mark)
    per_file = usable.groupBy("file_id").agg(
        F.count_if(is_date).alias("_n_date"),
        F.min(F.when(is_date, F.col("position"))).alias("_date"),
        F.min(F.when(F.col("clean") == F.lit("time"), F.col("position"))).alias("_time"),
        F.count_if(is_measure).alias("_n_measure"),
        F.min(F.when(is_measure, F.col("position"))).alias("_measure"),
    )
    out = measure_files(facts, folders).select("file_id").join(per_file, "file_id", "left")
    n_date = F.coalesce(F.col("_n_date"), F.lit(0))
    n_measure = F.coalesce(F.col("_n_measure"), F.lit(0))
    error = (
        F.when(n_date == 0, F.lit("no date column"))
        .when(n_date > 1, F.lit("several date columns"))
        .when(n_measure == 0, F.lit("no measure column"))
        .when(n_measure > 1, F.lit("several measure columns"))
    )
    ok = error.isNull()
    return out.select(
        "file_id",
        F.when(ok, F.col("_date")).cast("int").alias("date_pos"),
        F.when(ok, F.col("_time")).cast("int").alias("time_pos"),
        F.when(ok, F.col("_measure")).cast("int").alias("measure_pos"),
        error.alias("error"),
    )


def tag_list(name_tags: DataFrame, kind: str) -> Column:
    """The tags of ``kind`` as one array sorted by rank.

    The tag list is a small configuration table, read once as a scalar
    subquery and matched within each row.
    """
    tags = name_tags.where(F.col("kind") == F.lit(kind)).agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag", "canonical"))).alias("tags")
    )
    return tags.scalar()


def with_tag(df: DataFrame, name_tags: DataFrame, kind: str, out: str) -> DataFrame:
    """Add ``out``: canonical name of the best-ranked tag of ``kind`` in the lower-cased file name."""
    staged = df.withColumn("_tags", tag_list(name_tags, kind))
    found = F.filter(F.col("_tags"), lambda t: F.lower(F.col("file_name")).contains(t.getField("tag")))
    return staged.withColumn(out, F.get(found, 0).getField("canonical")).drop("_tags")


def tag_site(files: DataFrame, name_tags: DataFrame) -> DataFrame:
    """Every file's pond from its name, or null."""
    return with_tag(files, name_tags, "site", "site").select("file_id", "site")


def tag_location(files: DataFrame, name_tags: DataFrame) -> DataFrame:
    """Every temperature file's location in the pond from its name, or null."""
    temp = files.where(F.col("folder") == F.lit("raw_temperature"))
    return with_tag(temp, name_tags, "location", "site_specific").select("file_id", "site_specific")


def measure_file_table(
    files: DataFrame, lines: DataFrame, name_tags: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS
) -> DataFrame:
    """One row per measure file with everything its lines need: layout, columns, tags.

    ``folders`` maps the folders to read to the variable that their files measure.
    """
    facts = header_facts(files, lines)
    names = header_names(files, lines, facts)
    resolved = resolve_columns(facts, names, folders)
    tagged = with_tag(measure_files(facts, folders), name_tags, "site", "site")
    tagged = with_tag(tagged, name_tags, "location", "_location")
    tagged = tagged.select(
        "file_id",
        "folder",
        "kind",
        "header_line_no",
        "deployment_id",
        _folder_map(folders, F.col("folder")).alias("variable"),
        "site",
        F.when(F.col("folder") == F.lit("raw_temperature"), F.col("_location")).alias("site_specific"),
    )
    return tagged.join(resolved, "file_id")


# --- per-line work ----------------------------------------------------------


def _cell(pos: Column) -> Column:
    """The cell at a 1-based position; null when the line is shorter."""
    return cell_at(F.col("kind"), F.col("raw_cells"), pos)


def measure_lines(
    files: DataFrame, lines: DataFrame, name_tags: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS
) -> DataFrame:
    """Data lines of resolved measure files with their date text and measure value."""
    table = measure_file_table(files, lines, name_tags, folders).where(F.col("error").isNull())
    rows = data_lines(files, lines, table, unquoted=False)
    date_text = F.concat(
        F.coalesce(_cell(F.col("date_pos")), F.lit("")),
        F.when(F.col("time_pos").isNotNull(), F.concat(F.lit(" "), F.coalesce(_cell(F.col("time_pos")), F.lit("")))).otherwise(
            F.lit("")
        ),
    )
    raw_value = F.trim(_cell(F.col("measure_pos")))
    value = F.when(raw_value.rlike(NUMBER), raw_value.try_cast("double"))
    return rows.select(
        "file_id",
        "line_no",
        "deployment_id",
        "variable",
        "site",
        "site_specific",
        date_text.alias("date_text"),
        value.alias("value"),
    )


_STYLES = {"24": False, "12": True}


def _with_candidates(rows: DataFrame) -> DataFrame:
    """Add the six candidate times (three orders, two clock styles) of each line."""
    numbered = rows.withColumn("_fields", ts.date_time_fields(F.col("date_text"))).select(
        *[F.col(c) for c in rows.columns], *ts.date_time_numbers(F.col("_fields"))
    )
    cols = [F.col(c) for c in rows.columns]
    for style, twelve in _STYLES.items():
        for order in ts.ORDERS:
            cols.append(ts.candidate(order, twelve).alias(f"_t_{order}_{style}"))
    return numbered.select(*cols)


def _none_fit(style: str) -> Column:
    return F.coalesce(*[F.col(f"_t_{o}_{style}") for o in ts.ORDERS]).isNull()


def clock_votes(candidates: DataFrame) -> DataFrame:
    """Per file: clock style, line count, fits per order and style, lines fitting no order."""
    aggs = [
        F.coalesce(F.bool_or(F.col("date_text").rlike(ts.AM_PM_WORD)), F.lit(False)).alias("twelve_hour"),
        F.count(F.lit(1)).alias("n_lines"),
    ]
    for style in _STYLES:
        for order in ts.ORDERS:
            aggs.append(F.count(F.col(f"_t_{order}_{style}")).alias(f"_c_{order}_{style}"))
        aggs.append(F.count_if(_none_fit(style)).alias(f"_fail_{style}"))
    return candidates.groupBy("file_id").agg(*aggs)


def _chosen(style: str) -> Column:
    counts = [F.col(f"_c_{o}_{style}") for o in ts.ORDERS]
    return ts.best_ranked([F.col(f"_t_{o}_{style}") for o in ts.ORDERS], ts.order_ranks(counts))


def parsed_lines(
    files: DataFrame, lines: DataFrame, name_tags: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS
) -> DataFrame:
    """Measure lines with ``date_time_hst`` parsed by the file's voted order and clock style.

    Also carries the file's vote (``twelve_hour``, ``n_lines``, ``n_failed``,
    ``fallback``) and whether the line needed the other clock style.
    """
    # The lines feed both the per-file vote and the output. One exchange
    # (hashed on the line, so no file is gathered in one task) lets both read
    # the split lines instead of splitting every line twice, and keeps cell
    # splitting and date parsing in separate, smaller generated code.
    cands = _with_candidates(measure_lines(files, lines, name_tags, folders).repartition("file_id", "line_no"))
    votes = small_side(clock_votes(cands), rows_at_most=files.count())
    rows = cands.join(votes, "file_id")
    own_12 = F.col("twelve_hour")
    own = F.when(own_12, _chosen("12")).otherwise(_chosen("24"))
    other = F.when(own_12, _chosen("24")).otherwise(_chosen("12"))
    n_failed = F.when(own_12, F.col("_fail_12")).otherwise(F.col("_fail_24"))
    fallback = n_failed * 2 > F.col("n_lines")
    final = F.coalesce(own, F.when(fallback, other))
    return rows.select(
        "file_id",
        "line_no",
        "deployment_id",
        "variable",
        "site",
        "site_specific",
        "date_text",
        "value",
        final.alias("date_time_hst"),
        "twelve_hour",
        "n_lines",
        n_failed.alias("n_failed"),
        fallback.alias("fallback"),
    )


def clock_fallback(parsed: DataFrame, resolved_files: DataFrame) -> DataFrame:
    """Per resolved measure file: clock style, lines, lines failing their own style,
    whether the other style filled them in, and lines left unparsed."""
    per_file = parsed.groupBy("file_id").agg(
        F.max("twelve_hour").alias("_twelve"),
        F.count(F.lit(1)).alias("_lines"),
        F.max("n_failed").alias("_failed"),
        F.max("fallback").alias("_fallback"),
        F.count_if(F.col("date_time_hst").isNull()).alias("_unparsed"),
    )
    out = resolved_files.select("file_id").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce(F.col("_twelve"), F.lit(False)).alias("twelve_hour"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("_failed"), F.lit(0)).cast("long").alias("n_failed"),
        F.coalesce(F.col("_fallback"), F.lit(False)).alias("fallback"),
        F.coalesce(F.col("_unparsed"), F.lit(0)).cast("long").alias("n_unparsed"),
    )


def detect_clock(lines: DataFrame, resolved_files: DataFrame) -> DataFrame:
    """Per resolved measure file: whether any data line's date text carries AM or PM
    as a word. ``lines`` are measure lines with their ``date_text``."""
    per_file = lines.groupBy("file_id").agg(F.bool_or(F.col("date_text").rlike(ts.AM_PM_WORD)).alias("_twelve"))
    out = resolved_files.select("file_id").join(per_file, "file_id", "left")
    return out.select("file_id", F.coalesce(F.col("_twelve"), F.lit(False)).alias("twelve_hour"))


def listed_files(files: DataFrame, deployments: DataFrame) -> DataFrame:
    """Files of deployments with an included entry; only their lines can reach the stacked table."""
    listed = deployments.where("include").select(F.col("deployment_id").alias("_listed"))
    return files.join(listed, deployment_id(F.col("file_name")) == F.col("_listed"), "left_semi")


def readings_from_exports(files: DataFrame, lines: DataFrame, name_tags: DataFrame) -> DataFrame:
    """Parsed readings of every resolved measure file, in ``logger_readings`` columns."""
    parsed = parsed_lines(files, lines, name_tags)
    return parsed.select(
        "deployment_id", "line_no", "date_time_hst", "site", "site_specific", "variable", "value"
    )


def ingest_variable_exports(
    files: DataFrame, lines: DataFrame, deployments: DataFrame, name_tags: DataFrame, folder: str
) -> DataFrame:
    """One raw folder -> trimmed, stacked readings of its listed deployments.

    Fails naming the file when the folder holds an unsupported file type.
    Null values (logger event lines) are kept.
    """
    in_folder = files.where(F.col("folder") == F.lit(folder))
    require_supported(in_folder)
    listed = listed_files(in_folder, deployments)
    return union_deployments(readings_from_exports(listed, lines, name_tags), deployments)


def unresolved_files(
    files: DataFrame, lines: DataFrame, name_tags: DataFrame, folders: dict[str, str] = MEASURE_FOLDERS
) -> DataFrame:
    """Measure files whose columns do not resolve, with the reason."""
    table = measure_file_table(files, lines, name_tags, folders)
    names = files.select("file_id", "file_name")
    return table.where(F.col("error").isNotNull()).join(names, "file_id").select(
        "file_id", "folder", "file_name", "error"
    )
