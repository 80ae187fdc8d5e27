"""Secret scanning with a ledger of the text versions already scanned.

Every version of a text is addressed by its content. The ledger records which
content was scanned under which version of which rule, with the findings.
A run scans only the pairs of content and rule version that the ledger lacks,
however many paths hold that content, and joins the findings back to all
paths. Everything runs in built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.session import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of what it must hold."""

    kind: str
    version: int
    pattern: str
    #: Cheap pattern that every text with a finding matches.
    hint: str
    #: Group of the pattern whose length counts, and its least characters.
    group: int
    least: int


RULES = (
    Rule(
        "assign", 1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", 2, 12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{14}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", r"[0-9a-f]{16}", 0, 16),
)


def text_address(text: Column) -> Column:
    """Hex SHA-256 of the exact text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(rule: Rule) -> Column:
    """All matches of a rule in ``text``: lengths of the gap before, of the match and of what it holds.

    Splitting at the pattern gives the lengths between matches, so running
    sums give places in code points. The last entry has a gap only.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length).alias("whole"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.char_length).alias("held"),
    )
    entries = F.transform(
        found,
        lambda m, n: F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"),
            n.alias("n"), m["gap"].alias("gap"), m["whole"].alias("whole"), m["held"].alias("held"),
        ),
    )
    wanted = F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.hint)
    return F.when(wanted, entries).otherwise(F.slice(entries, 1, 0))


def scan_unseen(docs: DataFrame, rules: tuple[Rule, ...], ledger: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """Ledger rows for every pair of text and rule version that ``ledger`` lacks.

    Columns: ``sha``, ``kind``, ``version`` and ``spans`` (``start`` and
    ``end`` in code points, in order; empty for a clean text).
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("sha", text_address(F.col("text")))
    all_rules = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is None:
        texts = texts.withColumn("kinds", all_rules["kind"])
    else:
        pairs = texts.select("sha").distinct().select("sha", F.inline(all_rules))
        lacking = pairs.join(ledger.select("sha", "kind", "version"), ["sha", "kind", "version"], "left_anti")
        unseen = written(lacking.groupBy("sha").agg(F.collect_list("kind").alias("kinds")), "unseen-texts")
        texts = texts.join(unseen, "sha")
    # One copy of each text moves from each task, however many there are.
    blobs = texts.groupBy("sha").agg(F.first("text").alias("text"), F.first("kinds").alias("kinds"))
    scanned = written(
        blobs.select("sha", "kinds", F.concat(*[_matches(rule) for rule in rules]).alias("matches")), "scanned-texts"
    )
    so_far = Window.partitionBy("sha", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        scanned.select("sha", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("whole", F.lit(0))).over(so_far))
        .where("held >= least")
        .groupBy("sha", "kind")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("whole")).alias("start"), "end"))).alias("spans"))
    )
    done = scanned.select("sha", F.inline(F.filter(all_rules, lambda r: F.array_contains("kinds", r["kind"]))))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return done.join(found, ["sha", "kind"], "left").select("sha", "kind", "version", F.coalesce("spans", none).alias("spans"))


def update_ledger(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, append it, and return the ledger.

    The path need not exist. A run that failed before its append is repeated
    as a whole; appending the same rows twice does no harm, as
    ``secret_spans`` counts each pair once.
    """
    spark = docs.sparkSession
    try:
        ledger = spark.read.parquet(ledger_path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        ledger = None
    scan_unseen(docs, rules, ledger, text_col).write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def secret_spans(
    docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs`` with the findings that ``ledger`` has for its text.

    Columns: ``doc_id``, ``text_sha256`` and ``spans``, an array of ``start``,
    ``place`` (of the rule in ``rules``), ``kind`` and ``end``, in this order.
    Null texts count as empty and have no findings; repeated rows and null ids
    are each returned. Other columns are ignored.
    """
    places = F.array(*[F.lit(r.kind) for r in rules])
    current = reduce(Column.__or__, [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules])
    spans = (
        ledger.where(current)
        .select("sha", "kind", F.explode("spans").alias("span"))
        .groupBy("sha")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct(
                        F.col("span.start").alias("start"), F.array_position(places, F.col("kind")).alias("place"),
                        "kind", F.col("span.end").alias("end"),
                    )
                )
            ).alias("spans")
        )
    )
    # Written, so that the join below can split a text that very many paths hold.
    spans = written(spans, "secret-spans")
    paths = docs.select(F.col(id_col).alias("doc_id"), text_address(F.col(text_col)).alias("sha"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return paths.join(spans, "sha", "left").select(
        "doc_id", F.col("sha").alias("text_sha256"), F.coalesce("spans", none).alias("spans")
    )
