"""Exact duplicates of texts, with frequent texts kept out of the shuffle.

A Misra-Gries summary names the digests that may be frequent. Their groups
are counted exactly with partial sums and the results, one small row per
frequent digest, are broadcast, so however many copies a text has, none of
them moves. All other digests, none of which is frequent, are grouped and
joined by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.llm.tables import keep_rows, lower_ascii
from loko.session import written

#: Share of all rows from which on a text counts as frequent. There are at
#: most ``1 / FREQUENT`` such texts, which bounds what is broadcast.
FREQUENT = 0.001


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z in lower case; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: float = FREQUENT
) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it is in.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Other columns of ``docs``
    are ignored. Null texts are empty texts. A null id never wins over
    another id; a group of null ids only has ``keep_id`` null and ``kept``
    true. Repeated rows with one id and text are each returned, and each
    counts in ``group_size``. An empty table gives an empty result.
    """
    digests = written(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")), "digests"
    )
    found = digests.stat.freqItems(["text_sha256"], frequent)
    candidates = found.select(F.explode(F.col(found.columns[0])).alias("text_sha256"))

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    # At most 1 / frequent rows, by the bound of the summary.
    heavy = written(winners(digests.join(F.broadcast(candidates), "text_sha256", "left_semi")), "frequent-texts")
    marked = digests.join(F.broadcast(heavy), "text_sha256", "left")
    rest = marked.where(F.col("group_size").isNull()).select("doc_id", "text_sha256")
    ordinary = rest.join(winners(rest), "text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    both = marked.where(F.col("group_size").isNotNull()).select(columns).unionByName(ordinary.select(columns))
    return both.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one of the largest id."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, kept, {"doc_id": F.col(id_col), "text_sha256": text_digest(F.col(text_col))})
