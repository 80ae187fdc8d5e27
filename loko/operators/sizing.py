"""Size-checked broadcasting, and shuffles into tasks of a steady size.

A join side is broadcast only after counting it: below the row limit every
executor gets a copy and the large side is joined without a shuffle; above it
the join falls back to a shuffled join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loko.session import broadcast_row_limit, written


def small_side(
    df: DataFrame, limit: int | None = None, derived: bool = False, rows_at_most: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``.

    ``rows_at_most`` is a known upper bound on the rows of ``df`` (say, one
    row per file of a table already counted); when given, ``df`` itself is
    not counted, so a side derived from large data is not computed twice.
    A ``derived`` side is written to the shared work folder first, so counting
    it does not make the join compute it a second time.
    """
    if limit is None:
        limit = broadcast_row_limit(df.sparkSession)
    if rows_at_most is not None:
        return F.broadcast(df) if rows_at_most <= limit else df
    if derived:
        df = written(df, "join-side")
    # Counting stops early: only whether the limit is passed matters.
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df


#: Rows that one task of a shuffle should hold, a few hundred MB while they are grouped and sorted.
ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, columns: list[Column], rows: int = 0) -> DataFrame:
    """``df`` shuffled by ``columns``, into more tasks the more ``rows`` there are.

    Grouping and sorting by these and further columns then needs no other
    shuffle. Without ``rows`` there are as many tasks as the session's shuffles have.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-rows // ROWS_PER_TASK)), *columns)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where nulls match each other (``<=>``), keeping one copy of each key.

    Spark still plans ``<=>`` keys as an equi-join, hashed or broadcast.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
