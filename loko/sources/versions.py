"""Written tables that are replaced in one step.

A table has one lasting folder. Each write puts its rows into a new
``rows/version=<id>`` folder; publishing then adds one small file below
``commits`` that names the versions readers take. Until that file appears,
readers see the table as it was, so a write that stops half-way loses
nothing. Readers open the newest of these files only, found by the number in
its folder's name, so a long history costs them nothing. Rows that are no longer current stay on disk, where running queries
may still read them; remove their folders when no reader is left. One writer
at a time may publish to a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "base STRING, moved MAP<STRING, STRING>, source STRING"


class Commit(NamedTuple):
    """What readers take: the rows of version ``base``, except for the parts in
    ``moved``, which they take from the version named there. ``source`` tells
    which input the table was made from."""

    number: int
    base: str
    moved: dict[str, str]
    source: str


def current(spark: SparkSession, path: str) -> Commit | None:
    """The last commit of the table at ``path``; ``None`` before the first."""
    try:
        files = spark.read.format("binaryFile").load(os.path.join(path, "commits"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if "number" not in files.columns:
        return None  # a first publication stopped before its commit
    # Spark lists the files for this and does not read them.
    newest = files.agg(F.max("number").alias("number"), F.max_by("path", "number").alias("path")).first()
    if newest["path"] is None:
        return None
    last = spark.read.schema(COMMIT).json(newest["path"]).first()
    return Commit(newest["number"], last["base"], last["moved"] or {}, last["source"] or "")


def commit(
    spark: SparkSession, path: str, base: str, moved: dict[str, str] | None = None, source: str = ""
) -> None:
    """Make ``base``, with the parts in ``moved``, what readers of ``path`` take."""
    before = current(spark, path)
    number = 0 if before is None else before.number + 1
    # One row is one file, which appears whole or not at all.
    row = spark.createDataFrame([(base, moved or {}, source)], COMMIT).coalesce(1)
    row.write.mode("append").json(os.path.join(path, "commits", f"number={number}"))


def version_folder(path: str, version: str) -> str:
    return os.path.join(path, "rows", f"version={version}")


def new_version() -> str:
    return f"v{uuid.uuid4().hex[:16]}"


#: Files that a task keeps open side by side when rows are dealt to folders by one column.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version that no reader sees yet; return its id.

    Folders by a single column are few (one per variable), so a task fills them
    side by side instead of sorting its rows first.
    """
    version = new_version()
    with _open_files(df.sparkSession, 8 if len(partition_by) == 1 else 0):
        df.write.partitionBy(*partition_by).parquet(version_folder(path, version))
    return version


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), source: str = "") -> None:
    """Write ``df`` and make it the whole table at ``path``."""
    commit(df.sparkSession, path, write_version(df, path, partition_by), source=source)


def read_table_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table last published to ``path`` by ``replace_table``."""
    last = current(spark, path)
    if last is None:
        raise FileNotFoundError(f"no table was published to {path}")
    return spark.read.schema(schema).parquet(version_folder(path, last.base))
