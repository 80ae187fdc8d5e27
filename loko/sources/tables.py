"""Reading the project tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loko import schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    A declared schema keeps types fixed whatever the files say and lets the
    scan prune columns and push filters without inferring anything.
    """
    path = os.path.join(folder, f"{name}.parquet")
    declared = schema.TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(path)


def tables_state(spark: SparkSession, folder: str, *names: str) -> str:
    """A text that changes when a file of the named tables does.

    Spark lists the files with their sizes and times; their content is not read.
    """
    paths = [os.path.join(folder, f"{name}.parquet") for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}:{row[1]}"


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).deployments``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schema.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
