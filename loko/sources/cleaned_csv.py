"""The cleaned readings as CSV tables: one per variable, and all in one wide table.

These are the files that people open in a spreadsheet or load elsewhere. Each is
an export of its own (see ``loko.sources.store.write_clean_csv``), replaced
whole by the next one from any process.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loko.operators.stacking import MEASURES, union_variables
from loko.sources.store import read_clean_csv, write_clean_csv

#: Columns of each table.
CLEANED_TABLES = {
    "oxygen_joined": ["date_time_hst", "oxygen", "site"],
    "pH_joined": ["date_time_hst", "pH", "site"],
    "temp_joined": ["date_time_hst", "temperature", "site", "site_specific"],
    "master_data": ["date_time_hst", "oxygen", "site", "pH", "temperature", "site_specific"],
}
COLUMN_TYPES = {"date_time_hst": T.TimestampNTZType(), "site": T.StringType(), "site_specific": T.StringType()} | {
    m: T.DoubleType() for m in MEASURES
}


def _variables(name: str) -> list[str]:
    return [c for c in CLEANED_TABLES[name] if c in MEASURES]


def export_cleaned_tables(stacked: DataFrame, folder: str) -> None:
    """Write the four tables of ``stacked`` readings below ``folder``; repeated rows stay."""
    for name, columns in CLEANED_TABLES.items():
        rows = stacked.where(F.col("variable").isin(_variables(name)))
        write_clean_csv(union_variables(rows).select(*columns), os.path.join(folder, name))


def read_cleaned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the four tables with the name of its ``file``; columns that a table lacks are null."""
    parts = []
    for name, columns in CLEANED_TABLES.items():
        schema = T.StructType([T.StructField(c, COLUMN_TYPES[c]) for c in columns])
        table = read_clean_csv(spark, os.path.join(folder, name), schema)
        parts.append(table.select(F.lit(name).alias("file"), *[
            (F.col(c) if c in columns else F.lit(None).cast(kind)).alias(c) for c, kind in COLUMN_TYPES.items()
        ]))
    return reduce(DataFrame.unionByName, parts)
