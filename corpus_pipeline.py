"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and applies one corpus operator.
All but the last return documents with all their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loko.llm import queries
from loko.llm.exact_dedup import drop_exact_duplicates
from loko.llm.mixing import take_mix
from loko.llm.packing import pack_documents
from loko.llm.simhash import drop_near_duplicates
from loko.llm.tokenizing import default_folder, read_definition
from loko.llm.toxicity import toxicity
from loko.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    score = toxicity(F.col("text"), queries.toxicity_model(spark, sf_dir))
    return docs.where(score < queries.TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RADIUS_BITS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix: every document as often as it is taken."""
    return take_mix(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of packed training sequences."""
    definition = read_definition(f"{default_folder()}/{queries.TOKENIZER}")
    return queries.piece_digests(pack_documents(docs, definition, 1, queries.SEQUENCE_TOKENS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
