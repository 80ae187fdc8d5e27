"""The corpus operators over whole tables, with production settings.

Each function takes the session and the folder of tables and returns one
result, with digests in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loko.llm.exact_dedup import duplicate_groups
from loko.llm.language_id import identify_language, learn_languages
from loko.llm.mixing import mix_sources
from loko.llm.neighbours import nearest_neighbours, usable_vectors
from loko.llm.packing import pack_documents
from loko.llm.page_text import page_text
from loko.llm.quality import learn_quality, quality
from loko.llm.secret_scan import RULES, secret_spans, update_ledger
from loko.llm.simhash import near_duplicate_groups
from loko.llm.token_files import token_starts, write_token_files
from loko.llm.tokenizing import default_folder, read_definition
from loko.llm.toxicity import Params, learn_toxicity, toxicity
from loko.session import fresh_folder

TOKENIZER = "byte_bpe_50k.json"
#: Weights of the sources in order, and words of the mix per word of the corpus.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5
SHINGLE_WORDS, RADIUS_BITS = 3, 2
SEQUENCE_TOKENS = 2048
#: Score from which on a document counts as toxic.
TOXIC = 0.3
#: Score from which on a document counts as good.
GOOD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return read_definition(os.path.join(default_folder(), TOKENIZER))


def _fold(parts: int) -> Column:
    """The part of ``parts`` that a document's id falls in."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the row that stays."""
    return duplicate_groups(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    mix = mix_sources(_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and index what the files hold."""
    folder = fresh_folder(spark, "token-ids")
    write_token_files(_table(spark, tables_dir, "documents"), _tokenizer(), 2, folder)
    return token_starts(spark, folder)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id, searched among all."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and component of near-duplicates."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), SHINGLE_WORDS, RADIUS_BITS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    trees = learn_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger begun for this run."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_spans(docs, update_ledger(docs, fresh_folder(spark, "secret-ledger")))
    named = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    listed = found.withColumn("listed", F.array_join(named, ","))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return listed.select(
        "doc_id", *[count(rule.kind) for rule in RULES], F.sha2(F.col("listed").cast("binary"), 256).alias("base_sha256"), F.col("listed").alias("spans")
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> Params:
    """The network trained on three quarters of the labelled documents."""
    labels = _table(spark, tables_dir, "labels").where(_fold(4) != 2)
    return learn_toxicity(_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the documents is held out from learning."""
    params = toxicity_model(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), toxicity(F.col("text"), params).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return piece_digests(pack_documents(_table(spark, tables_dir, "documents"), _tokenizer(), 1, SEQUENCE_TOKENS))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with length and checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    forest = learn_quality(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
