"""Token ids in Parquet files that allow selective reads.

One row per document in ascending id order, with the ids as a list column.
Ids are dictionary-encoded, which packs them to the bits that the vocabulary
in use needs; long runs of other numbers are delta-encoded. Row groups and
pages have set sizes and page indexes, so a reader can take a few documents,
or the small columns alone, without reading the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loko.llm.tokenizing import text_encoder
from loko.session import written

FILE_FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
}


def write_token_files(
    docs: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder``.

    ``definition`` is the content of a byte-level tokenizer's file. Columns
    written: ``doc_id``, ``position`` (ascending with the row order: file
    number times 2**33 plus row), ``n_tokens`` and ``ids``. Null and empty texts have
    the end id only. Null ids come first; repeated rows are each written.
    Other columns of ``docs`` are ignored; an empty table writes no rows.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = text_encoder(definition), end_id.to_bytes(4, "little")
        for batch in texts:
            ids = [encoder.encode(text.as_py()) + end for text in batch]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.ListArray.from_arrays(pa.array(offsets), values)

    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    (
        ordered.select("doc_id", encode("text").alias("ids"))
        .select("doc_id", F.monotonically_increasing_id().alias("position"), F.size("ids").alias("n_tokens"), "ids")
        .write.options(**FILE_FORMAT)
        .parquet(folder)
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list's ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            values, ends = np.asarray(batch.values, dtype="<i4"), batch.offsets.to_pylist()
            yield pa.array([crc32(values[i:j]) for i, j in zip(ends, ends[1:])], pa.int64())

    return checksums(ids)


def token_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.parquet(folder)
    rows = written(
        files.select(
            "doc_id", "position", F.size("ids").cast("long").alias("n_tokens"), ids_crc32(F.col("ids")).alias("ids_crc32"),
            F.shiftright("position", 33).alias("file"),
        ),
        "token-rows",
    )
    # One row per file, then a running sum inside each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(offsets, "file")
        .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )
