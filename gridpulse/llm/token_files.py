"""Token ids as Parquet files that can be read selectively.

Ids are a list column of 32-bit integers, dictionary-encoded while a row group has few
distinct ids and delta-encoded beyond that. Rows are sorted by document, so the minima and
maxima in footers and page indexes let a reader skip row groups and pages. Counts and other
columns lie apart from the ids and can be read without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.tokens import encoder, with_end
from gridpulse.llm.words import slices

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary grows too large
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every whole text (null: empty), closed by ``end_id``, in order of ``doc_id``.

    Columns: ``range`` (files follow each other by it), ``doc_id``, ``n_tokens`` and ``tokens``.
    Rows that repeat a ``doc_id`` are written each. ``path`` must not exist.
    """
    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for some in slices(batch["text"]):
                ids, bounds = with_end(*encoder(tokenizer_file).encode(some), end_id)
                part = batch.slice(some.first, len(some))
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["range"], part["doc_id"], pa.array(np.diff(bounds)), tokens], names=["range", "doc_id", "n_tokens", "tokens"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select(F.spark_partition_id().alias("range"), "doc_id", "text").mapInArrow(
        encode, "range int, doc_id long, n_tokens long, tokens array<int>"
    )
    encoded.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; select only the columns needed, and filter by ``doc_id`` to skip pages."""
    return spark.read.schema("range int, doc_id long, n_tokens long, tokens array<int>").parquet(path)


def token_positions(files: DataFrame) -> DataFrame:
    """Where each document's ids start in the whole stream, with their count and CRC-32.

    Sums run within each range of files; only one total for each range is gathered.
    """
    def checksums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            tokens = batch["tokens"]
            ids, bounds = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["range"], batch["doc_id"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())], names=["range", "doc_id", "n_tokens", "ids_crc32"])

    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = files.groupBy("range").agg(F.sum("n_tokens").alias("n_tokens"))
    bases = totals.select("range", before(Window.orderBy("range")).alias("base"))
    rows = files.select("range", "doc_id", "tokens").mapInArrow(checksums, "range int, doc_id long, n_tokens long, ids_crc32 long")
    rows = rows.withColumn("within", before(Window.partitionBy("range").orderBy("doc_id")))
    return rows.join(bases, "range").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
