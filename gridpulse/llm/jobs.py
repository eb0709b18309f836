"""Ready-made jobs over a folder of corpus tables, one per operator.

Every job takes ``(spark, source_dir)``, reads whole tables and returns a DataFrame. The
folder that holds the tokenizer files is named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import (
    decontamination, jaccard_join, lattice_dedup, main_text, mixing, packing, quality, substring_dedup, token_files, toxicity,
    url_rules,
)
from gridpulse.llm.labels import held_out
from gridpulse.llm.session import shared_folder, ship_package


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and report from them where each document lies."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats 35 words or more found elsewhere, and a digest of the rest."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return substring_dedup.kept_words_digest(substring_dedup.cut_repeats(documents))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = decontamination.find_benchmark(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"),
    )


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters or more."""
    return jaccard_join.near_copies(_table(spark, source_dir, "documents"))


def _judged(scored: DataFrame, limit: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones that are not held out."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.fit(documents, labels)
    return _judged(documents.select("doc_id", toxicity.toxicity("text", model).alias("score")), 0.5)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones that are not held out."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return _judged(quality.with_quality(documents.select("doc_id", "text"), quality.fit(documents, labels)), 0.3)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URLs."""
    return url_rules.judge_urls(_table(spark, source_dir, "pages"))


def near_copy_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return lattice_dedup.link_vectors(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    pages = main_text.extract_main_text(_table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken where sources are mixed to target weights."""
    return mixing.mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("source")
