"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a session, the previous stage's output and the table directory. All but the last preserve the input
columns. Null and empty texts pass the filters and are treated as duplicates of one another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from assayer.llm import bpe, queries
from assayer.llm.decontamination import Benchmark
from assayer.llm.secrets import redact_secrets
from assayer.llm.simhash import drop_near_duplicates
from assayer.llm.texts import unwrap_rows, sanitize_text
from assayer.operators.skew import ensure_parallelism
from assayer.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the stored labels and drop the documents it flags."""
    return queries.train_toxicity_model(spark, sf_dir).keep_clean(
        ensure_parallelism(docs), queries.TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove word 10-grams that match a benchmark item, and drop documents that consist mostly of such matches."""
    return _apply_text_transform(
        docs,
        Benchmark(queries.table(spark, sf_dir, "benchmark"), window=10).decontaminate,
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return _apply_text_transform(docs, redact_secrets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether decoding reproduces the text."""
    return bpe.encode(
        ensure_parallelism(docs.select("doc_id", "text")),
        queries.vocabulary(),
        round_trip=True,
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars``, if present, for rows whose text changed."""
    transformed_df = transform(docs.select(struct("*").alias("row"), "text"))
    if "n_chars" not in docs.columns:
        return unwrap_rows(transformed_df, "text")
    return unwrap_rows(
        transformed_df,
        "text",
        n_chars=expr("IF(text <=> row.text, row.n_chars, length(text))"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", cut_benchmark),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each result is written as Parquet, so a failure recomputes at most one stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
