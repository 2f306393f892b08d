"""Queries that run each operator on its full table with production settings and report comparable digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from assayer.llm import bpe, chat, secrets, simhash, toxicity_training, warc
from assayer.llm.decontamination import Benchmark
from assayer.llm.language import LanguageIdentifier
from assayer.llm.neighbours import VectorIndex, select_valid_vectors
from assayer.llm.repeats import remove_repeats
from assayer.llm.toxicity import ToxicityModel
from assayer.operators.skew import skew_safe_join, ensure_parallelism
from assayer.session import configure_session
from assayer.sources.scratch import new_scratch_path, materialize
from assayer.spec import AS_OF

TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _load_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load document ids and texts, repartitioning if there are too few files to use all cores."""
    return ensure_parallelism(
        table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE ranks from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the stored documents and labels, holding out a third for evaluation."""
    labels = table(spark, data_dir, "labels").where(~_in_fold(3, 1))
    return toxicity_training.fit(table(spark, data_dir, "documents"), labels)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.encode(
        _load_texts(spark, data_dir),
        vocabulary(tokenizer_dir),
        packed=True,
        round_trip=True,
    ).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.near_duplicate_groups(
        _load_texts(spark, data_dir), shingle=4, distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top k neighbours by inner product for each embedding whose id is divisible by ``every``."""
    index = VectorIndex.build(
        materialize(select_valid_vectors(table(spark, data_dir, "embeddings")))
    )
    return index.search(index.rows.where(col("id") % every == 0), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models trained on 80% of the documents."""
    docs = _load_texts(spark, data_dir, "lang").withColumn("held_out", _in_fold(5, 0))
    return (
        LanguageIdentifier.fit(docs.where("NOT held_out"))
        .identify(docs)
        .drop("text", "lang")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    scored = train_toxicity_model(spark, data_dir).score(_load_texts(spark, data_dir))
    return scored.select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the strong findings, and the spans of all findings."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secrets.find_secrets(documents, rules=secrets.REPORT_RULES)

    def format_findings(findings: Column | str) -> Column:
        formatted = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *[count_findings(rule.kind) for rule in secrets.RULES if not rule.weak],
        sha2(format_findings(F.filter("findings", lambda x: ~x["weak"])), 256).alias(
            "base_sha256"
        ),
        format_findings("findings").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Write all pages to WARC and read them back. Revisits get the payload size and digest of the original response."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_pages(table(spark, data_dir, "pages"), folder, as_of)
    get_field = col("fields").getItem
    records = materialize(
        warc.read_records(spark, folder).select(
            get_field("warc-record-id").alias("record"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-refers-to").alias("original"),
            length("payload").cast("bigint").alias("payload_bytes"),
            warc.payload_digest(col("payload")).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.where("original IS NULL")
    originals = responses.select(
        col("record").alias("original"), *payload_cols
    ).distinct()
    revisits = skew_safe_join(
        records.where("original IS NOT NULL").drop(*payload_cols),
        originals,
        "original",
        "left",
    )
    page_id = warc.extract_page_key(col("record"))
    refers_to = warc.extract_page_key(col("original"))
    return responses.unionByName(revisits).select(
        page_id.alias("page_id"),
        *payload_cols,
        "record_type",
        refers_to.alias("refers_to"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matched benchmark items."""
    benchmark = Benchmark(table(spark, data_dir, "benchmark"), window=10)
    return benchmark.overlaps(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines and passages removed, along with the removed spans."""
    docs = _load_texts(spark, data_dir).withColumn("before", length("text"))
    removed_chars = coalesce(col("before") - length("text"), lit(0)).cast("bigint")
    repeats_passage = array_contains("removed.whole_line", False).alias(
        "repeats_a_passage"
    )
    return remove_repeats(docs).select(
        "doc_id",
        "text",
        repeats_passage,
        removed_chars.alias("removed_chars"),
        "removed",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as segments with loss flags, and report whether its turns are in order."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format the conversations, then hash the turns and the loss-flagged text parsed back from the output.

    Single-part conversations are hashed with built-in functions, without a further shuffle. Spark has no incremental
    SHA-256, so multi-part conversations are sorted and streamed through Python's hashlib one batch at a time.
    """
    parsed = chat.format_conversations(turns, template).withColumn(
        "turns", template.parse(col("formatted"))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_texts = transform(
        F.filter("segments", lambda x: x["loss"]),
        lambda x: template.unescape(x["text"]),
    )
    concatenated = parsed.withColumns(
        {"lines": array_join(lines, ""), "learnt": array_join(loss_texts, "")}
    )
    digest_exprs = {
        name: expr(f"IF(n_parts = 1, sha2({name}, 256), {name})")
        for name in ("lines", "learnt")
    }
    parts = concatenated.withColumn("loss_chars", length("learnt")).withColumns(
        digest_exprs
    )
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": col("loss_chars"),
        "formatted_chars": length("formatted"),
    }
    columns = [
        "conv_id",
        "n_turns",
        "lines",
        "loss_chars",
        "learnt",
        "formatted_chars",
        "in_order",
        "complete",
    ]
    with_sizes = parts.withColumns(
        {name: size.cast("bigint") for name, size in sizes.items()}
    )
    materialized = materialize(with_sizes.select(*columns, "part", "piece", "n_parts"))
    report = materialized.where("n_parts = 1").select(*columns)
    multipart = materialized.where("n_parts > 1")
    if not multipart.isEmpty():
        ordered = multipart.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("part"), "piece"
        )
        report = report.union(
            _streamed_digests(ordered.select(*columns), list(digest_exprs), list(sizes))
        )
    return report.withColumnsRenamed({"lines": "turns_sha256", "learnt": "loss_sha256"})


def _streamed_digests(
    parts: DataFrame, text_cols: list[str], size_cols: list[str]
) -> DataFrame:
    """Aggregate consecutive parts with the same ``conv_id``, hashing ``text_cols`` and summing ``size_cols``."""

    def aggregate_parts(conv_parts: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in text_cols}
        sums = dict.fromkeys(size_cols, 0)
        for part in conv_parts:
            for name in text_cols:
                hashers[name].update(part[name].encode())
            for name in size_cols:
                sums[name] += part[name]
        return (
            part | sums | {name: hasher.hexdigest() for name, hasher in hashers.items()}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for results in batched(
            (
                aggregate_parts(group)
                for _, group in groupby(rows, lambda row: row["conv_id"])
            ),
            1000,
        ):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    schema = to_arrow_schema(parts.schema)
    return parts.mapInArrow(process_partition, parts.schema)
