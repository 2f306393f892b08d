"""Helpers for building and checking small test corpora. All texts here are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from assayer.sources.scratch import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "1234 !?",
    "é",
    "İstanbul ǅ ẞ",
    "🙂 a\u0301 中文\u00a0x",
    "one two",
    "x" * 20_000,
]
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "root",
    "first",
    "found",
    "scan",
    "doc",
    "units",
    "length",
    "a.b",
)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def conflicting_columns_preserved(rows: Iterable[Row]) -> bool:
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def in_order(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgkmnpvz", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
