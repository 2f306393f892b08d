"""Dataset registry lookups and content fingerprinting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    lit,
    sha2,
    xxhash64,
)

from assayer.operators.ordering import top_n_per_group
from assayer.operators.quality import normalise_for_comparison
from assayer.operators.skew import broadcast_if_small, skew_safe_join

LATEST = "latest"


def find_dataset_id(registry: DataFrame, name: str, version: str) -> int | None:
    """Return the ID of a dataset version, or None if it is not registered."""
    matches = registry.filter(
        (col("dataset_name") == name) & (col("dataset_version") == version)
    )
    row = matches.select("dataset_id").first()
    return row["dataset_id"] if row else None


def is_in_dataset(dataset_id: int | None) -> Column:
    """Return a filter for the dataset's samples. Comparing with a literal enables predicate pushdown."""
    return lit(False) if dataset_id is None else col("dataset_id") == dataset_id


def resolve_versions(registry: DataFrame, version: str = LATEST) -> DataFrame:
    """Return each dataset's registry row for ``version``. The latest is chosen by creation time, not version number."""
    if version != LATEST:
        return registry.filter(col("dataset_version") == version)
    return top_n_per_group(
        registry, ["dataset_name"], [desc_nulls_last("created_at"), desc("dataset_id")]
    )


def scan_version(
    samples: DataFrame, registry: DataFrame, version: str = LATEST
) -> DataFrame:
    """Return the samples for the given version of every dataset, with the dataset name and version added."""
    versions = resolve_versions(registry, version).select(
        "dataset_id", "dataset_name", "dataset_version"
    )
    return samples.join(broadcast_if_small(versions), "dataset_id")


def fingerprint(df: DataFrame, columns: Sequence[str], hashes: int = 3) -> Column:
    """Build an aggregate expression that hashes the rows as a multiset.

    Independent 64-bit row hashes are summed, which is order-independent and allows map-side partial aggregation.
    """
    # Spark's hash skips nulls, so prefix each value with a null indicator.
    hash_inputs = [
        part
        for column in normalise_for_comparison(df, columns)
        for part in (column.isNull(), column)
    ]
    hash_sums = [
        F.sum(xxhash64(lit(salt), *hash_inputs).cast("decimal(28, 0)"))
        for salt in range(hashes)
    ]
    return sha2(concat_ws(":", count("*"), *hash_sums), 256)


def content_fingerprints(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count``, ``fingerprint`` and ``same_as`` (the lowest group key with equal content)."""
    fingerprints = df.groupBy(group_col).agg(
        count("*").alias("row_count"), fingerprint(df, columns).alias("fingerprint")
    )
    canonical_groups = fingerprints.groupBy("fingerprint").agg(
        F.min(group_col).alias("same_as")
    )
    return skew_safe_join(fingerprints, canonical_groups, "fingerprint").select(
        group_col, "row_count", "fingerprint", "same_as"
    )
