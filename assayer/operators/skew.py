"""Join and partitioning helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from assayer.sources.scratch import materialize

BROADCAST_ROWS = 100_000

_BUCKETS_PER_PARTITION = 4


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A lookup table just aggregated by the join key does not, so the hot key would go to a single task. Rebalancing
    the table re-enables the split and gives Spark its actual size, so it can be broadcast when small enough.
    """
    return df.join(
        lookup_df.hint("rebalance"),
        on if isinstance(on, str | Column) else list(on),
        how,
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow table and mark it for broadcast if it has at most ``limit`` rows.

    Broadcasting avoids shuffling the other side of a join. Larger tables fall back to a regular shuffle join.
    """
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def with_group_details(
    df: DataFrame, lookup_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join a narrow per-group lookup table. If ``group_cols`` is empty, all rows form one group."""
    if group_cols:
        return df.join(broadcast_if_small(lookup_df), list(group_cols), "left")
    lookup_row = lookup_df.first()
    return df.withColumns(
        {
            name: lit(lookup_row and lookup_row[name]).cast(dtype)
            for name, dtype in lookup_df.dtypes
        }
    )


def maybe_hot(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching every key large enough to skew a shuffle partition, with few false positives.

    Rows are counted by hash bucket, so the data shuffled and collected is bounded by the number of partitions.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*key_cols), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    mean_size = sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * mean_size]
    )


def ensure_parallelism(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the input is streaming or has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores, *partition_cols)
