"""Row numbers, running totals and top-N queries that avoid shuffling a whole table or group to one task.

A window function sorts each group in a single task. Here the rows are range-partitioned into similarly sized
partitions regardless of group skew. Windows run within each partition, and per-partition aggregates propagate
totals across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from assayer.functions.numeric import or_default
from assayer.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def range_partition(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by ``group`` and ``order`` and tag each with its partition ID.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = rows.repartitionByRange(*group, *order).sortWithinPartitions(*order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    /,
    **amounts: Column | str,
) -> DataFrame:
    """Add the inclusive cumulative sum ``<name>_through`` and the group total ``<name>_total`` for each amount.

    ``order`` must be unique within a group, and group columns must not be null. If the input comes from
    ``range_partition`` with the same group and order, its partitions are reused.
    """
    if SLICE_COLUMN not in rows.columns:
        rows = range_partition(rows, group, order)
    # Each partition was materialized as one file and is processed by one task.
    partition_keys = [*group, SLICE_COLUMN]
    num_partitions = max(len(rows.inputFiles()), 1)
    sums = _window_sums(partition_keys, order, amounts)
    totals = rows.repartitionById(num_partitions, SLICE_COLUMN).withColumns(sums)
    if num_partitions > 1:
        with_offsets = totals.join(
            broadcast(_cross_partition_sums(rows, group, amounts)),
            partition_keys,
            "left",
        )
        adjusted_sums = [
            (col(name) + or_default(f"_{name}", 0)).alias(name) for name in sums
        ]
        totals = with_offsets.select(*rows.columns, *adjusted_sums)
    return totals.drop(SLICE_COLUMN)


def running_totals_of_small_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    /,
    **amounts: Column | str,
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups known to fit in a single task."""
    return rows.withColumns(_window_sums(group, order, amounts))


def _window_sums(
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
) -> dict[str, Column]:
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(amounts[name]).over(frame)
        for name in amounts
        for suffix, frame in frames.items()
    }


def _cross_partition_sums(
    rows: DataFrame, group: Sequence[str], amounts: Mapping[str, Column | str]
) -> DataFrame:
    """Compute the offsets that other partitions contribute to a group's sums in each partition.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    subtotals = rows.groupBy(*group, SLICE_COLUMN).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = [
        (total - col(name)).alias(f"_{column}")
        for name in amounts
        for column, total in _window_sums(group, [SLICE_COLUMN], {name: name}).items()
    ]
    partition_count = count("*").over(Window.partitionBy(*group))
    return subtotals.select(
        *group, SLICE_COLUMN, *offsets, partition_count.alias("_reach")
    ).filter(col("_reach") > 1)


def running_max(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum value over the group's preceding rows. Group columns must not be null.

    Passing a struct that starts with the sort keys forward-fills the latest non-null value, as in an as-of join.
    """
    partitioned = range_partition(rows, group, order)
    partition_keys = [*group, SLICE_COLUMN]
    num_partitions = max(len(partitioned.inputFiles()), 1)

    def preceding_window(
        keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    result = partitioned.repartitionById(num_partitions, SLICE_COLUMN).withColumn(
        output_col, F.max(value_col).over(preceding_window(partition_keys, order))
    )
    if num_partitions > 1:
        partition_max = partitioned.groupBy(*partition_keys).agg(
            F.max(value_col).alias("_own")
        )
        # Only the first group in a partition can have rows in earlier partitions.
        preceding_max = partition_max.select(
            *partition_keys,
            F.max("_own")
            .over(preceding_window(group, [SLICE_COLUMN]))
            .alias("_earlier"),
        ).dropna()
        result = result.join(
            broadcast(preceding_max), partition_keys, "left"
        ).withColumn(output_col, greatest(output_col, "_earlier"))
    return result.select(*rows.columns, output_col)


def with_rank_counts(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``lower`` and ``higher``, the number of rows in the group with a lower and a higher value.

    ``value_col`` must not contain nulls.
    """
    cumulative_counts = running_totals(
        rows.groupBy(*group, value_col).count(), group, [value_col], n="count"
    )
    lower = col("n_through") - col("count")
    higher = col("n_total") - col("n_through")
    rank_counts = cumulative_counts.select(
        *group, value_col, lower.alias("lower"), higher.alias("higher")
    )
    return rows.join(rank_counts, [*group, value_col]).select(
        *rows.columns, "lower", "higher"
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in the given order with one shuffle. Return the result and its row count."""
    indexed = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
            }
        )
    )
    partition_sizes = dict(indexed.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        col(SLICE_COLUMN)
    ]
    return indexed.withColumn(output_col, col(output_col) + offset).drop(
        SLICE_COLUMN
    ), sum(partition_sizes.values())


def with_sequential_ids(
    rows: DataFrame, order: Sequence[str], existing: DataFrame, id_col: str
) -> DataFrame:
    """Assign consecutive IDs in the given order, starting after the maximum ``id_col`` in ``existing``."""
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    numbered, _ = with_global_row_number(rows, order, id_col)
    return numbered.withColumn(id_col, col(id_col) + max_id)


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    output_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``output_col`` if given.

    Spark pushes a small window group limit down to each map task, so skewed groups are pruned before the shuffle.
    """
    rank_col = output_col or "_place"
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit).drop("_place")
