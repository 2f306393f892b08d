"""Column profiling with exact or sketch-based summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from assayer.functions.numeric import finite_or_null, or_default
from assayer.operators.distributions import category_counts, value_counts
from assayer.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def summarize(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact count, distinct count, mean, sample standard deviation, range and quartiles from value counts.

    Spark's ``percentile`` keeps all distinct values of a group in one buffer. Using cumulative counts instead
    means each quartile needs only the one or two rows that cover its rank.
    """
    value, n = col("value"), col("n")
    cumulative_counts = running_totals(counts, keys, ["value"], n="n", mass=value * n)
    mean = col("mass_total") / col("n_total")

    def quantile(probability: float) -> Column:
        rank = probability * (col("n_total") - 1)
        lower = F.min(when(col("n_through") > floor(rank), value))
        upper = F.min(when(col("n_through") > ceil(rank), value))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    has_variance = count("*") > 1
    sum_of_squares = when(
        has_variance, F.sum(n * (value - mean) * (value - mean))
    ).otherwise(0.0)
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(n).alias("value_count"),
        count("*").alias("unique_count"),
        when(has_variance, F.max(mean)).otherwise(F.min(value)).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_dev"),
        F.min(value).alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics over each column's finite values, including columns that have none."""
    features = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("feature")
    )
    statistics = summarize(value_counts(df, [], columns), ["feature"]).drop(
        "unique_count"
    )
    return features.join(statistics, "feature", "left").fillna(0, "value_count")


def column_profiles(
    df: DataFrame,
    group: Sequence[str],
    numerical_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Profile each column per group: type, null and distinct counts, and exact statistics for numerical columns."""
    keys = [*group, "feature"]
    statistics = summarize(value_counts(df, group, numerical_cols), keys)
    if categorical_cols:
        categorical_stats = (
            category_counts(df, group, categorical_cols)
            .groupBy(*keys)
            .agg(F.sum("n").alias("value_count"), count("*").alias("unique_count"))
        )
        statistics = statistics.unionByName(categorical_stats, allowMissingColumns=True)
    row_counts = (
        df.groupBy(*group)
        .count()
        .withColumn("feature", explode(lit([*numerical_cols, *categorical_cols])))
    )
    return row_counts.join(statistics, keys, "left").select(
        *group,
        col("feature").alias("feature_name"),
        when(col("feature").isin(*numerical_cols), "numerical")
        .otherwise("categorical")
        .alias("feature_type"),
        (col("count") - or_default("value_count", 0)).alias("null_count"),
        or_default("unique_count", 0).alias("unique_count"),
        *["mean_value", "median_value", "std_dev", "min_value", "max_value"],
    )


def sketch_profiles(
    df: DataFrame, group: Sequence[str], columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute exact count and range, and approximate quartiles and distinct count, per group and column.

    Columns with no finite values in a group are omitted. Runs in a single pass and shuffles only fixed-size
    sketches. The relative rank error of the quartiles is at most ``1 / accuracy``.
    """

    def profile_column(column: str) -> Column:
        value = finite_or_null(col(column).cast("double"))
        return struct(
            lit(column).alias("feature_name"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            percentile_approx(value, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            hll_sketch_estimate(
                hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 13)
            ).alias("unique"),
        )

    profiles = df.groupBy(*group).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return (
        profiles.select(*group, inline("profiles"))
        .filter(col("value_count") > 0)
        .select(
            *group,
            *["feature_name", "value_count", "min_value", "max_value"],
            *[col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)],
            col("unique").alias("unique_estimate"),
        )
    )
