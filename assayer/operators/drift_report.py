"""Drift detection between two very large tables: reports with per-column test selection, and a one-pass KS estimate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from assayer.functions.numeric import finite_or_null
from assayer.functions.tails import kolmogorov_tail
from assayer.operators.category_drift import CategoryComparison, proportion_test
from assayer.operators.distributions import category_counts, value_counts
from assayer.operators.drift import (
    BINS,
    DISTANCE_THRESHOLD,
    SIDES,
    SIGNIFICANCE,
    normalise_distance,
    inner_edges,
    population_stability_index,
)
from assayer.operators.group_drift import GROUP_ROWS
from assayer.operators.ordering import running_totals, running_totals_of_small_groups
from assayer.operators.skew import broadcast_if_small, ensure_parallelism
from assayer.sources.scratch import run_concurrently, literal_table, materialize

# Above this baseline size, significance tests flag negligible shifts, so distance metrics are used instead.
SMALL_BASE_THRESHOLD = 1000
# Numeric columns with at most this many distinct values are treated as categorical.
LOW_CARDINALITY_THRESHOLD = 5
DRIFT_SHARE_THRESHOLD = 0.5

_TEST_RESULT_SCHEMA = "n_base bigint, n_current bigint, test string, statistic double, drift_detected boolean"
_DATASET_DRIFT_SCHEMA = "drift_share double, dataset_drift boolean"
_COLUMN_REPORT_SCHEMA = (
    f"feature string, {_TEST_RESULT_SCHEMA}, {_DATASET_DRIFT_SCHEMA}"
)
_TABLE_REPORT_SCHEMA = f"column_name string, status string, {_TEST_RESULT_SCHEMA}, ks_statistic double, psi double, {_DATASET_DRIFT_SCHEMA}"


def choose_test(is_numeric: bool, distinct_count: int, n_base: int) -> str:
    is_continuous = is_numeric and distinct_count > LOW_CARDINALITY_THRESHOLD
    if n_base > SMALL_BASE_THRESHOLD:
        return "wasserstein" if is_continuous else "jensen_shannon"
    if distinct_count <= 2:
        return "proportion"
    return "ks" if is_continuous else "chi_square"


def column_report(
    df: DataFrame,
    is_base: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Report the selected test and its result for each column with values on both sides, plus the overall drift share.

    Only one summary row per column is collected to the driver.
    """
    results, dataset_summary = _compute_drift_results(
        df.withColumn("is_base", is_base), numeric_cols, categorical_cols
    )
    return literal_table(
        df.sparkSession,
        [result | dataset_summary for result in results],
        _COLUMN_REPORT_SCHEMA,
    )


def table_report(base: DataFrame, current: DataFrame) -> DataFrame:
    """Build a report like ``column_report`` for any two tables, with a row and ``status`` for every column in either.

    Columns are matched by exact name, and tested if both are numeric, both string or both boolean. Results for numeric
    columns also include the Kolmogorov-Smirnov statistic and PSI.
    """
    type_families = [
        {field.name: _type_family(field.dataType) for field in df.schema}
        for df in (base, current)
    ]
    # Use generated aliases because column names may contain special characters.
    aliases = {
        name: f"c{index}"
        for index, name in enumerate(type_families[0] | type_families[1])
    }
    comparable_cols = {
        name: family
        for name, family in type_families[0].items()
        if family and family == type_families[1].get(name)
    }
    cast_cols = [
        col(aliases[name]).cast("double" if family is NumericType else "string")
        for name, family in comparable_cols.items()
    ]
    aligned_dfs = [
        df.toDF(*map(aliases.get, df.columns)).select(
            lit(is_base).alias("is_base"), *cast_cols
        )
        for df, is_base in ((base, True), (current, False))
    ]
    numeric_cols = [
        aliases[name]
        for name, family in comparable_cols.items()
        if family is NumericType
    ]
    categorical_cols = [
        aliases[name]
        for name, family in comparable_cols.items()
        if family is not NumericType
    ]
    results, dataset_summary = _compute_drift_results(
        ensure_parallelism(aligned_dfs[0].union(aligned_dfs[1])),
        numeric_cols,
        categorical_cols,
    )
    results_by_alias = {result["feature"]: result for result in results}

    def get_status(name: str) -> str:
        if name not in type_families[0] or name not in type_families[1]:
            return "base_only" if name in type_families[0] else "current_only"
        if name not in comparable_cols:
            return "unsupported"
        return "tested" if aliases[name] in results_by_alias else "no_values"

    rows = [
        {
            "column_name": name,
            "status": get_status(name),
            **results_by_alias.get(aliases[name], {}),
            **dataset_summary,
        }
        for name in aliases
    ]
    return literal_table(base.sparkSession, rows, _TABLE_REPORT_SCHEMA)


def _type_family(data_type: DataType) -> type | None:
    return next(
        (
            family
            for family in (NumericType, StringType, BooleanType)
            if isinstance(data_type, family)
        ),
        None,
    )


def _compute_drift_results(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> tuple[list[dict], dict]:
    count_specs = [(value_counts, numeric_cols), (category_counts, categorical_cols)]
    actions = [
        partial(_test_columns, count_fn(df, ["is_base"], columns))
        for count_fn, columns in count_specs
        if columns
    ]
    results = list(chain(*run_concurrently(df.sparkSession, *actions)))
    drift_share = sum(result["drift_detected"] for result in results) / max(
        len(results), 1
    )
    return results, {
        "drift_share": drift_share,
        "dataset_drift": drift_share >= DRIFT_SHARE_THRESHOLD,
    }


def _test_columns(counts: DataFrame) -> list[dict]:
    """Select and run drift tests on value counts grouped by ``is_base``. Columns using the same test are batched."""
    is_base = col("is_base")
    paired_counts = materialize(
        counts.groupBy("feature", "value").agg(
            F.sum(when(is_base, col("n")).otherwise(0)).alias("base"),
            F.sum(when(~is_base, col("n")).otherwise(0)).alias("current"),
        )
    )
    is_numeric = dict(counts.dtypes)["value"] == "double"
    features_by_test = defaultdict(list)
    numeric_aggs = [
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        expr("sum(value * base) AS base_sum"),
    ]
    summaries = broadcast_if_small(
        _summarize_counts(paired_counts, *(numeric_aggs if is_numeric else ()))
    )
    results = {row["feature"]: row.asDict() for row in summaries.collect()}
    for feature, result in results.items():
        result["test"] = choose_test(is_numeric, result["values"], result["n_base"])
        features_by_test[result["test"]].append(feature)

    def collect_test_results(test: str, features: list[str]) -> list[Row]:
        return _run_test(
            test, paired_counts.filter(col("feature").isin(*features))
        ).collect()

    actions = [
        partial(collect_test_results, test, features)
        for test, features in features_by_test.items()
        if test not in ("ks", "wasserstein")
    ]
    if is_numeric:
        max_cardinality = max(
            (result["values"] for result in results.values()), default=0
        )
        actions.insert(
            0,
            lambda: _compute_cdf_statistics(
                paired_counts, summaries, max_cardinality
            ).collect(),
        )
    for row in chain(*run_concurrently(counts.sparkSession, *actions)):
        results[row["feature"]] |= row.asDict()
    return list(results.values())


def _compute_cdf_statistics(
    paired_counts: DataFrame, summaries: DataFrame, max_cardinality: int
) -> DataFrame:
    """Compute the KS statistic, Wasserstein distance and PSI from a single cumulative sum over both sides.

    ``statistic`` and ``drift_detected`` come from the test selected for continuous columns. The area between the
    CDFs uses summation by parts, which avoids looking up the adjacent value.
    """
    running_totals_fn = (
        running_totals
        if max_cardinality > GROUP_ROWS
        else running_totals_of_small_groups
    )
    cumulative_df = running_totals_fn(
        paired_counts, ["feature"], ["value"], base="base", current="current"
    ).join(summaries, "feature")
    diff_at = expr("abs(base_through / n_base - current_through / n_current)")
    diff_before = expr(
        "abs((base_through - base) / n_base - (current_through - current) / n_current)"
    )
    centred = expr("value - base_sum / n_base")
    n_base = F.max("n_base")
    ks_statistic = F.max(diff_at)
    area = greatest(F.sum(centred * (diff_before - diff_at)), lit(0.0))

    def build_cumulative_counts(side: str) -> Column:
        counts_below = [
            F.sum(when(col("value") < edge, col(side)).otherwise(0))
            for edge in inner_edges(BINS)
        ]
        return array(lit(0), *counts_below, F.sum(side)).alias(side)

    stats_df = cumulative_df.groupBy("feature", "n_base", "n_current").agg(
        ks_statistic.alias("ks_statistic"),
        normalise_distance(area, F.sum(centred * centred * col("base")) / n_base),
        *map(build_cumulative_counts, SIDES),
    )
    ks_statistic = col("ks_statistic")
    distance = col("statistic")
    is_large_base = col("n_base") > SMALL_BASE_THRESHOLD
    is_significant = (
        kolmogorov_tail(ks_statistic, col("n_base"), col("n_current")) < SIGNIFICANCE
    )
    return stats_df.select(
        *["feature", ks_statistic, population_stability_index(BINS).alias("psi")],
        when(is_large_base, distance).otherwise(ks_statistic).alias("statistic"),
        when(is_large_base, distance >= DISTANCE_THRESHOLD)
        .otherwise(is_significant)
        .alias("drift_detected"),
    )


def _summarize_counts(paired_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize columns with values on both sides: cardinality, sample sizes and per-side counts of the maximum value."""
    summaries = paired_counts.groupBy("feature").agg(
        count("*").alias("values"),
        *[F.sum(side).alias(f"n_{side}") for side in SIDES],
        *[max_by(side, "value").alias(f"{side}_hits") for side in SIDES],
        *extra_aggs,
    )
    return summaries.filter((col("n_base") > 0) & (col("n_current") > 0))


def _run_test(test: str, paired_counts: DataFrame) -> DataFrame:
    side_counts = [
        paired_counts.filter(col(side) > 0).select(
            "feature", "value", col(side).alias("n")
        )
        for side in SIDES
    ]
    match test:
        case "jensen_shannon":
            return CategoryComparison(*side_counts).jensen_shannon()
        case "chi_square":
            return CategoryComparison(*side_counts).chi_square()
        case _:
            return proportion_test(_summarize_counts(paired_counts))


def estimate_ks_distances(
    base: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    error: float = 0.01,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance from the baseline for every group and column, to within ``error``.

    Each side is approximated in one pass by evenly spaced quantiles from a mergeable sketch. The quantile spacing
    and the sketch each shift a CDF by at most a quarter of ``error``.
    """
    num_quantiles = round(2 / error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )

    def compute_sketches(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        def build_sketch(column: str) -> Column:
            value = finite_or_null(col(column).cast("double"))
            quantiles = percentile_approx(value, probabilities, 4 * num_quantiles)
            return struct(
                lit(column).alias("feature"),
                count(value).alias(f"n_{side}"),
                quantiles.alias(side),
            )

        summary = df.groupBy(*keys).agg(
            array(*map(build_sketch, columns)).alias("sketches")
        )
        return summary.select(*keys, inline("sketches")).filter(col(f"n_{side}") > 0)

    # The baseline sketches have one row per column, so they are safe to broadcast.
    joined = compute_sketches(current, group_cols, "current").join(
        broadcast(compute_sketches(base, [], "base")), "feature"
    )
    return joined.select(
        *group_cols,
        "feature",
        "n_base",
        "n_current",
        (_max_cumulative_gap(*SIDES) / num_quantiles).alias("statistic"),
    )


def _max_cumulative_gap(left: str, right: str) -> Column:
    """Return the maximum absolute difference between two arrays' cumulative counts. Ties are counted together."""

    def to_increments(side: str, step: int) -> Column:
        return transform(
            side, lambda value: struct(value.alias("value"), lit(step).alias("step"))
        )

    def build_state(value: Column, count_diff: Column, max_diff: Column) -> Column:
        return struct(
            value.alias("value"), count_diff.alias("lead"), max_diff.alias("widest")
        )

    def update_state(acc: Column, increment: Column) -> Column:
        diff_at_previous = when(increment["value"] != acc["value"], F.abs(acc["lead"]))
        return build_state(
            increment["value"],
            acc["lead"] + increment["step"],
            greatest(acc["widest"], diff_at_previous),
        )

    increments = sort_array(concat(to_increments(left, 1), to_increments(right, -1)))
    return aggregate(
        increments,
        build_state(lit(0.0), lit(0), lit(0)),
        update_state,
        lambda acc: acc["widest"],
    )
