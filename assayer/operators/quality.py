"""Data quality checks for observation tables: required columns, bounds, missing values and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from assayer.functions.numeric import (
    all_finite,
    all_of,
    any_of,
    is_true,
    is_finite,
    or_default,
    total,
)
from assayer.operators.skew import skew_safe_join, maybe_hot
from assayer.spec import FeatureSpec


def require_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``ValueError`` if a required column is missing. Extra columns are allowed."""
    if missing_cols := [column for column in columns if column not in rows.columns]:
        raise ValueError(f"Missing required columns: {', '.join(missing_cols)}")
    return rows


def require_non_empty(rows: DataFrame, description: str) -> DataFrame:
    if rows.isEmpty():
        raise ValueError(f"There are no rows in {description}")
    return rows


def column_presence(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report whether each required numeric column exists, its finite value count, and whether that is non-zero."""

    def check_column(name: str) -> Column:
        is_present = name in rows.columns
        finite_count = count_if(is_finite(name) if is_present else lit(False))
        return struct(
            lit(name).alias("column_name"),
            lit(is_present).alias("is_present"),
            finite_count.alias("value_count"),
            (finite_count > 0).alias("is_usable"),
        )

    return rows.agg(array(*map(check_column, columns)).alias("findings")).select(
        inline("findings")
    )


def complete_rows(rows: DataFrame, spec: FeatureSpec, *extra_cols: str) -> DataFrame:
    """Select the key, ``extra_cols``, features and label from rows whose features and label are all finite."""
    require_columns(rows, [spec.key, *spec.measures])
    return rows.filter(all_finite(spec.measures)).select(
        spec.key, *extra_cols, *spec.measures
    )


def normalise_for_comparison(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Normalise NaN to null and negative zero to zero so that equivalent values compare equal."""
    dtypes = dict(rows.dtypes)
    return [
        (
            when(~isnan(column), col(column) + 0.0)
            if dtypes[column] in ("double", "float")
            else col(column)
        )
        for column in columns
    ]


def within_bounds(spec: FeatureSpec) -> Column:
    """Check whether every feature is non-null and within its bounds."""
    return is_true(
        all_of(
            col(feature.name).between(feature.low, feature.high)
            for feature in spec.features
        )
    )


def with_violations(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``is_valid`` and a ``violations`` array with one ``<feature>:missing|low|high`` per invalid feature."""
    violations = [
        when(isnull(feature.name) | isnan(feature.name), f"{feature.name}:missing")
        .when(col(feature.name) < feature.low, f"{feature.name}:low")
        .when(col(feature.name) > feature.high, f"{feature.name}:high")
        for feature in spec.features
    ]
    tagged = rows.withColumn("violations", array_compact(array(*violations)))
    return tagged.withColumn("is_valid", within_bounds(spec))


def count_missing_values(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count cells and missing (null or NaN) values per group and column, plus a ``total`` row per group."""
    counts = rows.groupBy(*group).agg(
        count("*").alias("_rows"),
        *[
            count_if(value.isNull()).alias(name)
            for name, value in zip(
                columns, normalise_for_comparison(rows, columns), strict=True
            )
        ],
    )

    def build_entry(name: str, num_columns: int, missing_count: Column) -> Column:
        cell_count = col("_rows") * num_columns
        return struct(
            lit(name).alias("column_name"),
            cell_count.alias("cell_count"),
            missing_count.alias("missing_count"),
        )

    overall = build_entry("total", len(columns), total(map(col, columns)))
    return counts.select(
        *group,
        inline(array(*[build_entry(name, 1, col(name)) for name in columns], overall)),
    )


def find_duplicate_rows(
    rows: DataFrame, key: str, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return rows that duplicate a lower-keyed row in their group, with the lowest matching key as ``first_<key>``.

    Rows with a null key or group column are ignored. Most rows are compared with a window in a single shuffle.
    Heavily duplicated values would skew that window, so they are aggregated and joined back, which Spark can
    split across tasks.
    """
    normalised_cols = {
        f"_cell{i}": value
        for i, value in enumerate(normalise_for_comparison(rows, columns))
    }
    dedup_keys = [*group, *normalised_cols]
    first_key_col = f"first_{key}"
    candidates = (
        rows.filter(all_of(map(isnotnull, [key, *group])))
        .withColumns(normalised_cols)
        .select(key, *dedup_keys)
    )
    is_hot = maybe_hot(candidates, dedup_keys)
    non_hot_rows = candidates.filter(~is_hot).select(
        key,
        *group,
        F.min(key).over(Window.partitionBy(*dedup_keys)).alias(first_key_col),
    )

    # Wrap the values in a struct to make the join null-safe.
    hot_rows = candidates.filter(is_hot).select(
        key, *group, struct(*normalised_cols).alias("_content")
    )
    first_keys = hot_rows.groupBy(*group, "_content").agg(
        F.min(key).alias(first_key_col), count("*").alias("copies")
    )
    joined = skew_safe_join(
        hot_rows, first_keys.filter(col("copies") > 1), [*group, "_content"]
    )
    return non_hot_rows.union(joined.select(*non_hot_rows.columns)).filter(
        col(key) > col(first_key_col)
    )


def merge_summary(
    merged: DataFrame, spec: FeatureSpec, sources: Sequence[str]
) -> DataFrame:
    """Count rows, nulls, duplicates, out-of-bounds rows and complete rows per ``source`` and for all of ``merged``."""
    distinct_rows = merged.groupBy(*spec.measures).agg(
        *[count_if(col("source") == source).alias(source) for source in sources],
        count("*").alias("merged"),
    )
    is_out_of_bounds = any_of(
        ~col(feature.name).between(feature.low, feature.high)
        for feature in spec.features
    )
    row_stats = distinct_rows.select(
        *sources,
        "merged",
        total(isnull(measure).cast("int") for measure in spec.measures).alias("nulls"),
        is_true(is_out_of_bounds).alias("outside"),
    )

    def build_summary(source: str) -> Column:
        occurrences = col(source)
        count_exprs = {
            "row_count": occurrences,
            "missing_values": occurrences * col("nulls"),
            "duplicates": when(occurrences > 1, occurrences - 1),
            "out_of_bounds_rows": when(col("outside"), occurrences),
            "complete_rows": when(col("nulls") == 0, occurrences),
        }
        sums = [
            or_default(F.sum(expr), 0).alias(name) for name, expr in count_exprs.items()
        ]
        return struct(lit(source).alias("source"), *sums)

    summaries = row_stats.agg(
        array(*map(build_summary, [*sources, "merged"])).alias("summaries")
    )
    return summaries.select(inline("summaries")).withColumn(
        "ready_for_training", col("complete_rows") > 0
    )
