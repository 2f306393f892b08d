"""Convert columns to value counts, the input format for all profiles and drift tests.

Counting first covers all columns in a single pass and collapses duplicate values to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from assayer.functions.numeric import is_finite


def unpivot_numeric(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one ``(feature, value)`` row per finite value. Missing values are dropped per cell, not per row."""
    numeric_df = rows.select(
        *group, *[col(column).cast("double") for column in columns]
    )
    return numeric_df.unpivot(list(group), list(columns), "feature", "value").filter(
        is_finite("value")
    )


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per key, as ``n``."""
    return df.groupBy(*keys, "value").agg(count("*").alias("n"))


def value_counts(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``(group..., feature, value, n)`` counts for the finite values of numeric columns."""
    return count_values(unpivot_numeric(rows, group, columns), [*group, "feature"])


def category_counts(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``(group..., feature, value, n)`` counts for the non-null values of any columns, cast to string."""
    string_df = rows.select(*group, *[col(column).cast("string") for column in columns])
    unpivoted_df = string_df.unpivot(
        list(group), list(columns), "feature", "value"
    ).dropna(subset="value")
    return count_values(unpivoted_df, [*group, "feature"])
