"""Drift statistics for categorical distributions.

Only categories present in a current distribution are joined to its baseline. Baseline-only categories contribute to
each statistic through their total count, so a high-cardinality baseline is never replicated per dataset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from assayer.functions.tails import chi_square_tail, normal_tail
from assayer.operators.drift import DISTANCE_THRESHOLD, SIGNIFICANCE
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import run_concurrently, materialize


class CategoryComparison:
    """Compare current category counts with their baselines. Inputs are keyed as in ``drift.DistributionComparison``."""

    def __init__(self, base: DataFrame, current: DataFrame) -> None:
        join_keys = [column for column in base.columns if column not in ("value", "n")]
        self.keys = [
            column for column in current.columns if column not in ("value", "n")
        ]
        base, current = run_concurrently(
            base.sparkSession, lambda: materialize(base), lambda: materialize(current)
        )
        base_sizes = base.groupBy(*join_keys).agg(
            F.sum("n").alias("n_base"), count("*").alias("base_categories")
        )
        sizes = skew_safe_join(
            current.groupBy(*self.keys).agg(F.sum("n").alias("n_current")),
            base_sizes,
            join_keys,
        )
        joined = current.join(
            base.withColumnRenamed("n", "in_base"), [*join_keys, "value"], "left"
        ).fillna(0, "in_base")
        self._cells = skew_safe_join(joined, sizes, self.keys).groupBy(*self.keys)
        self._categories = F.max("base_categories") + count_if(col("in_base") == 0)
        self._base_only = F.max("n_base") - F.sum("in_base")

    def chi_square(self, significance: float = SIGNIFICANCE) -> DataFrame:
        """Run Pearson's chi-square homogeneity test on the 2 x k contingency table, without continuity correction."""
        share_diff = col("in_base") / col("n_base") - col("n") / col("n_current")
        current_term = F.sum(
            share_diff
            * share_diff
            * col("n_base")
            * col("n_current")
            / (col("in_base") + col("n"))
        )
        base_only_term = self._base_only / F.max("n_base") * F.max("n_current")
        return (
            self._cells.agg(
                (current_term + base_only_term).alias("statistic"),
                (self._categories - 1).alias("degrees_of_freedom"),
            )
            .withColumn(
                "p_value", chi_square_tail(col("statistic"), col("degrees_of_freedom"))
            )
            .withColumn("drift_detected", col("p_value") < significance)
        )

    def jensen_shannon(self, threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
        """Compute the Jensen-Shannon distance, from 0 for identical distributions to sqrt(ln 2) for disjoint ones."""
        base_share = col("in_base") / col("n_base")
        current_share = col("n") / col("n_current")

        def kl_term(share: Column) -> Column:
            return when(
                share > 0, share * log(2 * share / (base_share + current_share))
            ).otherwise(0.0)

        divergence = F.sum(
            kl_term(base_share) + kl_term(current_share)
        ) + self._base_only / F.max("n_base") * math.log(2)
        distance = sqrt(greatest(lit(0.0), divergence / 2))
        distances = self._cells.agg(
            self._categories.alias("categories"), distance.alias("statistic")
        )
        return distances.withColumn("drift_detected", col("statistic") >= threshold)


def proportion_test(counts: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
    """Run a pooled two-proportion z-test on rows of ``n_base``, ``base_hits``, ``n_current`` and ``current_hits``."""
    n_base = col("n_base")
    n_current = col("n_current")
    base_share = try_divide("base_hits", n_base)
    current_share = try_divide("current_hits", n_current)
    pooled_share = (col("base_hits") + col("current_hits")) / (n_base + n_current)
    standard_error = sqrt(
        pooled_share * (1 - pooled_share) * (n_base + n_current) / n_base / n_current
    )
    statistic = when(
        standard_error > 0, (current_share - base_share) / standard_error
    ).otherwise(0.0)
    return (
        counts.filter((n_base > 0) & (n_current > 0))
        .withColumns(
            {
                "base_share": base_share,
                "current_share": current_share,
                "statistic": statistic,
            }
        )
        .withColumn("p_value", 2 * normal_tail(F.abs("statistic")))
        .withColumn("drift_detected", col("p_value") < significance)
        .drop("base_hits", "current_hits")
    )


def compare_proportions(
    base: DataFrame,
    current: DataFrame,
    group_col: str,
    flag_col: str,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test whether the proportion of true values in ``flag_col`` differs between each ``current`` group and ``base``."""
    n_base, base_hits = base.agg(count(flag_col), count_if(flag_col)).first()
    counts = current.groupBy(group_col).agg(
        lit(n_base).cast("bigint").alias("n_base"),
        count(flag_col).alias("n_current"),
        lit(base_hits).alias("base_hits"),
        count_if(flag_col).alias("current_hits"),
    )
    return proportion_test(counts, significance)
