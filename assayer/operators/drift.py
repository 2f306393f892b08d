"""Exact drift statistics for numeric distributions, computed for any number of datasets at once.

The baseline is never replicated per dataset. Each statistic is reformulated to need the baseline's cumulative
distribution function (CDF) at only a few points per current value or bin edge. These points are sorted together with
the baseline and evaluated in one cumulative sum. The cost is one sort per side, however many datasets share a baseline.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
)

from assayer.functions.numeric import or_default
from assayer.functions.tails import kolmogorov_tail
from assayer.operators.distributions import value_counts
from assayer.operators.ordering import running_max, running_totals
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import run_concurrently, materialize

SIGNIFICANCE = 0.05
PSI_MODERATE = 0.1
PSI_SIGNIFICANT = 0.2
DISTANCE_THRESHOLD = 0.1
BINS = 10
SIDES = ("base", "current")

# Epsilon added to every bin proportion to avoid log(0) on empty bins.
_SHARE_FLOOR = 1e-10
# Lower bound on the standard deviation, for constant or near-constant baselines.
_MIN_SCALE = 0.001


class DriftTests(ABC):
    """Base class for testing current distributions against their baselines. Results are grouped by ``keys``."""

    keys: list[str]

    @abstractmethod
    def gaps(self, bins: int | None = None) -> DataFrame:
        """Return ``n_base``, ``n_current`` and the KS ``statistic``, plus cumulative bin counts if ``bins`` is set."""

    @abstractmethod
    def cumulative_bins(self, bins: int) -> DataFrame:
        """Return the bounds ``lo`` and ``hi``, and arrays ``base`` and ``current`` of cumulative counts per bin edge."""

    @abstractmethod
    def areas(self) -> DataFrame:
        """Return the area between the CDFs as ``distance``, and the baseline ``variance``."""

    def kolmogorov_smirnov(self, significance: float = SIGNIFICANCE) -> DataFrame:
        """Run the two-sample Kolmogorov-Smirnov (KS) test and return its statistic, p-value and drift flag."""
        return _with_p_value(self.gaps()).withColumn(
            "drift_detected", col("p_value") < significance
        )

    def histogram(self, bins: int = BINS) -> DataFrame:
        """Return both sides' counts and shares in equal-width bins over their combined range. The last bin is closed."""
        bin_index = col("bin")
        binned = self.cumulative_bins(bins).withColumn(
            "bin", explode(sequence(lit(0), lit(bins - 1)))
        )
        return binned.select(
            *self.keys,
            bin_index,
            _bin_edge(bin_index, bins).alias("lower_edge"),
            *[_bin_count(side, bin_index).alias(f"{side}_count") for side in SIDES],
            *[_bin_share(side, bin_index).alias(f"{side}_share") for side in SIDES],
        )

    def stability_index(self, bins: int = BINS) -> DataFrame:
        """Compute the Population Stability Index (``psi``) over the same bins as ``histogram``."""
        return self.cumulative_bins(bins).select(
            *self.keys, population_stability_index(bins).alias("psi")
        )

    def tests(self, bins: int = BINS) -> DataFrame:
        """Compute the ``kolmogorov_smirnov`` and ``stability_index`` statistics together, for ``assess_drift``."""
        return (
            _with_p_value(self.gaps(bins))
            .withColumn("psi", population_stability_index(bins))
            .drop(*SIDES)
        )

    def wasserstein(self, threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
        """Compute the Wasserstein distance, both raw and normalised by the baseline's standard deviation."""
        normalised = self.areas().select(
            *self.keys, "distance", normalise_distance(col("distance"), col("variance"))
        )
        return normalised.withColumn("drift_detected", col("statistic") >= threshold)


def _with_p_value(ks_stats: DataFrame) -> DataFrame:
    return ks_stats.withColumn(
        "p_value", kolmogorov_tail(col("statistic"), col("n_base"), col("n_current"))
    )


class DistributionComparison(DriftTests):
    """Compare current numeric distributions with their baselines.

    Both inputs have key columns plus ``value`` and ``n``. The baseline keys (e.g. ``feature``) must be a subset of the
    current keys (e.g. ``dataset_id`` and ``feature``). Results have one row per current key with a matching baseline.
    """

    def __init__(self, base: DataFrame, current: DataFrame) -> None:
        self.shared = [
            column for column in base.columns if column not in ("value", "n")
        ]
        self.keys = [
            column for column in current.columns if column not in ("value", "n")
        ]
        self.base, self.current = run_concurrently(
            base.sparkSession, lambda: materialize(base), lambda: materialize(current)
        )

    @classmethod
    def of_tables(
        cls,
        base: DataFrame,
        current: DataFrame,
        columns: Sequence[str],
        group_cols: Sequence[str] = (),
    ) -> DistributionComparison:
        """Build a comparison of ``columns`` between each group of ``current`` and ``base``."""
        return cls(
            value_counts(base, [], columns), value_counts(current, group_cols, columns)
        )

    def _base_at(self, points: DataFrame) -> DataFrame:
        """Return the baseline counts, adding a zero-count row for each point missing from the baseline."""
        combined = self.base.unionByName(
            points.select(*self.shared, "value", lit(0).alias("n"))
        )
        return combined.groupBy(*self.shared, "value").agg(F.sum("n").alias("n"))

    def _base_ranks(self, points: DataFrame) -> DataFrame:
        """Count the baseline values strictly below, and at or below, each point."""
        ranked = running_totals(self._base_at(points), self.shared, ["value"], base="n")
        count_below = (col("base_through") - col("n")).alias("base_below")
        return ranked.filter(col("base_total") > 0).select(
            *self.shared, "value", count_below, "base_through", "base_total"
        )

    def _against(
        self, points: DataFrame, get_base_stats: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute cumulative counts for the current points and join the baseline statistics at the same values."""
        ranked, base_stats = run_concurrently(
            points.sparkSession,
            lambda: running_totals(points, self.keys, ["value", "n"], n="n"),
            get_base_stats,
        )
        return skew_safe_join(ranked, base_stats, [*self.shared, "value"])

    def _gaps(self, points: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the KS statistic. The current CDF is a step function, so the maximum is at or just before a step."""
        n_current = col("n_total")
        n_base = col("base_total")
        diff_at = F.abs(col("n_through") / n_current - col("base_through") / n_base)
        diff_before = F.abs(
            (col("n_through") - col("n")) / n_current - col("base_below") / n_base
        )
        sample_sizes = [
            F.max(n_base).alias("n_base"),
            F.max(n_current).alias("n_current"),
        ]
        return (
            self._against(points, lambda: self._base_ranks(points))
            .groupBy(*self.keys)
            .agg(
                *sample_sizes,
                F.max(when(col("n") > 0, greatest(diff_at, diff_before))).alias(
                    "statistic"
                ),
                *extra_aggs,
            )
        )

    def _combined_ranges(self) -> DataFrame:
        """Return the minimum (``lo``) and maximum (``hi``) value per key across both sides."""
        current_ranges = self.current.groupBy(*self.keys).agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")
        )
        base_ranges = self.base.groupBy(*self.shared).agg(
            F.min("value").alias("base_lo"), F.max("value").alias("base_hi")
        )
        return skew_safe_join(current_ranges, base_ranges, self.shared).select(
            *self.keys,
            least("lo", "base_lo").alias("lo"),
            greatest("hi", "base_hi").alias("hi"),
        )

    def cumulative_bins(self, bins: int) -> DataFrame:
        keys = self.keys
        ranges = materialize(self._combined_ranges())
        edges = inner_edges(bins)
        counts_below = [
            F.sum(when(col("value") < edge, col("n")).otherwise(0)) for edge in edges
        ]
        current_counts = array(lit(0), *counts_below, F.sum("n")).alias("current")
        bounds = [F.max(bound).alias(bound) for bound in ("lo", "hi")]
        current = (
            self.current.join(ranges, keys).groupBy(*keys).agg(*bounds, current_counts)
        )

        points = ranges.select(*keys, explode(array(*edges)).alias("value"))
        base_counts = concat(
            array(lit(0)),
            sort_array(collect_list("base_below")),
            array(F.max("base_total")),
        )
        base = (
            skew_safe_join(points, self._base_ranks(points), [*self.shared, "value"])
            .groupBy(*keys)
            .agg(base_counts.alias("base"))
        )
        return current.join(base, keys)

    def gaps(self, bins: int | None = None) -> DataFrame:
        """Compute the KS statistic and optional bin counts in one sort per side by adding edges as zero-count points."""
        if bins is None:
            return self._gaps(self.current)
        edges = posexplode(array(*inner_edges(bins))).alias("edge", "value")
        edge_points = self._combined_ranges().select(
            *self.keys, edges, lit(0).alias("n")
        )
        points = self.current.withColumn("edge", lit(bins)).unionByName(
            materialize(edge_points)
        )

        def build_cumulative_counts(
            side: str, below_col: str, total_col: str
        ) -> Column:
            edge_counts = [
                expr(f"max(IF(edge = {edge}, {below_col}, 0))")
                for edge in range(bins - 1)
            ]
            return array(lit(0), *edge_counts, F.max(total_col)).alias(side)

        counts = [
            build_cumulative_counts("base", "base_below", "base_total"),
            build_cumulative_counts("current", "n_through", "n_total"),
        ]
        return self._gaps(points, *counts)

    def areas(self) -> DataFrame:
        """Compute the area between the CDFs as the equivalent area between the quantile functions.

        Each current value spans an interval of baseline ranks, in which the baseline quantile function crosses that
        value at most once. The interval's area therefore follows from baseline prefix sums at three ranks: its start,
        the crossing and its end. Endpoint terms cancel between adjacent intervals on the same side of the baseline,
        and the few remaining prefix sums are looked up in the sorted baseline.
        """
        start = col("start")
        end = col("end")
        crossing = col("base_through")
        n_base = col("base_total")
        get_prefix_sums = cache(lambda: materialize(self._base_masses()))
        rank_bounds = {"start": col("n_through") - col("n"), "end": col("n_through")}
        intervals = self._against(
            self.current, lambda: get_prefix_sums().drop("n")
        ).withColumns(
            {
                name: least(n_base, rank * n_base.cast("double") / col("n_total"))
                for name, rank in rank_bounds.items()
            }
        )
        partial_area = col("centred") * (
            2 * least(greatest(crossing, start), end) - start - end
        )
        partial_area -= when(
            crossing.between(start, end), 2 * col("mass_through")
        ).otherwise(0)
        terms = [
            (lit(0.0), lit(0), partial_area),
            (start, when(crossing < start, -1).otherwise(1), lit(0.0)),
            (end, when(crossing > end, -1).otherwise(1), lit(0.0)),
        ]
        total_cols = ["base_total", "squares_total"]
        rank_lookups = (
            intervals.select(
                *self.keys,
                *total_cols,
                stack(lit(3), *chain(*terms)).alias("rank", "times", "known"),
            )
            .groupBy(*self.keys, "rank")
            .agg(
                expr("sum(times) AS times"),
                expr("sum(known) AS known"),
                *[F.max(column).alias(column) for column in total_cols],
            )
            .filter("times <> 0 OR rank = 0")
        )
        distance = greatest(
            lit(0.0), F.sum(expr("known + times * mass")) / F.max(n_base)
        )
        grouped_terms = _with_mass_up_to_rank(
            materialize(rank_lookups), get_prefix_sums(), self.shared
        ).groupBy(*self.keys)
        return grouped_terms.agg(
            distance.alias("distance"),
            (F.max("squares_total") / F.max(n_base)).alias("variance"),
        )

    def _base_masses(self) -> DataFrame:
        """Compute the baseline's running count, sum (``mass``) and sum of ``squares``, mean-centred for precision."""
        value = col("value")
        centred = col("centred")
        n = col("n")
        means = self.base.groupBy(*self.shared).agg(
            (F.sum(value * n) / F.sum(n)).alias("mean")
        )
        points = skew_safe_join(
            self._base_at(self.current), means, self.shared
        ).withColumn("centred", value - col("mean"))
        return running_totals(
            points,
            self.shared,
            ["value"],
            base=n,
            mass=centred * n,
            squares=centred * centred * n,
        )


def _bin_edge(bin_index: Column, bins: int) -> Column:
    """Return a bin's lower edge. Floating-point operation order determines which bin a boundary value falls in."""
    return bin_index * ((col("hi") - col("lo")) / bins) + col("lo")


def inner_edges(bins: int) -> list[Column]:
    """Return the interior edges of equal-width bins from ``lo`` to ``hi``."""
    return [_bin_edge(lit(bin_index), bins) for bin_index in range(1, bins)]


def _bin_count(side: str, bin_index: Column) -> Column:
    return col(side)[bin_index + 1] - col(side)[bin_index]


def _bin_share(side: str, bin_index: Column) -> Column:
    return _bin_count(side, bin_index) / element_at(side, -1)


def population_stability_index(bins: int) -> Column:
    """Compute the Population Stability Index from the ``base`` and ``current`` arrays of cumulative bin counts."""

    def add_bin_term(acc: Column, bin_index: Column) -> Column:
        base_share, current_share = (
            _bin_share(side, bin_index) + _SHARE_FLOOR for side in SIDES
        )
        return acc + (current_share - base_share) * log(current_share / base_share)

    return aggregate(sequence(lit(0), lit(bins - 1)), lit(0.0), add_bin_term)


def normalise_distance(distance: Column, variance: Column) -> Column:
    return (distance / greatest(lit(_MIN_SCALE), sqrt(variance))).alias("statistic")


def _with_mass_up_to_rank(
    rank_lookups: DataFrame, base: DataFrame, shared_keys: Sequence[str]
) -> DataFrame:
    """Add ``mass``, the prefix sum of the sorted baseline values up to a fractional ``rank``.

    This is an as-of join: lookup ranks are sorted together with the starting rank of each baseline value, and each
    value is forward-filled over the ranks it spans. Tied values take a single row regardless of their count.
    """
    start_rank = (col("base_through") - col("n")).cast("double").alias("rank")
    step = struct("base_through", "mass_through", "centred").alias("step")
    combined = rank_lookups.unionByName(
        base.filter("n > 0").select(*shared_keys, start_rank, step),
        allowMissingColumns=True,
    )
    forward_filled = running_max(
        combined, shared_keys, ["rank", isnull("step")], "step", "cover"
    ).filter("step IS NULL")
    return forward_filled.withColumn(
        "mass", expr("cover.mass_through - (cover.base_through - rank) * cover.centred")
    )


def psi_severity(psi: Column) -> Column:
    return (
        when(psi < PSI_MODERATE, "none")
        .when(psi > PSI_SIGNIFICANT, "significant")
        .otherwise("moderate")
    )


def mean_psi(feature_psi: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each cohort's mean ``psi`` as a row with feature 'overall', using 0 if no features were tested."""
    means = feature_psi.groupBy(*cohorts.columns).agg(avg("psi").alias("psi"))
    return cohorts.join(means, cohorts.columns, "left").select(
        *cohorts.columns,
        lit("overall").alias("feature"),
        or_default("psi", 0.0).alias("psi"),
    )


def assess_drift(
    test_results: DataFrame,
    cohorts: DataFrame,
    significance: float = SIGNIFICANCE,
    psi_threshold: float | Column = PSI_SIGNIFICANT,
    min_ks_statistic: float = 0.0,
) -> DataFrame:
    """Assess drift per cohort, returning a KS row per tested feature and a mean PSI row, with a ``retrain`` flag.

    ``test_results`` comes from ``DistributionComparison.tests``. ``cohorts`` lists all compared cohorts, even empty ones.
    """
    group_cols = cohorts.columns
    test_results = materialize(test_results)
    ks_results = test_results.select(
        *group_cols,
        "feature",
        lit("KS_test").alias("test"),
        "statistic",
        "p_value",
        lit(significance).alias("drift_threshold"),
        (
            (col("p_value") < significance) & (col("statistic") >= min_ks_statistic)
        ).alias("drift_detected"),
    )
    psi_results = mean_psi(test_results, cohorts).select(
        *group_cols,
        "feature",
        lit("PSI").alias("test"),
        col("psi").alias("statistic"),
        lit(psi_threshold).cast("double").alias("drift_threshold"),
        (col("psi") > psi_threshold).alias("drift_detected"),
    )
    assessment = ks_results.unionByName(psi_results, allowMissingColumns=True)
    return assessment.withColumn(
        "retrain", bool_or("drift_detected").over(Window.partitionBy(*group_cols))
    )


def summarize_drift(assessment: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``assess_drift`` output per cohort: tested and drifted column counts, mean PSI and the retrain flag."""
    is_ks_test = col("test") == "KS_test"
    return assessment.groupBy(*group_cols).agg(
        count_if(is_ks_test).cast("int").alias("tested_columns"),
        count_if(is_ks_test & col("drift_detected"))
        .cast("int")
        .alias("drifted_columns"),
        F.max(when(~is_ks_test, col("statistic"))).alias("psi"),
        bool_or("drift_detected").alias("retrain"),
    )
