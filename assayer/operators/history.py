"""Queries over historical runs, their metrics and their events."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    desc,
    row_number,
    stddev_pop,
    struct,
    when,
)

from assayer.functions.numeric import finite_or_null, is_true, is_finite, or_default
from assayer.functions.temporal import timestamp_ntz_literal, span
from assayer.operators.ordering import top_n_per_group, with_rank_counts
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize

MAIN_METRICS = ("r2_score", "rmse", "mae", "mse")
HEADLINE_METRICS = ("r2_score", "rmse", "mae")
HIGHER_IS_BETTER = ("r2_score", "accuracy")
LOWER_IS_BETTER = ("rmse", "mae")
# Round mean scores to this many decimals before comparing, so floating-point summation order cannot break ties.
SCORE_DECIMALS = 9


def _metric_entry(*extra_cols: str) -> Column:
    """Build a metric struct whose maximum is the latest logged entry. Null timestamps sort as oldest."""
    return struct(
        "created_at",
        "metric_id",
        finite_or_null("metric_value").alias("metric_value"),
        *extra_cols,
    )


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest value per run and metric name.

    A non-finite latest value becomes null, with no fallback to an older value.
    """
    return (
        metrics.dropna(subset="run_id")
        .groupBy("run_id", "metric_name")
        .agg(
            F.max(_metric_entry("metric_type")).alias("latest"),
            count("*").alias("times_logged"),
        )
        .select(
            "run_id",
            "metric_name",
            "latest.metric_value",
            "latest.metric_type",
            "times_logged",
        )
    )


def metrics_by_run(
    metrics: DataFrame, names: Sequence[str] = MAIN_METRICS
) -> DataFrame:
    """Pivot the latest values of the named metrics into columns, with one row per run."""
    entry = _metric_entry()
    columns = [
        F.max(when(col("metric_name") == name, entry))["metric_value"].alias(name)
        for name in names
    ]
    return (
        metrics.filter(col("metric_name").isin(*names)).groupBy("run_id").agg(*columns)
    )


def with_metrics(
    df: DataFrame, metrics: DataFrame, names: Sequence[str] = MAIN_METRICS
) -> DataFrame:
    """Add the latest values of the named metrics to ``df``, which must be unique on ``run_id``."""
    return df.join(metrics_by_run(metrics, names), "run_id", "left").select(
        *df.columns, *names
    )


def with_metrics_prefiltered(
    df: DataFrame, metrics: DataFrame, names: Sequence[str] = MAIN_METRICS
) -> DataFrame:
    """Apply ``with_metrics`` to a small set of runs, filtering out other runs' metrics before aggregating."""
    return with_metrics(df, metrics.join(df.select("run_id"), "run_id", "semi"), names)


def run_summaries(runs: DataFrame, *extra_cols: str) -> DataFrame:
    return runs.select(
        "run_id",
        *extra_cols,
        "experiment_name",
        col("training_start_time").alias("start_time"),
        col("training_status").alias("status"),
    )


def filter_by_start_date(
    runs: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Return runs started within the inclusive date range. Comparing the raw timestamp allows predicate pushdown."""
    start_time = col("training_start_time")
    return runs.filter(
        (start_time >= timestamp_ntz_literal(start_date))
        & (start_time < timestamp_ntz_literal(end_date) + span(days=1))
    )


def top(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` with their ``position``. Each task keeps at most ``limit`` rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def get_latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    return top(
        run_summaries(runs).dropna(subset="start_time"),
        [desc("start_time"), "run_id"],
        limit,
    )


def experiment_facets(runs: DataFrame) -> DataFrame:
    """Return the run count and date range of each experiment, along with the date range across all runs."""
    first = F.min("training_start_time").cast("date")
    last = F.max("training_start_time").cast("date")
    return (
        runs.dropna(subset="experiment_name")
        .groupBy("experiment_name")
        .agg(
            count("*").alias("run_count"),
            first.alias("first_date"),
            last.alias("last_date"),
        )
        .withColumns(
            {
                "overall_first_date": runs.agg(first).scalar(),
                "overall_last_date": runs.agg(last).scalar(),
            }
        )
    )


def production_runs(runs: DataFrame) -> DataFrame:
    in_production = (col("deployment_stage") == "production") & (
        col("training_status") == "completed"
    )
    return runs.filter(in_production).select(
        "run_id", "model_name", "model_version", "training_end_time"
    )


def with_mean_metrics(
    df: DataFrame, metrics: DataFrame, names: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Add the per-run mean of each named metric's finite values, defaulting to 0 if there are none."""
    means = (
        metrics.filter(col("metric_name").isin(*names) & is_finite("metric_value"))
        .groupBy("run_id")
        .agg(
            *[
                avg(when(col("metric_name") == name, col("metric_value"))).alias(name)
                for name in names
            ]
        )
    )
    return (
        df.join(means, "run_id", "left")
        .fillna(0.0, list(names))
        .select(*df.columns, *names)
    )


def ranked_metrics(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank the finite metric values of completed runs within each model and metric.

    ``performance_rank`` starts at the highest value and ``quality_rank`` at the best. Ties share a rank.
    """
    completed_runs = runs.filter(col("training_status") == "completed")
    metric_values = materialize(
        metrics.filter(
            col("metric_name").isin(*HIGHER_IS_BETTER, *LOWER_IS_BETTER)
            & is_finite("metric_value")
        )
        .join(completed_runs, "run_id")
        .select(
            "metric_id",
            "run_id",
            "model_name",
            "model_version",
            "deployment_stage",
            "metric_name",
            "metric_value",
        )
    )
    better_count = when(
        col("metric_name").isin(*LOWER_IS_BETTER), col("lower")
    ).otherwise(col("higher"))
    return with_rank_counts(
        metric_values, ["model_name", "metric_name"], "metric_value"
    ).select(
        *metric_values.columns,
        (col("higher") + 1).alias("performance_rank"),
        (better_count + 1).alias("quality_rank"),
    )


def events_since(
    events: DataFrame,
    notifications: DataFrame,
    as_of: datetime | str,
    lookback_days: int,
    event_type: str | None = None,
) -> DataFrame:
    """Return events created after ``as_of`` minus ``lookback_days``, with their notification attempt counts."""
    recent_events = events.filter(
        col("created_at") > timestamp_ntz_literal(as_of) - span(days=lookback_days)
    )
    if event_type is not None:
        recent_events = recent_events.filter(col("event_type") == event_type)
    attempt_counts = notifications.groupBy("event_id").agg(
        count("*").alias("notification_count")
    )
    return (
        recent_events.select(
            "event_id",
            "dag_id",
            "task_id",
            "event_type",
            "event_message",
            "notification_sent",
            "created_at",
        )
        .join(attempt_counts, "event_id", "left")
        .fillna(0, "notification_count")
    )


def aggregate_grid_points(folds: DataFrame) -> DataFrame:
    """Aggregate cross-validation folds per run and ``grid_index``, keeping the latest ``params``.

    The score mean and standard deviation are null if any fold failed (has a null or non-finite score).
    """
    all_scores_finite = bool_and(is_true(is_finite("score")))
    return folds.groupBy("run_id", "grid_index").agg(
        F.max(struct("called_at", "call_id", "params"))["params"].alias("params"),
        count("*").alias("fold_count"),
        when(all_scores_finite, avg("score")).alias("mean_test_score"),
        when(all_scores_finite, stddev_pop("score")).alias("std_test_score"),
        avg(finite_or_null("fit_seconds")).alias("mean_fit_time"),
    )


def get_best_grid_points(grid_points: DataFrame) -> DataFrame:
    """Return the grid point with the highest mean score per run, breaking ties by lowest ``grid_index``."""
    order = [F.round("mean_test_score", SCORE_DECIMALS).desc(), "grid_index"]
    return top_n_per_group(
        grid_points.dropna(subset="mean_test_score"), ["run_id"], order
    )


def rank_grid_points(grid_points: DataFrame) -> DataFrame:
    """Add each grid point's rank within its run and an ``is_best`` flag. Null mean scores rank last."""
    scored = materialize(
        grid_points.withColumn(
            "merit", or_default(F.round("mean_test_score", SCORE_DECIMALS), -math.inf)
        )
    )
    best_points = get_best_grid_points(scored).select(
        "run_id", col("grid_index").alias("winner")
    )
    return skew_safe_join(
        with_rank_counts(scored, ["run_id"], "merit"), best_points, "run_id", "left"
    ).select(
        *grid_points.columns,
        (col("higher") + 1).cast("int").alias("rank_test_score"),
        is_true(col("grid_index") == col("winner")).alias("is_best"),
    )
