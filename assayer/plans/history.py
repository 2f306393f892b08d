"""Reporting jobs for training run history, dashboard pages and workflow health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    format_string,
    isnotnull,
    when,
)

from assayer.functions.temporal import timestamp_ntz_literal
from assayer.operators import alerts, health, history, tracking
from assayer.operators.history import HEADLINE_METRICS
from assayer.operators.ordering import top_n_per_group, with_global_row_number
from assayer.operators.registry import PRODUCTION
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Workspace
from assayer.spec import AS_OF


def _load_runs_and_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir, store_dir)
    return workspace.table("model_runs"), workspace.table("model_metrics")


def runs_wide(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every run with the current values of its four main metrics."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    return history.with_metrics(history.run_summaries(runs), metrics)


def run_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the current value of every metric for each run."""
    return history.current_metrics(
        Workspace(spark, data_dir, store_dir).table("model_metrics")
    )


def run_facets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the experiments and dates available as run history filters."""
    return history.experiment_facets(
        Workspace(spark, data_dir, store_dir).table("model_runs")
    )


def recent_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """List the latest runs with their headline metrics."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    return history.with_metrics_prefiltered(
        history.get_latest_runs(runs, count), metrics, HEADLINE_METRICS
    ).orderBy("position")


def recent_runs_comparison(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Unpivot the headline metrics of the latest runs for comparison. Returns no rows if there is only one run."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    latest_runs = history.get_latest_runs(runs, count).withColumn(
        "runs", F.count("*").over(Window.partitionBy())
    )
    run_columns = ["run_id", "experiment_name", "start_time", "status"]
    return (
        history.with_metrics_prefiltered(
            latest_runs.filter(col("runs") > 1), metrics, HEADLINE_METRICS
        )
        .withColumn("run_label", format_string("Run %d", "position"))
        .unpivot(
            ["run_label", *run_columns],
            list(HEADLINE_METRICS),
            "metric_name",
            "metric_value",
        )
        .select("run_label", "metric_name", *run_columns, "metric_value")
    )


def performance_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return R-squared and RMSE for runs that have both metrics, numbered in chronological order."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    scores = history.metrics_by_run(metrics, ["r2_score", "rmse"]).dropna()
    scored_runs = (
        history.run_summaries(runs)
        .select("run_id", "start_time")
        .join(scores, "run_id")
    )
    trend, _ = with_global_row_number(
        scored_runs, [asc_nulls_last("start_time"), "run_id"]
    )
    return trend.select("run_id", "position", "start_time", "r2_score", "rmse")


def search_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    condition: Column | str = "r2_score > 0.8",
    order_by: str = "r2_score",
    descending: bool = True,
    limit: int = 10,
) -> DataFrame:
    """Filter runs by a SQL condition on their columns and main metrics, and return the top rows by ``order_by``."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    candidates = history.with_metrics(
        history.run_summaries(runs, "model_name", "model_type", "run_name"), metrics
    )
    sort_order = desc_nulls_last(order_by) if descending else asc_nulls_last(order_by)
    return history.top(
        candidates.filter(condition), [sort_order, "run_id"], limit
    ).drop("model_type", "run_name", "status")


def performance_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank the metric values of completed runs within each model."""
    return history.ranked_metrics(*_load_runs_and_metrics(spark, data_dir, store_dir))


def production_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List completed production runs, newest first, with their mean metrics."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    runs_with_metrics = history.with_mean_metrics(
        history.production_runs(runs), metrics
    )
    return runs_with_metrics.orderBy(desc("training_end_time"), "run_id")


def latest_production_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest completed production run for each model, with its mean metrics."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    candidates = history.production_runs(runs).select(
        "model_name", "run_id", "model_version", "training_end_time"
    )
    latest_runs = top_n_per_group(
        candidates, ["model_name"], [desc("training_end_time"), "run_id"]
    )
    return history.with_mean_metrics(latest_runs, metrics)


def latest_run_metrics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_types: Sequence[str] = ("rf", "gb"),
    name_pattern: str | None = None,
) -> DataFrame:
    """Return the metrics of the latest run for each experiment and model type.

    If ``name_pattern`` is set, only runs whose name matches that SQL LIKE pattern are considered.
    """
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    group_keys = ["experiment_name", "model_type"]
    filtered_runs = runs.filter(
        col("model_type").isin(*model_types) & isnotnull("experiment_name")
    )
    if name_pattern is not None:
        filtered_runs = filtered_runs.filter(col("run_name").like(name_pattern))
    candidates = history.run_summaries(filtered_runs, "model_type").select(
        *group_keys, "run_id", "start_time"
    )
    latest_runs = top_n_per_group(
        candidates, group_keys, [desc("start_time"), "run_id"]
    )
    return history.with_metrics_prefiltered(
        latest_runs, metrics, ["r2_score", "mse", "rmse", "mae"]
    )


def recent_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime | str = AS_OF,
    days: int = 7,
    event_type: str | None = None,
) -> DataFrame:
    """List workflow events from the last ``days`` days, newest first, with their notification counts."""
    workspace = Workspace(spark, data_dir, store_dir)
    events = workspace.table("workflow_events")
    notifications = workspace.table("notification_history")
    filtered_events = history.events_since(
        events, notifications, as_of, days, event_type
    )
    return filtered_events.orderBy(desc("created_at"), "event_id")


def _load_cv_folds(workspace: Workspace) -> DataFrame:
    """Load cross-validation fold results from tracker calls and any grid searches run by the training jobs."""
    logged_folds = tracking.current_folds(workspace.table("tracker_calls"))
    if workspace.has("tuning_folds"):
        return logged_folds.unionByName(
            workspace.table("tuning_folds"), allowMissingColumns=True
        )
    return logged_folds


def cv_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the cross-validation results of every past grid search from its logged folds."""
    folds = _load_cv_folds(Workspace(spark, data_dir, store_dir))
    return history.rank_grid_points(history.aggregate_grid_points(folds))


def best_params(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the best hyperparameters of every past grid search, with their mean test score."""
    folds = _load_cv_folds(Workspace(spark, data_dir, store_dir))
    return history.get_best_grid_points(history.aggregate_grid_points(folds)).select(
        "run_id", "grid_index", "params", "mean_test_score"
    )


def workflow_run_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive the state, start time and end time of every workflow execution from its task outcomes."""
    calls = Workspace(spark, data_dir, store_dir).table("tracker_calls")
    return health.execution_states(calls.filter(col("op") == "task_outcome"))


def notification_delivery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the notification delivery status and attempt count for each event and channel."""
    return alerts.get_delivery_statuses(
        Workspace(spark, data_dir, store_dir).table("notification_history")
    )


def workflow_health_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime | str = AS_OF,
) -> DataFrame:
    """Report the health of every workflow in the hour before ``as_of``, and append it to ``health_reports``."""
    workspace = Workspace(spark, data_dir, store_dir)
    report = materialize(health.recent_health(workspace.table("model_runs"), as_of))
    workspace.publish(
        health_reports=Append(
            report.withColumn("as_of", timestamp_ntz_literal(as_of)),
            ["as_of", "scope", "dag_id"],
        )
    )
    return report


def dashboard_overview(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest run's R-squared and the total counts of runs, production versions and samples."""
    workspace = Workspace(spark, data_dir, store_dir)
    runs = workspace.table("model_runs")
    latest_run = history.with_metrics_prefiltered(
        history.get_latest_runs(runs, 1), workspace.table("model_metrics"), ["r2_score"]
    )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    return latest_run.agg(
        F.max("run_id").alias("latest_run_id"), F.max("r2_score").alias("latest_r2")
    ).select(
        count_rows(runs).alias("total_runs"),
        "*",
        count_rows(
            workspace.table("model_versions").filter(col("stage") == PRODUCTION)
        ).alias("production_versions"),
        count_rows(workspace.table("lab_samples")).alias("dataset_size"),
    )


def dashboard_run_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    experiments: Sequence[str] = ("nightly", "tuning"),
    first_day: date | str = "2025-01-15",
    last_day: date | str = "2025-02-15",
) -> DataFrame:
    """List runs for the given experiments and date range, newest first, with their main metrics."""
    runs, metrics = _load_runs_and_metrics(spark, data_dir, store_dir)
    filtered_runs = history.filter_by_start_date(
        runs.filter(col("experiment_name").isin(*experiments)), first_day, last_day
    )
    return history.with_metrics(history.run_summaries(filtered_runs), metrics).orderBy(
        desc("start_time"), "run_id"
    )


def dashboard_registry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """List model versions, newest first and optionally filtered by stage, with metrics for production versions only."""
    workspace = Workspace(spark, data_dir, store_dir)
    versions = workspace.table("model_versions").withColumn(
        "in_production", col("stage") == PRODUCTION
    )
    if stage is not None:
        versions = versions.filter(col("stage") == stage)
    scores = history.metrics_by_run(workspace.table("model_metrics"), HEADLINE_METRICS)
    matched_scores = scores.join(workspace.table("model_runs"), "run_id", "semi")
    metric_columns = [
        when(col("in_production"), col(name)).alias(name) for name in HEADLINE_METRICS
    ]
    versions_with_metrics = skew_safe_join(
        versions, matched_scores, "run_id", "left"
    ).select(*versions.columns, *metric_columns)
    return versions_with_metrics.orderBy(
        desc("creation_time"), "model_name", desc("version")
    )
