"""Workflow health metrics derived from training runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    window,
)

from assayer.functions.numeric import finite_or_null
from assayer.functions.temporal import timestamp_ntz_literal, span

HEALTHY_SUCCESS_RATE = 0.9


def _aggregate_health(grouped_runs: GroupedData, run_filter: Column) -> DataFrame:
    completed, failed, pending = (
        count_if(run_filter & (col("training_status") == status))
        for status in ("completed", "failed", "started")
    )
    success_rate = try_divide(completed, completed + failed)
    return grouped_runs.agg(
        count_if(run_filter).alias("run_count"),
        completed.alias("completed_count"),
        failed.alias("failed_count"),
        pending.alias("pending_count"),
        success_rate.alias("success_rate"),
        (avg(when(run_filter, finite_or_null("training_duration_seconds"))) / 60).alias(
            "average_duration_minutes"
        ),
        when(success_rate < HEALTHY_SUCCESS_RATE, "unhealthy")
        .otherwise("healthy")
        .alias("status"),
    )


def recent_health(
    runs: DataFrame, as_of: datetime | str, lookback_hours: int = 1
) -> DataFrame:
    """Compute health metrics for runs started in the ``lookback_hours`` before ``as_of``.

    Returns one row per workflow, including idle workflows, plus one overall row.
    """
    start_time = col("training_start_time")
    is_recent = (
        start_time >= timestamp_ntz_literal(as_of) - span(hours=lookback_hours)
    ) & (start_time < timestamp_ntz_literal(as_of))
    per_workflow = _aggregate_health(runs.groupBy("dag_id"), is_recent).select(
        lit("workflow").alias("scope"), "*"
    )
    overall = _aggregate_health(runs.filter(is_recent).groupBy(), is_recent)
    return per_workflow.unionByName(
        overall.withColumns({"scope": lit("overall"), "dag_id": lit("all")})
    )


def sliding_health(
    runs: DataFrame, window_duration: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Compute health metrics per workflow over sliding windows of run start time. Supports streaming input."""
    windowed_runs = runs.groupBy(
        "dag_id", window("training_start_time", window_duration, every)
    )
    health = _aggregate_health(windowed_runs, lit(True)).withColumn(
        "window", col("window.start")
    )
    return health.withColumnRenamed("window", "window_start")


def execution_states(outcomes: DataFrame) -> DataFrame:
    """Derive the state of each DAG run from the latest reported state of each of its tasks.

    The state is 'failed' if any task failed, 'running' if any task is awaiting a retry, and 'success' otherwise.
    """
    dag_run_keys = ["dag_id", "dag_run_id"]
    time_range_aggs = [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    ]
    task_states = (
        outcomes.select("called_at", "call_id", "task.*")
        .dropna(subset=[*dag_run_keys, "task_id", "state"])
        .groupBy(*dag_run_keys, "task_id")
        .agg(
            F.max(struct("called_at", "call_id", "state"))["state"].alias("state"),
            *time_range_aggs,
        )
    )
    failed, retrying = (
        count_if(col("state") == state) for state in ("failed", "retry")
    )
    return task_states.groupBy(*dag_run_keys).agg(
        when(failed > 0, "failed")
        .when(retrying > 0, "running")
        .otherwise("success")
        .alias("state"),
        count("*").alias("task_count"),
        failed.alias("failed_tasks"),
        *time_range_aggs,
    )
