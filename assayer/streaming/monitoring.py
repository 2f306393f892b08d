"""Streaming jobs that maintain the monitoring tables. Late-arriving rows update their event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assayer.operators import evaluation, health, scoring_requests
from assayer.operators.distributions import value_counts
from assayer.operators.drift import PSI_SIGNIFICANT, DistributionComparison
from assayer.plans.common import DatasetVersion, split_baseline_samples
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Change, Workspace
from assayer.spec import BASELINE, LAB
from assayer.streaming.runner import current, drain, once_each, revisions


def _update_streaming_aggregates(
    workspace: Workspace,
    table: str,
    agg_df: DataFrame,
    key_cols: list[str],
    every: float | None,
) -> DataFrame:
    drain(
        workspace,
        table,
        agg_df,
        lambda batch_df, batch_id: {table: revisions(batch_df, batch_id)},
        "update",
        every,
    )
    return current(workspace.table(table), key_cols)


def stream_model_monitoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    horizon: str | None = None,
    files_per_batch: int | None = None,
    every: float | None = None,
) -> DataFrame:
    """Update hourly volume, latency, failure and prediction error metrics per serving run from the prediction log."""
    workspace = Workspace(spark, data_dir, store_dir)
    log_df = once_each(
        workspace.stream("prediction_log", files_per_batch),
        "prediction_id",
        "served_at",
        horizon,
    )
    hourly_df = evaluation.hourly_serving_metrics(log_df)
    return _update_streaming_aggregates(
        workspace, "model_monitoring", hourly_df, ["run_id", "window_start"], every
    )


def stream_workflow_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: float | None = None,
) -> DataFrame:
    """Update each workflow's health metrics over one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir, store_dir)
    health_df = health.sliding_health(workspace.stream("model_runs", files_per_batch))
    return _update_streaming_aggregates(
        workspace, "workflow_health", health_df, ["dag_id", "window_start"], every
    )


def stream_request_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    baseline: DatasetVersion = BASELINE,
    psi_threshold: float = PSI_SIGNIFICANT,
    horizon: str | None = None,
    files_per_batch: int | None = None,
    every: float | None = None,
) -> DataFrame:
    """Update daily feature drift metrics for live scoring requests against the baseline.

    A day's bin edges change with its value range, so the store keeps daily value counts instead of histograms.
    Each micro-batch recomputes only the affected dates.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    key_cols = ["request_date", "feature"]
    endpoints = scoring_requests.SCORING_ENDPOINTS
    baseline_counts_df = materialize(
        value_counts(
            split_baseline_samples(workspace, baseline)[0], [], LAB.feature_names
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, Change]:
        records_df = scoring_requests.records(
            scoring_requests.parse(batch_df, LAB, *endpoints), LAB
        )
        valid_df = records_df.filter("is_valid").withColumn(
            "request_date", col("received_at").cast("date")
        )
        counts_df = new_counts_df = materialize(
            value_counts(valid_df, ["request_date"], LAB.feature_names)
        )
        if workspace.has("request_values"):
            dates_df = new_counts_df.select("request_date").distinct()
            existing_df = workspace.table("request_values").join(
                dates_df, "request_date", "semi"
            )
            counts_df = materialize(
                new_counts_df.unionByName(existing_df)
                .groupBy(*key_cols, "value")
                .agg(F.sum("n").alias("n"))
            )
        summary_df = counts_df.groupBy(*key_cols).agg(
            F.sum("n").alias("record_count"),
            (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_value"),
        )
        drift_df = summary_df.join(
            DistributionComparison(baseline_counts_df, counts_df).stability_index(),
            key_cols,
        )
        flagged_df = drift_df.withColumn("drift_detected", col("psi") > psi_threshold)
        return {
            "request_values": Append(new_counts_df),
            "request_drift": revisions(flagged_df, batch_id),
        }

    requests_df = workspace.stream("api_requests", files_per_batch).filter(
        col("endpoint").isin(*endpoints)
    )
    drain(
        workspace,
        "request_drift",
        once_each(requests_df, "request_id", "received_at", horizon),
        process_batch,
        every=every,
    )
    return current(workspace.table("request_drift"), key_cols)
