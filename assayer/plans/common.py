"""Input and output helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright

from assayer.operators import alerts, tracking
from assayer.operators.datasets import find_dataset_id, is_in_dataset
from assayer.operators.ordering import with_sequential_ids
from assayer.operators.skew import ensure_parallelism
from assayer.sources.workspace import Append, Workspace
from assayer.spec import LAB

DatasetVersion = tuple[str, str]

# Partition samples in blocks of consecutive IDs. These usually share a dataset, so map-side aggregation stays effective.
_KEY_BUCKET_BITS = 10


def repartition_samples(samples: DataFrame) -> DataFrame:
    return ensure_parallelism(samples, shiftright(LAB.key, _KEY_BUCKET_BITS))


def split_baseline_samples(
    workspace: Workspace, baseline: DatasetVersion
) -> tuple[DataFrame, DataFrame]:
    """Return the baseline samples and the samples from all other datasets."""
    samples = workspace.table("lab_samples")
    in_baseline = is_in_dataset(
        find_dataset_id(workspace.table("dataset_versions"), *baseline)
    )
    return samples.filter(in_baseline), samples.filter(~in_baseline)


def resolve_table(workspace: Workspace, table: DataFrame | str) -> DataFrame:
    """Resolve a table given as a DataFrame, a workspace table name or a Parquet path."""
    if isinstance(table, DataFrame):
        return table
    return (
        workspace.spark.read.parquet(table) if "/" in table else workspace.table(table)
    )


def get_pending_calls(workspace: Workspace, op: str, *arguments: str) -> DataFrame:
    """Return the deduplicated calls to ``op`` that no earlier job has applied."""
    calls = tracking.calls_to(workspace.table("tracker_calls"), op, *arguments)
    return (
        calls.join(workspace.table("applied_calls"), "call_id", "anti")
        if workspace.has("applied_calls")
        else calls
    )


def align_to_schema(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``target_df``, filling missing columns with null."""
    source_cols = set(df.columns)
    return df.select(
        *[
            (col(name) if name in source_cols else lit(None)).cast(dtype).alias(name)
            for name, dtype in target_df.dtypes
        ]
    )


def append_with_ids(
    workspace: Workspace, table: str, df: DataFrame, order_cols: list[str]
) -> Append:
    """Build an append that assigns sequential IDs to the new rows. The table's first column must be its ID."""
    target_df = workspace.table(table)
    return Append(
        align_to_schema(
            target_df,
            with_sequential_ids(df, order_cols, target_df, target_df.columns[0]),
        )
    )


def mark_calls_applied(calls: DataFrame) -> Append:
    """Mark calls as applied. Committing this together with their changes ensures exactly-once processing."""
    return Append(calls.select("call_id"))


def rejected_requests(requests: DataFrame) -> Append:
    return Append(requests, ["request_id", "reason"])


def rejected_calls(calls: DataFrame) -> Append:
    return Append(calls, ["call_id"])


def append_alerts(alert_rows: DataFrame) -> Append:
    return Append(alert_rows, alerts.ALERT_KEY)


def append_comparisons(comparisons: DataFrame) -> Append:
    return Append(
        comparisons.dropna(subset="comparison_result"),
        ["model_name", "new_run_id", "baseline_run_id"],
    )


def build_drift_changes(drift_results: DataFrame, source: Column) -> dict[str, Append]:
    """Build the drift appends: an event per test, an alert per flagged test and a retraining request per drifted source."""
    results_with_source = drift_results.withColumn("source", source)
    events = results_with_source.select(
        "source",
        (
            "dataset_id"
            if "dataset_id" in drift_results.columns
            else lit(None).cast("bigint").alias("dataset_id")
        ),
        col("feature").alias("feature_name"),
        col("test").alias("drift_metric"),
        col("statistic").alias("drift_score"),
        *["p_value", "drift_threshold", "drift_detected"],
    )
    requests = results_with_source.filter(
        col("retrain") & (col("test") == "PSI")
    ).select("source", lit("drift").alias("reason"))
    return {
        "data_drift_events": Append(
            events, ["source", "feature_name", "drift_metric", "drift_threshold"]
        ),
        "alerts": append_alerts(alerts.build_drift_alerts(events)),
        "retraining_requests": Append(requests, ["source"]),
    }
