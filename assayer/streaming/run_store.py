"""Streaming job that maintains the run table from tracker calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.operators import runs, tracking
from assayer.plans.tracking import build_run_changes
from assayer.sources.workspace import Workspace
from assayer.streaming.runner import drain


def stream_tracking_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: float | None = None,
) -> DataFrame:
    """Apply create and update calls to the run table in event-time order, regardless of arrival order."""
    workspace = Workspace(spark, data_dir, store_dir)
    calls_df = workspace.stream("tracker_calls", files_per_batch).filter(
        col("op").isin(runs.CREATE, runs.UPDATE)
    )
    call_args_df = calls_df.select(
        *tracking.CALL_ORDER, "op", "run_id", "new_run", "run_update"
    )
    drain(
        workspace,
        "model_runs",
        call_args_df,
        lambda batch_df, _: build_run_changes(workspace, batch_df)[1],
        every=every,
    )
    return workspace.table("model_runs").select(
        *[
            "run_id",
            "model_name",
            "training_status",
            "training_start_time",
            "training_end_time",
        ],
        *["training_duration_seconds", "deployment_stage", "deployed", "updated_at"],
    )
