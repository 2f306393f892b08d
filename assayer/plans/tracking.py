"""Jobs that maintain the tracking tables: apply logged calls, route notifications and check referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    explode,
    format_string,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
)

from assayer.operators import alerts, lineage, runs, tracking
from assayer.operators.ordering import with_sequential_ids
from assayer.operators.tracking import DATASET_KEY
from assayer.plans.common import (
    mark_calls_applied,
    get_pending_calls,
    append_alerts,
    rejected_calls,
)
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Change, Replace, Upsert, Workspace

# (child table, column, parent table) for each foreign key that is checked for orphan rows.
FOREIGN_KEYS = (
    ("model_metrics", "run_id", "model_runs"),
    ("data_lineage", "run_id", "model_runs"),
    ("prediction_log", "run_id", "model_runs"),
    ("data_lineage", "dataset_id", "dataset_versions"),
    ("notification_history", "event_id", "workflow_events"),
)
# Purging a run cascades to RUN_OWNED_TABLES and is blocked by any reference in RUN_REFERENCE_COLUMNS.
RUN_OWNED_TABLES = (
    "model_runs",
    "model_metrics",
    "data_lineage",
    "model_parameters",
    "model_artifacts",
    "call_digests",
)
RUN_REFERENCE_COLUMNS = {
    "prediction_log": ("run_id",),
    "model_comparisons": ("new_run_id", "baseline_run_id"),
    "ab_experiments": ("control_run_id", "treatment_run_id"),
}


def build_run_changes(
    workspace: Workspace, calls: DataFrame
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the runs affected by create and update calls, each with its ``action``, and the changes to publish.

    The store keeps a per-run digest of previous calls. Affected runs are recomputed from their digests,
    so late-arriving calls are still applied in call order.
    """
    digests = new_digests = materialize(
        runs.digest(calls).withColumn("inserted", lit(False))
    )
    if workspace.has("call_digests"):
        digests = runs.merge_digests(
            new_digests.unionByName(
                workspace.table("call_digests").join(new_digests, "run_id", "semi")
            )
        )
    affected_runs = materialize(
        runs.merge(
            workspace.table("model_runs").join(new_digests, "run_id", "semi"), digests
        )
    )
    inserted_flags = affected_runs.select(
        "run_id", (col("action") == "inserted").alias("inserted")
    )
    return affected_runs, {
        "model_runs": Upsert(affected_runs.drop("action"), ["run_id"]),
        "call_digests": Append(
            new_digests.drop("inserted").join(inserted_flags, "run_id", "left")
        ),
        "rejected_calls": rejected_calls(tracking.set_aside(calls, runs.defect())),
    }


def _apply_run_calls(workspace: Workspace, op: str) -> DataFrame:
    """Apply the pending ``op`` calls, publish the changes, and return the full run table with each run's ``action``."""
    existing_runs = workspace.table("model_runs")
    calls = materialize(get_pending_calls(workspace, op, "new_run", "run_update"))
    affected_runs, changes = build_run_changes(workspace, calls)
    workspace.publish(**changes, applied_calls=mark_calls_applied(calls))
    return (
        existing_runs.join(affected_runs, "run_id", "anti")
        .withColumn("action", lit("unchanged"))
        .unionByName(affected_runs)
    )


def upsert_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply create calls, inserting new runs and restarting existing ones. Returns the full run table."""
    merged = _apply_run_calls(Workspace(spark, data_dir, store_dir), runs.CREATE)
    return merged.select(
        *[
            "run_id",
            "dag_id",
            "task_id",
            "execution_date",
            "model_name",
            "model_type",
            "training_status",
        ],
        *["training_start_time", "updated_at", "action"],
    )


def apply_run_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge status updates into existing runs. Returns the full run table."""
    workspace = Workspace(spark, data_dir, store_dir)
    merged = _apply_run_calls(workspace, runs.UPDATE)
    updates = workspace.table("tracker_calls").filter(
        (col("op") == runs.UPDATE) & runs.defect().isNull()
    )
    update_counts = updates.groupBy("run_id").agg(
        count_distinct("call_id").alias("update_count")
    )
    run_states = merged.select(
        *[
            "run_id",
            "training_status",
            "training_end_time",
            "training_duration_seconds",
        ],
        *["deployment_stage", "deployed", "updated_at"],
    )
    return run_states.join(update_counts, "run_id", "left").fillna(0, "update_count")


def log_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the metrics logged for existing runs to the metric table. Returns the new rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    calls = get_pending_calls(workspace, "log_metrics", "kind", "metrics")
    checked_calls = materialize(
        tracking.with_run_check(calls, workspace.table("model_runs"))
    )
    valid_calls = checked_calls.filter(isnull("defect"))
    existing_metrics = workspace.table("model_metrics")
    new_metrics = with_sequential_ids(
        tracking.metric_rows(valid_calls),
        ["created_at", "call_id", "position"],
        existing_metrics,
        "metric_id",
    )
    workspace.publish(
        model_metrics=Append(new_metrics.select(*existing_metrics.columns)),
        applied_calls=mark_calls_applied(valid_calls),
        rejected_calls=rejected_calls(tracking.set_aside(checked_calls, col("defect"))),
    )
    return new_metrics.drop("metric_id")


def log_parameters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the parameters logged for existing runs to the parameter table as strings. Returns the new rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    calls = get_pending_calls(workspace, "log_parameters", "kind", "params")
    checked_calls = materialize(
        tracking.with_parameters(
            tracking.with_run_check(calls, workspace.table("model_runs"))
        )
    )
    valid_calls = checked_calls.filter(isnull("defect"))
    new_params = tracking.parameter_rows(valid_calls)
    workspace.publish(
        model_parameters=Append(new_params.drop("call_id")),
        applied_calls=mark_calls_applied(valid_calls),
        rejected_calls=rejected_calls(tracking.set_aside(checked_calls, col("defect"))),
    )
    return new_params


def register_datasets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert dataset versions, updating the path and size of re-registered ones. Returns the full dataset registry."""
    workspace = Workspace(spark, data_dir, store_dir)
    calls = materialize(get_pending_calls(workspace, "register_dataset", "dataset"))
    versions = materialize(
        tracking.upsert_datasets(workspace.table("dataset_versions"), calls)
    )
    workspace.publish(
        dataset_versions=Replace(versions.drop("action")),
        applied_calls=mark_calls_applied(
            calls.filter(tracking.dataset_defect().isNull())
        ),
        rejected_calls=rejected_calls(
            tracking.set_aside(calls, tracking.dataset_defect())
        ),
    )
    return versions.select(
        *DATASET_KEY, *[name for name in versions.columns if name not in DATASET_KEY]
    )


def task_callback_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log an event for each task success, retry or failure, and queue its notifications."""
    workspace = Workspace(spark, data_dir, store_dir)
    existing_events = workspace.table("workflow_events")
    task_events = alerts.build_task_events(
        get_pending_calls(workspace, "task_outcome", "task")
    )
    new_events = with_sequential_ids(
        task_events, ["created_at", "call_id"], existing_events, "event_id"
    )
    event_records = new_events.withColumns(
        {
            "event_data": to_json(
                struct("try_number", "max_tries", "duration_seconds")
            ),
            "notification_sent": lit(False),
            "notification_channel": nullif(array_join("channels", ","), lit("")),
        }
    )
    notifications = new_events.withColumns(
        {
            "level": col("event_type"),
            "subject": format_string("Task %s in %s", "task_id", "dag_id"),
            "message": col("event_message"),
        }
    )
    workspace.publish(
        workflow_events=Append(event_records.select(*existing_events.columns)),
        outbox=Append(alerts.outbox(notifications)),
        applied_calls=mark_calls_applied(new_events),
    )
    return new_events.drop("event_id", "max_tries")


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    enabled: Sequence[str] = alerts.CHANNELS,
) -> DataFrame:
    """Queue each alert on the channels that are both requested and enabled."""
    workspace = Workspace(spark, data_dir, store_dir)
    calls = tracking.calls_to(workspace.table("tracker_calls"), "notify", "alert")
    notifications = calls.select(
        "call_id", col("called_at").alias("created_at"), "alert.*"
    )
    queued = materialize(alerts.outbox(notifications, enabled))
    workspace.publish(outbox=Append(queued, alerts.OUTBOX_KEY))
    return queued


def run_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write lifecycle alerts for each run's start, completion, failure and deployment."""
    workspace = Workspace(spark, data_dir, store_dir)
    lifecycle_alerts = materialize(
        alerts.build_lifecycle_alerts(
            workspace.table("model_runs"), workspace.table("model_metrics")
        )
    )
    workspace.publish(alerts=append_alerts(lifecycle_alerts.drop("metric_count")))
    alerts_by_run = lifecycle_alerts.withColumnRenamed("about", "run_id")
    return alerts_by_run.select(
        "run_id", "alert_type", "dag_id", "level", "subject", "metric_count", "message"
    )


def run_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the dataset versions used by each run and the number of runs that used each version."""
    workspace = Workspace(spark, data_dir, store_dir)
    return lineage.dataset_usage(
        *map(workspace.table, ("data_lineage", "model_runs", "dataset_versions"))
    )


def orphan_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find rows that reference a missing run, dataset or event, since Parquet does not enforce foreign keys."""
    workspace = Workspace(spark, data_dir, store_dir)

    def check_foreign_key(
        child_table: str, column: str, parent_table: str
    ) -> DataFrame:
        is_run_id = column == "run_id"
        return lineage.find_orphans(
            workspace.table(child_table), column, workspace.table(parent_table)
        ).select(
            lit(child_table).alias("child_table"),
            lit(column).alias("column_name"),
            "child_id",
            (col(column) if is_run_id else lit(None).cast("string")).alias(
                "missing_run_id"
            ),
            (lit(None).cast("bigint") if is_run_id else col(column)).alias(
                "missing_id"
            ),
        )

    return reduce(
        DataFrame.union,
        [check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS],
    )


def purge_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the runs requested for deletion and their dependent rows, skipping runs that are still referenced."""
    workspace = Workspace(spark, data_dir, store_dir)
    run_references = [
        workspace.table(name).select(explode(array(*columns)).alias("run_id"))
        for name, columns in RUN_REFERENCE_COLUMNS.items()
        if workspace.has(name)
    ]
    owned_tables = {
        name: workspace.table(name) for name in RUN_OWNED_TABLES if workspace.has(name)
    }
    delete_calls = workspace.table("tracker_calls").filter(col("op") == "delete_run")
    tables_to_count = {
        "metrics_removed": owned_tables["model_metrics"],
        "links_removed": owned_tables["data_lineage"],
    }
    plan = materialize(
        lineage.build_purge_plan(
            delete_calls, owned_tables["model_runs"], run_references, tables_to_count
        )
    )
    workspace.publish(
        **{
            name: Replace(lineage.drop_purged_runs(df, plan))
            for name, df in owned_tables.items()
        }
    )
    return plan
