"""Upsert create and update calls into the run table.

Calls are aggregated rather than replayed one by one. A run's state depends only on its first and last create, its
last update, and the last updates that set a duration or a stage. These min/max aggregates combine map-side, use
constant space per run, and give the same result when calls arrive late or are duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from assayer.functions.numeric import any_of, is_true, or_default

CREATE, UPDATE = "create_run", "update_run"
DEFAULT_MODEL_TYPE = "rf"

_REQUIRED_FIELDS = ("dag_id", "task_id", "execution_date", "model_name")


def defect() -> Column:
    """Return the validation error for a create or update call, or null if the call is valid."""
    is_incomplete = any_of(isnull(f"new_run.{field}") for field in _REQUIRED_FIELDS)
    return (
        when(isnull("run_id"), "no run id")
        .when((col("op") == CREATE) & is_incomplete, "incomplete run")
        .when((col("op") == UPDATE) & isnull("run_update.status"), "no status")
    )


def digest(calls: DataFrame) -> DataFrame:
    """Aggregate each run's valid calls down to those that determine its state. Supports streaming input."""
    create = when(col("op") == CREATE, struct("called_at", "call_id", "new_run.*"))
    update = when(col("op") == UPDATE, struct("called_at", "call_id", "run_update.*"))
    return (
        calls.filter(col("op").isin(CREATE, UPDATE) & defect().isNull())
        .groupBy("run_id")
        .agg(
            F.min(create).alias("first_create"),
            F.max(create).alias("last_create"),
            F.max(update).alias("last_update"),
            F.max(when(isnotnull("run_update.duration_seconds"), update)).alias(
                "last_duration"
            ),
            F.max(when(isnotnull("run_update.stage"), update)).alias("last_stage"),
        )
    )


def merge_digests(digests: DataFrame) -> DataFrame:
    """Merge partial digests into one digest per run."""
    max_aggs = [
        F.max(name).alias(name)
        for name in digests.columns
        if name not in ("run_id", "first_create")
    ]
    return digests.groupBy("run_id").agg(
        F.min("first_create").alias("first_create"), *max_aggs
    )


def _order(call: Column) -> Column:
    """Return the sort key for a call. A null call sorts first."""
    return struct(
        call["called_at"].alias("called_at"), call["call_id"].alias("call_id")
    )


def merge(runs: DataFrame, digests: DataFrame) -> DataFrame:
    """Upsert call digests into the run table and add the ``action`` taken on each run.

    Creating an existing run only restarts it. Updates that precede a run's creation are ignored. A run whose
    digest marks it as ``inserted`` by earlier calls is recomputed as if it were new.
    """
    is_existing = is_true("_stored") & ~is_true("inserted")
    first_create = col("first_create")
    last_create = col("last_create")
    last_update = col("last_update")

    def get_effective_update(name: str) -> Column:
        return when(is_existing | (_order(col(name)) > _order(first_create)), col(name))

    insert_values = {
        **{field: first_create[field] for field in _REQUIRED_FIELDS},
        "model_type": or_default(first_create["model_type"], DEFAULT_MODEL_TYPE),
        "training_start_time": first_create["called_at"],
        "created_at": first_create["called_at"],
        "deployed": is_true("deployed"),
    }
    update_values = {
        "deployed": is_true(last_update["deployed"]),
        "training_end_time": when(
            last_update["status"] == "completed", last_update["called_at"]
        ),
    }
    updated_at = greatest(last_create["called_at"], last_update["called_at"])
    optional_values = {
        "training_status": when(
            _order(last_create) > _order(last_update), "started"
        ).otherwise(last_update["status"]),
        "updated_at": updated_at,
        "training_duration_seconds": col("last_duration.duration_seconds"),
        "deployment_stage": col("last_stage.stage"),
    }
    action = (
        when(isnull("_stored"), "inserted")
        .when(updated_at.isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return (
        runs.withColumn("_stored", lit(True))
        .join(digests, "run_id", "full")
        .filter(is_existing | first_create.isNotNull())
        .withColumns(
            {
                name: get_effective_update(name)
                for name in ("last_update", "last_duration", "last_stage")
            }
        )
        .withColumns(
            {
                name: when(is_existing, col(name)).otherwise(value)
                for name, value in insert_values.items()
            }
        )
        .withColumns(
            {
                name: when(last_update.isNull(), col(name)).otherwise(value)
                for name, value in update_values.items()
            }
        )
        .withColumns(
            {name: coalesce(value, name) for name, value in optional_values.items()}
        )
        .select(*runs.columns, action.alias("action"))
    )


def mark_deployed(runs: DataFrame, deployed_runs: DataFrame, stage: str) -> DataFrame:
    """Return the run table with ``deployed_runs`` marked as deployed to ``stage``."""
    deployed_ids = deployed_runs.select("run_id", lit(True).alias("_chosen")).distinct()
    update_values = {"deployed": True, "deployment_stage": stage}
    return (
        runs.join(deployed_ids, "run_id", "left")
        .withColumns(
            {
                name: when(col("_chosen"), value).otherwise(col(name))
                for name, value in update_values.items()
            }
        )
        .select(*runs.columns)
    )
