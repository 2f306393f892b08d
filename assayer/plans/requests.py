"""Jobs that process the API request log: scoring requests, training triggers and on-demand evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, concat, lit, when

from assayer.functions.numeric import or_default
from assayer.operators import evaluation, scoring_requests, triggers
from assayer.operators.scoring_requests import SCORING_ENDPOINTS
from assayer.operators.skew import skew_safe_join
from assayer.operators.triggers import (
    EVALUATION_TRIGGER,
    COOLDOWN_HOURS,
    TRAIN_ENDPOINT,
    TRAINING_TRIGGER,
)
from assayer.plans.common import rejected_requests
from assayer.sources.scratch import materialize
from assayer.sources.workspace import Append, Workspace
from assayer.spec import BASELINE, LAB


def request_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse single and batch scoring requests into typed feature rows, rejecting requests with no records."""
    workspace = Workspace(spark, data_dir, store_dir)
    parsed = materialize(
        scoring_requests.parse(workspace.table("api_requests"), LAB, *SCORING_ENDPOINTS)
    )
    workspace.publish(
        rejected_requests=rejected_requests(scoring_requests.without_records(parsed))
    )
    return scoring_requests.records(parsed, LAB).drop("received_at")


def validate_training_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply defaults to each training request and report its validation errors and warnings."""
    requests = Workspace(spark, data_dir, store_dir).table("api_requests")
    return triggers.parse_training_requests(
        requests, TRAINING_TRIGGER, TRAIN_ENDPOINT
    ).select(
        *[
            "request_id",
            "model_type",
            "model_name",
            "trigger_source",
            "dataset_version",
            "deployment_target",
        ],
        *["force_training", "requested_by", "errors", "warnings", "is_valid"],
    )


def get_trigger_decisions(
    workspace: Workspace,
    dataset_name: str = BASELINE[0],
    quiet_hours: int = COOLDOWN_HOURS,
) -> DataFrame:
    parsed = materialize(
        triggers.parse_training_requests(
            workspace.table("api_requests"), TRAINING_TRIGGER
        )
    )
    runs = workspace.table("model_runs")
    dataset_versions = workspace.table("dataset_versions")
    return triggers.add_trigger_decision(
        parsed, runs, dataset_versions, dataset_name, quiet_hours
    )


def triggered_training_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    dataset_name: str = BASELINE[0],
    quiet_hours: int = COOLDOWN_HOURS,
) -> DataFrame:
    """Record a response for each training trigger and queue valid ones that are forced or past the model's cooldown."""
    workspace = Workspace(spark, data_dir, store_dir)
    decisions = materialize(get_trigger_decisions(workspace, dataset_name, quiet_hours))
    queue = decisions.filter(col("decision") == "train").select(
        *[
            "request_id",
            "received_at",
            "model_name",
            "experiment_name",
            "dataset_version",
            "dataset_id",
        ],
        *["hyperparameters", "deployment_target", "requested_by"],
    )
    responses = decisions.select(
        "request_id", "decision", "errors", "warnings", "callback_url"
    )
    reason = when(~col("is_valid"), concat(lit("invalid "), array_join("errors", ", ")))
    workspace.publish(
        training_queue=Append(queue, ["request_id"]),
        trigger_responses=Append(responses, ["request_id"]),
        rejected_requests=rejected_requests(
            scoring_requests.set_aside(decisions.withColumn("reason", reason))
        ),
    )
    return decisions.select(
        *["request_id", "decision"],
        *[
            when(col("is_valid"), col(name)).alias(name)
            for name in ("model_name", "deployment_target")
        ],
        *["last_trained_at", "experiment_name", "dataset_id"],
    )


def throttle_training_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    quiet_hours: int = COOLDOWN_HOURS,
) -> DataFrame:
    """Throttle a backlog of training triggers so that no model trains twice within ``quiet_hours`` unless forced."""
    requests = Workspace(spark, data_dir, store_dir).table("api_requests")
    return triggers.throttle_triggers(
        triggers.parse_training_requests(requests, TRAINING_TRIGGER).filter("is_valid"),
        quiet_hours,
    )


def requested_evaluations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the requested metrics for each evaluation request from the run's labelled predictions."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests = workspace.table("api_requests")
    workspace.publish(
        rejected_requests=rejected_requests(
            triggers.malformed(requests, EVALUATION_TRIGGER)
        )
    )
    requested_metrics = triggers.parse_evaluation_requests(requests)
    scores = evaluation.metrics(
        evaluation.labelled_predictions(workspace.table("prediction_log")), ["run_id"]
    )
    metric_value = coalesce(
        *[when(col("metric_name") == name, col(name)) for name in evaluation.METRICS]
    )
    return skew_safe_join(requested_metrics, scores, "run_id", "left").select(
        *requested_metrics.columns,
        or_default("test_samples", 0).alias("test_samples"),
        metric_value.alias("metric_value"),
    )
