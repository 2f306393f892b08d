"""Training, evaluation and dataset check requests: defaults, validation and the training cooldown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    isnull,
    lit,
    map_contains_key,
    size,
    struct,
    to_json,
    transform,
    when,
)

from assayer.functions import payload
from assayer.functions.numeric import is_true, or_default
from assayer.functions.temporal import span
from assayer.operators.datasets import LATEST
from assayer.operators.drift import PSI_SIGNIFICANT
from assayer.operators.scoring_requests import distinct_requests, set_aside
from assayer.operators.skew import skew_safe_join
from assayer.operators.succession import as_of_join, apply_rate_limit, with_last_marked
from assayer.sources.scratch import run_concurrently, materialize

TRAINING_TRIGGER = "/trigger/training"
TRAIN_ENDPOINT = "/model/train"
EVALUATION_TRIGGER = "/trigger/evaluation"
DATASET_CHECK_TRIGGER = "/trigger/dataset-check"

# Allowed values per request field. Validation errors are reported in this order.
ALLOWED_VALUES = {
    "model_type": ("rf", "gb", "compare"),
    "model_name": ("score_rf_model", "score_xgb_model", "score_nn_model"),
    "deployment_target": ("staging", "production", "development"),
}
# String settings of a training trigger: column name -> (request body field, default).
TRIGGER_SETTINGS = {
    "model_name": ("model_name", "score_rf_model"),
    "trigger_source": ("trigger_source", "api"),
    "dataset_version": ("dataset_version", LATEST),
    "deployment_target": ("deployment_target", "staging"),
    "requested_by": ("user", "api_user"),
}
# Hyperparameters expected in a trigger, with their defaults. A max_depth of 0 means unlimited.
HYPERPARAMETERS = {"n_estimators": 100, "max_depth": 0}
DEFAULT_METRICS = ("r2_score", "rmse", "mae")
COOLDOWN_HOURS = 6


def _get_text_field(field: str, default: str) -> Column:
    return or_default(payload.as_text(col("fields")[field]), default)


def malformed(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests to ``endpoint`` whose body is not a JSON object."""
    parsed = distinct_requests(requests, endpoint)
    return set_aside(parsed.withColumn("reason", when(isnull("fields"), "malformed")))


def parse_training_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Parse training requests, apply defaults, and add ``errors``, ``warnings`` and ``is_valid``."""
    fields = col("fields")
    is_trigger = col("endpoint") == TRAINING_TRIGGER
    has_valid_body = fields.isNotNull() & ~(is_trigger & (size(fields) == 0))
    hyperparams = when(is_trigger, payload.as_object(fields["hyperparameters"]))

    def get_positive_int(name: str, default: int) -> Column:
        value = payload.as_integer(hyperparams[name])
        return when(value > 0, value).otherwise(default)

    trigger_values = {
        **{
            name: _get_text_field(field, default)
            for name, (field, default) in TRIGGER_SETTINGS.items()
        },
        **{
            name: get_positive_int(name, default)
            for name, default in HYPERPARAMETERS.items()
        },
        "force_training": is_true(payload.as_boolean(fields["force_training"])),
        "callback_url": payload.as_text(fields["callback_url"]),
        "hyperparameters": or_default(to_json(hyperparams), "{}"),
    }
    warnings = [
        when((size(hyperparams) > 0) & ~map_contains_key(hyperparams, name), name)
        for name in HYPERPARAMETERS
    ]
    errors = [
        when(~col(name).isin(*values), name) for name, values in ALLOWED_VALUES.items()
    ]
    return (
        distinct_requests(requests, *endpoints)
        .withColumn(
            "model_type",
            when(has_valid_body & ~is_trigger, _get_text_field("model_type", "rf")),
        )
        .withColumns(
            {
                name: when(has_valid_body & is_trigger, value)
                for name, value in trigger_values.items()
            }
        )
        .withColumn(
            "errors", array_compact(array(when(~has_valid_body, "body"), *errors))
        )
        .withColumns(
            {
                "warnings": array_compact(array(*warnings)),
                "is_valid": size("errors") == 0,
            }
        )
        .drop("fields")
    )


def _is_due(last_time: Column, now: Column, cooldown_hours: int) -> Column:
    return last_time.isNull() | (now >= last_time + span(hours=cooldown_hours))


def add_trigger_decision(
    triggers: DataFrame,
    runs: DataFrame,
    dataset_registry: DataFrame,
    dataset_name: str,
    cooldown_hours: int = COOLDOWN_HOURS,
) -> DataFrame:
    """Add ``decision`` to parsed triggers: 'reject' if invalid, 'skip' if in cooldown and not forced, else 'train'.

    ``last_trained_at`` comes from the runs completed by the time the trigger was received. Triggers marked 'train'
    also get an ``experiment_name`` and the ``dataset_id`` of the requested version, with ``LATEST`` resolved as of
    that time.
    """
    valid_triggers = triggers.filter("is_valid").select(
        "request_id", "model_name", col("received_at").alias("at")
    )
    completed_runs = runs.filter(
        (col("training_status") == "completed")
        & col("model_name").isin(*ALLOWED_VALUES["model_name"])
    )
    end_time = col("training_end_time")
    training_history = completed_runs.select(
        "model_name", end_time.alias("at"), end_time.alias("last_trained_at")
    )
    versions = dataset_registry.filter(col("dataset_name") == dataset_name)
    version_history = versions.select(
        col("created_at").alias("at"), col("dataset_id").alias("latest_id")
    )
    last_trained, latest_datasets = run_concurrently(
        triggers.sparkSession,
        lambda: as_of_join(
            valid_triggers,
            training_history,
            "request_id",
            ["model_name"],
            "last_trained_at",
        ),
        lambda: as_of_join(
            valid_triggers, version_history, "request_id", [], "latest_id"
        ),
    )
    enriched = (
        triggers.join(last_trained, "request_id", "left")
        .join(latest_datasets, "request_id", "left")
        .join(
            versions.select("dataset_version", "dataset_id"), "dataset_version", "left"
        )
    )
    is_due = col("force_training") | _is_due(
        col("last_trained_at"), col("received_at"), cooldown_hours
    )
    should_train = col("is_valid") & is_due
    dataset_id = when(col("dataset_version") == LATEST, col("latest_id")).otherwise(
        col("dataset_id")
    )
    return enriched.withColumns(
        {
            "decision": when(should_train, "train")
            .when(col("is_valid"), "skip")
            .otherwise("reject"),
            "experiment_name": when(
                should_train, concat(lit("webhook_trigger_"), "trigger_source")
            ),
            "dataset_id": when(should_train, dataset_id),
        }
    ).drop("latest_id")


def throttle_triggers(
    triggers: DataFrame, cooldown_hours: int = COOLDOWN_HOURS
) -> DataFrame:
    """Rate-limit a backlog of valid triggers in order. Each accepted trigger resets its model's cooldown.

    Forced triggers are always accepted, so they split a model's backlog into segments that can be processed
    independently. Other triggers are eligible only once the cooldown from the last forced trigger has elapsed.
    """
    order_cols = ["received_at", "request_id"]
    backlog = materialize(triggers.select("model_name", *order_cols, "force_training"))
    segmented = with_last_marked(
        backlog,
        ["model_name"],
        order_cols,
        "force_training",
        "received_at",
        "forced_at",
    )
    is_eligible = ~col("force_training") & _is_due(
        col("forced_at"), col("received_at"), cooldown_hours
    )
    accepted = materialize(
        segmented.filter(is_eligible).select(
            struct("model_name", "forced_at").alias("stretch"), *order_cols
        )
    )
    if cooldown_hours > 0:
        accepted_times = apply_rate_limit(
            accepted, ["stretch"], "received_at", span(hours=cooldown_hours)
        )
        first_requests = accepted.groupBy(*accepted_times.columns).agg(
            F.min("request_id").alias("request_id")
        )
        accepted = first_requests.join(accepted_times, accepted_times.columns)
    decisions = backlog.join(
        accepted.select("request_id", lit(True).alias("due")), "request_id", "left"
    ).select(
        "model_name",
        *order_cols,
        (col("force_training") | is_true("due")).alias("granted"),
    )
    return with_last_marked(
        decisions,
        ["model_name"],
        order_cols,
        "granted",
        "received_at",
        "last_granted_at",
    ).select(
        *["request_id", "model_name", "received_at", "last_granted_at"],
        when(col("granted"), "train").otherwise("skip").alias("decision"),
    )


def parse_evaluation_requests(requests: DataFrame) -> DataFrame:
    """Parse well-formed evaluation requests into one row per request and distinct requested metric."""
    fields = col("fields")
    requested_metrics = array_distinct(
        array_compact(transform(payload.as_list(fields["metrics"]), payload.as_text))
    )
    return (
        distinct_requests(requests, EVALUATION_TRIGGER)
        .filter(fields.isNotNull())
        .select(
            "request_id",
            explode(or_default(requested_metrics, list(DEFAULT_METRICS))).alias(
                "metric_name"
            ),
            payload.as_text(fields["model_run_id"]).alias("run_id"),
            _get_text_field("evaluation_dataset", "default").alias(
                "evaluation_dataset"
            ),
        )
    )


def parse_dataset_check_requests(
    requests: DataFrame, dataset_registry: DataFrame, baseline_id: int | None
) -> DataFrame:
    """Parse well-formed dataset checks into a dataset ID, reference ID and drift threshold. Unknown paths resolve to null."""
    fields = col("fields")
    checks = (
        distinct_requests(requests, DATASET_CHECK_TRIGGER)
        .filter(fields.isNotNull())
        .select(
            "request_id",
            payload.as_text(fields["dataset_path"]).alias("dataset_path"),
            payload.as_text(fields["reference_dataset"]).alias("reference_path"),
            or_default(
                payload.as_number(fields["drift_threshold"]), PSI_SIGNIFICANT
            ).alias("drift_threshold"),
        )
    )
    ids_by_path = dataset_registry.groupBy("dataset_path").agg(
        F.max("dataset_id").alias("dataset_id")
    )
    resolved = skew_safe_join(checks, ids_by_path, "dataset_path", "left")
    resolved = skew_safe_join(
        resolved,
        ids_by_path.toDF("reference_path", "named_id"),
        "reference_path",
        "left",
    )
    reference_id = when(
        isnull("reference_path"), lit(baseline_id).cast("bigint")
    ).otherwise(col("named_id"))
    return resolved.select(
        "request_id",
        "dataset_id",
        reference_id.alias("reference_id"),
        "drift_threshold",
    )
