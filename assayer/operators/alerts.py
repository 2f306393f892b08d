"""Build alert, task event and outbox rows. Delivery is handled by an external system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_number,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from assayer.functions.numeric import as_column, four_decimals, or_default
from assayer.operators.history import current_metrics

# Severity level and subject prefix for each alert type.
ALERT_TYPES = {
    "started": ("info", "Model Training Started: "),
    "completed": ("info", "Model Training Completed: "),
    "failed": ("error", "Model Training FAILED: "),
    "deployed": ("info", "New Model Deployed: "),
    "not_improved": ("warning", "Model Did Not Improve: "),
    "failed_live": ("error", "Model Failed In Production: "),
    "drift": ("warning", "Data Drift Detected: "),
}
# Alerts are deduplicated by type, referenced entity and subject.
ALERT_KEY = ("alert_type", "about", "subject")
OUTBOX_KEY = ("call_id", "channel")

CHANNELS = ("db", "email", "slack")
# Tasks that trigger a notification on success.
MILESTONE_TASKS = ("train_model", "deploy_to_production", "update_model_registry")


def alert(
    alert_type: str,
    about: Column | str,
    subject_col: str,
    message: Column,
    dag_id: Column | None = None,
) -> Column:
    """Build an alert struct. ``subject_col`` names the column appended to the subject prefix."""
    level, subject_prefix = ALERT_TYPES[alert_type]
    return struct(
        lit(alert_type).alias("alert_type"),
        as_column(about).alias("about"),
        lit(dag_id).cast("string").alias("dag_id"),
        lit(level).alias("level"),
        concat(lit(subject_prefix), subject_col).alias("subject"),
        message.alias("message"),
    )


def _to_alert_rows(df: DataFrame, alert_struct: Column) -> DataFrame:
    return df.select(alert_struct.alias("alert")).select("alert.*")


def build_lifecycle_alerts(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build each run's started, completed, failed and deployed alerts. ``metric_count`` counts the metrics listed."""
    metric_line = format_string(
        "  - %s: %s", "metric_name", four_decimals(col("metric_value"))
    )
    metrics_text = array_join(
        sort_array(collect_list(struct("metric_name", metric_line.alias("line"))))[
            "line"
        ],
        "\n",
    )
    metric_summaries = (
        current_metrics(metrics)
        .dropna(subset="metric_value")
        .groupBy("run_id")
        .agg(count("*").alias("listed"), metrics_text.alias("listing"))
    )

    def build_alert_if(
        condition: Column, alert_type: str, template: str, with_metrics: bool = False
    ) -> Column:
        message = format_string(template, "run_id")
        if with_metrics:
            message = concat_ws("\n\nMetrics:\n", message, "listing")
        alert_struct = alert(alert_type, "run_id", "model_name", message, col("dag_id"))
        metric_count = (
            or_default("listed", 0) if with_metrics else lit(0).cast("bigint")
        )
        return when(condition, alert_struct.withField("metric_count", metric_count))

    status = col("training_status")
    in_production = col("deployed") & (col("deployment_stage") == "production")
    alerts = array(
        build_alert_if(lit(True), "started", "Run %s has started."),
        build_alert_if(
            status == "completed",
            "completed",
            "Run %s has completed.",
            with_metrics=True,
        ),
        build_alert_if(status == "failed", "failed", "Run %s has failed."),
        build_alert_if(
            in_production,
            "deployed",
            "The model of run %s is now in production.",
            with_metrics=True,
        ),
    )
    return runs.join(metric_summaries, "run_id", "left").select(
        inline(array_compact(alerts))
    )


def build_deployment_alerts(promoted: DataFrame) -> DataFrame:
    """Build an alert for each registry row promoted to production."""
    message = format_string(
        "Version %d, from run %s, is now in production.", "version", "run_id"
    )
    return _to_alert_rows(
        promoted,
        alert(
            "deployed", format_string("version %d", "version"), "model_name", message
        ),
    )


def build_no_improvement_alerts(rejected_candidates: DataFrame) -> DataFrame:
    """Build a warning for each ``registry.build_comparisons`` row whose candidate was not promoted."""
    return _to_alert_rows(rejected_candidates, not_improved())


def not_improved() -> Column:
    run_ids = [
        or_default(column, "(none)") for column in ("new_run_id", "baseline_run_id")
    ]
    summary = format_string(
        "Run %s did not improve on run %s, which stays in production.", *run_ids
    )
    about = coalesce("new_run_id", format_string("version %d", "candidate_version"))
    return alert(
        "not_improved", about, "model_name", concat_ws("\n", summary, "comparison")
    )


def build_live_failure_alerts(report: DataFrame) -> DataFrame:
    """Build an alert for each production version that failed on live traffic."""
    message = format_string(
        "Version %d failed with %d errors in %d predictions and an R² of %s. Version %d serves now.",
        *[
            "version",
            "error_count",
            "prediction_count",
            or_default(format_number("r2_score", 4), "none"),
        ],
        "serving_version",
    )
    return _to_alert_rows(
        report,
        alert(
            "failed_live", format_string("version %d", "version"), "model_name", message
        ),
    )


def build_run_failure_alerts(runs: DataFrame) -> DataFrame:
    """Build an alert for each run that failed with an ``error``."""
    message = format_string("Run %s has failed: %s", "run_id", "error")
    return _to_alert_rows(
        runs, alert("failed", "run_id", "model_name", message, col("dag_id"))
    )


def build_drift_alerts(events: DataFrame) -> DataFrame:
    """Build a warning for each drift event where ``drift_detected`` is true."""
    score_text = when(
        isnull("p_value"), format_string("%.4f is above", "drift_score")
    ).otherwise(
        format_string("%.4f has a p-value of %.4f, below", "drift_score", "p_value")
    )
    message = format_string(
        "In %s, the %s score %s the threshold of %.4f.",
        "source",
        "drift_metric",
        score_text,
        "drift_threshold",
    )
    return _to_alert_rows(
        events.filter("drift_detected"),
        alert("drift", "source", "feature_name", message),
    )


def build_task_events(outcomes: DataFrame) -> DataFrame:
    """Build a log event for each task success, retry or failure, with the ``channels`` to notify."""
    tasks = outcomes.select("call_id", col("called_at").alias("created_at"), "task.*")
    succeeded, retried, failed = (
        col("state") == state for state in ("success", "retry", "failed")
    )
    message_suffix = (
        when(succeeded, "completed successfully")
        .when(
            retried,
            concat(
                lit("retry attempt "),
                or_default(col("try_number").cast("string"), "None"),
            ),
        )
        .otherwise(concat(lit("failed: "), or_default("error", "Unknown error")))
    )
    channels = (
        when(failed, lit(list(CHANNELS)))
        .when(retried | col("task_id").isin(*MILESTONE_TASKS), lit(["slack"]))
        .otherwise(array())
    )
    duration = (
        (col("end_date") - col("start_date")).cast("decimal(20, 6)").cast("double")
    )
    valid_tasks = tasks.dropna(subset=["dag_id", "task_id"]).filter(
        succeeded | retried | failed
    )
    return valid_tasks.select(
        *[
            "call_id",
            "dag_id",
            "dag_run_id",
            "task_id",
            "try_number",
            "max_tries",
            "created_at",
        ],
        when(succeeded, "info")
        .when(retried, "warning")
        .otherwise("error")
        .alias("event_type"),
        concat_ws(" ", lit("Task"), "task_id", message_suffix).alias("event_message"),
        when(~retried, duration).alias("duration_seconds"),
        channels.alias("channels"),
    )


def outbox(
    notifications: DataFrame, enabled_channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Build one pending row per notification and requested, enabled channel. Null ``channels`` requests all channels.

    ``notifications`` must have ``call_id``, ``created_at``, ``level``, ``subject``, ``message`` and ``channels``.
    """
    enabled_array = array(*map(lit, enabled_channels)).cast("array<string>")
    level = or_default("level", "info")
    channel = col("channel")
    headline = (
        when(channel == "email", concat(lit("["), upper(level), lit("] "), "subject"))
        .when(channel == "db", concat_ws(": ", "subject", "message"))
        .otherwise(concat_ws(": ", upper(level), "subject"))
    )
    return (
        notifications.dropna(subset=["subject", "message"])
        .withColumn(
            "channel",
            explode(
                array_intersect(enabled_array, coalesce("channels", enabled_array))
            ),
        )
        .select(
            *[
                "call_id",
                channel,
                level.alias("level"),
                headline.alias("headline"),
                "message",
            ],
            lit("pending").alias("status"),
            lit(None).cast("timestamp_ntz").alias("sent_at"),
            "created_at",
        )
    )


def get_delivery_statuses(attempts: DataFrame) -> DataFrame:
    """Return the status per event and channel: 'sent' if any attempt succeeded, else the latest attempt's status."""
    is_sent = col("status") == "sent"
    latest_status = F.max(struct("created_at", "notification_id", "status"))["status"]
    return (
        attempts.dropna(subset="event_id")
        .groupBy("event_id", "channel")
        .agg(
            count("*").alias("attempts"),
            when(bool_or(is_sent), "sent").otherwise(latest_status).alias("status"),
            F.min(when(is_sent, col("sent_at"))).alias("sent_at"),
        )
    )
