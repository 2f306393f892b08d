"""Record the recipients and delivery status of each alert. This module does not send notifications."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    when,
)

from assayer.functions.numeric import or_default
from assayer.operators import alerts, tracking
from assayer.operators.ordering import top_n_per_group, with_sequential_ids
from assayer.plans.common import resolve_table, align_to_schema
from assayer.plans.recording import as_map
from assayer.sources.scratch import literal_table, materialize
from assayer.sources.workspace import Append, Upsert, Workspace

_DELIVERY_REPORT_SCHEMA = (
    "call_id bigint, channel string, status string, reported_at timestamp_ntz"
)
_PENDING, _SENT = "pending", "sent"


def record_notifications(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    recipients: Mapping[str, str],
    reports: DataFrame | str | None = None,
) -> DataFrame:
    """Log each alert on the 'db' channel as an event, with a notification for each other channel that has a recipient.

    ``reports`` holds the senders' delivery reports: a ``status`` and ``reported_at`` timestamp for a ``call_id`` and
    ``channel``. A notification stays pending until a report arrives, in this run or a later one. The earliest 'sent'
    report is final; otherwise the latest report sets the status. Returns all alert notifications recorded so far.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    event_log = workspace.table("workflow_events")
    history = workspace.table("notification_history")
    calls = tracking.calls_to(workspace.table("tracker_calls"), "notify", "alert")
    if workspace.has("alert_events"):
        calls = calls.join(workspace.table("alert_events"), "call_id", "anti")
    new_alerts = calls.select(
        "call_id", col("called_at").alias("created_at"), "alert.*"
    ).withColumns(
        {
            "channels": or_default("channels", list(alerts.CHANNELS)),
            "event_type": or_default("level", "info"),
        }
    )
    db_alerts = new_alerts.dropna(subset=["subject", "message"]).filter(
        array_contains("channels", "db")
    )
    # Notifications may reference event IDs missing from the log, so those IDs must not be reused for new events.
    used_event_ids = event_log.select("event_id").union(history.select("event_id"))
    events = with_sequential_ids(
        db_alerts, ["created_at", "call_id"], used_event_ids, "event_id"
    )

    event_recipients = events.select(
        "*", explode(as_map(recipients, "string").cast("map<string, string>"))
    )
    deliveries = event_recipients.withColumnsRenamed(
        {"key": "channel", "value": "recipient"}
    )
    deliveries = deliveries.filter(array_contains("channels", col("channel")))
    new_notifications = with_sequential_ids(
        deliveries, ["event_id", "channel"], history, "notification_id"
    )
    new_notifications = new_notifications.withColumns(
        {"status": lit(_PENDING), "retry_count": lit(0)}
    )
    alert_links = new_notifications.select("call_id", "event_type", "notification_id")
    unsent = align_to_schema(history, new_notifications).join(
        alert_links, "notification_id"
    )
    if workspace.has("alert_notifications"):
        existing_notifications = history.join(
            workspace.table("alert_notifications"), "notification_id"
        )
        unsent = unsent.unionByName(
            existing_notifications.filter(col("status") != _SENT)
        )
    reports_df = (
        literal_table(spark, [], _DELIVERY_REPORT_SCHEMA)
        if reports is None
        else resolve_table(workspace, reports)
    )
    updated_notifications = materialize(_apply_delivery_reports(unsent, reports_df))

    event_columns = {
        "dag_id": lit("unknown"),
        "event_message": concat_ws(": ", "subject", "message"),
    }
    workspace.publish(
        workflow_events=Append(
            align_to_schema(
                event_log,
                events.withColumns(event_columns | {"notification_sent": lit(False)}),
            )
        ),
        notification_history=Upsert(
            updated_notifications.select(*history.columns), ["notification_id"]
        ),
        alert_events=Append(events.select("call_id", "event_id")),
        alert_notifications=Append(alert_links),
    )
    recorded = workspace.table("notification_history").join(
        workspace.table("alert_notifications"), "notification_id"
    )
    return recorded.select(
        *[
            "call_id",
            "channel",
            "event_id",
            "notification_id",
            "event_type",
            "recipient",
            "subject",
            "message",
        ],
        *["status", "sent_at", "created_at"],
    )


def _apply_delivery_reports(notifications: DataFrame, reports: DataFrame) -> DataFrame:
    join_keys = list(alerts.OUTBOX_KEY)
    sent_at = when(col("status") == _SENT, col("reported_at"))
    order_by = [col("status") != _SENT, sent_at, desc("reported_at"), "status"]
    deduplicated = top_n_per_group(reports.dropna(subset="status"), join_keys, order_by)
    status_updates = deduplicated.select(
        *join_keys, col("status").alias("reported"), sent_at.alias("sent_at")
    )
    joined = notifications.drop("sent_at").join(status_updates, join_keys, "left")
    return joined.withColumn("status", coalesce("reported", "status"))
