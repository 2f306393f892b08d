"""Tests for registry-based scoring, rollback and notification recording on small synthetic datasets."""

from __future__ import annotations

from assayer.learning import exported
from assayer.plans import history, notifications, production, production_sql
from assayer.sources.scratch import literal_table
from assayer.sources.workspace import Workspace
from assayer.spec import LAB
from tests.support import (
    assert_tables_equal,
    at,
    export_tables,
    collect_sorted_rows,
    run_sql,
)


def version(name: str, version_number: int, stage: str) -> dict:
    return {
        "model_name": name,
        "version": version_number,
        "stage": stage,
        "run_id": f"{name}{version_number}",
        "creation_time": at(),
    }


def model_file(name: str, version_number: int, **fields: object) -> dict:
    """Build a model file record with two trees: a single leaf (4) and a split on the first input at 1 (2 or 8)."""
    split = {"input_no": 0, "threshold": 1.0, "left_child": 2, "right_child": 3}
    nodes = [{"value": 4.0}, split, {"value": 2.0}, {"value": 8.0}]
    defaults = {
        "model_type": "rf",
        "means": [3.0] * 11,
        "scales": [2.0] * 11,
        "roots": [0, 1],
        "nodes": nodes,
    }
    return (
        {"file_id": version_number, "model_name": name, "version": version_number}
        | defaults
        | fields
    )


def request(request_id: int, name: str | None, *acidities: float) -> dict:
    records = [
        {feature.name: feature.low for feature in LAB.features}
        | {"fixed_acidity": acidity}
        for acidity in acidities
    ]
    return {
        "request_id": request_id,
        "received_at": at(),
        "model_name": name,
        "records": records,
    }


def test_requests_are_scored_or_rejected_by_first_failed_check(spark, tmp_path):
    versions = [
        version(name, 1, "production") for name in ("rf", "gb", "lost", "broken")
    ] + [version("new", 1, "none")]
    gb_fields = {
        "model_type": "gb",
        "components": [-1.0] + [0.0] * 10,
        "intercept": 5.0,
        "learning_rate": 0.5,
    }
    files = [
        model_file("rf", 1),
        model_file("gb", 1, **gb_fields),
        model_file("broken", 1),
    ]
    files.append(model_file("broken", 1, file_id=9, roots=[4]))
    request_args = [
        ("rf", 5, 5.5),
        ("gb", 0, 9),
        (None, 5),
        ("new",),
        ("lost",),
        ("broken", 99),
        ("rf",),
        ("rf", 5, 21),
    ]
    requests = [
        request(request_id, *args) for request_id, args in enumerate(request_args)
    ]
    data_dir = export_tables(
        tmp_path,
        model_versions=versions,
        model_files=files,
        model_requests=requests * 2,
    )
    responses_df = production.production_scoring_job(spark, data_dir)
    assert collect_sorted_rows(
        responses_df, "request_id", "position", "status", "quality_prediction"
    ) == [
        *[(0, 1, "ok", 3), (0, 2, "ok", 6), (1, 1, "ok", 11), (1, 2, "ok", 8)],
        *[
            (2, 0, "unknown_model", None),
            (3, 0, "no_production_version", None),
            (4, 0, "model_missing", None),
        ],
        *[
            (5, 0, "load_error", None),
            (6, 0, "empty_list", None),
            (7, 0, "bad_features", None),
        ],
    ]


def test_scoring_matches_sql_when_hot_model_is_split_across_tasks(
    spark, untidy_dir, monkeypatch
):
    monkeypatch.setattr(exported, "LANE_ROWS", 2)
    responses_df = production.production_scoring_job(spark, untidy_dir)
    assert_tables_equal(
        responses_df, run_sql(production_sql.PRODUCTION_SCORING_JOB, untidy_dir)
    )
    assert responses_df.filter("status = 'ok'").count() > 50


def test_rollback_is_idempotent_until_fallback_serves_new_traffic(
    spark, tmp_path, store
):
    def make_failed_predictions(*run_ids: str) -> list[dict]:
        return [
            {"prediction_id": index, "run_id": run_id, "status": "error"}
            for index, run_id in enumerate(run_ids)
        ]

    def get_stage_initials(data_dir: str) -> list[str]:
        versions_df = Workspace(spark, data_dir, store).table("model_versions")
        return [
            stage[0]
            for _, stage in collect_sorted_rows(versions_df, "version", "stage")
        ]

    tables = {
        "model_versions": [
            version("m", number, "archived" if number < 4 else "production")
            for number in range(1, 6)
        ],
        "model_files": [
            model_file("m", 1),
            model_file("m", 2),
            model_file("m", 3, scales=[0.0] * 11),
        ],
    }
    before_dir = export_tables(
        tmp_path / "before",
        **tables,
        prediction_log=make_failed_predictions("m5", "m2"),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            production.rollback_job(spark, before_dir, store)
        ) == [("m", 5, "m5", 1, 1, None, "rolled_back", 2)]
        assert get_stage_initials(before_dir) == list("apaaa")
    after_dir = export_tables(
        tmp_path / "after",
        **tables,
        prediction_log=make_failed_predictions("m5", "m2", "m2"),
    )
    assert collect_sorted_rows(production.rollback_job(spark, after_dir, store)) == [
        ("m", 2, "m2", 2, 2, None, "rolled_back", 1)
    ]
    assert (
        collect_sorted_rows(Workspace(spark, after_dir, store).table("alerts"), "level")
        == [("error",)] * 2
    )


def test_late_report_resolves_pending_notification_and_preserves_ids(
    spark, tmp_path, store
):
    alerts = [{}, {"channels": ["slack", "db", "slack"], "level": "error"}]
    alerts += [{"channels": ["email"]}, {"channels": ["db"]}]
    calls = [
        {
            "call_id": call_id,
            "called_at": at(28),
            "op": "notify",
            "alert": {"subject": "s", "message": str(call_id)} | alert,
        }
        for call_id, alert in enumerate(alerts)
    ]
    orphan = {
        "notification_id": 70,
        "event_id": 40,
        "channel": "email",
        "status": "sent",
    }
    data_dir = export_tables(
        tmp_path / "data", tracker_calls=calls * 2, notification_history=[orphan]
    )

    def record_reports(*reports: tuple) -> list[tuple]:
        schema = (
            "call_id bigint, channel string, status string, reported_at timestamp_ntz"
        )
        reports_df = literal_table(spark, reports, schema)
        recipients = {"email": "ops@example.com", "slack": "alerts"}
        notifications_df = notifications.record_notifications(
            spark, data_dir, store, recipients=recipients, reports=reports_df
        )
        return collect_sorted_rows(
            notifications_df,
            "notification_id",
            "event_id",
            "event_type",
            "recipient",
            "status",
            "sent_at",
        )

    initial_rows = record_reports(
        (0, "email", "sent", at(28, 1)), (1, "slack", "failed", at(28, 1))
    )
    assert initial_rows == [
        (71, 41, "info", "ops@example.com", "sent", at(28, 1)),
        (72, 41, "info", "alerts", "pending", None),
        (73, 42, "error", "alerts", "failed", None),
    ]
    updated_rows = record_reports(
        (0, "email", "failed", at(28, 2)), (0, "slack", "sent", at(28, 3))
    )
    assert updated_rows == [
        initial_rows[0],
        (72, 41, "info", "alerts", "sent", at(28, 3)),
        initial_rows[2],
    ]
    events = collect_sorted_rows(
        history.recent_events(spark, data_dir, store),
        "event_message",
        "dag_id",
        "notification_count",
    )
    assert events == [
        ("s: 0", "unknown", 2),
        ("s: 1", "unknown", 1),
        ("s: 3", "unknown", 0),
    ]
