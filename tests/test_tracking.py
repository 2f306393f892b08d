"""Tests for the persisted output and idempotency of the tracking, registry and request jobs."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from assayer.operators import experiments
from assayer.plans import (
    history,
    production,
    registry,
    requests,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from assayer.plans.registry_sql import METRIC_DIFF, PROMOTION_GATE
from assayer.sources.workspace import Workspace
from tests import untidy
from tests.support import (
    assert_tables_equal,
    at,
    export_tables,
    collect_sorted_rows,
    run_sql,
    write_part,
)


def read_stored_tables(spark, data_dir: str, store: str) -> dict:
    workspace = Workspace(spark, data_dir, store)
    return {
        table_dir.name: workspace.table(table_dir.name).toArrow()
        for table_dir in Path(store, "tables").iterdir()
    }


def export_registry(tmp_path, **runs: tuple[str, float | None, float | None]) -> str:
    """Export one model with a version per run, in argument order. Each run ID maps to (stage, R-squared, RMSE)."""
    versions, metrics = [], []
    for version, (run_id, (stage, r2_score, rmse)) in enumerate(runs.items(), 9):
        versions.append(
            {
                "model_name": "m",
                "version": version,
                "stage": stage,
                "run_id": run_id,
                "creation_time": at(),
            }
        )
        for name, value in {"r2_score": r2_score, "rmse": rmse}.items():
            if value is not None:
                metrics.append(
                    {
                        "metric_id": len(metrics),
                        "run_id": run_id,
                        "metric_name": name,
                        "metric_value": value,
                    }
                )
    return export_tables(
        tmp_path / "data", model_versions=versions, model_metrics=metrics
    )


@pytest.mark.parametrize(
    ("candidate", "promoted", "improvement"),
    [
        ((0.5, 0.6), True, 0),
        ((0.6, 0.7), False, 20),
        ((0.4, 0.5), False, -20),
        ((0.9, None), False, 80),
    ],
)
def test_model_comparison_and_promotion_gate(
    spark, tmp_path, store, candidate, promoted, improvement
):
    data_dir = export_registry(
        tmp_path,
        old=("production", 0.9, 0.1),
        live=("production", 0.5, 0.6),
        new=("none", *candidate),
    )
    comparison = registry.model_comparison(spark, data_dir, store).first()
    assert (comparison["deployed"], comparison["improvement_percentage"]) == (
        improvement >= 0,
        pytest.approx(improvement),
    )
    assert (
        registry.promotion_gate(spark, data_dir, store).first()["promoted"] == promoted
    )
    workspace = Workspace(spark, data_dir, store)
    stages = [
        stage
        for _, stage in collect_sorted_rows(
            workspace.table("model_versions"), "version", "stage"
        )
    ]
    assert stages == (
        ["archived", "archived", "production"]
        if promoted
        else ["production", "production", "none"]
    )
    assert workspace.table("alerts").count() == (improvement < 0)


def test_alert_lists_both_metrics_when_candidate_fails_only_on_rmse(
    spark, tmp_path, store
):
    data_dir = export_registry(
        tmp_path,
        live=("production", -0.00001, 0.03125),
        new=("none", 0.35986, 1e15 + 0.125),
    )
    (row,) = registry.no_improvement_alerts(spark, data_dir, store).collect()
    expected_lines = [
        "r2_score: New=0.3599, Baseline=-0.0000",
        "rmse: New=1000000000000000.1250, Baseline=0.0312",
    ]
    assert row[:6] == (
        "m",
        "new",
        "live",
        "warning",
        "Model Did Not Improve: m",
        expected_lines,
    )
    assert row.message.splitlines()[1:] == expected_lines
    assert collect_sorted_rows(
        Workspace(spark, data_dir, store).table("alerts"), "message"
    ) == [(row.message,)]


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_no_improvement_alerts_match_promotion_gate_and_metric_diff(
    spark, exports, tables
):
    gate_results, metric_diffs = (
        run_sql(sql, exports[tables]).to_pylist()
        for sql in (PROMOTION_GATE, METRIC_DIFF)
    )
    expected = {
        row["model_name"]: []
        for row in gate_results
        if not row["promoted"] and row["production_version"] is not None
    }
    for row in sorted(metric_diffs, key=lambda row: row["metric_name"]):
        line = (
            "{metric_name}: New={new_value:.4f}, Baseline={baseline_value:.4f}".format(
                **row
            )
        )
        expected.get(row["model_name"], []).append(line)
    assert (
        dict(
            collect_sorted_rows(
                registry.no_improvement_alerts(spark, exports[tables]),
                "model_name",
                "comparison",
            )
        )
        == expected
    )


def test_ab_setup_is_created_for_each_candidate_with_control(spark, medium_dir, store):
    report_df = serving.evaluate_and_stage_job(
        spark, medium_dir, store, min_r2=0.3
    ).dropna(subset="control_version")
    expected = collect_sorted_rows(
        report_df.selectExpr(
            "model_name", "IF(new_stage = 'staging', 'running', 'stopped')", "0.1D"
        )
    )
    setups_df = Workspace(spark, medium_dir, store).table("ab_setups")
    assert (
        collect_sorted_rows(setups_df, "model_name", "status", "traffic_split")
        == expected
    )
    assert {status for _, status, _ in expected} == {"running", "stopped"}


def test_incremental_runs_with_late_calls_match_single_full_run(spark, tmp_path, store):
    tables = untidy.tables(seed=4)
    data_path = tmp_path / "data"
    data_dir = export_tables(data_path, model_runs=tables["model_runs"])
    for batch_index in range(3):
        write_part(data_path, "tracker_calls", tables["tracker_calls"][batch_index::3])
        for store_dir in [store, str(tmp_path / "once")][: 1 + (batch_index == 2)]:
            tracking.upsert_runs(spark, data_dir, store_dir)
            tracking.apply_run_updates(spark, data_dir, store_dir)
    assert_tables_equal(
        *[
            Workspace(spark, data_dir, store_dir).table("model_runs")
            for store_dir in (store, str(tmp_path / "once"))
        ]
    )


def test_promotion_marks_runs_deployed_and_creates_alerts(spark, untidy_dir, store):
    transitions_df = registry.promote_staged_versions(spark, untidy_dir, store)
    promoted_df = transitions_df.filter(
        "previous_stage = 'staging' AND stage = 'production'"
    )
    workspace = Workspace(spark, untidy_dir, store)
    assert (
        workspace.table("alerts").filter("alert_type = 'deployed'").count()
        == promoted_df.count()
        > 0
    )
    promoted_runs_df = workspace.table("model_runs").join(promoted_df, "run_id", "semi")
    assert set(
        collect_sorted_rows(promoted_runs_df, "deployed", "deployment_stage")
    ) == {(True, "production")}
    production_df = (
        workspace.table("model_versions")
        .filter("stage = 'production'")
        .join(promoted_df, "model_name", "semi")
    )
    assert production_df.count() == promoted_df.count()


def test_calls_are_applied_once_run_exists(spark, tmp_path, store):
    new_run = {"dag_id": "d", "task_id": "t", "execution_date": at(), "model_name": "m"}
    payloads_by_op = {
        "create_run": {"new_run": new_run},
        "update_run": {"run_update": {"status": "completed"}},
        "log_metrics": {"metrics": [{"name": "r2_score", "value": 0.5}]},
    }
    calls = [
        {
            "call_id": call_id,
            "called_at": at(1, call_id),
            "op": op,
            "run_id": "r",
            **payload,
        }
        for call_id, (op, payload) in enumerate(payloads_by_op.items())
    ]
    data_dir = export_tables(tmp_path / "data", tracker_calls=calls)
    for job in (
        tracking.log_metrics,
        tracking.upsert_runs,
        tracking.apply_run_updates,
        tracking.log_metrics,
    ):
        job(spark, data_dir, store)
    tracking.upsert_runs(spark, data_dir, store)
    assert collect_sorted_rows(
        history.runs_wide(spark, data_dir, store), "run_id", "status", "r2_score"
    ) == [("r", "completed", 0.5)]


def test_appended_metrics_and_events_get_unique_ids(spark, untidy_dir, store):
    for job, table_name in (
        (tracking.log_metrics, "model_metrics"),
        (tracking.task_callback_job, "workflow_events"),
    ):
        appended_count = job(spark, untidy_dir, store).count()
        stored_df = Workspace(spark, untidy_dir, store).table(table_name)
        assert (
            stored_df.select(stored_df.columns[0]).distinct().count()
            == Workspace(spark, untidy_dir).table(table_name).count() + appended_count
        )


def test_task_events_store_payload_and_queue_one_notification_per_channel(
    spark, untidy_dir, store
):
    events_df = tracking.task_callback_job(spark, untidy_dir, store)
    workspace = Workspace(spark, untidy_dir, store)
    expected_df = events_df.select("call_id", explode("channels"), lit("pending"))
    assert collect_sorted_rows(
        workspace.table("outbox"), "call_id", "channel", "status"
    ) == collect_sorted_rows(expected_df)
    payloads = [
        json.loads(text)
        for (text,) in collect_sorted_rows(
            workspace.table("workflow_events"), "event_data"
        )
        if text
    ]
    stored_counts = Counter(
        (payload.get("try_number"), payload.get("duration_seconds"))
        for payload in payloads
    )
    assert stored_counts == Counter(
        collect_sorted_rows(events_df, "try_number", "duration_seconds")
    )


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_registered_datasets_match_sql_and_have_unique_ids(spark, exports, tables):
    data_dir = exports[tables]
    datasets_df = tracking.register_datasets(spark, data_dir)
    masked_ids_df = datasets_df.withColumn(
        "dataset_id", when(col("action") != "inserted", col("dataset_id"))
    )
    assert_tables_equal(
        masked_ids_df, run_sql(tracking_sql.DATASETS_AFTER_CALLS, data_dir)
    )
    assert (
        datasets_df.select("dataset_id").dropna().distinct().count()
        == datasets_df.count()
    )


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_run_alerts_list_current_metrics(spark, exports, tables):
    data_dir = exports[tables]
    alerts_df = tracking.run_alerts(spark, data_dir)
    assert_tables_equal(
        alerts_df.drop("message"), run_sql(tracking_sql.RUN_ALERT_SUBJECTS, data_dir)
    )
    current_metrics = {
        row[:2]: row[2]
        for row in collect_sorted_rows(history.run_metrics(spark, data_dir))
    }
    for run_id, count, message in collect_sorted_rows(
        alerts_df, "run_id", "metric_count", "message"
    ):
        lines = [
            line[4:].split(": ")
            for line in message.splitlines()
            if line.startswith("  - ")
        ]
        assert run_id in message and len(lines) == count and lines == sorted(lines)
        assert all(
            text == f"{current_metrics[run_id, name]:.4f}" for name, text in lines
        )


def test_only_enabled_channels_are_used(spark, untidy_dir):
    assert set(
        collect_sorted_rows(
            tracking.notification_outbox(spark, untidy_dir, enabled=["email"]),
            "channel",
        )
    ) == {("email",)}
    assert tracking.notification_outbox(spark, untidy_dir, enabled=[]).isEmpty()


def test_purge_deletes_only_targeted_rows_and_creates_no_orphans(
    spark, untidy_dir, store
):
    purged_df = tracking.purge_runs(spark, untidy_dir, store).filter(
        "outcome = 'purged'"
    )
    removed_counts = purged_df.agg(
        F.count("*"), F.sum("metrics_removed"), F.sum("links_removed")
    ).first()
    before = Workspace(spark, untidy_dir)
    after = Workspace(spark, untidy_dir, store)
    for table_name, count in zip(
        ("model_runs", "model_metrics", "data_lineage"), removed_counts, strict=True
    ):
        assert (
            before.table(table_name).count() - after.table(table_name).count()
            == count
            > 0
        )
    existing_orphans = set(collect_sorted_rows(tracking.orphan_rows(spark, untidy_dir)))
    assert (
        set(collect_sorted_rows(tracking.orphan_rows(spark, untidy_dir, store)))
        <= existing_orphans
    )


def test_training_triggers_have_six_hour_cooldown_unless_forced(spark, tmp_path):
    run = {
        "run_id": "r",
        "model_name": "score_rf_model",
        "training_status": "completed",
        "training_end_time": at(),
    }
    triggers = [
        {
            "request_id": request_id,
            "received_at": at(1, hours),
            "endpoint": "/trigger/training",
            "body": json.dumps({"force_training": forced}),
        }
        for request_id, (hours, forced) in enumerate(
            [(5, False), (5, True), (6, False), (11, False), (12, False)]
        )
    ]
    data_dir = export_tables(tmp_path, model_runs=[run], api_requests=triggers)
    for job, expected_decisions in (
        (requests.triggered_training_job, ["skip", "train", "train", "train", "train"]),
        (
            requests.throttle_training_requests,
            ["train", "train", "skip", "train", "skip"],
        ),
    ):
        assert [
            decision
            for _, decision in collect_sorted_rows(
                job(spark, data_dir), "request_id", "decision"
            )
        ] == expected_decisions


@pytest.mark.parametrize("tables", ["medium", "untidy"])
def test_ten_percent_of_clients_are_assigned_to_treatment(spark, exports, tables):
    data_dir = exports[tables]
    assignments_df = serving.ab_assign(spark, data_dir)
    assert_tables_equal(
        assignments_df.drop("arm", "assigned_version"),
        run_sql(serving_sql.CLIENTS_IN_TESTS, data_dir),
    )
    for _, client_count, treatment_count in (
        assignments_df.rollup("model_name")
        .agg(F.count("*"), count_if(col("arm") == "treatment"))
        .collect()
    ):
        assert (
            abs(treatment_count - client_count / 10)
            <= 1.5 * math.sqrt(client_count) + 3
        )
    expected_version = when(
        col("arm") == "treatment", col("staging_version")
    ).otherwise(col("production_version"))
    versions_df = registry.latest_versions(spark, data_dir)
    assert (
        assignments_df.join(versions_df, "model_name")
        .filter(col("assigned_version") != expected_version)
        .isEmpty()
    )


def test_arm_assignment_is_independent_of_other_traffic(spark, medium_dir):
    workspace = Workspace(spark, medium_dir)
    ab_tests_df = experiments.get_running_tests(workspace.table("model_versions"))
    log_df = workspace.table("prediction_log")
    all_assignments, subset_assignments = (
        set(
            collect_sorted_rows(
                experiments.assign_arms(ab_tests_df, df),
                "model_name",
                "client_id",
                "arm",
            )
        )
        for df in (log_df, log_df.filter("actual = 5").repartition(3))
    )
    assert subset_assignments and subset_assignments < all_assignments


def test_listings_sort_newest_first_and_apply_filters(spark, medium_dir):
    listings = [
        (
            history.dashboard_registry(spark, medium_dir, stage="staging"),
            "creation_time",
            "stage = 'staging'",
        ),
        (
            history.dashboard_run_table(spark, medium_dir, experiments=["tuning"]),
            "start_time",
            "experiment_name = 'tuning'",
        ),
        (
            history.recent_events(spark, medium_dir, days=30, event_type="error"),
            "created_at",
            "event_type = 'error'",
        ),
        (history.production_models(spark, medium_dir), "training_end_time", "true"),
    ]
    for listing_df, timestamp_col, condition in listings:
        timestamps = [
            row[timestamp_col] for row in listing_df.collect() if row[timestamp_col]
        ]
        assert timestamps and timestamps == sorted(timestamps, reverse=True)
        assert listing_df.filter(condition).count() == listing_df.count()


def test_search_runs_applies_condition_order_and_limit(spark, medium_dir):
    result_df = history.search_runs(
        spark,
        medium_dir,
        condition="mae < 0.5",
        order_by="rmse",
        descending=False,
        limit=3,
    )
    matches = (
        history.runs_wide(spark, medium_dir)
        .filter("mae < 0.5 AND rmse IS NOT NULL")
        .collect()
    )
    assert [row["rmse"] for row in result_df.collect()] == sorted(
        row["rmse"] for row in matches
    )[:3]


def test_latest_run_metrics_filters_by_name_pattern(spark, tmp_path):
    run = {"experiment_name": "e", "model_type": "rf"}
    runs = [
        run | {"run_id": name, "run_name": name, "training_start_time": at(len(name))}
        for name in ("RF", "other")
    ]
    data_dir = export_tables(tmp_path, model_runs=runs)
    assert collect_sorted_rows(
        history.latest_run_metrics(spark, data_dir), "run_id"
    ) == [("other",)]
    assert collect_sorted_rows(
        history.latest_run_metrics(spark, data_dir, name_pattern="%RF%"), "run_id"
    ) == [("RF",)]
