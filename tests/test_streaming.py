"""However rows are ordered, batched and interrupted, a stream ends with what SQL gives for the whole table."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from threading import Semaphore

import pytest
from pyspark.errors import StreamingQueryException

from assayer.sources.workspace import Workspace
from assayer.streaming import monitoring, monitoring_sql, run_store, run_store_sql
from tests import untidy
from tests.support import (
    assert_tables_equal,
    at,
    export_tables,
    collect_sorted_rows,
    run_sql,
    write_part,
)

STREAMS = [
    (
        monitoring.stream_model_monitoring,
        "prediction_log",
        monitoring_sql.STREAM_MODEL_MONITORING,
    ),
    (
        monitoring.stream_workflow_health,
        "model_runs",
        monitoring_sql.STREAM_WORKFLOW_HEALTH,
    ),
    (
        monitoring.stream_request_drift,
        "api_requests",
        monitoring_sql.STREAM_REQUEST_DRIFT,
    ),
    (
        run_store.stream_tracking_store,
        "tracker_calls",
        run_store_sql.STREAM_TRACKING_STORE,
    ),
]


@pytest.mark.parametrize(
    ("job", "source", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_late_and_repeated_rows_and_a_restart(
    spark, tmp_path, store, monkeypatch, job, source, sql
):
    tables = untidy.tables(seed=2)
    folder = tmp_path / "data"
    rows = random.Random(0).sample(tables[source], len(tables[source]))
    data_dir = export_tables(folder, **tables | {source: rows[0::3]})
    publish = Workspace.publish

    def publish_and_stop(*arguments, **changes):
        publish(*arguments, **changes)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Workspace, "publish", publish_and_stop)
        job(spark, data_dir, store)
    write_part(folder, source, rows[1::3])
    write_part(folder, source, rows[2::3])
    assert_tables_equal(
        job(spark, data_dir, store, files_per_batch=1), run_sql(sql, data_dir)
    )


def test_a_late_create_brings_an_earlier_update_into_effect(spark, tmp_path, store):
    def call(number: int, op: str, **arguments) -> dict:
        return {
            "call_id": number,
            "called_at": at(number),
            "op": op,
            "run_id": "r",
            **arguments,
        }

    def create(number: int, model_name: str) -> dict:
        return call(
            number,
            "create_run",
            new_run={
                "dag_id": "d",
                "task_id": "t",
                "execution_date": at(),
                "model_name": model_name,
            },
        )

    folder = tmp_path / "data"
    shown = ["model_name", "training_status", "training_start_time", "deployment_stage"]
    update = call(
        2, "update_run", run_update={"status": "completed", "stage": "staging"}
    )
    data_dir = export_tables(
        folder, tracker_calls=[update, create(3, "second"), call(4, "update_run")]
    )
    assert collect_sorted_rows(
        run_store.stream_tracking_store(spark, data_dir, store), *shown
    ) == [("second", "started", at(3), None)]
    write_part(folder, "tracker_calls", [create(1, "first")])
    assert collect_sorted_rows(
        run_store.stream_tracking_store(spark, data_dir, store), *shown
    ) == [("first", "started", at(1), "staging")]
    assert collect_sorted_rows(
        Workspace(spark, data_dir, store).table("rejected_calls"), "call_id", "reason"
    ) == [(4, "no status")]


def test_a_horizon_drops_rows_that_come_later_than_it(spark, tmp_path, store):
    def served(number: int, day: int) -> dict:
        return {
            "prediction_id": number,
            "run_id": "r",
            "served_at": at(day),
            "status": "ok",
        }

    data_dir = export_tables(tmp_path / "data", prediction_log=[served(1, 20)])
    monitoring.stream_model_monitoring(spark, data_dir, store, horizon="7 days")
    write_part(
        tmp_path / "data",
        "prediction_log",
        [served(1, 20), served(2, 15), served(3, 1)],
    )
    hours = monitoring.stream_model_monitoring(spark, data_dir, store, horizon="7 days")
    assert set(collect_sorted_rows(hours, "window_start", "prediction_count")) == {
        (at(15), 1),
        (at(20), 1),
    }


def test_a_stream_with_an_interval_keeps_running_with_its_state_on_disk(
    spark, tmp_path, store, monkeypatch
):
    def served(number: int) -> dict:
        return {
            "prediction_id": number,
            "run_id": "r",
            "served_at": at(),
            "status": "ok",
        }

    def publish_and_tell(*arguments, **changes):
        publish(*arguments, **changes)
        published.release()

    data_dir = export_tables(tmp_path / "data", prediction_log=[served(1)])
    publish = Workspace.publish
    published = Semaphore(0)
    monkeypatch.setattr(Workspace, "publish", publish_and_tell)
    with ThreadPoolExecutor(1) as pool:
        hours = pool.submit(
            monitoring.stream_model_monitoring, spark, data_dir, store, every=0.5
        )
        try:
            assert published.acquire(timeout=120)
            write_part(tmp_path / "later", "prediction_log", [served(1), served(2)])
            next(tmp_path.glob("later/*/*")).rename(
                tmp_path / "data/prediction_log.parquet/later.parquet"
            )
            assert published.acquire(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(hours.result(), "prediction_count") == [(2,)]
    assert any(tmp_path.glob("store/streams/*/state/**/*.changelog"))
