"""Declared schemas of the exported tables."""

from assayer.spec import LAB

SAMPLES = "lab_samples"

_FEATURES = ", ".join(f"{name} double" for name in LAB.feature_names)

SCHEMAS = {
    SAMPLES: f"""
        sample_id bigint, dataset_id bigint, loaded_at timestamp_ntz, {_FEATURES}, quality int, site string,
        organic boolean""",
    "incoming_files": "file_name string, arrived_at timestamp_ntz, content string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
    "prediction_log": """
        prediction_id bigint, run_id string, client_id bigint, served_at timestamp_ntz, logged_at timestamp_ntz,
        status string, latency_ms double, predicted double, actual int""",
    "model_runs": """
        run_id string, dag_id string, task_id string, execution_date timestamp_ntz, model_name string,
        model_version string, model_type string, framework string, training_status string,
        training_duration_seconds double, training_start_time timestamp_ntz, training_end_time timestamp_ntz,
        deployed boolean, deployment_stage string, created_at timestamp_ntz, updated_at timestamp_ntz,
        experiment_name string, run_name string""",
    "model_metrics": """
        metric_id bigint, run_id string, metric_name string, metric_value double, metric_type string,
        created_at timestamp_ntz""",
    "model_versions": "model_name string, version bigint, stage string, run_id string, creation_time timestamp_ntz",
    "dataset_versions": """
        dataset_id bigint, dataset_name string, dataset_version string, dataset_path string,
        dataset_size_bytes bigint, row_count bigint, column_count bigint, dataset_hash string,
        created_at timestamp_ntz""",
    "data_lineage": "lineage_id bigint, run_id string, dataset_id bigint, usage_type string, created_at timestamp_ntz",
    "workflow_events": """
        event_id bigint, dag_id string, dag_run_id string, task_id string, event_type string, event_message string,
        event_data string, notification_sent boolean, notification_channel string, created_at timestamp_ntz""",
    "notification_history": """
        notification_id bigint, event_id bigint, channel string, recipient string, subject string, message string,
        status string, retry_count bigint, sent_at timestamp_ntz, created_at timestamp_ntz""",
    "tracker_calls": """
        call_id bigint, called_at timestamp_ntz, op string, run_id string,
        new_run struct<
            dag_id: string, task_id: string, execution_date: timestamp_ntz, model_name: string, model_type: string>,
        run_update struct<status: string, duration_seconds: double, stage: string, deployed: boolean>,
        kind string, metrics array<struct<name: string, value: double>>, params string, model_name string,
        dataset struct<
            name: string, version: string, path: string, size_bytes: bigint, row_count: bigint,
            column_count: bigint, hash: string>,
        artifact struct<type: string, path: string, size_bytes: bigint>,
        fold struct<grid_index: int, params: string, fold_no: int, score: double, fit_seconds: double>,
        task struct<
            dag_id: string, dag_run_id: string, task_id: string, state: string, try_number: int, max_tries: int,
            start_date: timestamp_ntz, end_date: timestamp_ntz, error: string>,
        alert struct<level: string, subject: string, message: string, channels: array<string>>""",
    "model_files": """
        file_id bigint, model_name string, version bigint, model_type string, means array<double>,
        scales array<double>, components array<double>, intercept double, learning_rate double, roots array<int>,
        nodes array<struct<input_no: int, threshold: double, left_child: int, right_child: int, value: double>>""",
    "model_requests": f"""
        request_id bigint, received_at timestamp_ntz, model_name string, records array<struct<{_FEATURES}>>""",
}
