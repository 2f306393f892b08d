"""DuckDB reference queries for the expected output of the tracking jobs."""

from assayer.plans.common_sql import CALLS, CURRENT_METRICS

IS_VALID_CREATE = """(op = 'create_run' AND run_id IS NOT NULL AND new_run.dag_id IS NOT NULL
    AND new_run.task_id IS NOT NULL AND new_run.execution_date IS NOT NULL AND new_run.model_name IS NOT NULL)"""
IS_VALID_UPDATE = (
    "(op = 'update_run' AND run_id IS NOT NULL AND run_update.status IS NOT NULL)"
)

UPSERT_RUNS = f"""
WITH creates AS (
    SELECT run_id, first(new_run ORDER BY called_at, call_id) AS given, min(called_at) AS first_at,
        max(called_at) AS last_at
    FROM tracker_calls WHERE {IS_VALID_CREATE} GROUP BY ALL
)
SELECT run_id, dag_id, task_id, execution_date, model_name, model_type,
    if(last_at IS NULL, training_status, 'started') AS training_status, training_start_time,
    coalesce(last_at, updated_at) AS updated_at, if(last_at IS NULL, 'unchanged', 'updated') AS action
FROM model_runs LEFT JOIN creates USING (run_id)
UNION ALL
SELECT run_id, given.dag_id, given.task_id, given.execution_date, given.model_name, coalesce(given.model_type, 'rf'),
    'started', first_at, last_at, 'inserted'
FROM creates ANTI JOIN model_runs USING (run_id)"""

APPLY_RUN_UPDATES = f"""
WITH {CALLS},
updates AS (
    SELECT run_id, count(*) AS n, max(called_at) AS last_at, last(run_update ORDER BY called_at, call_id) AS final,
        any_value(run_update.duration_seconds ORDER BY called_at DESC, call_id DESC) AS duration,
        any_value(run_update.stage ORDER BY called_at DESC, call_id DESC) AS stage
    FROM calls WHERE {IS_VALID_UPDATE} GROUP BY ALL
)
SELECT run_id, coalesce(final.status, training_status) AS training_status,
    CASE WHEN n IS NULL THEN training_end_time WHEN final.status = 'completed' THEN last_at END AS training_end_time,
    coalesce(duration, training_duration_seconds) AS training_duration_seconds,
    coalesce(stage, deployment_stage) AS deployment_stage,
    if(n IS NULL, deployed, coalesce(final.deployed, false)) AS deployed, coalesce(last_at, updated_at) AS updated_at,
    coalesce(n, 0) AS update_count
FROM model_runs LEFT JOIN updates USING (run_id)"""

LOG_METRICS = f"""
WITH {CALLS}
SELECT call_id, place::INT AS "position", run_id, entry.name AS metric_name, entry.value AS metric_value,
    coalesce(kind, 'training') AS metric_type, called_at AS created_at
FROM (SELECT *, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place FROM calls WHERE op = 'log_metrics')
SEMI JOIN model_runs USING (run_id) WHERE entry.name IS NOT NULL AND isfinite(entry.value)"""

# DuckDB normalises numbers such as 1.50, so this matches the job only if numeric parameters are in their shortest form.
LOG_PARAMETERS = f"""
WITH {CALLS}
SELECT DISTINCT ON (call_id, name) call_id, name AS param_name, run_id, coalesce(member ->> '$', 'null') AS param_value,
    coalesce(kind, 'hyperparameter') AS param_type, called_at AS created_at
FROM (
    SELECT *, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS member,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM (SELECT *, TRY_CAST(params AS JSON) AS doc FROM calls WHERE op = 'log_parameters')
) SEMI JOIN model_runs USING (run_id) ORDER BY place DESC"""

# New versions can be assigned any unused ID, so this query leaves their dataset_id null.
DATASETS_AFTER_CALLS = """
WITH claims AS (
    SELECT dataset.name AS dataset_name, dataset.version AS dataset_version, min(called_at) AS first_at,
        first(dataset ORDER BY called_at, call_id) AS earliest, last(dataset ORDER BY called_at, call_id) AS latest
    FROM tracker_calls
    WHERE op = 'register_dataset' AND dataset.name IS NOT NULL AND dataset.version IS NOT NULL
        AND dataset.path IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_name, dataset_version, dataset_id, coalesce(latest.path, dataset_path) AS dataset_path,
    if(latest IS NULL, dataset_size_bytes, latest.size_bytes) AS dataset_size_bytes, row_count, column_count,
    dataset_hash, created_at, if(latest IS NULL, 'unchanged', 'updated') AS action
FROM dataset_versions LEFT JOIN claims USING (dataset_name, dataset_version)
UNION ALL
SELECT dataset_name, dataset_version, NULL, latest.path, latest.size_bytes, earliest.row_count, earliest.column_count,
    earliest.hash, first_at, 'inserted'
FROM claims ANTI JOIN dataset_versions USING (dataset_name, dataset_version)"""

TASK_CALLBACK_JOB = f"""
WITH {CALLS}
SELECT call_id, dag_id, dag_run_id, task_id, try_number, called_at AS created_at,
    CASE state WHEN 'success' THEN 'info' WHEN 'retry' THEN 'warning' ELSE 'error' END AS event_type,
    'Task ' || task_id || CASE state WHEN 'success' THEN ' completed successfully'
        WHEN 'retry' THEN ' retry attempt ' || coalesce(try_number::VARCHAR, 'None')
        ELSE ' failed: ' || coalesce(error, 'Unknown error') END AS event_message,
    if(state = 'retry', NULL, date_diff('microsecond', start_date, end_date) / 1e6) AS duration_seconds,
    CASE WHEN state = 'failed' THEN ['db', 'email', 'slack']
        WHEN state = 'retry' OR task_id IN ('train_model', 'deploy_to_production', 'update_model_registry')
        THEN ['slack'] ELSE [] END AS channels
FROM (SELECT call_id, called_at, task.* FROM calls WHERE op = 'task_outcome')
WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND state IN ('success', 'retry', 'failed')"""

NOTIFICATION_OUTBOX = f"""
WITH {CALLS}
SELECT call_id, channel, coalesce(alert.level, 'info') AS level,
    CASE channel WHEN 'email' THEN '[' || upper(level) || '] ' || alert.subject
        WHEN 'slack' THEN upper(level) || ': ' || alert.subject
        ELSE alert.subject || ': ' || alert.message END AS headline,
    alert.message AS message, 'pending' AS status, NULL::TIMESTAMP AS sent_at, called_at AS created_at
FROM (SELECT *, unnest(['db', 'email', 'slack']) AS channel FROM calls WHERE op = 'notify')
WHERE alert.subject IS NOT NULL AND alert.message IS NOT NULL
    AND (alert.channels IS NULL OR list_contains(alert.channels, channel))"""

# The message text is unspecified, so this query covers only the other columns.
RUN_ALERT_SUBJECTS = f"""
WITH {CURRENT_METRICS},
raised AS (
    SELECT *, 'started' AS alert_type, 'Model Training Started: ' AS opening FROM model_runs
    UNION ALL SELECT *, 'completed', 'Model Training Completed: ' FROM model_runs WHERE training_status = 'completed'
    UNION ALL SELECT *, 'failed', 'Model Training FAILED: ' FROM model_runs WHERE training_status = 'failed'
    UNION ALL
    SELECT *, 'deployed', 'New Model Deployed: ' FROM model_runs WHERE deployed AND deployment_stage = 'production'
)
SELECT run_id, alert_type, dag_id, if(alert_type = 'failed', 'error', 'info') AS level,
    opening || model_name AS subject,
    (SELECT count(metric_value) FROM current_metrics m
     WHERE m.run_id = raised.run_id AND alert_type IN ('completed', 'deployed')) AS metric_count
FROM raised"""

RUN_LINEAGE = """
SELECT *, count(*) OVER (PARTITION BY run_id) AS datasets_of_run,
    count(*) OVER (PARTITION BY dataset_id) AS runs_of_dataset
FROM (
    SELECT run_id, dataset_id, model_name, training_status, dataset_name, dataset_version,
        list_sort(list_distinct(list(usage_type))) AS usage_types, count(*) AS link_count
    FROM data_lineage JOIN model_runs USING (run_id) JOIN dataset_versions USING (dataset_id) GROUP BY ALL
)"""

ORPHAN_ROWS = """
SELECT 'model_metrics' AS child_table, 'run_id' AS column_name, metric_id AS child_id, run_id AS missing_run_id,
    NULL::BIGINT AS missing_id
FROM model_metrics ANTI JOIN model_runs USING (run_id) WHERE run_id IS NOT NULL
UNION SELECT 'data_lineage', 'run_id', lineage_id, run_id, NULL
FROM data_lineage ANTI JOIN model_runs USING (run_id) WHERE run_id IS NOT NULL
UNION SELECT 'prediction_log', 'run_id', prediction_id, run_id, NULL
FROM prediction_log ANTI JOIN model_runs USING (run_id) WHERE run_id IS NOT NULL
UNION SELECT 'data_lineage', 'dataset_id', lineage_id, NULL, dataset_id
FROM data_lineage ANTI JOIN dataset_versions USING (dataset_id) WHERE dataset_id IS NOT NULL
UNION SELECT 'notification_history', 'event_id', notification_id, NULL, event_id
FROM notification_history ANTI JOIN workflow_events USING (event_id) WHERE event_id IS NOT NULL"""

PURGE_RUNS = """
SELECT run_id, outcome,
    (SELECT count(*) FROM model_metrics m WHERE m.run_id = asked.run_id AND outcome = 'purged') AS metrics_removed,
    (SELECT count(*) FROM data_lineage l WHERE l.run_id = asked.run_id AND outcome = 'purged') AS links_removed
FROM (
    SELECT DISTINCT run_id,
        CASE WHEN run_id NOT IN (SELECT run_id FROM model_runs) THEN 'unknown'
            WHEN run_id IN (SELECT run_id FROM prediction_log) THEN 'refused' ELSE 'purged' END AS outcome
    FROM tracker_calls WHERE op = 'delete_run' AND run_id IS NOT NULL
) asked"""
