"""DuckDB reference queries for the run history reports."""

from assayer.plans.common_sql import (
    CALLS,
    CURRENT_METRICS,
    HEALTH_METRICS,
    finite_or_null,
)

_WIDE = f"""
WITH {CURRENT_METRICS},
wide AS (
    SELECT *, training_start_time AS start_time, training_status AS status
    FROM model_runs LEFT JOIN scores USING (run_id)
)"""

_MEANS = ", ".join(
    f"coalesce(avg(metric_value) FILTER (metric_name = '{name}' AND isfinite(metric_value)), 0) AS {name}"
    for name in ("r2_score", "rmse", "mae")
)

RUNS_WIDE = f"{_WIDE} SELECT run_id, experiment_name, start_time, status, r2_score, rmse, mae, mse FROM wide"

RUN_METRICS = f"WITH {CURRENT_METRICS} SELECT * FROM current_metrics"

RUN_FACETS = """
SELECT experiment_name, count(*) AS run_count, min(training_start_time::DATE) AS first_date,
    max(training_start_time::DATE) AS last_date, min(first_date) OVER () AS overall_first_date,
    max(last_date) OVER () AS overall_last_date
FROM model_runs GROUP BY experiment_name QUALIFY experiment_name IS NOT NULL"""

RECENT_RUNS = f"""{_WIDE}
SELECT (row_number() OVER (ORDER BY start_time DESC, run_id))::INT AS "position", run_id, experiment_name, start_time,
    status, r2_score, rmse, mae
FROM wide WHERE start_time IS NOT NULL QUALIFY "position" <= 5"""

RECENT_RUNS_COMPARISON = f"""{_WIDE}
SELECT 'Run ' || place AS run_label, unnest(['r2_score', 'rmse', 'mae']) AS metric_name, run_id, experiment_name,
    start_time, status, unnest([r2_score, rmse, mae]) AS metric_value
FROM (
    SELECT *, row_number() OVER (ORDER BY start_time DESC, run_id) AS place
    FROM wide WHERE start_time IS NOT NULL QUALIFY place <= 5 AND count(*) OVER () >= 2
)"""

PERFORMANCE_TREND = f"""{_WIDE}
SELECT run_id, row_number() OVER (ORDER BY start_time NULLS LAST, run_id) AS "position", start_time, r2_score, rmse
FROM wide WHERE r2_score IS NOT NULL AND rmse IS NOT NULL"""

SEARCH_RUNS = f"""{_WIDE}
SELECT (row_number() OVER (ORDER BY r2_score DESC, run_id))::INT AS "position", run_id, model_name, experiment_name,
    start_time, r2_score, rmse, mae, mse
FROM wide WHERE r2_score > 0.8 QUALIFY "position" <= 10"""

PERFORMANCE_RANK = """
SELECT metric_id, run_id, model_name, model_version, deployment_stage, metric_name, metric_value,
    rank() OVER (PARTITION BY model_name, metric_name ORDER BY metric_value DESC) AS performance_rank,
    rank() OVER (PARTITION BY model_name, metric_name ORDER BY if(metric_name IN ('rmse', 'mae'), 1, -1) * metric_value)
        AS quality_rank
FROM model_metrics JOIN model_runs USING (run_id)
WHERE training_status = 'completed' AND isfinite(metric_value)
    AND metric_name IN ('r2_score', 'rmse', 'mae', 'accuracy')
"""

PRODUCTION_MODELS = f"""
SELECT run_id, model_name, model_version, training_end_time, {_MEANS}
FROM model_runs LEFT JOIN model_metrics USING (run_id)
WHERE deployment_stage = 'production' AND training_status = 'completed' GROUP BY ALL"""

LATEST_PRODUCTION_MODEL = f"""
SELECT DISTINCT ON (model_name) model_name, * EXCLUDE (model_name)
FROM ({PRODUCTION_MODELS}) ORDER BY training_end_time DESC NULLS LAST, run_id"""

LATEST_RUN_METRICS = f"""{_WIDE}
SELECT DISTINCT ON (experiment_name, model_type)
    experiment_name, model_type, run_id, start_time, r2_score, mse, rmse, mae
FROM wide WHERE experiment_name IS NOT NULL AND model_type IN ('rf', 'gb') ORDER BY start_time DESC NULLS LAST, run_id
"""

RECENT_EVENTS = """
SELECT event_id, dag_id, task_id, event_type, event_message, notification_sent, created_at,
    (SELECT count(*) FROM notification_history n WHERE n.event_id = e.event_id) AS notification_count
FROM workflow_events e WHERE created_at > TIMESTAMP '2025-02-22 00:00:00'"""

CV_RESULTS = f"""
WITH {CALLS},
fits AS (
    SELECT DISTINCT ON (run_id, fold.grid_index, fold.fold_no) run_id, called_at, call_id, fold.*
    FROM calls WHERE op = 'log_fold' AND run_id IS NOT NULL AND fold.grid_index IS NOT NULL AND fold.fold_no IS NOT NULL
    ORDER BY called_at DESC, call_id DESC
),
points AS (
    SELECT run_id, grid_index, last(params ORDER BY called_at, call_id) AS params, count(*) AS fold_count,
        if(count(usable) = fold_count, avg(usable), NULL) AS mean_test_score,
        if(count(usable) = fold_count, stddev_pop(usable), NULL) AS std_test_score,
        avg({finite_or_null("fit_seconds")}) AS mean_fit_time
    FROM (SELECT *, {finite_or_null("score")} AS usable FROM fits) GROUP BY run_id, grid_index
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY run_id ORDER BY round(mean_test_score, 9) DESC NULLS LAST))::INT
        AS rank_test_score
    FROM points
)
SELECT *, mean_test_score IS NOT NULL
    AND grid_index = min(grid_index) FILTER (rank_test_score = 1) OVER (PARTITION BY run_id) AS is_best
FROM ranked"""

BEST_PARAMS = f"SELECT run_id, grid_index, params, mean_test_score FROM ({CV_RESULTS}) WHERE is_best"

WORKFLOW_RUN_STATUS = f"""
WITH {CALLS},
reports AS (
    SELECT *, row_number() OVER (PARTITION BY dag_id, dag_run_id, task_id ORDER BY called_at DESC, call_id DESC) = 1
        AS is_last
    FROM (SELECT called_at, call_id, task.* FROM calls WHERE op = 'task_outcome')
    WHERE dag_id IS NOT NULL AND dag_run_id IS NOT NULL AND task_id IS NOT NULL AND state IS NOT NULL
)
SELECT dag_id, dag_run_id,
    CASE WHEN bool_or(is_last AND state = 'failed') THEN 'failed'
        WHEN bool_or(is_last AND state = 'retry') THEN 'running' ELSE 'success' END AS state,
    count(DISTINCT task_id) AS task_count, count(*) FILTER (is_last AND state = 'failed') AS failed_tasks,
    min(start_date) AS start_date, max(end_date) AS end_date
FROM reports GROUP BY dag_id, dag_run_id"""

NOTIFICATION_DELIVERY = """
SELECT event_id, channel, count(*) AS attempts,
    last(status ORDER BY status = 'sent', created_at NULLS FIRST, notification_id) AS status,
    min(sent_at) FILTER (status = 'sent') AS sent_at
FROM notification_history WHERE event_id IS NOT NULL GROUP BY event_id, channel"""

WORKFLOW_HEALTH_REPORT = f"""
WITH recent AS (
    SELECT * FROM model_runs
    WHERE training_start_time >= TIMESTAMP '2025-02-28 23:00:00' AND training_start_time < TIMESTAMP '2025-03-01'
)
SELECT 'workflow' AS scope, dag_id, {HEALTH_METRICS}
FROM (SELECT DISTINCT dag_id FROM model_runs) LEFT JOIN recent USING (dag_id) GROUP BY dag_id
UNION ALL SELECT 'overall', 'all', {HEALTH_METRICS} FROM recent"""

DASHBOARD_OVERVIEW = f"""{_WIDE},
newest AS (SELECT * FROM wide WHERE start_time IS NOT NULL ORDER BY start_time DESC, run_id LIMIT 1)
SELECT (SELECT count(*) FROM model_runs) AS total_runs, (SELECT run_id FROM newest) AS latest_run_id,
    (SELECT r2_score FROM newest) AS latest_r2,
    (SELECT count(*) FROM model_versions WHERE stage = 'production') AS production_versions,
    (SELECT count(*) FROM lab_samples) AS dataset_size"""

DASHBOARD_RUN_TABLE = f"""{RUNS_WIDE}
WHERE experiment_name IN ('nightly', 'tuning') AND start_time::DATE BETWEEN DATE '2025-01-15' AND DATE '2025-02-15'"""

DASHBOARD_REGISTRY = f"""{_WIDE}
SELECT v.*, stage = 'production' AS in_production, r2_score, rmse, mae
FROM model_versions v LEFT JOIN wide w ON v.run_id = w.run_id AND stage = 'production'"""
