"""DuckDB reference queries for the final state of the streaming monitoring tables."""

from assayer.plans.common_sql import (
    BASELINE_ID,
    FEATURES,
    HEALTH_METRICS,
    PAIRED_COUNTS,
    SAMPLE_CELLS,
    STABILITY_INDEX,
    finite_or_null,
)
from assayer.plans.requests_sql import SCORING_RECORDS

STREAM_MODEL_MONITORING = f"""
SELECT run_id, date_trunc('hour', served_at) AS window_start, count(*) AS prediction_count,
    count(*) FILTER (status <> 'ok') AS error_count, avg({finite_or_null("latency_ms")}) AS average_prediction_time_ms,
    count(error) AS labelled_count, sqrt(avg(error * error)) AS rmse, error_count / prediction_count > 0.1 AS alert
FROM (SELECT DISTINCT *, if(status = 'ok', actual - {finite_or_null("predicted")}, NULL) AS error FROM prediction_log)
WHERE run_id IS NOT NULL GROUP BY run_id, window_start"""

STREAM_WORKFLOW_HEALTH = f"""
SELECT dag_id, time_bucket(INTERVAL 15 MINUTE, training_start_time) - back * INTERVAL 15 MINUTE AS window_start,
    {HEALTH_METRICS}
FROM (SELECT *, unnest(range(4)) AS back FROM model_runs WHERE training_start_time IS NOT NULL)
GROUP BY dag_id, window_start"""

STREAM_REQUEST_DRIFT = f"""
WITH {SCORING_RECORDS}, {SAMPLE_CELLS},
live AS (
    UNPIVOT (SELECT received_at::DATE AS cohort, {FEATURES} FROM records WHERE is_valid)
    ON {FEATURES} INTO NAME feature VALUE value
),
days AS (SELECT cohort, feature, count(*) AS record_count, avg(value) AS mean_value FROM live GROUP BY ALL),
sides AS (
    SELECT *, false AS is_base, 1 AS n FROM live
    UNION ALL
    SELECT cohort, feature, value, true, n FROM days JOIN counts USING (feature) WHERE dataset_id = {BASELINE_ID}
), {PAIRED_COUNTS}, {STABILITY_INDEX}
SELECT cohort AS request_date, feature, record_count, mean_value, psi, psi > 0.2 AS drift_detected
FROM days JOIN stability USING (cohort, feature)"""
