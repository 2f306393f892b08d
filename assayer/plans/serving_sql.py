"""DuckDB reference queries for the expected output of the serving jobs."""

from assayer.plans.common_sql import PAIRED_COUNTS, SERVED_METRICS, STABILITY_INDEX

_AB_TESTS = """
highest AS (SELECT DISTINCT ON (model_name, stage) * FROM model_versions ORDER BY version DESC),
tests AS (
    SELECT model_name, c.run_id AS control_run, t.run_id AS treatment_run, t.creation_time AS start
    FROM highest c JOIN highest t USING (model_name) WHERE c.stage = 'production' AND t.stage = 'staging'
)"""

_IN_TEST = "run_id IN (control_run, treatment_run) AND served_at >= start AND served_at < start + INTERVAL 7 DAY"

_ARM_METRICS = ", ".join(
    f"{agg_func}(abs(error)) FILTER (run_id = {arm}_run) AS {arm}_{stat}"
    for arm in ("control", "treatment")
    for stat, agg_func in (("n", "count"), ("mean", "avg"), ("variance", "var_samp"))
)

PREDICTION_ERRORS = f"""
WITH {SERVED_METRICS}
SELECT prediction_id, run_id, actual::DOUBLE AS actual, predicted, error, abs(error) AS absolute_error,
    error * error AS squared_error
FROM labelled"""

REGRESSION_METRICS = f"""
WITH {SERVED_METRICS}
SELECT * EXCLUDE (inference_time_ms), coalesce(r2_score > 0, false) AS beats_baseline,
    if(beats_baseline, r2_score, NULL) AS improvement
FROM served"""

PREDICTION_SAMPLE = f"""
WITH {SERVED_METRICS}
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY served_at, prediction_id))::INT AS sample_no,
    prediction_id, actual, predicted, abs(error) AS absolute_error
FROM labelled WHERE run_id IS NOT NULL QUALIFY sample_no <= 5"""

PREDICTION_DRIFT = f"""
WITH answers AS (
    SELECT DISTINCT *, date_trunc('week', served_at)::DATE AS week_start
    FROM prediction_log WHERE run_id IS NOT NULL AND status = 'ok' AND isfinite(predicted)
),
weeks AS (
    SELECT run_id, week_start, count(*) AS prediction_count, avg(predicted) AS mean_prediction,
        sqrt(avg(pow(actual - predicted, 2))) AS rmse, min(week_start) OVER (PARTITION BY run_id) AS first_week
    FROM answers GROUP BY run_id, week_start
),
sides AS (
    SELECT run_id AS cohort, week_start AS feature, predicted AS value, false AS is_base, 1 AS n FROM answers
    UNION ALL
    SELECT run_id, w.week_start, predicted, true, 1
    FROM weeks w JOIN answers a USING (run_id) WHERE a.week_start = first_week
), {PAIRED_COUNTS}, {STABILITY_INDEX}
SELECT weeks.* EXCLUDE (first_week), psi, psi > 0.2 AS drift_detected
FROM weeks JOIN stability ON cohort = run_id AND feature = week_start"""

# Arm assignment is hash-based, so this query covers only which clients are assigned, not their arms.
CLIENTS_IN_TESTS = f"""
WITH {_AB_TESTS}
SELECT model_name, client_id, count(DISTINCT prediction_id) AS prediction_count
FROM tests JOIN prediction_log ON {_IN_TEST} WHERE client_id IS NOT NULL GROUP BY ALL"""

AB_RESULTS = f"""
WITH {_AB_TESTS}, {SERVED_METRICS}
SELECT model_name, {_ARM_METRICS},
    (treatment_mean - control_mean) / nullif(sqrt(treatment_variance / treatment_n + control_variance / control_n), 0)
        AS welch_t,
    CASE WHEN welch_t < -1.96 THEN 'treatment' WHEN welch_t > 1.96 THEN 'control' ELSE 'inconclusive' END AS winner
FROM tests LEFT JOIN labelled ON {_IN_TEST} GROUP BY model_name"""

EVALUATE_AND_STAGE_JOB = f"""
WITH {SERVED_METRICS}
SELECT model_name, version, run_id, coalesce(test_samples, 0) AS test_samples, rmse, r2_score, inference_time_ms,
    if(r2_score > 0, 'passed', 'failed') AS evaluation_status, if(r2_score > 0, 'staging', 'none') AS new_stage,
    (SELECT max(p.version) FROM model_versions p WHERE p.model_name = newest.model_name AND p.stage = 'production')
        AS control_version
FROM (SELECT DISTINCT ON (model_name) * FROM model_versions ORDER BY version DESC) newest
LEFT JOIN served USING (run_id)
WHERE stage = 'none' AND run_id IN (SELECT run_id FROM model_runs WHERE training_status = 'completed')"""
