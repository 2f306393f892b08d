"""DuckDB reference queries for the request log jobs."""

from assayer.plans.common_sql import (
    REQUESTS,
    SERVED_METRICS,
    WITHIN_BOUNDS,
    parse_number,
    text_field,
)
from assayer.spec import LAB

_VALUES = ", ".join(
    parse_number(f"record ->> '$.{feature.request_name}'") + f" AS {feature.name}"
    for feature in LAB.features
)

SCORING_RECORDS = f"""{REQUESTS},
listed AS (
    SELECT request_id, received_at, {text_field("model_name", "rf")} AS model_name,
        CASE WHEN endpoint = '/predict/batch' THEN json_extract(doc, '$.features_list[*]')
            WHEN endpoint IN ('/predict', '/model/predict') AND json_type(doc, '$.features') = 'OBJECT'
            THEN [json_extract(doc, '$.features')] END AS items
    FROM requests
),
records AS (
    SELECT request_id, received_at, place::INT AS "position", model_name, {_VALUES},
        coalesce({WITHIN_BOUNDS}, false) AS is_valid
    FROM (SELECT * EXCLUDE (items), unnest(items) AS record, generate_subscripts(items, 1) AS place FROM listed)
)"""

_VALIDATED = f"""{REQUESTS},
settings AS (
    SELECT request_id, {text_field("model_type", "rf")} AS model_type
    FROM requests WHERE endpoint = '/model/train' AND doc IS NOT NULL
    UNION ALL BY NAME
    SELECT request_id, {text_field("model_name", "score_rf_model")} AS model_name,
        {text_field("trigger_source", "api")} AS trigger_source,
        {text_field("dataset_version", "latest")} AS dataset_version,
        {text_field("deployment_target", "staging")} AS deployment_target,
        coalesce(json_extract(doc, '$.force_training')::VARCHAR = 'true', false) AS force_training,
        {text_field("user", "api_user")} AS requested_by, json_keys(doc, '$.hyperparameters') AS given
    FROM requests WHERE endpoint = '/trigger/training' AND len(json_keys(doc)) > 0
),
validated AS (
    SELECT request_id, received_at, endpoint, settings.* EXCLUDE (request_id, given),
        if(settings.request_id IS NULL, ['body'], [])
            || if(model_type NOT IN ('rf', 'gb', 'compare'), ['model_type'], [])
            || if(model_name NOT IN ('score_rf_model', 'score_xgb_model', 'score_nn_model'), ['model_name'], [])
            || if(deployment_target NOT IN ('staging', 'production', 'development'), ['deployment_target'], [])
            AS errors,
        [name FOR name IN ['n_estimators', 'max_depth'] IF len(given) > 0 AND NOT list_contains(given, name)]
            AS warnings,
        len(errors) = 0 AS is_valid
    FROM requests LEFT JOIN settings USING (request_id) WHERE endpoint IN ('/model/train', '/trigger/training')
)"""

REQUEST_RECORDS = f"WITH {SCORING_RECORDS} SELECT * EXCLUDE (received_at) FROM records"

VALIDATE_TRAINING_REQUESTS = (
    f"WITH {_VALIDATED} SELECT * EXCLUDE (received_at, endpoint) FROM validated"
)

TRIGGERED_TRAINING_JOB = f"""
WITH {_VALIDATED},
informed AS (
    SELECT *,
        (SELECT max(training_end_time) FROM model_runs r
         WHERE r.model_name = v.model_name AND training_status = 'completed' AND training_end_time <= received_at)
            AS trained_at,
        if(dataset_version = 'latest',
            (SELECT dataset_id FROM dataset_versions WHERE dataset_name = 'core' AND created_at <= received_at
             ORDER BY created_at DESC, dataset_id DESC LIMIT 1),
            (SELECT dataset_id FROM dataset_versions d
             WHERE dataset_name = 'core' AND d.dataset_version = v.dataset_version)) AS named_id
    FROM validated v WHERE endpoint = '/trigger/training'
)
SELECT request_id,
    CASE WHEN NOT is_valid THEN 'reject'
        WHEN force_training OR trained_at IS NULL OR trained_at <= received_at - INTERVAL 6 HOUR THEN 'train'
        ELSE 'skip' END AS decision,
    if(is_valid, model_name, NULL) AS model_name, if(is_valid, deployment_target, NULL) AS deployment_target,
    if(is_valid, trained_at, NULL) AS last_trained_at,
    if(decision = 'train', 'webhook_trigger_' || trigger_source, NULL) AS experiment_name,
    if(decision = 'train', named_id, NULL) AS dataset_id
FROM informed"""

THROTTLE_TRAINING_REQUESTS = f"""
WITH RECURSIVE {_VALIDATED},
backlog AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY received_at, request_id) AS turn
    FROM validated WHERE endpoint = '/trigger/training' AND is_valid
),
decided AS (
    SELECT request_id, model_name, received_at, NULL::TIMESTAMP AS last_granted_at, 'train' AS decision, turn
    FROM backlog WHERE turn = 1
    UNION ALL
    SELECT b.request_id, b.model_name, b.received_at,
        if(d.decision = 'train', d.received_at, d.last_granted_at) AS clock,
        if(b.force_training OR clock <= b.received_at - INTERVAL 6 HOUR, 'train', 'skip'), b.turn
    FROM decided d JOIN backlog b ON b.model_name = d.model_name AND b.turn = d.turn + 1
)
SELECT * EXCLUDE (turn) FROM decided"""

REQUESTED_EVALUATIONS = f"""
WITH {REQUESTS}, {SERVED_METRICS},
asked AS (
    SELECT DISTINCT request_id,
        unnest(if(json_type(doc, '$.metrics') = 'ARRAY',
            [item ->> '$' FOR item IN json_extract(doc, '$.metrics[*]') IF json_type(item) = 'VARCHAR'],
            ['r2_score', 'rmse', 'mae'])) AS metric_name,
        {text_field("model_run_id")} AS run_id, {text_field("evaluation_dataset", "default")} AS evaluation_dataset
    FROM requests WHERE endpoint = '/trigger/evaluation' AND doc IS NOT NULL
)
SELECT asked.*, coalesce(test_samples, 0) AS test_samples,
    CASE metric_name WHEN 'mse' THEN mse WHEN 'rmse' THEN rmse WHEN 'mae' THEN mae WHEN 'r2_score' THEN r2_score END
        AS metric_value
FROM asked LEFT JOIN served USING (run_id)"""
