"""DuckDB reference queries for the production jobs."""

from assayer.plans.common_sql import FEATURES, SERVED_METRICS, WITHIN_BOUNDS


def _all_match(list_expr: str, condition: str) -> str:
    return f"len(list_filter({list_expr}, lambda x, i: coalesce({condition}, false))) = len({list_expr})"


_IS_VALID_NODE = """if(x.input_no IS NULL, isfinite(x.value),
    x.input_no BETWEEN 0 AND if(model_type = 'gb', len(components) // 11, 11) - 1 AND isfinite(x.threshold)
    AND x.left_child BETWEEN i AND len(nodes) - 1 AND x.right_child BETWEEN i AND len(nodes) - 1)"""

_MODELS = f"""
files AS MATERIALIZED (
    SELECT *, coalesce(
        len(means) = 11 AND {_all_match("means", "isfinite(x)")}
        AND len(scales) = 11 AND {_all_match("scales", "isfinite(x) AND x > 0")}
        AND len(roots) > 0 AND {_all_match("roots", "x BETWEEN 0 AND len(nodes) - 1")} AND {_all_match("nodes", _IS_VALID_NODE)}
        AND (model_type = 'rf' OR model_type = 'gb' AND isfinite(intercept) AND isfinite(learning_rate)
            AND len(components) > 0 AND len(components) % 11 = 0 AND {_all_match("components", "isfinite(x)")}),
        false) AS loadable
    FROM model_files QUALIFY file_id = max(file_id) OVER (PARTITION BY model_name, version)
),
serving AS (SELECT DISTINCT ON (model_name) * FROM model_versions WHERE stage = 'production' ORDER BY version DESC)"""

PRODUCTION_SCORING_JOB = f"""
WITH RECURSIVE {_MODELS},
requests AS (SELECT DISTINCT ON (request_id) * FROM model_requests),
records AS (
    SELECT request_id, position, [{FEATURES}] AS features, coalesce({WITHIN_BOUNDS}, false) AS usable
    FROM (SELECT request_id, generate_subscripts(records, 1) AS position, unnest(records, max_depth := 2) FROM requests)
),
checked AS MATERIALIZED (
    SELECT request_id, model_name, version, file_id, CASE
        WHEN model_name IS NULL OR model_name NOT IN (SELECT model_name FROM model_versions) THEN 'unknown_model'
        WHEN version IS NULL THEN 'no_production_version' WHEN file_id IS NULL THEN 'model_missing'
        WHEN NOT loadable THEN 'load_error' WHEN coalesce(len(records), 0) = 0 THEN 'empty_list'
        WHEN request_id IN (SELECT request_id FROM records WHERE NOT usable) THEN 'bad_features' ELSE 'ok' END AS status
    FROM requests LEFT JOIN serving USING (model_name) LEFT JOIN files USING (model_name, version)
),
inputs AS MATERIALIZED (
    SELECT request_id, position, file_id, roots, [(features[j] - means[j]) / scales[j] FOR j IN range(1, 12)] AS z,
        if(model_type = 'rf', z, [
            list_sum([components[11 * i + j] * z[j] FOR j IN range(1, 12)]) FOR i IN range(len(components) // 11)
        ]) AS input
    FROM checked JOIN records USING (request_id) JOIN files USING (file_id) WHERE status = 'ok'
),
nodes AS MATERIALIZED (
    SELECT file_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2) FROM files
),
walk AS (
    SELECT request_id, position, file_id, input, unnest(roots) AS node FROM inputs
    UNION ALL
    SELECT request_id, position, file_id, input, if(input[input_no + 1] <= threshold, left_child, right_child)
    FROM walk JOIN nodes USING (file_id, node) WHERE input_no IS NOT NULL
),
votes AS (
    SELECT request_id, position, avg(value) AS mean, sum(value) AS total
    FROM walk JOIN nodes USING (file_id, node) WHERE input_no IS NULL GROUP BY ALL
)
SELECT request_id, coalesce(position, 0)::INT AS position, checked.model_name, checked.version, status,
    if(model_type = 'rf', mean, intercept + learning_rate * total) AS quality_prediction
FROM checked LEFT JOIN votes USING (request_id) LEFT JOIN files USING (file_id)"""

ROLLBACK_JOB = f"""
WITH {_MODELS}, {SERVED_METRICS},
traffic AS (
    SELECT run_id, count(*) AS predictions, count(*) FILTER (status <> 'ok') AS errors
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL
),
judged AS (
    SELECT model_name, version, run_id, coalesce(predictions, 0) AS prediction_count,
        coalesce(errors, 0) AS error_count, r2_score,
        coalesce(errors * 10 > predictions OR r2_score < 0, false) AS fails,
        (SELECT max(version) FROM model_versions JOIN files USING (model_name, version)
            WHERE model_name = s.model_name AND version < s.version AND stage = 'archived' AND loadable) AS fallback
    FROM serving s LEFT JOIN traffic USING (run_id) LEFT JOIN served USING (run_id)
)
SELECT * EXCLUDE (fails, fallback), if(fails, if(fallback IS NULL, 'no_fallback', 'rolled_back'), 'kept') AS outcome,
    if(outcome = 'rolled_back', fallback, version) AS serving_version
FROM judged"""
