"""DuckDB reference queries for the model registry jobs."""

from assayer.plans.common_sql import CALLS, CURRENT_METRICS

_VERSION_PAIRS = f"""
WITH {CURRENT_METRICS},
scored AS (SELECT * FROM model_versions LEFT JOIN scores USING (run_id)),
contests AS (
    SELECT model_name, c.version AS candidate_version, p.version AS production_version,
        c.r2_score AS candidate_r2, c.rmse AS candidate_rmse, p.r2_score AS production_r2, p.rmse AS production_rmse,
        c.run_id AS new_run_id, p.run_id AS baseline_run_id
    FROM (SELECT DISTINCT ON (model_name) * FROM scored ORDER BY version DESC) c
    LEFT JOIN (SELECT DISTINCT ON (model_name) * FROM scored WHERE stage = 'production' ORDER BY version DESC) p
    USING (model_name) WHERE c.stage IN ('none', 'staging')
)"""

_BY_STAGE = ", ".join(
    f"max(version) FILTER (stage = '{stage}') AS {stage}_version"
    for stage in ("none", "staging", "production", "archived")
)

LATEST_VERSIONS = f"""
SELECT model_name, max(version) AS latest_version, last(stage ORDER BY version) AS latest_stage,
    last(run_id ORDER BY version) AS latest_run_id, {_BY_STAGE}
FROM model_versions GROUP BY ALL"""

ARTIFACT_CATALOG = """
WITH stored AS (
    SELECT DISTINCT ON (run_id, artifact.path) run_id, called_at, call_id, artifact.*
    FROM tracker_calls WHERE op = 'log_artifact' AND artifact.path IS NOT NULL ORDER BY called_at DESC, call_id DESC
)
SELECT model_name, version, stage, count(path) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (type = 'model_file') > 0 AS model_exists,
    last(path ORDER BY called_at, call_id) FILTER (type = 'model_file') AS model_path,
    last(size_bytes ORDER BY called_at, call_id) FILTER (type = 'model_file') / 1024 AS model_size_kb
FROM model_versions LEFT JOIN stored USING (run_id) GROUP BY ALL"""

REGISTER_VERSIONS = f"""
WITH {CALLS}
SELECT *, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
    coalesce((SELECT max(version) FROM model_versions v WHERE v.model_name = calls.model_name), 0)
        + row_number() OVER (PARTITION BY model_name ORDER BY called_at, call_id),
    'none', run_id, called_at, true
FROM calls WHERE op = 'register_model' AND model_name IS NOT NULL"""

PROMOTION_GATE = f"""{_VERSION_PAIRS}
SELECT * EXCLUDE (new_run_id, baseline_run_id),
    CASE WHEN candidate_r2 IS NULL OR candidate_rmse IS NULL THEN false WHEN production_version IS NULL THEN true
        ELSE candidate_r2 >= coalesce(production_r2, 0) AND candidate_rmse <= coalesce(production_rmse, 'inf'::DOUBLE)
    END AS promoted
FROM contests"""

MODEL_COMPARISON = f"""{_VERSION_PAIRS}
SELECT model_name, new_run_id, baseline_run_id, candidate_r2 AS new_metric_value,
    if(production_version IS NULL, NULL, coalesce(production_r2, 0)) AS baseline_metric_value,
    if(production_version IS NULL, NULL, if(candidate_r2 >= baseline_metric_value, 'better', 'worse'))
        AS comparison_result,
    (candidate_r2 - baseline_metric_value) / nullif(baseline_metric_value, 0) * 100 AS improvement_percentage,
    coalesce(comparison_result = 'better', candidate_r2 IS NOT NULL) AS deployed
FROM contests"""

METRIC_DIFF = f"""{_VERSION_PAIRS},
present AS (SELECT * FROM current_metrics WHERE metric_value IS NOT NULL)
SELECT model_name, metric_name, candidate_version, production_version, coalesce(n.metric_value, 0) AS new_value,
    coalesce(b.metric_value, 0) AS baseline_value,
    CASE WHEN n.metric_value IS NULL THEN 'baseline' WHEN b.metric_value IS NULL THEN 'new' ELSE 'both' END
        AS present_in
FROM (SELECT * FROM contests JOIN present ON run_id = new_run_id WHERE production_version IS NOT NULL) n
FULL JOIN (SELECT * FROM contests JOIN present ON run_id = baseline_run_id) b
USING (model_name, metric_name, candidate_version, production_version)"""

STAGE_LATEST = """
SELECT model_name, version, run_id, stage AS previous_stage,
    if(version = max(version) OVER (PARTITION BY model_name), 'staging', stage) AS stage
FROM model_versions"""

PROMOTE_STAGED_VERSIONS = """
SELECT model_name, version, run_id, stage AS previous_stage,
    CASE WHEN version = staged THEN 'production' WHEN staged IS NOT NULL AND stage = 'production' THEN 'archived'
        ELSE stage END AS stage
FROM (SELECT *, max(version) FILTER (stage = 'staging') OVER (PARTITION BY model_name) AS staged FROM model_versions)"""

PROMOTION_BACKFILL = f"""
WITH RECURSIVE {CURRENT_METRICS},
queue AS MATERIALIZED (
    SELECT model_name, {{'version': version, 'r2': r2_score, 'rmse': rmse}} AS entry,
        r2_score IS NOT NULL AND rmse IS NOT NULL AS eligible,
        row_number() OVER (PARTITION BY model_name ORDER BY version) AS turn
    FROM model_versions LEFT JOIN scores USING (run_id)
),
replay AS (
    SELECT model_name, turn, entry, if(false, entry, NULL) AS champion, eligible AS promoted FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.model_name, q.turn, q.entry, if(r.promoted, r.entry, r.champion) AS holder,
        q.eligible AND (holder IS NULL OR (q.entry.r2 >= holder['r2'] AND q.entry.rmse <= holder['rmse']))
    FROM replay r JOIN queue q ON q.model_name = r.model_name AND q.turn = r.turn + 1
)
SELECT model_name, entry.version AS version, champion.version AS champion_version, promoted,
    CASE WHEN NOT promoted THEN 'none'
        WHEN turn = max(turn) FILTER (promoted) OVER (PARTITION BY model_name) THEN 'production'
        ELSE 'archived' END AS final_stage
FROM replay"""
