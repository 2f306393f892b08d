"""Pieces of DuckDB SQL that the other ``*_sql`` modules share.

The SQL favours plainness over speed. It copies the baseline for every dataset, sorts whole tables and replays rules
row by row, so it shares none of the shortcuts that the jobs take.
"""

from assayer.spec import LAB

FEATURES = ", ".join(LAB.feature_names)
MEASURES = ", ".join(LAB.measures)
IS_COMPLETE = " AND ".join(f"isfinite({measure})" for measure in LAB.measures)
WITHIN_BOUNDS = " AND ".join(
    f"{feature.name} BETWEEN {feature.low} AND {feature.high}"
    for feature in LAB.features
)
BASELINE_ID = "(SELECT dataset_id FROM dataset_versions WHERE dataset_name = 'core' AND dataset_version = 'v1.0')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    """The finite decimal that a text spells."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def text_field(name: str, default: str | None = None) -> str:
    """A string member of the JSON object ``doc``."""
    fallback = "NULL" if default is None else f"'{default}'"
    return f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' ELSE {fallback} END"


SAMPLE_CELLS = f"""
cells AS (
    SELECT * FROM (
        UNPIVOT (SELECT sample_id, dataset_id, {FEATURES}, quality::DOUBLE AS quality FROM lab_samples)
        ON {MEASURES} INTO NAME feature VALUE value
    ) WHERE isfinite(value)
),
counts AS (SELECT dataset_id, feature, value, count(*) AS n FROM cells GROUP BY ALL)"""

# From sides(cohort, feature, value, is_base, n): each value's count on both sides, and the sizes of the sides.
PAIRED_COUNTS = """
paired AS (
    SELECT cohort, feature, value, sum(if(is_base, n, 0))::BIGINT AS b, sum(if(is_base, 0, n))::BIGINT AS c,
        (sum(b) OVER w)::BIGINT AS n_base, (sum(c) OVER w)::BIGINT AS n_current
    FROM sides GROUP BY cohort, feature, value
    WINDOW w AS (PARTITION BY cohort, feature) QUALIFY n_base > 0 AND n_current > 0
),
steps AS (
    SELECT *, abs(sum(b) OVER w / n_base - sum(c) OVER w / n_current) AS gap, lead(value) OVER w AS next_value
    FROM paired WINDOW w AS (PARTITION BY cohort, feature ORDER BY value)
)"""

KOLMOGOROV_SMIRNOV = """
ks AS (
    SELECT cohort, feature, n_base, n_current, statistic,
        CASE WHEN x < 0.2 THEN 1 ELSE greatest(0, least(1,
            2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]))) END AS p_value
    FROM (
        SELECT cohort, feature, n_base, n_current, max(gap) AS statistic,
            sqrt(n_base * n_current / (n_base + n_current)) AS e, (e + 0.12 + 0.11 / e) * statistic AS x
        FROM steps GROUP BY cohort, feature, n_base, n_current
    )
)"""

STABILITY_INDEX = """
binned AS (
    SELECT *, len([i FOR i IN range(1, 10) IF value >= i * ((hi - lo) / 10) + lo]) AS own_bin
    FROM (
        SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi
        FROM paired WINDOW w AS (PARTITION BY cohort, feature)
    )
),
histogram AS (
    SELECT cohort, feature, bin, bin * ((hi - lo) / 10) + lo AS lower_edge,
        sum(if(own_bin = bin, b, 0))::BIGINT AS base_count, sum(if(own_bin = bin, c, 0))::BIGINT AS current_count,
        base_count / n_base AS base_share, current_count / n_current AS current_share
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM binned) GROUP BY cohort, feature, bin, lo, hi, n_base, n_current
),
stability AS (
    SELECT cohort, feature,
        sum((current_share - base_share) * ln((current_share + 1e-10) / (base_share + 1e-10))) AS psi
    FROM histogram GROUP BY ALL
)"""

DRIFT_FINDINGS = f"""{PAIRED_COUNTS}, {KOLMOGOROV_SMIRNOV}, {STABILITY_INDEX},
findings AS (
    SELECT cohort, count(*)::INT AS tested, (count(*) FILTER (p_value < 0.05))::INT AS drifted, avg(psi) AS mean_psi
    FROM ks JOIN stability USING (cohort, feature) GROUP BY ALL
)"""

CURRENT_METRICS = f"""
current_metrics AS (
    SELECT run_id, metric_name, {finite_or_null("metric_value")} AS metric_value, metric_type,
        count(*) OVER (PARTITION BY run_id, metric_name) AS times_logged
    FROM model_metrics WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY created_at DESC NULLS LAST, metric_id DESC) = 1
),
scores AS (
    PIVOT current_metrics ON metric_name IN ('r2_score', 'rmse', 'mae', 'mse') USING max(metric_value) GROUP BY run_id
)"""

SERVED_METRICS = """
labelled AS (
    SELECT DISTINCT *, actual - predicted AS error
    FROM prediction_log WHERE status = 'ok' AND isfinite(predicted) AND actual IS NOT NULL
),
served AS (
    SELECT run_id, count(*) AS test_samples, avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
        CASE WHEN count(*) < 2 THEN NULL WHEN count(DISTINCT actual) > 1 THEN 1 - mse / var_pop(actual)
            ELSE (mse = 0)::DOUBLE END AS r2_score,
        avg(latency_ms) FILTER (isfinite(latency_ms)) AS inference_time_ms
    FROM labelled WHERE run_id IS NOT NULL GROUP BY run_id
)"""

REQUESTS = """
requests AS (
    SELECT request_id, received_at, endpoint,
        CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM api_requests)
)"""

CALLS = "calls AS (SELECT DISTINCT ON (call_id) * FROM tracker_calls)"

HEALTH_METRICS = """
    count(run_id) AS run_count,
    count(*) FILTER (training_status = 'completed') AS completed_count,
    count(*) FILTER (training_status = 'failed') AS failed_count,
    count(*) FILTER (training_status = 'started') AS pending_count,
    completed_count / nullif(completed_count + failed_count, 0) AS success_rate,
    avg(training_duration_seconds) FILTER (isfinite(training_duration_seconds)) / 60 AS average_duration_minutes,
    CASE WHEN success_rate < 0.9 THEN 'unhealthy' ELSE 'healthy' END AS status"""
