"""DuckDB SQL reference queries for the drift jobs."""

from assayer.plans.common_sql import (
    BASELINE_ID,
    DRIFT_FINDINGS,
    KOLMOGOROV_SMIRNOV,
    PAIRED_COUNTS,
    REQUESTS,
    SAMPLE_CELLS,
    parse_number,
    text_field,
)

_AGAINST_BASELINE = f"""
datasets AS (SELECT DISTINCT dataset_id AS cohort FROM lab_samples WHERE dataset_id IS DISTINCT FROM {BASELINE_ID}),
sides AS (
    SELECT cohort, feature, value, dataset_id <> cohort AS is_base, n
    FROM (SELECT cohort, unnest([cohort, {BASELINE_ID}]) AS dataset_id FROM datasets) JOIN counts USING (dataset_id)
)"""

_MEASURES = f"WITH {SAMPLE_CELLS}, {_AGAINST_BASELINE}, {DRIFT_FINDINGS}"

_CATEGORY_COUNTS = f"""
WITH counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT dataset_id, quality::VARCHAR AS quality, site, organic::VARCHAR AS organic FROM lab_samples)
    UNPIVOT (value FOR feature IN (quality, site, organic)) GROUP BY ALL
), {_AGAINST_BASELINE}, {PAIRED_COUNTS}"""

_WASSERSTEIN = """
wasserstein AS (
    SELECT cohort, feature, distance, distance / greatest(deviation, 0.001) AS statistic
    FROM (SELECT cohort, feature, coalesce(sum(gap * (next_value - value)), 0) AS distance FROM steps GROUP BY ALL)
    JOIN (
        SELECT cohort, feature, sqrt(sum(b * pow(value - mean, 2) / n_base)) AS deviation
        FROM (SELECT *, sum(b * value) OVER (PARTITION BY cohort, feature) / n_base AS mean FROM paired) GROUP BY ALL
    ) USING (cohort, feature)
)"""

_JENSEN_SHANNON = """
jensen_shannon AS (
    SELECT cohort, feature, count(*) AS categories,
        sqrt(greatest(0, sum(p * ln(if(p > 0, p / m, 1)) + q * ln(if(q > 0, q / m, 1))) / 2)) AS statistic
    FROM (SELECT *, b / n_base AS p, c / n_current AS q, (p + q) / 2 AS m FROM paired) GROUP BY ALL
)"""

# Upper tail 1 - P(a, x) for columns a and x, using the power series of the regularised lower incomplete gamma function.
_GAMMA_TAIL = """
CASE WHEN x = 0 OR a = 0 THEN 1 ELSE greatest(0, 1 - list_sum(
    [exp((a + k) * ln(x) - x - lgamma(a + k + 1)) FOR k IN range((2 * x + 100)::BIGINT)])) END"""

_CHI_SQUARE = f"""
chi_square AS (
    SELECT cohort, feature, statistic, degrees_of_freedom, {_GAMMA_TAIL} AS p_value
    FROM (
        SELECT cohort, feature, count(*) - 1 AS degrees_of_freedom,
            sum(pow(b - n_base * share, 2) / (n_base * share) + pow(c - n_current * share, 2) / (n_current * share))
                AS statistic,
            statistic / 2 AS x, degrees_of_freedom / 2 AS a
        FROM (SELECT *, (b + c) / (n_base + n_current) AS share FROM paired) GROUP BY cohort, feature
    )
)"""

# Requires the CTE shares(cohort, feature, n_base, n_current, base_share, current_share).
_PROPORTION = f"""
proportion AS (
    SELECT * EXCLUDE (p, x, a), {_GAMMA_TAIL} AS p_value
    FROM (
        SELECT *, (base_share * n_base + current_share * n_current) / (n_base + n_current) AS p,
            if(p IN (0, 1), 0, (current_share - base_share) / sqrt(p * (1 - p) * (1 / n_base + 1 / n_current)))
                AS statistic,
            statistic * statistic / 2 AS x, 0.5 AS a
        FROM shares
    )
)"""

KS_DRIFT = f"{_MEASURES} SELECT cohort AS dataset_id, * EXCLUDE (cohort), p_value < 0.05 AS drift_detected FROM ks"

PAIRED_HISTOGRAM = (
    f"{_MEASURES} SELECT cohort AS dataset_id, * EXCLUDE (cohort) FROM histogram"
)

PSI_DRIFT = f"""{_MEASURES}
SELECT cohort AS dataset_id, feature, psi,
    CASE WHEN psi < 0.1 THEN 'none' WHEN psi > 0.2 THEN 'significant' ELSE 'moderate' END AS band
FROM (
    SELECT * FROM stability
    UNION ALL SELECT cohort, 'overall', coalesce(mean_psi, 0) FROM datasets LEFT JOIN findings USING (cohort)
)"""

DRIFT_VERDICT = f"""{_MEASURES}
SELECT *, bool_or(drift_detected) OVER (PARTITION BY dataset_id) AS retrain
FROM (
    SELECT cohort AS dataset_id, feature, 'KS_test' AS test, statistic, p_value, 0.05::DOUBLE AS drift_threshold,
        p_value < 0.05 AS drift_detected
    FROM ks
    UNION ALL
    SELECT cohort, 'overall', 'PSI', coalesce(mean_psi, 0), NULL, 0.2, coalesce(mean_psi, 0) > 0.2
    FROM datasets LEFT JOIN findings USING (cohort)
)"""

WASSERSTEIN_DRIFT = f"""{_MEASURES}, {_WASSERSTEIN}
SELECT cohort AS dataset_id, * EXCLUDE (cohort), statistic >= 0.1 AS drift_detected FROM wasserstein"""

CHI_SQUARE_DRIFT = f"""{_CATEGORY_COUNTS}, {_CHI_SQUARE}
SELECT cohort AS dataset_id, * EXCLUDE (cohort), p_value < 0.05 AS drift_detected FROM chi_square"""

JENSEN_SHANNON_DRIFT = f"""{_CATEGORY_COUNTS}, {_JENSEN_SHANNON}
SELECT cohort AS dataset_id, * EXCLUDE (cohort), statistic >= 0.1 AS drift_detected FROM jensen_shannon"""

PROPORTION_DRIFT = f"""{_CATEGORY_COUNTS},
shares AS (
    SELECT cohort, feature, n_base, n_current, sum(if(value = 'true', b, 0)) / n_base AS base_share,
        sum(if(value = 'true', c, 0)) / n_current AS current_share
    FROM paired WHERE feature = 'organic' GROUP BY cohort, feature, n_base, n_current
), {_PROPORTION}
SELECT cohort AS dataset_id, * EXCLUDE (cohort, feature), p_value < 0.05 AS drift_detected FROM proportion"""

DASHBOARD_DRIFT_REPORT = f"""
WITH {SAMPLE_CELLS},
ordered AS (
    SELECT sample_id, row_number() OVER (ORDER BY loaded_at, sample_id) <= 4 * count(*) OVER () // 5 AS is_base
    FROM lab_samples
),
sides AS (
    SELECT 0 AS cohort, feature, value, is_base, 1 AS n FROM ordered JOIN (
        SELECT sample_id, feature, value FROM cells
        UNION ALL SELECT sample_id, 'site', dense_rank() OVER (ORDER BY site) FROM lab_samples WHERE site IS NOT NULL
        UNION ALL SELECT sample_id, 'organic', organic::INT FROM lab_samples WHERE organic IS NOT NULL
    ) USING (sample_id)
), {PAIRED_COUNTS}, {KOLMOGOROV_SMIRNOV}, {_WASSERSTEIN}, {_JENSEN_SHANNON}, {_CHI_SQUARE},
shares AS (
    SELECT cohort, feature, n_base, n_current, arg_max(b, value) / n_base AS base_share,
        arg_max(c, value) / n_current AS current_share
    FROM paired GROUP BY cohort, feature, n_base, n_current
), {_PROPORTION},
outcomes AS (
    SELECT feature, 'ks' AS test, statistic, p_value < 0.05 AS drift_detected FROM ks
    UNION ALL SELECT feature, 'chi_square', statistic, p_value < 0.05 FROM chi_square
    UNION ALL SELECT feature, 'proportion', statistic, p_value < 0.05 FROM proportion
    UNION ALL SELECT feature, 'wasserstein', statistic, statistic >= 0.1 FROM wasserstein
    UNION ALL SELECT feature, 'jensen_shannon', statistic, statistic >= 0.1 FROM jensen_shannon
),
choices AS (
    SELECT feature, n_base, n_current, feature NOT IN ('site', 'organic') AND count(*) > 5 AS continuous,
        CASE WHEN n_base > 1000 THEN if(continuous, 'wasserstein', 'jensen_shannon')
            WHEN count(*) <= 2 THEN 'proportion' ELSE if(continuous, 'ks', 'chi_square') END AS test
    FROM paired GROUP BY feature, n_base, n_current
)
SELECT feature, n_base, n_current, test, statistic, drift_detected,
    avg(drift_detected::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM choices JOIN outcomes USING (feature, test)"""

REQUESTED_DATASET_CHECKS = f"""
WITH {SAMPLE_CELLS}, {REQUESTS},
asked AS (
    SELECT request_id, {text_field("dataset_path")} AS own_path, {text_field("reference_dataset")} AS other_path,
        CASE WHEN json_type(doc, '$.drift_threshold') <> 'VARCHAR' THEN doc ->> '$.drift_threshold' END AS threshold
    FROM requests WHERE endpoint = '/trigger/dataset-check' AND doc IS NOT NULL
),
checks AS (
    SELECT request_id AS cohort,
        (SELECT max(dataset_id) FROM dataset_versions WHERE dataset_path = own_path) AS own_id,
        if(other_path IS NULL, {BASELINE_ID},
            (SELECT max(dataset_id) FROM dataset_versions WHERE dataset_path = other_path)) AS reference_id,
        coalesce({parse_number("threshold")}, 0.2) AS drift_threshold
    FROM asked
),
sides AS (
    SELECT cohort, feature, value, false AS is_base, n FROM checks JOIN counts ON dataset_id = own_id
    UNION ALL SELECT cohort, feature, value, true, n FROM checks JOIN counts ON dataset_id = reference_id
), {DRIFT_FINDINGS}
SELECT cohort AS request_id, own_id AS dataset_id, reference_id, drift_threshold,
    if(own_id IS NULL OR reference_id IS NULL, 'not_found', 'checked') AS status,
    if(status = 'checked', coalesce(tested, 0), NULL) AS tested_columns,
    if(status = 'checked', coalesce(drifted, 0), NULL) AS drifted_columns,
    if(status = 'checked', coalesce(mean_psi, 0), NULL) AS psi,
    drifted_columns > 0 OR psi > drift_threshold AS retrain
FROM checks LEFT JOIN findings USING (cohort)"""

STALE_PRODUCTION_MODELS = f"""
WITH {SAMPLE_CELLS},
successions AS (
    SELECT dataset_id AS cohort,
        first(dataset_id) OVER (PARTITION BY dataset_name ORDER BY created_at DESC NULLS LAST, dataset_id DESC)
            AS latest_dataset_id
    FROM dataset_versions
),
sides AS (
    SELECT cohort, feature, value, true AS is_base, n FROM successions JOIN counts ON dataset_id = cohort
    UNION ALL SELECT cohort, feature, value, false, n FROM successions JOIN counts ON dataset_id = latest_dataset_id
), {DRIFT_FINDINGS}
SELECT DISTINCT model_name, version, dataset_id, latest_dataset_id, coalesce(tested, 0) AS tested_columns,
    mean_psi AS psi, coalesce(mean_psi > 0.2, false) AS stale
FROM model_versions JOIN data_lineage USING (run_id) JOIN successions ON cohort = dataset_id
LEFT JOIN findings USING (cohort)
WHERE stage = 'production' AND usage_type = 'train'"""
