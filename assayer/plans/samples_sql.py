"""DuckDB reference queries for the expected output of the sample jobs."""

from assayer.plans.common_sql import FEATURES, IS_COMPLETE, MEASURES, finite_or_null
from assayer.spec import LAB

_CONTENT = ", ".join(
    [
        *[f"if(isnan({name}), NULL, {name})" for name in LAB.feature_names],
        "quality, site, organic",
    ]
)

_ALL_CELLS = f"""
all_cells AS (
    SELECT dataset_id, feature, raw, {finite_or_null("raw")} AS value
    FROM (SELECT dataset_id, {FEATURES}, quality::DOUBLE AS quality FROM lab_samples)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN ({MEASURES}))
),
texts AS (
    SELECT * FROM (SELECT dataset_id, site, organic::VARCHAR AS organic FROM lab_samples)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (site, organic))
)"""

_VIOLATION_CHECKS = ", ".join(
    f"""CASE WHEN {feature.name} IS NULL OR isnan({feature.name}) THEN '{feature.name}:missing'
        WHEN {feature.name} < {feature.low} THEN '{feature.name}:low'
        WHEN {feature.name} > {feature.high} THEN '{feature.name}:high' END"""
    for feature in LAB.features
)

DATASET_VERSION_SCAN = f"""
SELECT sample_id, dataset_name, dataset_version, {MEASURES}
FROM lab_samples JOIN (
    SELECT DISTINCT ON (dataset_name) * FROM dataset_versions ORDER BY created_at DESC NULLS LAST, dataset_id DESC
) USING (dataset_id)"""

# The fingerprint format is unspecified, so this query covers only the other columns.
DATASETS_WITH_SAME_CONTENT = f"""
SELECT dataset_id, row_count, min(dataset_id) OVER (PARTITION BY content) AS same_as
FROM (SELECT dataset_id, count(*) AS row_count, list_sort(list(({_CONTENT}))) AS content FROM lab_samples GROUP BY ALL)
"""

VALIDATE_SAMPLE_RANGES = f"""
SELECT *, len(violations) = 0 AS is_valid
FROM (SELECT sample_id, dataset_id, [v FOR v IN [{_VIOLATION_CHECKS}] IF v IS NOT NULL] AS violations FROM lab_samples)"""

MISSING_VALUES = f"""
WITH {_ALL_CELLS}
SELECT dataset_id, coalesce(feature, 'total') AS column_name, count(*) AS cell_count,
    count(*) FILTER (missing) AS missing_count
FROM (
    SELECT dataset_id, feature, raw IS NULL OR isnan(raw) AS missing FROM all_cells
    UNION ALL SELECT dataset_id, feature, value IS NULL FROM texts
) GROUP BY dataset_id, ROLLUP (feature)"""

DUPLICATE_ROWS = f"""
SELECT sample_id, dataset_id, min(sample_id) OVER (PARTITION BY dataset_id, {_CONTENT}) AS first_sample_id
FROM lab_samples QUALIFY sample_id > first_sample_id"""

DESCRIBE_SAMPLES = f"""
WITH {_ALL_CELLS}
SELECT feature, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT unnest({LAB.measures}) AS feature) LEFT JOIN all_cells USING (feature) GROUP BY ALL"""

REQUIRED_COLUMNS = f"""
SELECT feature AS column_name, true AS is_present, value_count, value_count > 0 AS is_usable FROM ({DESCRIBE_SAMPLES})
"""

FEATURE_STATISTICS = f"""
WITH {_ALL_CELLS}
SELECT dataset_id, feature AS feature_name, 'numerical' AS feature_type, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS unique_count, avg(value) AS mean_value, median(value) AS median_value,
    stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value
FROM all_cells GROUP BY dataset_id, feature
UNION ALL
SELECT dataset_id, feature, 'categorical', count(*) - count(value), count(DISTINCT value), NULL, NULL, NULL, NULL, NULL
FROM texts GROUP BY dataset_id, feature"""

SPLIT_LABEL_SHARES = """
WITH labels AS (
    SELECT quality, count(*) AS c, sum(c) OVER () AS n, (sum(c) OVER () + 4) // 5 AS t
    FROM lab_samples WHERE quality IS NOT NULL GROUP BY quality
),
quotas AS (
    SELECT *, t * c // n + (row_number() OVER (ORDER BY t * c % n DESC, quality) <= t - sum(t * c // n) OVER ())::INT
        AS held_out
    FROM labels
)
SELECT split, quality, row_count, row_count / sum(row_count) OVER (PARTITION BY split) AS share, c / n AS overall_share
FROM (
    SELECT *, unnest(['test', 'train']) AS split, unnest([held_out, c - held_out])::BIGINT AS row_count FROM quotas
) WHERE row_count > 0"""

ORDERED_SPLIT = """
SELECT sample_id, row_number() OVER (ORDER BY loaded_at, sample_id) AS "position",
    if("position" <= 4 * count(*) OVER () // 5, 'base', 'current') AS side
FROM lab_samples"""

KFOLD_ASSIGN = f"""
SELECT sample_id, (ntile(10) OVER (ORDER BY sample_id) - 1)::INT AS fold FROM lab_samples WHERE {IS_COMPLETE}"""
