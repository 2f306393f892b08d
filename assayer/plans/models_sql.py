"""DuckDB reference queries for the fitted transforms."""

from assayer.plans.common_sql import BASELINE_ID, SAMPLE_CELLS, finite_or_null
from assayer.spec import LAB

_SCALED = ", ".join(
    f"""({finite_or_null(name)} - (SELECT mean FROM scaling WHERE feature = '{name}'))
        / (SELECT scale FROM scaling WHERE feature = '{name}') AS {name}"""
    for name in LAB.feature_names
)

STANDARD_SCALE = f"""
WITH {SAMPLE_CELLS},
scaling AS (
    SELECT feature, avg(value) AS mean, if(count(DISTINCT value) > 1, stddev_pop(value), 1) AS scale
    FROM cells WHERE dataset_id = {BASELINE_ID} GROUP BY ALL
)
SELECT sample_id, {_SCALED} FROM lab_samples"""
