"""DuckDB SQL reference queries for the file validation and import jobs."""

from assayer.plans.common_sql import parse_number
from assayer.spec import LAB

_EXPECTED_COLUMNS = list(LAB.header_names.values())

FILE_CELLS = f"""
split_files AS (
    SELECT file_name, content,
        [
            [regexp_replace(field, '^"(.*)"$', '\\1') FOR field IN string_split(line, if(';' IN lines[1], ';', ','))]
            FOR line IN lines
        ] AS fields
    FROM (
        SELECT *, [line FOR line IN regexp_split_to_array(content, '\\r?\\n') IF line <> ''] AS lines
        FROM incoming_files
    )
),
files AS (
    SELECT *, list_sort([name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(header, name)]) AS missing_columns,
        list_sort(list_distinct([name FOR name IN header IF NOT list_contains({_EXPECTED_COLUMNS}, name)])) AS extra_columns
    FROM (SELECT *, coalesce(fields[1], []) AS header, greatest(len(fields) - 1, 0) AS row_count FROM split_files)
),
file_cells AS (
    SELECT file_name, row_no, place, header[place] AS name, list_position(header, header[place]) = place AS is_first,
        CASE WHEN line[place] NOT IN ('', 'NA', 'NaN') THEN line[place] END AS cell, {parse_number("cell")} AS value
    FROM (
        SELECT *, generate_subscripts(header, 1) AS place
        FROM (SELECT file_name, header, unnest(fields) AS line, generate_subscripts(fields, 1) - 1 AS row_no FROM files)
    ) WHERE row_no > 0
)"""

FILE_REPORTS = """
file_rows AS (
    SELECT file_name, count(*) - count(cell) AS missing,
        list((value, if(value IS NULL, cell, NULL)) ORDER BY place) AS meaning
    FROM file_cells GROUP BY file_name, row_no
),
counted AS (
    SELECT file_name, row_count, len(header)::INT AS column_count, coalesce(missing, 0)::BIGINT AS missing_values,
        coalesce(repeats, 0) AS duplicates, strlen(content) / 1048576 AS file_size_mb,
        len(missing_columns) + len(extra_columns) = 0 AS schema_match
    FROM files LEFT JOIN (
        SELECT file_name, sum(missing) AS missing, count(*) - count(DISTINCT meaning) AS repeats
        FROM file_rows GROUP BY ALL
    ) USING (file_name)
),
reports AS (
    SELECT *,
        if(missing_values > 0, ['Found ' || missing_values || ' missing values'], [])
            || if(duplicates > 0, ['Found ' || duplicates || ' duplicate rows'], [])
            || if(schema_match, [], ['Schema mismatch with reference dataset']) AS quality_issues,
        len(quality_issues) = 0 AS is_valid
    FROM counted
)"""

FILE_SCHEMA_CHECK = f"""
WITH {FILE_CELLS}
SELECT file_name, missing_columns, extra_columns, len(missing_columns) + len(extra_columns) = 0 AS schema_match,
    len(missing_columns) = 0 AND row_count > 0 AS loadable
FROM files"""

FILE_QUALITY_REPORT = f"WITH {FILE_CELLS}, {FILE_REPORTS} SELECT * FROM reports"

FILE_FINGERPRINTS = f"""
WITH {FILE_CELLS}
SELECT file_name, md5(content) AS dataset_hash, strlen(content) AS size_bytes, row_count,
    len(header)::INT AS column_count
FROM files"""

IMPORT_FILES = f"""
WITH {FILE_CELLS},
ids AS (SELECT dataset_id FROM dataset_versions UNION ALL SELECT dataset_id FROM lab_samples)
SELECT (SELECT coalesce(max(dataset_id), 0) FROM ids) + row_number() OVER (ORDER BY file_name) AS dataset_id,
    'incoming' AS dataset_name, file_name AS dataset_version, file_name AS dataset_path,
    strlen(content) AS dataset_size_bytes, row_count, len(header) AS column_count, md5(content) AS dataset_hash,
    TIMESTAMP '2025-03-01' AS created_at
FROM files WHERE len(missing_columns) = 0 AND row_count > 0"""
