"""DuckDB reference queries for :mod:`coldframe.queries.ingestion`."""

from coldframe.queries.project_sql import (
    IS_COMPLETE,
    CSV_FIELDS,
    FEATURE_LIST,
    LAKE_COLUMNS,
    LATEST_STAGED,
    NUMBER_PATTERN,
    STORABLE_FEATURES,
)

_NULL_CHECK_COLUMNS = ["source_id", *FEATURE_LIST, "target"]

COLLECTED_ROWS = f"""
SELECT row_id, source_id, {STORABLE_FEATURES}, target,
       TIMESTAMPTZ '2025-05-12 00:00:00+00' AS ingested_at
FROM measurements FULL JOIN row_targets USING (row_id)"""

COMPLETE_STAGED_ROWS = f"SELECT {LAKE_COLUMNS} FROM staged_rows WHERE {IS_COMPLETE}"

STORABLE_LAKE_ROWS = (
    f"SELECT row_id, source_id, {STORABLE_FEATURES}, target FROM lake_rows"
)

NULLS_PER_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
           count(*) FILTER ({IS_COMPLETE.replace(f"{name} IS NOT", f"{name} IS")}) AS n_only,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS n_dropped, count(*) FILTER ({IS_COMPLETE}) AS n_kept
    FROM staged_rows""" for name in _NULL_CHECK_COLUMNS)

LABEL_ALIGNMENT = """
WITH labels AS (SELECT row_id, count(DISTINCT target) AS n FROM row_targets GROUP BY ALL)
SELECT source_id,
       CASE WHEN m.row_id IS NULL THEN 'orphan' WHEN n > 1 THEN 'conflicting'
            WHEN n = 1 THEN 'labelled' ELSE 'unlabelled' END AS status,
       count(*) AS n_ids
FROM measurements m FULL JOIN labels l ON m.row_id = l.row_id GROUP BY ALL"""

CSV_COLUMN_TYPES = f"""
SELECT file_id, column_name,
       CASE WHEN bool_and(coalesce(regexp_full_match(field, ' *[+-]?[0-9]+ *'), false))
            THEN 'bigint'
            WHEN bool_and(coalesce(regexp_full_match(field, {NUMBER_PATTERN}), true)) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_missing
FROM (SELECT file_id, unnest({[*FEATURE_LIST, "species"]}) AS column_name, unnest(fields) AS field
      FROM {CSV_FIELDS} WHERE len(fields) <= 5)
GROUP BY file_id, column_name"""

REJECTED_CSV_LINES = f"""
SELECT file_id, line_no, if(len(fields) > 5, 'too_many_fields', 'not_a_number') AS reason,
       if(len(fields) > 5, NULL, {FEATURE_LIST}[first_bad]) AS column_name, line_text
FROM {CSV_FIELDS} WHERE len(fields) > 5 OR first_bad IS NOT NULL"""

NEW_DATA_PER_SOURCE = """
SELECT d.source_id, count(row_id) AS n_new_rows, count(DISTINCT row_id) AS n_new_ids,
       max(ingested_at) AS newest_at, count(row_id) > 0 AS has_new_data
FROM data_sources d LEFT JOIN staged_rows s
  ON s.source_id = d.source_id AND ingested_at > coalesce(processed_until, '-infinity')
GROUP BY d.source_id"""

MERGED_LAKE = f"""
WITH winners AS (SELECT {LAKE_COLUMNS} FROM {LATEST_STAGED}),
changed AS (SELECT * FROM winners EXCEPT SELECT {LAKE_COLUMNS} FROM lake_rows)
SELECT *, if(row_id IN (SELECT row_id FROM lake_rows), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT {LAKE_COLUMNS}, 'unchanged' FROM lake_rows ANTI JOIN changed USING (row_id)"""
