"""DuckDB reference SQL for the queries in :mod:`coldframe.queries.preparation`."""

from coldframe.queries.project_sql import (
    CLASS_NAMES,
    CSV_ROWS,
    FEATURE_LIST,
    SPECIES_CODE,
)


def _shape(table: str) -> str:
    count = f"""SELECT count(*)::INT FROM (DESCRIBE {table})
                WHERE column_name NOT IN ('row_id', 'source_id', 'target')"""
    return f"SELECT '{table}' AS dataset, count(*) AS n_rows, ({count}) AS n_features FROM {table}"


def _float32(column: str) -> str:
    signed_inf = f"(sign({column}) * 'inf'::DOUBLE)::FLOAT"
    return f"coalesce(TRY_CAST({column} AS FLOAT), {signed_inf}, 'NaN'::FLOAT)"


DATASET_SHAPES = " UNION ALL ".join(
    [
        *map(_shape, ("lake_rows", "holdout_rows", "wide_rows")),
        "SELECT 'missing', 0, NULL",
    ]
)

SPECIES_DICTIONARY = f"""
SELECT {SPECIES_CODE} AS code, species, count(*) AS n_rows FROM {CSV_ROWS} GROUP BY species"""

CUSTOMER_CODES = """
SELECT o_orderkey,
       if(o_custkey IS NULL, -1, dense_rank() OVER (ORDER BY o_custkey NULLS LAST) - 1) AS target
FROM orders"""

DECODED_LABELS = f"""
SELECT row_id, target, if(target IN (0, 1, 2), {CLASS_NAMES}[target + 1], NULL) AS class_name
FROM row_targets"""

EXAMPLES = f"""
SELECT row_id, {", ".join(f"{_float32(f)} AS x{i}" for i, f in enumerate(FEATURE_LIST))}, target
FROM lake_rows WHERE target IS NOT NULL"""

SHARD_POSITIONS = """
WITH numbered AS (
    SELECT row_id, row_number() OVER (ORDER BY md5('0:' || row_id), row_id) - 1 AS place,
           count(*) OVER () AS n
    FROM lake_rows)
SELECT place AS position, row_id, (place % 2)::INT AS shard, false AS padded FROM numbered
UNION ALL
SELECT n, row_id, 1, true FROM numbered WHERE place = 0 AND n % 2 = 1"""

BATCHES = f"""
SELECT shard, position // 128 AS step, count(*) AS n_rows,
       arg_min(row_id, position) AS first_row_id, arg_max(row_id, position) AS last_row_id
FROM ({SHARD_POSITIONS}) GROUP BY ALL"""
