"""DuckDB reference SQL for the queries in :mod:`coldframe.queries.validation`."""

from coldframe.queries.project_sql import (
    CLASS_NAMES,
    IS_COMPLETE,
    IS_FLOWER_MODEL,
    LOSS,
    VALIDATION_RESULTS,
    scored_usable_rows,
    scored,
)
from coldframe.queries.serving_sql import WIDE_VECTOR

HOLDOUT_ACCURACY = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM holdout_rows) - count(*) AS n_skipped,
       count(*) FILTER (predicted = target) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy
FROM {scored_usable_rows("holdout_rows")}"""

RELEASE_VALIDATION_RESULTS = f"SELECT * FROM {VALIDATION_RESULTS}"

MODEL_METRICS = f"""
WITH scores AS (
    SELECT model_id, target, predicted, logits FROM {scored("holdout_rows", IS_FLOWER_MODEL)}
    UNION ALL
    SELECT model_id, target, predicted, logits
    FROM {scored("wide_holdout", "model_name = 'wide'", WIDE_VECTOR)}),
usable AS (SELECT * FROM scores WHERE target >= 0 AND target < len(logits))
SELECT model_name, model_version, count(target) AS n_rows,
       avg((predicted = target)::INT) AS accuracy, avg({LOSS}) AS cross_entropy
FROM model_store LEFT JOIN usable USING (model_id)
WHERE model_name IN ('flower', 'wide') GROUP BY ALL"""

CLASS_ACCURACY = f"""
WITH scores AS (SELECT target, predicted FROM {scored_usable_rows("staged_rows")} WHERE {IS_COMPLETE})
SELECT {CLASS_NAMES}[code + 1] AS class_name, count(*) FILTER (target = code) AS n_actual,
       count(*) FILTER (predicted = code) AS n_predicted,
       count(*) FILTER (target = predicted) AS n_correct,
       n_correct / nullif(n_actual, 0) AS class_recall,
       n_correct / nullif(n_predicted, 0) AS class_precision
FROM range(3) AS classes(code) LEFT JOIN scores ON code IN (target, predicted) GROUP BY code"""

SOURCE_ACCURACY = f"""
WITH counts AS (
    SELECT source_id, count(*) AS n_rows, count(*) FILTER (predicted = target) AS hits
    FROM {scored_usable_rows("holdout_rows")} GROUP BY ALL)
SELECT source_id, source_name, n_rows, hits / n_rows AS accuracy,
       sum(hits) OVER () / sum(n_rows) OVER () AS overall_accuracy,
       hits * sum(n_rows) OVER () < n_rows * sum(hits) OVER () AS below_overall
FROM counts LEFT JOIN data_sources USING (source_id)"""

CONFUSION_CELLS = f"""
WITH cells AS (
    SELECT *, unnest(range(3)) AS predicted
    FROM (SELECT model_version, unnest(range(3)) AS target FROM model_store WHERE {IS_FLOWER_MODEL}))
SELECT model_version, target, predicted, count(row_id) AS n_rows
FROM cells LEFT JOIN {scored_usable_rows("holdout_rows", IS_FLOWER_MODEL)} USING (model_version, target, predicted)
GROUP BY ALL"""

VERSION_CHANGES = f"""
WITH scores AS (
    SELECT model_version, target, predicted AS new,
           lag(predicted) OVER (PARTITION BY row_id ORDER BY model_version) AS old
    FROM {scored_usable_rows("holdout_rows", IS_FLOWER_MODEL)}),
versions AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS previous_version
    FROM model_store WHERE {IS_FLOWER_MODEL})
SELECT model_version, previous_version, count(*) FILTER (old <> new) AS n_changed,
       count(*) FILTER (new = target AND old <> target) AS n_repaired,
       count(*) FILTER (old = target AND new <> target) AS n_broken
FROM versions LEFT JOIN scores USING (model_version)
WHERE previous_version IS NOT NULL GROUP BY ALL"""

HIGHEST_LOSSES = f"""
SELECT target,
       row_number() OVER (PARTITION BY target ORDER BY round(loss, 6) DESC, row_id)::INT
           AS loss_rank,
       row_id, predicted, loss
FROM (SELECT *, {LOSS} AS loss FROM {scored_usable_rows("holdout_rows")})
QUALIFY loss_rank <= 100"""

STAGED_ACCURACY = f"""
SELECT model_version, count(*) AS n_rows, avg((predicted = target)::INT) AS accuracy
FROM {scored_usable_rows("staged_rows", IS_FLOWER_MODEL)} GROUP BY ALL"""
