"""DuckDB reference SQL for the queries in :mod:`coldframe.queries.serving`."""

from coldframe.operators.requests import ERROR_MESSAGES
from coldframe.queries.project_sql import (
    CLASS_NAMES,
    FEATURES,
    IS_FLOWER_MODEL,
    INSTANCES,
    LATEST_VERSION,
    REQUESTS,
    RESPONSES,
    VALIDATION_RESULTS,
    scored,
)

WIDE_VECTOR = "[" + ", ".join(f"f{i:02d}" for i in range(1, 17)) + "]"
_IS_LATEST_WIDE_MODEL = """model_name = 'wide' AND model_version =
                  (SELECT max(model_version) FROM model_store WHERE model_name = 'wide')"""

MEASUREMENT_SCORES = f"""
SELECT row_id, logits[1] AS logit_0, logits[2] AS logit_1, logits[3] AS logit_2, predicted,
       {CLASS_NAMES}[predicted + 1] AS class_name
FROM {scored("measurements")}"""

WIDE_SCORES = f"""
SELECT row_id, model_version, predicted, list_max(logits) AS top_logit
FROM {scored("wide_rows", _IS_LATEST_WIDE_MODEL, WIDE_VECTOR)}"""

EMBEDDING_SCORES = f"""
SELECT vec_id, predicted, list_max(logits) AS top_logit
FROM {scored("embeddings", "model_name = 'embed' AND model_version = 1", "embedding")}"""

PROMOTED_SCORES = f"""
SELECT row_id, model_version, {CLASS_NAMES}[predicted + 1] AS class_name
FROM {scored("measurements", IS_FLOWER_MODEL)} JOIN {VALIDATION_RESULTS} USING (model_version) WHERE deployed"""

REQUEST_INSTANCES = f"""
SELECT request_id, instance_no, {FEATURES}, status = 'ok' AS valid
FROM {REQUESTS} LEFT JOIN {INSTANCES} USING (request_id)"""

REQUEST_STATUSES = f"""
SELECT source_id, status, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share
FROM {REQUESTS} GROUP BY source_id, status"""

DEFAULT_RESPONSES = f"""
SELECT r.request_id, response, MAP {ERROR_MESSAGES}[status] AS error
FROM {REQUESTS} r LEFT JOIN {RESPONSES} a ON a.request_id = r.request_id AND model_version = 1"""

REQUESTED_RESPONSES = f"""
SELECT request_id, model_version,
       CASE WHEN model_version NOT IN (SELECT model_version FROM model_store WHERE {IS_FLOWER_MODEL})
            THEN 'unknown_version' WHEN status = 'ok' THEN 'ok' ELSE 'invalid' END AS status,
       response
FROM (SELECT *, coalesce(asked, 1) AS model_version FROM {REQUESTS})
LEFT JOIN {RESPONSES} USING (request_id, model_version)"""

RESPONSES_AS_OF_ARRIVAL = f"""
SELECT request_id, model_version, response
FROM (SELECT request_id, arg_max(model_version, (created_at, model_version)) AS model_version
      FROM {REQUESTS} LEFT JOIN model_store ON {IS_FLOWER_MODEL} AND created_at <= received_at
      GROUP BY request_id)
LEFT JOIN {RESPONSES} USING (request_id, model_version)"""

SHADOW_PAIRS = f"""
WITH classes AS (
    SELECT request_id, instance_no, model_version, {CLASS_NAMES}[predicted + 1] AS name
    FROM {scored(INSTANCES, IS_FLOWER_MODEL)})
SELECT a.name AS current_class, b.name AS candidate_class, count(*) AS n_instances,
       count(DISTINCT request_id) AS n_requests
FROM classes a JOIN classes b USING (request_id, instance_no)
WHERE a.model_version = 1 AND b.model_version = {LATEST_VERSION} GROUP BY ALL"""
