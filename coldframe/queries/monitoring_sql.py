"""DuckDB reference queries for :mod:`coldframe.queries.monitoring`."""

from coldframe.queries.project_sql import (
    FEATURE_NAMES,
    HALF_UNIT_BIN,
    INSTANCES,
    finite_values,
    histogram,
    psi,
    scored,
    utc_date_trunc,
)

_DRIFT_CTES = f"""
baseline AS {finite_values("lake_rows")},
staged AS {finite_values("staged_rows")},
sizes AS (
    SELECT feature, (SELECT count(*) FROM baseline b WHERE b.feature = f.feature) AS n_baseline,
           (SELECT count(*) FROM staged s WHERE s.feature = f.feature) AS n_current
    FROM {FEATURE_NAMES} f)"""
_HALF_UNIT_HISTOGRAM = histogram(HALF_UNIT_BIN, 16)
_DECILE_HISTOGRAM = histogram("len([edge FOR edge IN edges IF edge < value])", 10)


def _class_drift(
    baseline: str, current: str, class_col: str, timestamp_col: str
) -> str:
    return f"""
    SELECT week_start, new[1] AS n_setosa, new[2] AS n_versicolor, new[3] AS n_virginica,
           {psi("old", "new")} AS psi, psi > 0.2 AS drifted
    FROM (SELECT {utc_date_trunc("week", timestamp_col)} AS week_start, {histogram(class_col, 3)} AS new,
                 (SELECT {histogram(class_col, 3)} FROM {baseline}) AS old
          FROM {current} WHERE {class_col} IN (0, 1, 2) AND {timestamp_col} IS NOT NULL GROUP BY week_start)"""


DECILE_DRIFT = f"""
WITH {_DRIFT_CTES},
deciles AS (
    SELECT feature, [ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM baseline GROUP BY ALL)),
a AS (SELECT feature, {_DECILE_HISTOGRAM} AS old FROM baseline JOIN deciles USING (feature) GROUP BY 1),
b AS (SELECT feature, {_DECILE_HISTOGRAM} AS new FROM staged JOIN deciles USING (feature) GROUP BY 1)
SELECT sizes.*, {psi("old", "new")} AS psi, psi > 0.2 AS drifted
FROM sizes LEFT JOIN (a JOIN b USING (feature)) USING (feature)"""

SOURCE_DRIFT = f"""
WITH {_DRIFT_CTES},
a AS (SELECT source_id, feature, count(*) AS n_baseline, {_HALF_UNIT_HISTOGRAM} AS old
      FROM baseline GROUP BY 1, 2),
b AS (SELECT source_id, feature, count(*) AS n_current, {_HALF_UNIT_HISTOGRAM} AS new
      FROM staged GROUP BY 1, 2)
SELECT source_id, feature, n_baseline, n_current, {psi("old", "new")} AS psi, psi > 0.2 AS drifted
FROM a JOIN b USING (source_id, feature)"""

DRIFT_EPISODES = f"""
WITH {_DRIFT_CTES},
a AS (SELECT feature, {_HALF_UNIT_HISTOGRAM} AS old FROM baseline GROUP BY 1),
b AS (SELECT feature, {utc_date_trunc("day", "ingested_at")} AS day, {_HALF_UNIT_HISTOGRAM} AS new
      FROM staged WHERE ingested_at IS NOT NULL GROUP BY 1, 2),
days AS (SELECT feature, day, {psi("old", "new")} AS psi FROM a JOIN b USING (feature)),
starts AS (
    SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY feature ORDER BY day) AS is_first
    FROM days WHERE psi > 0.2)
SELECT feature, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
       max(psi) AS peak_psi
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY feature ORDER BY day) AS episode FROM starts)
GROUP BY feature, episode"""

LABEL_DRIFT = _class_drift("lake_rows", "staged_rows", "target", "ingested_at")

PREDICTION_DRIFT = _class_drift(
    scored("lake_rows"), scored(INSTANCES), "predicted", "received_at"
)

EXACT_DISTANCE = f"""
WITH {_DRIFT_CTES},
counts AS (
    SELECT feature, sum(1 - is_new) OVER upto AS a, sum(is_new) OVER upto AS b
    FROM (SELECT feature, value, 0 AS is_new FROM baseline
          UNION ALL SELECT feature, value, 1 FROM staged)
    WINDOW upto AS (PARTITION BY feature ORDER BY value))
SELECT feature, n_baseline, n_current,
       max(abs(a / nullif(n_baseline, 0) - b / nullif(n_current, 0))) AS distance
FROM sizes LEFT JOIN counts USING (feature) GROUP BY ALL"""
