"""DuckDB reference SQL for the SQL-expressible queries in :mod:`coldframe.queries.training`."""

from coldframe.queries.project_sql import IS_FIRST_FLOWER_MODEL, LOSS, IS_USABLE, scored


def _parameters(model_filter: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT model_name, model_version, {layer} AS layer, (u - 1)::INT AS unit,
               (generate_subscripts(entries, 1) - 2)::INT AS input_index,
               unnest(entries)::DOUBLE AS weight
        FROM (SELECT *, list_prepend(b{layer}[u], w{layer}[u]) AS entries
              FROM (SELECT *, generate_subscripts(b{layer}, 1) AS u FROM model_store
                    WHERE {model_filter}))""" for layer in (1, 2, 3, 4))


def _with_gradients(relation: str) -> str:
    """Build a subquery that scores rows and adds ``slopes``, the loss gradient in parameter order."""

    def build_backprop_sql(layer: int) -> str:
        upstream_gradient = f"list_dot_product([unit[j]::DOUBLE FOR unit IN w{layer + 1}], e{layer + 1})"
        return f"list_transform(h{layer}, lambda h, j: if(h > 0, {upstream_gradient}, 0)) AS e{layer}"

    gradients = " || ".join(
        f"flatten([[e * h FOR h IN list_prepend(1, h{layer - 1})] FOR e IN e{layer}])"
        for layer in (1, 2, 3, 4)
    )
    return f"""(
        WITH s AS (SELECT *, [exp(z - list_max(logits)) FOR z IN logits] AS odds
                   FROM {scored(relation)}),
             s4 AS (SELECT *, list_transform(odds, lambda o, j:
                                             o / list_sum(odds) - (j = target + 1)::INT)
                                             AS e4 FROM s),
             s3 AS (SELECT *, {build_backprop_sql(3)} FROM s4),
             s2 AS (SELECT *, {build_backprop_sql(2)} FROM s3),
             s1 AS (SELECT *, {build_backprop_sql(1)} FROM s2)
        SELECT *, {gradients} AS slopes FROM s1)"""


ALL_PARAMETERS = _parameters("true")

MEAN_GRADIENT = f"""
WITH means AS (
    SELECT place, avg(slope) AS gradient
    FROM (SELECT generate_subscripts(slopes, 1) AS place, unnest(slopes) AS slope
          FROM {_with_gradients(f"(SELECT * FROM lake_rows WHERE {IS_USABLE})")})
    GROUP BY place)
SELECT layer, unit, input_index, gradient
FROM (SELECT *, row_number() OVER (ORDER BY layer, unit, input_index) AS place
      FROM ({_parameters(IS_FIRST_FLOWER_MODEL)}))
LEFT JOIN means USING (place)"""

GRADIENTS_PER_STEP = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY md5('0:' || row_id), row_id) - 1 AS p,
           count(*) OVER () AS n
    FROM lake_rows WHERE {IS_USABLE}),
padded AS (
    SELECT *, p // 128 AS step FROM numbered
    UNION ALL
    SELECT *, n // 128 FROM numbered WHERE p = 0 AND n % 2 = 1),
means AS (
    SELECT step, count(*) AS n_rows, avg(loss) AS loss, avg(slope) AS gradient
    FROM (SELECT step, {LOSS} AS loss, generate_subscripts(slopes, 1) AS place,
                 unnest(slopes) AS slope
          FROM {_with_gradients("padded")})
    GROUP BY step, place)
SELECT step, min(n_rows) AS n_rows, min(loss) AS loss, sqrt(sum(gradient ** 2)) AS gradient_norm
FROM means GROUP BY step"""
