"""Building blocks of the DuckDB statements that the tests compare the queries with."""

FEATURES = "sepal_length, sepal_width, petal_length, petal_width"
FEATURE_LIST = FEATURES.split(", ")
FEATURE_NAMES = f"(SELECT unnest({FEATURE_LIST}) AS feature)"
CLASS_NAMES = "['setosa', 'versicolor', 'virginica']"
LAKE_COLUMNS = f"row_id, source_id, {FEATURES}, target"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in LAKE_COLUMNS.split(", "))
STORABLE_FEATURES = ", ".join(
    f"if(isfinite({f}), {f}, NULL) AS {f}" for f in FEATURE_LIST
)
IS_FLOWER_MODEL = "model_name = 'flower'"
IS_FIRST_FLOWER_MODEL = f"{IS_FLOWER_MODEL} AND model_version = 1"
LATEST_VERSION = f"(SELECT max(model_version) FROM model_store WHERE {IS_FLOWER_MODEL})"
LOSS = (
    "ln(list_sum([exp(z - list_max(logits)) FOR z IN logits])) + list_max(logits) "
    "- logits[target + 1]"
)


def finite(value: str) -> str:
    """Whether a value is finite as a float32."""
    return f"coalesce(isfinite(TRY_CAST({value} AS FLOAT)), false)"


IS_USABLE = " AND ".join(map(finite, FEATURE_LIST)) + " AND target IN (0, 1, 2)"


def utc_date_trunc(unit: str, instant: str) -> str:
    """The first date of the instant's UTC day or week."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({instant})))::DATE"


def scored(
    rows: str, models: str = IS_FIRST_FLOWER_MODEL, vector: str = f"[{FEATURES}]"
) -> str:
    """Each row with each matching model's name, version, ``logits`` and ``predicted`` class."""

    def layer(number: int) -> str:
        value = f"list_dot_product(unit::DOUBLE[], h{number - 1}) + b{number}[i]"
        value = value if number == 4 else f"greatest({value}, 0)"
        return f"list_transform(w{number}, lambda unit, i: {value})"

    fits = f"len(given) = len(w1[1]) AND list_bool_and([{finite('x')} FOR x IN given])"
    inputs = "[coalesce(TRY_CAST(given[i] AS FLOAT), 0)::DOUBLE FOR i IN range(1, len(w1[1]) + 1)]"
    return f"""(
        WITH paired AS (SELECT *, {vector} AS given FROM {rows} JOIN model_store ON {models}),
             l0 AS (SELECT *, {inputs} AS h0 FROM paired),
             l1 AS (SELECT *, {layer(1)} AS h1 FROM l0),
             l2 AS (SELECT *, {layer(2)} AS h2 FROM l1),
             l3 AS (SELECT *, {layer(3)} AS h3 FROM l2),
             l4 AS (SELECT *, if({fits}, {layer(4)}, NULL) AS logits FROM l3)
        SELECT *, (list_position(logits, list_max(logits)) - 1)::BIGINT AS predicted FROM l4)"""


def scored_usable_rows(table: str, models: str = IS_FIRST_FLOWER_MODEL) -> str:
    """A table's usable rows, scored."""
    return scored(f"(SELECT * FROM {table} WHERE {IS_USABLE})", models)


def finite_values(rows: str) -> str:
    """Each row once per finite feature, with ``feature`` and ``value``."""
    pairs = f"""SELECT *, unnest({FEATURE_LIST}) AS feature, unnest([{FEATURES}]) AS value
                FROM {rows}"""
    return f"(SELECT * FROM ({pairs}) WHERE {finite('value')})"


HALF_UNIT_BIN = "least(greatest(floor(2 * value::DOUBLE), 0), 15)"


def histogram(bin_number: str, n_bins: int) -> str:
    """An aggregate: the list of the counts of all bins."""
    return (
        "["
        + ", ".join(f"count(*) FILTER ({bin_number} = {n})" for n in range(n_bins))
        + "]"
    )


def psi(old: str, new: str) -> str:
    """The stability index of two histograms."""
    p, q = (
        f"(({side}[i] + 1) / (list_sum({side}) + len({side})))" for side in (old, new)
    )
    return f"list_sum([({p} - {q}) * ln({p} / {q}) FOR i IN range(1, len({old}) + 1)])"


LATEST_STAGED = f"""(
    SELECT * FROM staged_rows WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY ingested_at DESC NULLS LAST, (source_id, {FEATURES}, target) DESC) = 1)"""

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

CSV_FIELDS = f"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
        FROM csv_lines WHERE line_no > 1 AND line_text <> ''),
    unquoted AS (
        SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS bare
        FROM split),
    present AS (
        SELECT *, [if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN bare] AS fields
        FROM unquoted)
    SELECT *, list_position([regexp_full_match(f, {NUMBER_PATTERN}) FOR f IN fields[1:4]], false)
              AS first_bad
    FROM present)"""

CSV_ROWS = f"""(
    SELECT {", ".join(f"fields[{i}]::DOUBLE AS {f}" for i, f in enumerate(FEATURE_LIST, 1))},
           fields[5] AS species
    FROM {CSV_FIELDS} WHERE len(fields) <= 5 AND first_bad IS NULL)"""

SPECIES_CODE = (
    "if(species IS NULL, -1, dense_rank() OVER (ORDER BY species NULLS LAST) - 1)"
)

REQUESTS = f"""(
    WITH documents AS (
        SELECT DISTINCT request_id, source_id, model_version AS asked, received_at,
               if(json_valid(payload), payload, NULL)::JSON AS doc
        FROM serving_requests),
    located AS (
        SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract(doc, '$.instances')
                       WHEN json_type(doc, '$[0]') IS DISTINCT FROM 'OBJECT' THEN doc
                       WHEN coalesce(json_extract(doc, '$[0].body')::VARCHAR, 'null')
                            IN ('null', '{{}}', '[]', '""')
                       THEN json_extract(doc, '$[0].data.instances')
                       ELSE json_extract(doc, '$[0].body.instances') END AS found
        FROM documents),
    numbers AS (
        SELECT *, [[if(json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(x AS DOUBLE), NULL)
                    FOR x IN json_extract(item, '$[*]')]
                   FOR item IN json_extract(found, '$[*]')] AS instances
        FROM located)
    SELECT request_id, source_id, asked, received_at, instances,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN coalesce(len(instances), 0) = 0 THEN 'no_instances'
                WHEN list_bool_and([len(item) = 4 AND list_bool_and([{finite("x")} FOR x IN item])
                                    FOR item IN instances]) THEN 'ok'
                ELSE 'bad_instance' END AS status
    FROM numbers)"""

INSTANCES = f"""(
    SELECT request_id, asked, received_at, (place - 1)::INT AS instance_no,
           {", ".join(f"item[{i}]::FLOAT AS {f}" for i, f in enumerate(FEATURE_LIST, 1))}
    FROM (SELECT request_id, asked, received_at, unnest(instances) AS item,
                 generate_subscripts(instances, 1) AS place
          FROM {REQUESTS} WHERE status = 'ok'))"""

RESPONSES = f"""(
    SELECT request_id, model_version,
           to_json(list({CLASS_NAMES}[predicted + 1] ORDER BY instance_no))::VARCHAR AS response
    FROM {scored(INSTANCES, IS_FLOWER_MODEL)} GROUP BY ALL)"""

VALIDATION_RESULTS = f"""(
    WITH counts AS (
        SELECT model_version, count(*) AS n, count(*) FILTER (predicted = target) AS hits
        FROM {scored_usable_rows("holdout_rows", IS_FLOWER_MODEL)} GROUP BY ALL),
    compared AS (
        SELECT model_version, n, hits, max(hits) OVER (
            ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
        FROM model_store LEFT JOIN counts USING (model_version) WHERE {IS_FLOWER_MODEL}),
    judged AS (
        SELECT model_version, hits / n AS accuracy, best / n AS best_earlier,
               coalesce(50 * (best - hits) > n, false) AS alert,
               coalesce(5 * hits >= 4 * n, false) AND NOT alert AS valid
        FROM compared)
    SELECT *, coalesce(model_version = max(model_version) FILTER (valid) OVER (), false) AS deployed
    FROM judged)"""
