"""Fuzz tests that compare the JSON and CSV expressions with Python's standard library parsers.

All inputs are synthetic test data.
"""

import csv
import json
import random
import re

import numpy as np
import pytest

from coldframe.functions.csv_fields import MISSING_TOKENS
from coldframe.operators.requests import parse_payloads
from coldframe.schema import FLOWER_FEATURES
from coldframe.sources.csv import CsvLayout, validate_lines
from coldframe.sources.frames import from_pandas
from tests.built_tables import EDGE_CASE_PAYLOADS

VALID_PAYLOADS = [
    "[[5.1,-3,1e1,0.25],[0,1,2,3E-2]]",
    '{"instances":[[1,2,3,4]]}',
    '[{"body":{"instances":[[1,2,3,4]]}}]',
    '[ {"body": {}, "note": "[[9", "data": {"instances": [ [1, 2.0, 3, 4] ]}}, 7]',
]


def corrupt_text(text, rng):
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        token = rng.choice(["", "", "null", "e99", *'[]{},:" \n-+.e019'])
        text = text[:position] + token + text[position + rng.randint(0, 1) :]
    return text


def reference_parse_payload(payload):
    try:
        parsed = json.loads(payload, parse_int=float)
    except ValueError:
        return "not_json", None
    if isinstance(parsed, list) and parsed and isinstance(parsed[0], dict):
        body = parsed[0].get("body")
        envelope = parsed[0].get("data") if body in (None, {}, [], "") else body
        parsed = envelope.get("instances") if isinstance(envelope, dict) else None
    elif isinstance(parsed, dict):
        parsed = parsed.get("instances")
    if not isinstance(parsed, list) or not parsed:
        return "no_instances", None
    float32_max = float(np.finfo(np.float32).max)
    for instance in parsed:
        if not isinstance(instance, list) or len(instance) != 4:
            return "bad_instance", None
        if not all(
            isinstance(value, float) and abs(value) <= float32_max for value in instance
        ):
            return "bad_instance", None
    return "ok", np.float32(parsed).ravel().tolist()


def test_payload_parsing_matches_stdlib_json(spark):
    rng = random.Random(0)
    payloads = [
        corrupt_text(text, rng)
        for text in VALID_PAYLOADS * 2000 + EDGE_CASE_PAYLOADS * 100
    ]
    parsed_rows = parse_payloads(from_pandas(spark, {"payload": payloads}), 4).collect()
    assert len({row.status for row in parsed_rows}) == 4
    for payload, status, values in parsed_rows:
        assert (status, values) == reference_parse_payload(payload), payload


def test_accepts_duplicate_keys_deep_nesting_and_long_numbers(spark):
    instances = '"instances":[[1,2,3,4]]'
    nested_array = "[" * 1100 + "]" * 1100
    long_number = "1." + "0" * 1100
    valid_payloads = [
        f'{{{instances},"meta":{{"data":1,"data":2}}}}',
        f'{{{instances},"a":1,"\\u0061":2}}',
        f'[{{"body":{{{instances}}}}},{{"body":1,"body":2}}]',
        f'{{"instances":7,{instances}}}',
        f'{{{instances},"ignored":{nested_array}}}',
        f"[[1, 2, 3, {long_number}]]",
    ]
    rng = random.Random(1)
    payloads = [
        *valid_payloads,
        nested_array,
        "[[1,2,3,NaN]]",
        *(corrupt_text(text, rng) for text in valid_payloads * 100),
    ]
    parsed_rows = parse_payloads(from_pandas(spark, {"payload": payloads}), 4).collect()
    assert {row.status for row in parsed_rows if row.payload in valid_payloads} == {
        "ok"
    }
    for payload, status, values in parsed_rows:
        expected = (
            ("not_json", None) if "NaN" in payload else reference_parse_payload(payload)
        )
        assert (status, values) == expected, payload


@pytest.mark.parametrize("separator", [",", ", "])
def test_large_request_is_parsed_without_truncation(spark, separator):
    payload = "[" + separator.join(["[1.5,2,3,4]"] * 200_000) + "]"
    parsed_df = parse_payloads(from_pandas(spark, {"payload": [payload]}), 4)
    assert parsed_df.selectExpr("size(values)").first()[0] == 800_000


def test_csv_parsing_matches_stdlib_csv(spark):
    rng = random.Random(0)
    valid_values = ["1", "-2.5", " .5e1 ", "7.", *MISSING_TOKENS] * 4
    edge_cases = [
        " ",
        "1e",
        "1.2.3",
        "na",
        "1,5",
        'a"b',
        "NA ",
        "0x1",
        "1d",
        "é",
        "\t1",
    ]

    def generate_field():
        text = rng.choice(valid_values + edge_cases)
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.3 else text

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 6)))
        for _ in range(10_000)
    ]
    for row in validate_lines(
        from_pandas(spark, {"line_text": lines}), CsvLayout()
    ).collect():
        (fields,) = csv.reader([row.line_text])
        *feature_fields, label = [
            None if f in MISSING_TOKENS else f for f in (fields + [""] * 5)[:5]
        ]
        number_pattern = r" *[-+]?(\d+\.?\d*|\.\d+)(e\d+)? *"
        invalid_columns = [
            n
            for n, f in zip(FLOWER_FEATURES, feature_fields)
            if f and not re.fullmatch(number_pattern, f)
        ]
        if len(fields) > 5:
            assert (row.reason, row.column_name) == ("too_many_fields", None), row
        elif invalid_columns:
            assert (row.reason, row.column_name) == (
                "not_a_number",
                invalid_columns[0],
            ), row
        else:
            assert [row[name] for name in FLOWER_FEATURES] == [
                f and float(f) for f in feature_fields
            ], row
            assert (row.reason, row.species) == (None, label), row
        assert row.accepted == (row.reason is None)
