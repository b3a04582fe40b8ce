"""Expressions for parsing the JSON payload of a scoring request.

A payload contains its *instances*, a list of feature rows, in one of these formats::

    [{"body": {"instances": [[5.1, 3.5, 1.4, 0.2]]}}]
    [{"data": {"instances": [[5.1, 3.5, 1.4, 0.2]]}}]     if "body" is absent, null or empty
    {"instances": [[5.1, 3.5, 1.4, 0.2]]}
    [[5.1, 3.5, 1.4, 0.2]]

Instances are validated as compact JSON text, because a cast would coerce ``"4"`` and ``true`` to
numbers. If an object has duplicate keys, the last value is used.
"""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    replace,
    split,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_EMPTY_BODIES = ("null", "{}", "[]", '""')
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Matches a string literal, a bracket or brace, or the text between them.
_TOKEN = re.compile(r'(?s)"(?:[^"\\]++|\\.?)*+"?|[][{}]|[^][{}"]++')
# Content nested this deep is irrelevant to a request, but must still be well-formed.
_MAX_DEPTH = 100


def is_plain_payload(payload: Column, n_features: int) -> Column:
    """Check that the payload is a compact numeric matrix, bare or wrapped with no extra fields.

    This is the fast path for most payloads: :func:`extract_numbers` reads them without a parser.
    """
    rows_pattern = _rows_pattern(n_features)
    object_pattern = rf'\{{"instances":{rows_pattern}\}}'
    return payload.rlike(
        rf'^(?:\[\{{"body":{object_pattern}\}}\]|{object_pattern}|{rows_pattern})\z'
    )


def is_numeric_matrix(instances: Column, n_features: int) -> Column:
    """Check that compact JSON is a non-empty list of rows of exactly ``n_features`` numbers."""
    return instances.rlike(rf"^{_rows_pattern(n_features)}\z")


def extract_numbers(text: Column) -> Column:
    """The numbers of a plain payload or of rows of numbers, row after row, as ``array<float>``."""
    rows_text = btrim(substring_index(text, "[[", -1), lit("]}"))
    numbers = split(replace(rows_text, lit("],["), lit(",")), ",")
    return numbers.cast("array<double>").cast("array<float>")


def parse_with_sentinel(payload: Column) -> Column:
    """Parse ``[payload, sentinel]`` as a variant, using the payload's hash as the sentinel.

    Spark's parser ignores trailing content after the first value. It only reaches the sentinel
    if the payload is exactly one value, which :func:`unwrap_payload` verifies.
    """
    sentinel = xxhash64(payload).cast("string")
    return try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))


def unwrap_payload(wrapped: Column, payload: Column) -> Column:
    """Return the payload as a variant, or null if it is not well-formed JSON."""
    sentinel_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(payload)
    return when(sentinel_matches, _at(wrapped, "$[0]"))


def extract_instances(document: Column) -> Column:
    """Extract the instances from a parsed payload as compact JSON, without validating them."""
    has_envelope = try_variant_get(document, "$[0]", "struct<>").isNotNull()
    is_body_empty = coalesce(
        to_json(_at(document, "$[0].body")).isin(*_EMPTY_BODIES), lit(True)
    )
    envelope_instances = coalesce(
        _at(document, "$[0].body.instances"),
        when(is_body_empty, _at(document, "$[0].data.instances")),
    )
    bare_instances = coalesce(_at(document, "$.instances"), document)
    return to_json(when(has_envelope, envelope_instances).otherwise(bare_instances))


def extract_instances_fallback(payload: Column) -> Column:
    """Extract instances like :func:`extract_instances`, but in a UDF. Invalid JSON returns null.

    Use this for the few payloads that Spark's parser rejects, which include well-formed JSON with
    duplicate keys, deep nesting or very long values.
    """

    @arrow_udf("string")
    def parse_instances_udf(payloads: pa.Array) -> pa.Array:
        instances = pa.array(
            map(_parse_instances, payloads.drop_null().to_pylist()), payloads.type
        )
        return pc.replace_with_mask(payloads, payloads.is_valid(), instances)

    return parse_instances_udf(make_valid_utf8(payload))


def _at(document: Column, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def _parse_instances(payload: str) -> str | None:
    try:
        parsed = _loads(_truncate_deep_nesting(payload))
    except ValueError:
        return None
    if isinstance(parsed, list) and parsed and isinstance(parsed[0], dict):
        body = parsed[0].get("body")
        content = parsed[0].get("data") if body in (None, {}, [], "") else body
        parsed = content if isinstance(content, dict) else {}
    instances = parsed.get("instances") if isinstance(parsed, dict) else parsed
    return json.dumps(instances, separators=(",", ":"))


def _loads(text: str) -> object:
    # ``json.loads`` accepts NaN and Infinity by default; ``parse_constant=int`` rejects them.
    return json.loads(text, parse_int=float, parse_constant=int)


def _truncate_deep_nesting(text: str) -> str:
    """Validate each array or object nested beyond ``_MAX_DEPTH`` and replace it with ``[]``."""
    if text.count("[") + text.count("{") <= _MAX_DEPTH:
        return text
    tokens, bracket_stack = [], []
    for token in _TOKEN.findall(text):
        tokens.append(token)
        if token in ("[", "{"):
            bracket_stack.append(len(tokens) - 1)
        elif token in ("]", "}") and bracket_stack:
            start = bracket_stack.pop()
            if len(bracket_stack) >= _MAX_DEPTH:
                _loads("".join(tokens[start:]))
                tokens[start:] = ["[]"]
    if bracket_stack:
        raise ValueError("a list or object is not closed")
    return "".join(tokens)


def _rows_pattern(n_features: int) -> str:
    row_pattern = rf"\[{_NUMBER}(?:,{_NUMBER}){{{n_features - 1}}}+\]"
    return rf"\[{row_pattern}(?:,{row_pattern})*+\]"
