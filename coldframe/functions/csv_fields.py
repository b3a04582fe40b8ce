"""Expressions for splitting CSV lines and validating their fields.

Spark's CSV reader supports only one null token, parses ``Infinity`` and ``1f`` as numbers and
discards the raw text of parsed lines. Input validation has to work around all three limitations.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Tokens treated as missing values. Matched exactly, after unquoting.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

_FIELD = r'(?:"[^"]*+"?)*+[^,]*+'
_NUMBER = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_WHOLE_NUMBER = r" *+[+-]?\d++ *+"


def is_valid_line(line: Column, numeric_mask: Sequence[bool]) -> Column:
    """Check that a line has no extra fields and that each numeric field is a number or missing.

    This uses a single regex, so only the few lines that fail need per-field validation.
    """
    value_pattern = "|".join([_NUMBER, *map(re.escape, MISSING_TOKENS)])
    numeric_pattern = rf'(?>(?:{value_pattern}|"(?:{value_pattern})")(?=,|\z))'
    field_patterns = (
        numeric_pattern if is_numeric else _FIELD for is_numeric in numeric_mask
    )
    return line.rlike("^" + r"(?:,|\z)".join(field_patterns) + r"\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas in quoted fields are not delimiters."""
    quote_aware_split = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Unquote a field, returning null for missing-value tokens."""
    is_missing = field.isin(
        *MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)
    )
    return when(is_missing, None).otherwise(unquoted(field))


def is_number(text: Column) -> Column:
    """Check that the text is a decimal number, allowing a sign, exponent and surrounding spaces."""
    return text.rlike(rf"^{_NUMBER}\z")


def is_whole_number(text: Column) -> Column:
    """Check that the text is an integer with no decimal point or exponent."""
    return ~text.contains(".") & text.rlike(rf"^{_WHOLE_NUMBER}\z")
