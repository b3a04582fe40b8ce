"""CSV ingestion: line-level reading, validation and schema inference."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    forall,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader

from coldframe.functions.columns import column, evaluate_once
from coldframe.functions.csv_fields import (
    unquote_field,
    is_valid_line,
    is_number,
    is_whole_number,
    split_fields,
    unquoted,
)
from coldframe.schema import FLOWER_FEATURES

CHECK_COLUMNS = frozenset(
    {"line_text", "n_fields", "accepted", "reason", "column_name"}
)


@dataclass(frozen=True)
class CsvLayout:
    """Column layout of a labelled CSV file. Every column except the label is numeric."""

    columns: tuple[str, ...] = (*FLOWER_FEATURES, "species")
    label: str = "species"

    def __post_init__(self) -> None:
        if self.label not in self.columns:
            raise ValueError(
                f"the label {self.label!r} is not among the columns {self.columns}"
            )
        if reserved := sorted(CHECK_COLUMNS.intersection(self.columns)):
            raise ValueError(
                f"the column names {reserved} are needed for the result of the check"
            )

    @classmethod
    def from_header(cls, spark: SparkSession, path: str, label: str) -> Self:
        """Build a layout from the header of the files at ``path``."""
        return cls(_read_header(spark, path), label)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name != self.label)


def read_data_lines(
    reader: DataFrameReader | DataStreamReader, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read non-empty, non-header CSV lines into ``line_text``, in batch or streaming mode.

    Uses the text source because Spark's CSV reader drops whitespace-only lines. Large files are
    split across tasks. The read fails if a file's header does not match ``columns`` in order.
    """
    lines_df = reader.text(path, recursiveFileLookup=True).where("value != ''")
    file_path = col("_metadata.file_path")
    line = col("value")
    is_first_split = col("_metadata.file_block_start") == 0
    is_header = _is_key_boundary(when(is_first_split, xxhash64(file_path)).otherwise(0))
    flagged_df = lines_df.withColumn("is_header", is_header & is_first_split)
    error = format_string(
        "expected the header %s, not %s", lit(",".join(columns)), line
    )
    is_data = when(~col("is_header"), True).when(_header_matches(line, columns), False)
    return flagged_df.where(is_data.otherwise(raise_error(error))).select(
        line.alias("line_text")
    )


def validate_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each ``line_text``, adding ``accepted`` and the typed columns or a ``reason``.

    The reason is ``too_many_fields`` or ``not_a_number``; for the latter, ``column_name`` is the
    first non-numeric feature. Short lines are valid, and their missing fields are null.
    """
    is_numeric = [name != layout.label for name in layout.columns]
    accepted = col("accepted")
    too_long = col("n_fields") > len(layout.columns)
    invalid_col = coalesce(
        *(when(~is_number(column(name)), name) for name in layout.features)
    )
    error_cols = {
        "reason": when(too_long, "too_many_fields").when(~accepted, "not_a_number"),
        "column_name": when(~accepted & ~too_long, invalid_col),
    }
    features = {
        name: when(accepted, column(name)).try_cast("double")
        for name in layout.features
    }
    flagged_df = lines_df.withColumn(
        "accepted", is_valid_line(col("line_text"), is_numeric)
    )
    return (
        _with_fields(flagged_df, layout.columns)
        .withColumns(error_cols | features)
        .drop("n_fields")
    )


def accepted_rows(validated_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the typed rows that passed :func:`validate_lines`."""
    return validated_df.where("accepted").select(*map(column, layout.columns))


def rejected_lines(validated_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their source location columns."""
    return validated_df.where("NOT accepted").select(
        *source_cols, "reason", "column_name", "line_text"
    )


def infer_column_types(
    lines_df: DataFrame,
    columns: Sequence[str],
    *group_cols: str,
    for_loading: bool = False,
) -> DataFrame:
    """Infer each column's type from all lines, grouped by ``group_cols``.

    Integer columns without nulls are ``bigint``, other numeric or null values give ``double``, and
    anything else is ``string``. Lines with too many fields are skipped as malformed. With
    ``for_loading`` they are included, and a 64-bit integer overflow widens a column to ``double``.
    """
    widening_order = lit(["bigint", "double", "string"])

    def summarize(name: str) -> Column:
        text = column(name)
        fits_bigint = text.try_cast("bigint").isNotNull() if for_loading else lit(True)
        rank = (
            when(is_whole_number(text) & fits_bigint, 0)
            .when(~is_number(text), 2)
            .otherwise(1)
        )
        return struct(
            lit(name).alias("column_name"),
            get(widening_order, F.max(rank)).alias("inferred_type"),
            count(text).alias("n_values"),
            (count("*") - count(text)).alias("n_missing"),
        )

    df = _with_fields(lines_df, columns).where(
        (col("n_fields") <= len(columns)) | for_loading
    )
    summary_df = df.groupBy(*group_cols).agg(
        array(*map(summarize, columns)).alias("columns")
    )
    return summary_df.select(*group_cols, inline("columns"))


def read_csv(
    spark: SparkSession, path: str, overflow_col: str | None = None
) -> DataFrame:
    """Read CSV files with a common header, inferring column types from all lines.

    Fields beyond the header are stored unparsed in ``overflow_col``. If it is not set, a line with
    extra fields fails the read; use :func:`validate_lines` to quarantine such lines instead.
    """
    columns = _read_header(spark, path)
    lines_df = read_data_lines(spark.read, path, columns)
    types_df = infer_column_types(lines_df, columns, for_loading=True)
    types = dict(types_df.select("column_name", "inferred_type").collect())
    typed_cols = [column(name).cast(types[name] or "string") for name in columns]
    df = _with_fields(lines_df, columns)
    too_long = col("n_fields") > len(columns)
    if overflow_col is None:
        error = concat(lit("too many fields: "), "line_text")
        return df.where(assert_true(~too_long, error).isNull()).select(typed_cols)
    extras = F.slice(split_fields(col("line_text")), len(columns) + 1, col("n_fields"))
    return df.select(
        *typed_cols, when(too_long, array_join(extras, ",")).alias(overflow_col)
    )


def _is_key_boundary(key: Column) -> Column:
    """Flag each partition's first row and every row where the key changes, without a shuffle."""

    @arrow_udf("boolean")
    def flag_key_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_key = None
        for keys in (batch.to_numpy() for batch in batches):
            yield pa.array(np.append(keys[0] != prev_key, keys[1:] != keys[:-1]))
            prev_key = keys[-1]

    return flag_key_changes.asNondeterministic()(key)


def _header_matches(header: Column, columns: Sequence[str]) -> Column:
    """Check a header against ``columns``. Spark appends the index to empty or duplicate names."""
    variants = [
        lit([name, name.removesuffix(str(i)), name.removesuffix(f"_c{i}")])
        for i, name in enumerate(columns)
    ]
    names = transform(split_fields(header), unquoted)
    matches = zip_with(
        array(*variants), names, lambda allowed, x: array_contains(allowed, x)
    )
    return forall(matches, lambda is_match: is_match.eqNullSafe(True))


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    return tuple(
        spark.read.csv(path, header=True, escape='"', recursiveFileLookup=True).columns
    )


def _with_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    split_df = lines_df.withColumn(
        "_fields", evaluate_once(split_fields(col("line_text")))
    )
    field_cols = {
        name: unquote_field(get("_fields", i)) for i, name in enumerate(columns)
    }
    return split_df.withColumns({"n_fields": size("_fields"), **field_cols}).drop(
        "_fields"
    )
