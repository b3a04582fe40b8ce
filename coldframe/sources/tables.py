"""A storage-independent interface for reading job inputs and writing outputs.

A location is a path, a :class:`SqlTable`, or ``sql:NAME`` for a table in the configured database.
An input may also be a DataFrame.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coldframe.session import temporary_table
from coldframe.sources.dataset import Dataset
from coldframe.sources.jdbc import SqlTable
from coldframe.sources.parquet import read_parquet_tree, replace_parquet

Location = str | SqlTable
Source = Location | DataFrame

SQL_PREFIX = "sql:"


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source as a DataFrame, failing fast if it is missing or unreadable."""
    if isinstance(source, DataFrame):
        return source
    location = resolve_location(spark, source)
    if isinstance(location, SqlTable):
        return location.read(spark)
    dataset = Dataset(spark, location)
    return (
        dataset.read() if dataset.has_commits() else read_parquet_tree(spark, location)
    )


def read_table_if_present(spark: SparkSession, source: Source) -> DataFrame | None:
    """Read a source, or return None if its path does not exist."""
    try:
        return read_table(spark, source)
    except FileNotFoundError:
        return None


@contextmanager
def stable_table(spark: SparkSession, source: Source) -> Iterator[DataFrame]:
    """Yield a snapshot of a source for repeatable reads.

    File sources are listed once and need no copy. A SQL table can change, so it is copied first.
    """
    df = read_table(spark, source)
    if df is source or not isinstance(resolve_location(spark, source), SqlTable):
        yield df
    else:
        with temporary_table(df, "sql-copy") as snapshot_df:
            yield snapshot_df


def overwrite_table(df: DataFrame, destination: Location) -> DataFrame:
    """Create or overwrite a table with ``df`` and read the result back."""
    spark = df.sparkSession
    location = resolve_location(spark, destination)
    if isinstance(location, SqlTable):
        return location.read(spark, n_rows=location.replace(df))
    dataset = Dataset(spark, location)
    if dataset.has_commits():
        dataset.replace(df)
        return dataset.read()
    return replace_parquet(df, location)


def resolve_location(spark: SparkSession, location: Location) -> Location:
    """Require a non-empty location and resolve ``sql:`` names against the configured database."""
    if not location:
        raise ValueError("a path or SQL table is required")
    if isinstance(location, str) and location.startswith(SQL_PREFIX):
        return SqlTable.configured(spark, location.removeprefix(SQL_PREFIX))
    return location
