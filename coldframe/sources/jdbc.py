"""Parallel JDBC reads and writes for SQL database tables."""

import logging
from bisect import bisect
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from coldframe.operators.cleaning import nullify_non_finite
from coldframe.session import temporary_table

CONF_PREFIX = "spark.coldframe.jdbc."
MAX_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3
SAMPLED_ROWS_PER_RANGE = 100

_NEVER, _ALWAYS = "(1 = 0)", "(1 = 1)"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlTable:
    """A database table and its Spark JDBC connection options, such as ``url`` and ``user``."""

    name: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, name: str | None = None) -> Self:
        """A table of the database that the session's ``spark.coldframe.jdbc.*`` settings name.

        ``url`` is required, ``table`` is the default name, and the rest go to the JDBC source.
        """
        options = {
            key.removeprefix(CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(CONF_PREFIX)
        }
        default_name = options.pop("table", None)
        if "url" not in options or not (name or default_name):
            raise ValueError(f"set {CONF_PREFIX}url and {CONF_PREFIX}table")
        return cls(name or default_name, options)

    def read(
        self,
        spark: SparkSession,
        partition_col: str | None = None,
        ranges: int = MAX_CONNECTIONS,
        bounds: tuple[int, int] | None = None,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Read the table in parallel, partitioned on an integer column (by default the first).

        Ranges have roughly equal row counts; skewed keys are split on a second integer column.
        With ``bounds``, ranges have equal width instead. Either way, every row is read exactly
        once, and filters and projections are pushed down. Pass an approximate ``n_rows`` to skip
        the count query.
        """
        reader = self._reader(spark).option("dbtable", self.name)
        df = reader.load()
        int_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
        if partition_col and partition_col not in int_cols:
            raise ValueError(
                f"{partition_col!r} is not among the integer columns {int_cols}"
            )
        keys = list(
            dict.fromkeys([partition_col, *int_cols] if partition_col else int_cols)
        )[:2]
        if not keys:
            return df
        if bounds:
            low, high = bounds
            return reader.load(
                partitionColumn=keys[0],
                lowerBound=low,
                upperBound=high,
                numPartitions=ranges,
            )
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        keys = list(map(dialects.get(self.options["url"]).quoteIdentifier, keys))
        ends = [
            _before_bound_predicate(keys, bound)
            for bound in self._even_cuts(spark, keys, ranges, n_rows)
        ]
        predicates = [
            f"NOT {start} AND {end}"
            for start, end in pairwise([_NEVER, *ends, _ALWAYS])
        ]
        return reader.jdbc(self.options["url"], self.name, predicates=predicates)

    def replace(self, df: DataFrame, max_connections: int = MAX_CONNECTIONS) -> int:
        """Overwrite the table with ``df`` and return the row count.

        NaN and infinite values, which SQL does not support, are written as null. Each task commits
        independently, so retrying one that failed just after its commit inserts duplicates. The
        row count is therefore verified, and the load is retried on a mismatch.
        """
        options = {
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": max_connections,
            **self.options,
        }
        # Materialize first so that the connection limit does not reduce upstream parallelism.
        with temporary_table(nullify_non_finite(df), "sql-load") as staged_df:
            expected_count = staged_df.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                staged_df.write.save(
                    format="jdbc", mode="overwrite", dbtable=self.name, **options
                )
                (row_count,) = self._aggregate(df.sparkSession, "COUNT(*) AS n")
                if row_count == expected_count:
                    return row_count
                log.warning(
                    "%s holds %d rows instead of %d",
                    self.name,
                    row_count,
                    expected_count,
                )
        raise RuntimeError(
            f"could not load exactly {expected_count} rows into {self.name}"
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .option("fetchsize", JDBC_BATCH_SIZE)
            .options(**self.options)
        )

    def _aggregate(self, spark: SparkSession, expressions: str) -> Row:
        (row,) = (
            self._reader(spark)
            .load(query=f"SELECT {expressions} FROM {self.name}")
            .collect()
        )
        return row

    def _even_cuts(
        self, spark: SparkSession, keys: Sequence[str], ranges: int, n_rows: int | None
    ) -> list[tuple]:
        """Estimate balanced partition boundaries, in ascending order, from a database-side sample."""
        n_rows = n_rows or self._aggregate(spark, "COUNT(*) AS n")[0]
        # IDs often increment by 2, 5 or 10, so keep the sampling interval coprime with those.
        step = n_rows // (10 * SAMPLED_ROWS_PER_RANGE * ranges) * 10 + 1
        remainders = [
            f"COALESCE({key} - FLOOR({key} / {step}) * {step}, 0)" for key in keys
        ]
        predicate = " = ".join([*remainders, "0"][:2])
        cols = ", ".join(keys)
        query = f"SELECT {cols}, COUNT(*) AS n FROM {self.name} WHERE {predicate} GROUP BY {cols}"
        sample = (
            self._reader(spark)
            .load(query=query)
            .take(100 * SAMPLED_ROWS_PER_RANGE * ranges)
        )
        if not sample:
            return []
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        totals = list(accumulate(row[-1] for row in sample))
        return [
            sample[bisect(totals, totals[-1] * n / ranges)][:-1]
            for n in range(1, ranges)
        ]


def _before_bound_predicate(keys: Sequence[str], bound: Sequence[int | None]) -> str:
    """Build a null-safe SQL predicate for rows whose keys sort before ``bound``, nulls first."""
    if not keys:
        return _NEVER
    key = keys[0]
    value = bound[0]
    tiebreaker = _before_bound_predicate(keys[1:], bound[1:])
    if value is None:
        return f"({key} IS NULL AND {tiebreaker})"
    return f"({key} IS NULL OR {key} < {value} OR {key} = {value} AND {tiebreaker})"
