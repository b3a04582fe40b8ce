"""Registry of the project's queries, keyed by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from coldframe.queries import (
    ingestion,
    monitoring,
    preparation,
    serving,
    training,
    validation,
)
from coldframe.sources.tables import Location, overwrite_table

QUERIES = {
    name: function
    for module in (ingestion, preparation, training, serving, validation, monitoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: Location | None = None
) -> DataFrame:
    """Run the named query on the tables in ``data_dir``, optionally overwriting ``output``."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return result_df if output is None else overwrite_table(result_df, output)
