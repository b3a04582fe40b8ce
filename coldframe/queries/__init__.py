"""Jobs and reports for the flower project, each a function taking ``(spark, data_dir)``.

``data_dir`` contains the project's tables (see :mod:`coldframe.queries.project`) and is read-only.
Queries write to a new directory under the cluster's checkpoint directory. Each module has a
matching ``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
