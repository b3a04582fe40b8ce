"""Readers and writers for DataFrames, CSV, SQL, Parquet, models and release records."""
