"""DataFrame operations that are independent of table and model storage."""
