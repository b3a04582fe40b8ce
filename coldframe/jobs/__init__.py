"""Batch jobs. Each takes a session and the locations of its inputs and outputs."""
