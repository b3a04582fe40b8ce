"""Pipelines that orchestrate jobs from data ingestion to model deployment."""
