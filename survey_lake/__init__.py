"""Spark pipelines that ingest customer satisfaction surveys from a paginated API and publish tables and reports."""

__version__ = "0.1.0"
