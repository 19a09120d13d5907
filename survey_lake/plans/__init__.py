"""Batch jobs: ingest, normalize, curate or merge, publish, and related maintenance."""
