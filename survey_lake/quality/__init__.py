"""Data quality checks on source data and job outputs."""
