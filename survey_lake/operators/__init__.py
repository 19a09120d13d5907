"""Reusable DataFrame operators for jobs and reports."""
