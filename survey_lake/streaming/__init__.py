"""Structured Streaming versions of the batch jobs, and live reports.

A survey can be edited at any time, so no job uses a watermark and late data is never dropped. Each
job returns its running query. Without an ``every`` trigger interval, it processes the available data
and stops; on restart, it resumes from its checkpoint.
"""
