"""Spark expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # For ASCII-only text, lower() gives the same result as translate() and is much faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_version_hash(text_col: str = "text") -> Column:
    """Return a hash that distinguishes the texts of rows with the same ``doc_id``."""
    return F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("version")
