"""Equi-joins for keys that may be null, skewed, or named differently on each side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str] | Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on ``keys``, keeping only the left side's key columns. The join is null-safe by default.

    Pass a mapping to pair left column names with right column names. Null-safe keys are hashed
    differently, so each side gets its own shuffle, even directly after an aggregation. Spark needs
    that shuffle to split skewed partitions.
    """
    key_mapping = (
        dict(keys) if isinstance(keys, Mapping) else {key: key for key in keys}
    )
    aliases = {name: f"_right_{name}" for name in key_mapping.values()}
    eq_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{left_key}` {eq_op} `{aliases[right_key]}`"
        for left_key, right_key in key_mapping.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without forcing a whole group into one task.

    ``df`` is evaluated twice, so it should be cheap to read.
    """
    return join_on(df, df.groupBy(*keys).agg(*aggregates), keys)
