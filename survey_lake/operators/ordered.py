"""Skew-tolerant running aggregates over ordered groups.

A window function sends a whole group to one task, which fails for hot keys such as the web store or
the walk-in customer. Here rows are range-partitioned by group key *and* sort order, so a large group
spans many partitions (slices). Each slice is scanned independently and then combined with the
carryover from the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, as_column
from survey_lake.operators.joins import join_on
from survey_lake.session import materialize

_SLICE, _PLACE = "_slice", "_place"


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregate that can be computed by merging per-slice partial aggregates.

    ``combine`` takes the carryover from other slices and the slice-local result; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: ColumnOrName, start: int = 0) -> ScanAggregate:
    """Return an aggregate for ``start`` plus the sum over the group's preceding rows."""

    def combine(carryover: Column, local: Column) -> Column:
        return F.coalesce(carryover, F.lit(0)) + F.coalesce(local, F.lit(0)) + start

    return ScanAggregate(as_column(value), F.sum, combine)


def row_number() -> ScanAggregate:
    """Return an aggregate for the 1-based row number within the group."""
    return sum_before(F.lit(1), start=1)


def group_sum(value: ColumnOrName) -> ScanAggregate:
    """Return an aggregate for the sum over the whole group."""
    return ScanAggregate(as_column(value), F.sum, F.coalesce, whole_group=True)


def group_size() -> ScanAggregate:
    """Return an aggregate for the group's row count."""
    return group_sum(F.lit(1))


def max_before(value: ColumnOrName) -> ScanAggregate:
    """Return an aggregate for the maximum over the group's preceding rows."""
    return ScanAggregate(as_column(value), F.max, F.greatest)


def previous_value(value: ColumnOrName) -> ScanAggregate:
    """Return an aggregate for the previous row's value, like ``lag``; null for the group's first row."""
    indexed_value = F.struct(_PLACE, as_column(value).alias("value"))
    return ScanAggregate(
        indexed_value,
        F.max,
        lambda carryover, local: F.coalesce(local, carryover)["value"],
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: Sequence[str] | None = None,
    **aggs: ScanAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over each group of ``keys`` sorted by ``order_by``.

    Null is a valid key, and with no keys the whole table is one group. ``order_by`` should be unique
    within a group, because tied rows cannot be split across partitions. ``keep`` selects the columns
    to retain after sorting; it must include the keys and every column the aggregates read. Aggregate
    names must not collide with existing columns.
    """
    keep = list(keep or df.columns)
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *keep,
            F.spark_partition_id().alias(_SLICE),
            F.monotonically_increasing_id().alias(_PLACE),
        )
    )
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(_PLACE)
    partials = {name: agg.over(agg.value, slice_window) for name, agg in aggs.items()}
    if len(partitioned.inputFiles()) <= 1:
        # A single slice needs no carryover.
        return partitioned.select(
            *keep,
            *[
                aggs[name].combine(F.lit(None), partials[name]).alias(name)
                for name in partials
            ],
        )
    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per slice.
    carryover = F.broadcast(_compute_slice_carryover(partitioned, keys, aggs))
    return join_on(
        partitioned.withColumns(partials), carryover, [_SLICE, *keys], "left"
    ).select(
        *keep,
        *[
            aggs[name].combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name in partials
        ],
    )


def _compute_slice_carryover(
    partitioned: DataFrame, keys: Sequence[str], aggs: dict[str, ScanAggregate]
) -> DataFrame:
    """Compute the carryover into each slice for groups that span multiple slices."""
    slice_aggregates = partitioned.groupBy(_SLICE, *keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    spans_slices = (
        F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        > 1
    )
    return (
        slice_aggregates.select(
            _SLICE,
            *keys,
            spans_slices.alias("_spans"),
            *[
                agg.over(F.col(name), window).alias(f"_carried_{name}")
                for name, agg in aggs.items()
            ],
        )
        .where("_spans")
        .drop("_spans")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``. As with SQL ``RANK``, ties share a rank and leave gaps.

    Only distinct values are scanned. ``df`` is read twice and should be cheap to read.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    ranks = scan_groups(
        value_counts, keys, [F.desc(value_col)], _rank=sum_before("_tied", start=1)
    )
    ranks = ranks.select(*keys, value_col, F.col("_rank").cast("int").alias(rank_col))
    return join_on(df, ranks, [*keys, value_col])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group does not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)
