"""DataFrame equivalents of the API's survey filters and pagination."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.ratings import rating_class
from survey_lake.functions.text import has_text
from survey_lake.operators.ordered import scan_groups, sum_before


def filter_date_range(
    df: DataFrame, time_col: str, date_from: date, date_to: date
) -> DataFrame:
    """Return rows whose timestamp falls in the inclusive UTC date range.

    The bounds are compared with the untransformed column so predicate pushdown can skip row groups.
    """
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (date_from, date_to + timedelta(days=1))
    )
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def filter_surveys(
    surveys: DataFrame,
    rating_classes: Sequence[str] = (),
    with_comments: bool = False,
    anonymous: bool = True,
) -> DataFrame:
    """Filter surveys by rating class, optionally requiring a comment or excluding anonymous customers."""
    if rating_classes:
        surveys = surveys.where(rating_class().isin(*rating_classes))
    if with_comments:
        surveys = surveys.where(has_text("rating_comment"))
    return surveys if anonymous else surveys.dropna(subset=["customer_id"])


def paginate_oldest_first(surveys: DataFrame, page_size: int) -> DataFrame:
    """Add a 1-based ``page`` and ``position`` to each survey, ordered by purchase time with nulls last."""
    with_offset = scan_groups(
        surveys, [], [F.asc_nulls_last("timestamp"), "id"], _ahead=sum_before(F.lit(1))
    )
    return with_offset.withColumns(
        {
            "page": F.expr(f"_ahead DIV {page_size:d} + 1"),
            "position": (F.col("_ahead") % page_size + 1).cast("int"),
        }
    ).drop("_ahead")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by name, including nested fields. Missing fields become null and duplicates are kept."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
