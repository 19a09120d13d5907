"""Net Promoter Score (NPS) expressions. Ratings from 0 to 10 are classified as detractor, passive or promoter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, as_column

RATING_CLASSES = {"detractor": (0, 6), "passive": (7, 8), "promoter": (9, 10)}


def is_valid_rating(value: ColumnOrName = "rating_value") -> Column:
    """Check whether the value is between 0 and 10. The source also sends codes such as -1 and 99."""
    return as_column(value).between(0, 10)


def in_rating_class(class_name: str, value: ColumnOrName = "rating_value") -> Column:
    """Check whether the rating belongs to the given class."""
    return as_column(value).between(*RATING_CLASSES[class_name])


def rating_class(value: ColumnOrName = "rating_value") -> Column:
    """Return the rating's class name, or null if the rating is out of range."""
    return F.coalesce(
        *[
            F.when(in_rating_class(class_name, value), class_name)
            for class_name in RATING_CLASSES
        ]
    )


def rating_from_text(text: ColumnOrName) -> Column:
    """Parse a rating string from the revision log, returning null unless it is exactly ``0`` to ``10``."""
    text = as_column(text)
    return F.when(text.rlike(r"^(\d|10)\z"), text.try_cast("bigint"))


def rating_count_aggs() -> list[Column]:
    """Return aggregates that count answers, promoters and detractors. The counts are additive across groups."""
    return [
        F.count("*").alias("n_answers"),
        F.count_if(in_rating_class("promoter")).alias("n_promoters"),
        F.count_if(in_rating_class("detractor")).alias("n_detractors"),
    ]


def score(
    promoters: ColumnOrName = "n_promoters",
    detractors: ColumnOrName = "n_detractors",
    answers: ColumnOrName = "n_answers",
) -> Column:
    """Compute the NPS, from -100 to 100, or null if there are no answers.

    Uses a single division so that equal ratios produce identical floating-point scores.
    """
    return F.try_divide(100 * (as_column(promoters) - as_column(detractors)), answers)
