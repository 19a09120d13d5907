"""Parsing and validation of paginated API responses.

Each feed and day is fetched as pages 1, 2, ... until a page has no records. A page's ``answer`` is its
first attempt with status 200. A day is *complete* only if the empty page is reached. Records from
incomplete days must not be used, because an unknown amount of data is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from survey_lake.functions import let
from survey_lake.functions.json_slices import extract_array_objects
from survey_lake.functions.json_text import ANY_OBJECT_SCHEMA, parse_json_strict
from survey_lake.model import TEXT, struct

# Maximum number of pages requested per day, including the final empty page.
MAX_PAGES = 24

DAY = ("feed_id", "day")
PAGE = ("feed_id", "day", "page")


def count_records(body_col: str) -> Column:
    """Count a body's ``records``; null unless the body is a JSON object and ``records`` is an array of objects."""
    return let(
        parse_json_strict(body_col, struct(records=ArrayType(ANY_OBJECT_SCHEMA)))[
            "records"
        ],
        lambda records: F.when(F.forall(records, F.isnotnull), F.array_size(records)),
    )


def explode_records(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each valid ``body`` into one row per raw JSON ``record``, with its 1-based ``position``.

    With ``keep_empty``, rows with no body or no records are kept with a null ``record`` and ``position``.
    """
    exploded = (F.posexplode_outer if keep_empty else F.posexplode)(
        extract_array_objects("body", "records")
    )
    records = pages.select("*", exploded.alias("position", "record")).drop("body")
    return records.withColumn("position", F.col("position") + 1)


def _successful_attempt_agg(value_col: str) -> Column:
    """Build an aggregate for the ``attempt``, ``response_id`` and ``value`` of a page's first successful attempt."""
    attempt = F.struct("attempt", "response_id", F.col(value_col).alias("value"))
    return F.min(F.when(F.col("status") == 200, attempt))


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return each page's request count, first successful response (``answer``) and that response's ``n_records``.

    Records are counted before the aggregation to avoid shuffling response bodies.
    """
    with_size = responses.withColumn(
        "size", F.when(F.col("status") == 200, count_records("body"))
    )
    pages = with_size.groupBy(*PAGE).agg(
        _successful_attempt_agg("size").alias("answer"),
        F.max("attempt").alias("attempts"),
    )
    return pages.select(
        *PAGE,
        F.coalesce("answer.attempt", "attempts").alias("n_requests"),
        F.col("answer").dropFields("value").alias("answer"),
        F.col("answer.value").alias("n_records"),
    )


def compute_day_outcomes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return one row per feed and day with its ``outcome``, ``last_page``, and request and record counts.

    The outcome is ``complete``, ``unanswered``, ``malformed``, or ``endless`` after ``max_pages`` non-empty
    pages. Only complete days report records; ``answers`` identifies their responses in page order.
    """
    page_summary = F.struct("page", "answer", "n_requests", "n_records")
    days = pages.groupBy(*DAY).agg(
        F.collect_list(F.when(F.col("page").between(1, max_pages), page_summary)).alias(
            "pages"
        )
    )
    non_empty_pages = F.filter("pages", lambda page: page["n_records"] > 0)["page"]
    stop_page = F.array_min(
        F.array_except(F.sequence(F.lit(1), F.lit(max_pages)), non_empty_pages)
    )
    days = days.withColumn("last_page", F.coalesce(stop_page, F.lit(max_pages)))

    pages_read = F.filter("pages", lambda page: page["page"] <= F.col("last_page"))
    last_page = F.get(
        F.filter("pages", lambda page: page["page"] == F.col("last_page")), 0
    )
    outcome = (
        F.when(last_page["n_records"] == 0, "complete")
        .when(last_page["n_records"] > 0, "endless")
        .when(last_page["answer"].isNotNull(), "malformed")
        .otherwise("unanswered")
    )

    def sum_field(field: str) -> Column:
        return F.aggregate(
            pages_read[field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return days.withColumn("outcome", outcome).select(
        *DAY,
        "outcome",
        "last_page",
        sum_field("n_requests").alias("n_requests"),
        F.when(F.col("outcome") == "complete", sum_field("n_records"))
        .otherwise(0)
        .alias("n_records"),
        F.sort_array(pages_read)["answer"].alias("answers"),
    )


def extract_complete_records(responses: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row per ``record`` of the complete ``days``, with its page and 1-based ``position``.

    Extra columns in ``days`` are passed through. If ``days`` is materialized and small enough to
    broadcast, response bodies are not shuffled.
    """
    complete_days = days.where("outcome = 'complete' AND n_records > 0").drop(
        "outcome", "n_requests", "n_records"
    )
    is_first_success = F.get("answers", F.col("page") - 1) == F.struct(
        "attempt", "response_id"
    )
    successful = (
        responses.where("status = 200 AND page >= 1")
        .join(complete_days, list(DAY))
        .where(is_first_success)
    )
    extra_columns = complete_days.drop(*DAY, "last_page", "answers").columns
    return explode_records(
        successful.where("page < last_page").select(*PAGE, *extra_columns, "body")
    )


def compute_page_counts(responses: DataFrame) -> DataFrame:
    """Count requests, failures and returned records per page, with rollups per day, per feed and overall.

    Records are counted before the aggregation to avoid shuffling response bodies.
    """
    is_success = F.col("status").eqNullSafe(200)
    records = parse_json_strict("body", struct(records=ArrayType(TEXT)))["records"]
    with_size = responses.withColumn("size", F.when(is_success, F.array_size(records)))
    pages = with_size.groupBy(*PAGE).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~is_success).alias("n_failed"),
        F.zeroifnull(_successful_attempt_agg("size")["value"]).alias("n_records"),
    )
    return pages.rollup(*PAGE).agg(
        *[F.sum(name).alias(name) for name in ("n_requests", "n_failed", "n_records")]
    )
