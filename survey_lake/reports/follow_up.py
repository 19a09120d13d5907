"""Reports on call operators' follow-up with detractors and its outcomes.

Functions that join ``revisions`` to ``surveys`` accept either the raw or the current revisions table:
only revisions matching each survey's version are used, and duplicates do not affect the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.ratings import in_rating_class, rating_from_text
from survey_lake.functions.text import has_text, label
from survey_lake.functions.times import (
    micros,
    micros_between,
    parse_time,
    utc_date,
    truncate_to_utc_date,
)
from survey_lake.model import VERSION_COLUMNS, VERSION_KEY
from survey_lake.operators.ordered import (
    group_size,
    row_number,
    scan_groups,
    sum_before,
)
from survey_lake.operators.versions import rename_version_key
from survey_lake.reports.scores import answers
from survey_lake.session import materialize

# The survey fields whose old and new values a revision records.
LOGGED_FIELDS = ("comment", "commentType", "rating", "reversed")


def build_change_log(current_revisions: DataFrame) -> DataFrame:
    """Build an audit trail with one row per revision and changed field."""
    stack_args = ", ".join(
        f"'{name}', revisions_history_{name}_old, revisions_history_{name}_new"
        for name in LOGGED_FIELDS
    )
    return current_revisions.select(
        F.col("satisfaction_survey_id").alias("id"),
        parse_time("revisions_dateTime").alias("revised_at"),
        F.col("revisions_callOperator").alias("operator"),
        F.expr(
            f"stack({len(LOGGED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)"
        ),
    ).where("NOT old_value <=> new_value")


def operator_activity(current_revisions: DataFrame) -> DataFrame:
    """Summarize each operator's monthly workload, reversals and rating changes."""
    rating_change = rating_from_text("revisions_history_rating_new") - rating_from_text(
        "revisions_history_rating_old"
    )
    is_reversal = F.expr(
        "revisions_history_reversed_new = 'true' AND NOT revisions_history_reversed_old <=> 'true'"
    )
    return current_revisions.groupBy(
        label("revisions_callOperator").alias("operator"),
        truncate_to_utc_date("month", parse_time("revisions_dateTime")).alias("month"),
    ).agg(
        F.count("*").alias("n_revisions"),
        F.count_distinct("satisfaction_survey_id").alias("n_surveys"),
        F.count_if(is_reversal).alias("n_reversals"),
        F.count(rating_change).alias("n_rerated"),
        F.avg(rating_change).alias("mean_change"),
    )


def compute_rating_recovery(surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count surveys by original rating (the earliest in the revision log) and current rating."""
    rating_revisions = rename_version_key(revisions).select(
        *VERSION_KEY,
        parse_time("revisions_dateTime").alias("revised_at"),
        rating_from_text("revisions_history_rating_old").alias("old"),
    )
    earliest_rating = F.min(
        F.struct(F.col("revised_at").isNull(), "revised_at", "old")
    )["old"]
    original_ratings = (
        rating_revisions.where("old IS NOT NULL")
        .groupBy(*VERSION_KEY)
        .agg(earliest_rating.alias("original"))
    )
    transition_counts = (
        answers(surveys)
        .join(original_ratings, list(VERSION_KEY), "left")
        .groupBy(
            F.coalesce("original", "rating_value").alias("original_rating"),
            F.col("rating_value").alias("current_rating"),
        )
        .agg(
            F.count("*").alias("n_surveys"), F.count_if("reversed").alias("n_reversed")
        )
    )
    original_rating_total = F.sum("n_surveys").over(
        Window.partitionBy("original_rating")
    )
    return transition_counts.withColumn(
        "share", F.col("n_surveys") / original_rating_total
    )


def build_cases(
    surveys: DataFrame, deliveries: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Build one follow-up case per answered survey that has ever had a detractor rating.

    ``opened`` is the answer time, and ``contacted`` is the time of the first revision at or after it.
    """
    detractor_ids = (
        deliveries.where(in_rating_class("detractor")).select("id").distinct()
    )
    detractor_surveys = surveys.where("rating_dateTime IS NOT NULL").join(
        detractor_ids, "id", "left_semi"
    )
    cases = detractor_surveys.select(
        *VERSION_KEY,
        "store_id",
        "rating_value",
        F.col("rating_dateTime").alias("opened"),
    )
    cases = materialize(cases)
    # Use an inner join: Spark cannot split skewed revision partitions on the nullable side of an outer join.
    first_contacts = (
        rename_version_key(revisions)
        .select(*VERSION_KEY, parse_time("revisions_dateTime").alias("revised_at"))
        .join(cases, list(VERSION_KEY))
        .groupBy("id")
        .agg(
            F.min(
                F.when(F.col("revised_at") >= F.col("opened"), F.col("revised_at"))
            ).alias("contacted")
        )
    )
    return cases.drop(*VERSION_COLUMNS).join(first_contacts, "id", "left")


def summarize_follow_up(cases: DataFrame) -> DataFrame:
    """Summarize each store's contacted cases, time to first contact and recovered cases (now rated 7 to 10)."""
    wait_times = cases.select(
        "id",
        "store_id",
        F.col("rating_value").between(7, 10).alias("recovered"),
        F.col("contacted").isNotNull().alias("reached"),
        micros_between("opened", "contacted").alias("wait"),
    )
    ranked = scan_groups(
        wait_times,
        ["store_id", "reached"],
        ["wait", "id"],
        shorter=sum_before(F.lit(1)),
        n=group_size(),
    )
    is_median_row = F.expr("shorter IN ((n - 1) DIV 2, n DIV 2)")
    return ranked.groupBy("store_id").agg(
        F.count("*").alias("n_cases"),
        F.count("wait").alias("n_contacted"),
        F.count_if(F.col("wait") <= micros(timedelta(hours=48))).alias("n_within_48h"),
        (
            F.avg(F.when(is_median_row, F.col("wait"))) / micros(timedelta(hours=1))
        ).alias("median_hours"),
        F.count_if("recovered").alias("n_recovered"),
    )


def compute_daily_backlog(cases: DataFrame) -> DataFrame:
    """Count cases opened, closed and still open at end of day, per store and day, including days with no activity."""
    events = cases.where("store_id IS NOT NULL").select(
        "store_id",
        F.posexplode(F.array(utc_date("opened"), utc_date("contacted"))).alias(
            "closes", "day"
        ),
    )
    active_days = materialize(
        events.where("day IS NOT NULL")
        .groupBy("store_id", F.unix_date("day").alias("busy"))
        .agg(
            F.count_if(F.col("closes") == 0).alias("n_opened"),
            F.count_if(F.col("closes") == 1).alias("n_closed"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("busy")
    intervals = active_days.withColumns(
        {
            "n_open": F.sum(F.col("n_opened") - F.col("n_closed")).over(store_window),
            "next_busy": F.lead("busy").over(store_window),
        }
    ).withColumn(
        "until",
        F.coalesce(F.col("next_busy") - 1, active_days.agg(F.max("busy")).scalar()),
    )
    active_day_flag = (F.col("day") == F.col("busy")).cast("int")
    return intervals.withColumn("day", F.explode(F.sequence("busy", "until"))).select(
        "store_id",
        F.date_from_unix_date("day").alias("day"),
        (F.col("n_opened") * active_day_flag).alias("n_opened"),
        (F.col("n_closed") * active_day_flag).alias("n_closed"),
        "n_open",
    )


def build_call_list(surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """List each store's unhandled detractors with a customer ID and a comment, lowest rating then oldest first."""
    pending = surveys.where(
        in_rating_class("detractor")
        & F.col("customer_id").isNotNull()
        & has_text("rating_comment")
        & ~F.col("reversed").eqNullSafe(True)
    ).join(
        rename_version_key(revisions).select(*VERSION_KEY).distinct(),
        list(VERSION_KEY),
        "left_anti",
    )
    return scan_groups(
        pending.select(
            "id",
            "store_id",
            "customer_id",
            "rating_value",
            "rating_dateTime",
            "rating_comment",
        ),
        ["store_id"],
        ["rating_value", F.asc_nulls_last("rating_dateTime"), "id"],
        queue_position=row_number(),
    )
