"""Store reports: name history, answer coverage, burst detection and audit sampling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.ratings import is_valid_rating, rating_class
from survey_lake.functions.text import email_address, has_text, label, phone_digits
from survey_lake.functions.times import truncate_to_utc_date
from survey_lake.operators.joins import join_on
from survey_lake.operators.ordered import (
    group_size,
    previous_value,
    scan_groups,
    sum_before,
    top_n_per_group,
)
from survey_lake.operators.sessions import with_session_start
from survey_lake.reports.scores import answers
from survey_lake.session import materialize


def build_name_history(surveys: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names, ignoring differences in case and spacing.

    Each period covers a store's consecutive surveys with the same name.
    """
    store_names = surveys.select(
        "store_id", "rating_dateTime", "id", label("store_name").alias("name")
    ).dropna()
    with_previous_name = scan_groups(
        store_names,
        ["store_id"],
        ["rating_dateTime", "id"],
        old_name=previous_value("name"),
        start=sum_before(F.lit(1)),
        store_surveys=group_size(),
    )
    period_starts = with_previous_name.where("NOT name <=> old_name").select(
        "store_id",
        "name",
        F.col("rating_dateTime").alias("valid_from"),
        "start",
        "store_surveys",
    )
    name_periods = scan_groups(
        period_starts,
        ["store_id"],
        [F.desc("start")],
        valid_to=previous_value("valid_from"),
        end=previous_value("start"),
        newer=sum_before(F.lit(1)),
        periods=group_size(),
    )
    return name_periods.select(
        "store_id",
        (F.col("periods") - F.col("newer")).cast("int").alias("period_no"),
        "name",
        "valid_from",
        "valid_to",
        (F.coalesce("end", "store_surveys") - F.col("start")).alias("n_surveys"),
    )


def compute_answer_coverage(surveys: DataFrame) -> DataFrame:
    """Compute answer, comment and contact detail coverage per store and purchase month.

    ``commented_share`` (has a comment) and ``reachable_share`` (has an email address or phone number)
    are relative to valid answers rather than all surveys.
    """
    contact = F.coalesce(
        email_address("customer_email"), phone_digits("customer_phone")
    )
    n_answers = F.count_if(is_valid_rating())
    return surveys.groupBy(
        "store_id", truncate_to_utc_date("month", "timestamp").alias("month")
    ).agg(
        F.count("*").alias("n_surveys"),
        F.count_if(F.col("rating_value").isNull()).alias("n_unrated"),
        F.count_if(~is_valid_rating()).alias("n_off_scale"),
        n_answers.alias("n_answers"),
        (n_answers / F.count("*")).alias("answered_share"),
        F.try_divide(
            F.count_if(is_valid_rating() & has_text("rating_comment")), n_answers
        ).alias("commented_share"),
        F.try_divide(
            F.count_if(is_valid_rating() & contact.isNotNull()), n_answers
        ).alias("reachable_share"),
    )


def detect_answer_bursts(
    surveys: DataFrame, gap: timedelta = timedelta(minutes=10), min_answers: int = 3
) -> DataFrame:
    """Sessionize each employee's answers to find bursts, which suggest staff are filling in surveys themselves."""
    rated = answers(surveys, "employee_id", "rating_dateTime")
    rated = materialize(
        rated.select("employee_id", "rating_dateTime", "rating_value", "customer_id")
    )
    sessions = (
        with_session_start(rated, ["employee_id"], "rating_dateTime", gap)
        .groupBy("employee_id", "started_at")
        .agg(
            F.max("rating_dateTime").alias("ended_at"),
            F.count("*").alias("n_answers"),
            F.count_if(F.col("rating_value") == 10).alias("n_tens"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    return sessions.where(F.col("n_answers") >= min_answers)


def draw_stratified_sample(
    surveys: DataFrame, per_stratum: int = 5, seed: str = "audit"
) -> DataFrame:
    """Draw a deterministic sample of answers, stratified by store and rating class, with sampling weights.

    The selection order depends only on the seed and the survey ID.
    """
    stratum_keys = ["store_id", "rating_class"]
    rated = answers(surveys).withColumn("rating_class", rating_class())
    rated = materialize(
        rated.select("id", *stratum_keys, "rating_value", "rating_comment")
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sampled = top_n_per_group(
        rated.withColumn("ticket", sample_hash), stratum_keys, ["ticket"], per_stratum
    ).select(*rated.columns)
    weights = rated.groupBy(*stratum_keys).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_stratum))).alias("weight")
    )
    return join_on(sampled, weights, stratum_keys)
