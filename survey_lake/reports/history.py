"""Historical reports: survey versions, snapshot diffs and score restatements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.ratings import in_rating_class, is_valid_rating, score
from survey_lake.functions.times import truncate_to_utc_date
from survey_lake.model import VERSION_COLUMNS
from survey_lake.operators.ordered import (
    group_size,
    previous_value,
    scan_groups,
    sum_before,
)
from survey_lake.operators.versions import deduplicate_by_key, get_precedence_columns


def build_survey_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per survey update, holding its validity period and values."""
    tracked_columns = ["rating_value", "reversed", "rating_comment"]
    versions = (
        deliveries.dropna(subset=["id", "rating_lastUpdate"])
        .groupBy("id", F.col("rating_lastUpdate").alias("valid_from"))
        .agg(
            F.min("datalog").alias("first_seen"),
            F.max("datalog").alias("last_seen"),
            F.max(F.struct(*get_precedence_columns(deliveries))).alias("winner"),
        )
        .select(
            "id",
            "valid_from",
            "first_seen",
            "last_seen",
            *[f"winner.{name}" for name in tracked_columns],
        )
    )
    periods = scan_groups(
        versions,
        ["id"],
        [F.desc("valid_from")],
        valid_to=previous_value("valid_from"),
        newer=sum_before(F.lit(1)),
        total=group_size(),
    )
    version_no = (F.col("total") - F.col("newer")).cast("int").alias("version_no")
    return periods.select(
        "id",
        "valid_from",
        "valid_to",
        version_no,
        "first_seen",
        "last_seen",
        *tracked_columns,
    )


def diff_snapshots(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Return the surveys inserted or updated since ``as_of``, ignoring unchanged redeliveries.

    Both snapshots are computed in a single pass over the deliveries.
    """
    delivery = F.struct(*get_precedence_columns(deliveries))
    snapshots = (
        deliveries.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("datalog") < as_of, delivery)).alias("old"),
            F.max(delivery).alias("new"),
        )
    )
    changed_columns_sql = ", ".join(
        f"IF(old.`{name}` <=> new.`{name}`, NULL, '{name}')"
        for name in deliveries.columns
        if name not in ("id", "datalog")
    )
    is_inserted = F.col("old").isNull()
    return snapshots.select(
        "id",
        F.when(is_inserted, "inserted").otherwise("updated").alias("change"),
        F.when(~is_inserted, F.expr(f"concat_ws(',', {changed_columns_sql})")).alias(
            "changed_columns"
        ),
        F.col("old.rating_value").alias("old_rating"),
        F.col("new.rating_value").alias("new_rating"),
    ).where("NOT changed_columns <=> ''")


def compute_score_restatements(deliveries: DataFrame) -> DataFrame:
    """Compute each month's score as of the end of every month with deliveries.

    To avoid rebuilding a snapshot per month, each change to a survey's current version emits a -1 delta
    for the old version and a +1 delta for the new one. The deltas are then accumulated across months.
    """
    dated_deliveries = deliveries.where("datalog IS NOT NULL").withColumn(
        "month", truncate_to_utc_date("month", "datalog")
    )
    delivery_months = [
        row.month
        for row in dated_deliveries.select(F.unix_date("month").alias("month"))
        .distinct()
        .collect()
    ]

    monthly_versions = deduplicate_by_key(
        dated_deliveries.where("id IS NOT NULL"),
        ["id", "month"],
        get_precedence_columns(deliveries),
    )
    delivery = F.struct(
        *VERSION_COLUMNS,
        truncate_to_utc_date("month", "rating_dateTime").alias("answer_month"),
        "rating_value",
    )
    prior_months_window = (
        Window.partitionBy("id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_changes = monthly_versions.select(
        "month",
        delivery.alias("new"),
        F.max(delivery).over(prior_months_window).alias("old"),
    ).where("old IS NULL OR new > old")

    def make_delta(version: str, sign: int) -> Column:
        return F.struct(
            F.lit(sign).alias("sign"),
            f"{version}.answer_month",
            f"{version}.rating_value",
        )

    deltas = version_changes.select(
        "month", F.inline(F.array(make_delta("new", 1), make_delta("old", -1)))
    )
    count_conditions = {
        "n_answers": is_valid_rating(),
        "n_promoters": in_rating_class("promoter"),
        "n_detractors": in_rating_class("detractor"),
    }
    monthly_deltas = (
        deltas.where(is_valid_rating() & F.col("answer_month").isNotNull())
        .groupBy("month", "answer_month")
        .agg(
            *[
                F.sum(F.col("sign") * condition.cast("int")).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    as_of_months = F.transform(
        F.lit(delivery_months).cast("array<int>"),
        lambda month: F.date_from_unix_date(month),
    )
    return (
        monthly_deltas.withColumn("known_month", F.explode(as_of_months))
        .where("known_month >= month")
        .groupBy("known_month", "answer_month")
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
        .where("n_answers > 0")
        .select("known_month", "answer_month", "n_answers", score().alias("score"))
    )
