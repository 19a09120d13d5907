"""Data quality checks on deliveries: batch contents, missing batches and version conflicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.ratings import is_valid_rating
from survey_lake.functions.times import utc_date
from survey_lake.model import VERSION_KEY
from survey_lake.operators.joins import join_on
from survey_lake.operators.ordered import max_before, scan_groups
from survey_lake.operators.versions import get_latest_version_keys


def find_version_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find version keys delivered with conflicting content, where only the tie-breaker decides which row is kept."""
    deliveries_with_id = deliveries.where("id IS NOT NULL")
    # Most versions are delivered once, so find duplicates by key first to avoid comparing every full row.
    duplicate_keys = deliveries_with_id.groupBy(*VERSION_KEY).count().where("count > 1")
    candidates = join_on(deliveries_with_id, duplicate_keys, VERSION_KEY, "left_semi")
    variants = candidates.groupBy(*deliveries.columns).agg(F.count("*").alias("copies"))
    # A column differs if it has multiple values, or is null in some variants but not all.
    diff_exprs = [
        f"IF(min(`{name}`) != max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
        for name in deliveries.columns
        if name not in VERSION_KEY
    ]
    conflicts = variants.groupBy(*VERSION_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.expr(f"concat_ws(',', {', '.join(diff_exprs)})").alias("differing"),
    )
    latest_keys = get_latest_version_keys(deliveries_with_id).withColumn(
        "is_current", F.lit(True)
    )
    return join_on(
        conflicts.where("n_variants > 1"), latest_keys, VERSION_KEY, "left"
    ).fillna({"is_current": False})


def count_delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    """Count the new, edited, refetched and stale surveys in each batch."""
    survey_batches = (
        deliveries.dropna(subset=["id", "datalog"])
        .groupBy("id", "datalog")
        .agg(F.count("*").alias("n_rows"), F.max("rating_lastUpdate").alias("updated"))
    )
    # Wrap in a struct so a null update time sorts first, equals itself, and is distinct from having no earlier batch.
    update_time = F.struct("updated")
    with_previous_max = scan_groups(
        survey_batches, ["id"], ["datalog"], known=max_before(update_time)
    )
    previous_max = F.col("known")
    return with_previous_max.groupBy("datalog").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(previous_max.isNull()).alias("n_new"),
        F.count_if(update_time > previous_max).alias("n_edited"),
        F.count_if(update_time == previous_max).alias("n_refetched"),
        F.count_if(update_time < previous_max).alias("n_stale"),
    )


def batch_gaps(deliveries: DataFrame) -> DataFrame:
    """Find date ranges with no batch, along with the row counts of the days before and after each gap."""
    daily_counts = (
        deliveries.where("datalog IS NOT NULL")
        .groupBy(utc_date("datalog").alias("day"))
        .count()
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    day_window = Window.orderBy("day")
    next_day = F.lead("day").over(day_window)
    gaps = daily_counts.select(
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, "day") - 1).alias("n_days"),
        F.col("count").alias("n_rows_before"),
        F.lead("count").over(day_window).alias("n_rows_after"),
    )
    return gaps.where("n_days > 0")


def compute_lookback_coverage(deliveries: DataFrame) -> DataFrame:
    """Compute the distribution of survey updates by days since purchase, to help size the ingest lookback window."""
    versions = (
        deliveries.dropna(subset=["id", "rating_lastUpdate", "timestamp"])
        .groupBy("id", "rating_lastUpdate")
        .agg(F.min("timestamp").alias("purchased"))
    )
    age_days = F.greatest(
        F.datediff(utc_date("rating_lastUpdate"), utc_date("purchased")), F.lit(0)
    )
    # The windows below stay small: each survey, and then the whole table, has at most one row per calendar day.
    survey_ages = versions.groupBy("id", age_days.alias("age_days")).agg(
        F.count("*").alias("n_versions")
    )
    survey_ages = survey_ages.withColumn(
        "is_last", F.col("age_days") == F.max("age_days").over(Window.partitionBy("id"))
    )
    age_counts = survey_ages.groupBy("age_days").agg(
        F.sum("n_versions").alias("n_versions"), F.count_if("is_last").alias("n_last")
    )

    cumulative_window = Window.orderBy("age_days")
    global_window = Window.partitionBy()
    return age_counts.select(
        "age_days",
        "n_versions",
        (
            F.sum("n_versions").over(cumulative_window)
            / F.sum("n_versions").over(global_window)
        ).alias("covered_share"),
        (
            F.sum("n_last").over(global_window)
            - F.sum("n_last").over(cumulative_window)
        ).alias("n_surveys_missed"),
    )


def find_duplicate_transactions(surveys: DataFrame) -> DataFrame:
    """Find purchases that were surveyed more than once and are therefore double-counted in scores."""
    answer_order = F.struct(F.col("rating_dateTime").isNull(), "rating_dateTime", "id")
    rating = F.when(is_valid_rating(), F.col("rating_value"))
    purchases = (
        surveys.where("transactionId IS NOT NULL")
        .groupBy("transactionId")
        .agg(
            F.count("*").alias("n_surveys"),
            F.min(answer_order)["id"].alias("first_id"),
            F.min(rating).alias("min_rating"),
            F.max(rating).alias("max_rating"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    return purchases.where("n_surveys > 1")
