"""Data quality checks on revision logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import utc_date
from survey_lake.model import VERSION_KEY
from survey_lake.operators.versions import (
    rename_version_key,
    current_documents,
    get_latest_version_keys,
)


def reconcile(deliveries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count, per batch date, the raw revisions that curation keeps and those it drops for each reason."""
    revisions = rename_version_key(revisions)
    revision_counts = (
        revisions.groupBy(*revisions.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*VERSION_KEY)
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct"))
    )
    delivered_keys = (
        deliveries.select(*VERSION_KEY).distinct().withColumn("delivered", F.lit(True))
    )
    latest_keys = get_latest_version_keys(deliveries).withColumn("won", F.lit(True))
    status = (
        F.when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in VERSION_KEY)), "null_key"
        )
        .when(F.col("delivered").isNull(), "orphan")
        .when(F.col("won").isNull(), "superseded")
        .otherwise("current")
    )
    joined_df = revision_counts.join(delivered_keys, list(VERSION_KEY), "left").join(
        latest_keys, list(VERSION_KEY), "left"
    )

    def sum_for_status(status_name: str, row_count: Column) -> Column:
        return F.sum(F.when(F.col("fate") == status_name, row_count).otherwise(0))

    return (
        joined_df.withColumn("fate", status)
        .groupBy(utc_date("datalog").alias("batch_date"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                sum_for_status(name, F.col("n_rows")).alias(f"n_{name}")
                for name in ("null_key", "orphan", "superseded")
            ],
            sum_for_status("current", F.col("n_rows") - F.col("n_distinct")).alias(
                "n_duplicate"
            ),
            sum_for_status("current", F.col("n_distinct")).alias("n_kept"),
        )
    )


def find_chain_breaks(documents: DataFrame) -> DataFrame:
    """Find rating changes that do not match the next change (``gap``) or the survey's current rating (``final``).

    Either indicates missing revisions. Duplicates of an earlier revision are skipped.
    """
    # Reduce each revision log to its rating changes before the shuffle.
    changes_sql = """
        filter(
            transform(revisions, (element, index) -> named_struct(
                'position', index + 1,
                'old', element.history.rating.old,
                'new', element.history.rating.new,
                'repeated', array_position(revisions, element) <= index)),
            change -> change.new IS NOT NULL AND NOT change.repeated) AS changes"""
    current_df = current_documents(
        documents, changes_sql, "CAST(rating.value AS STRING) AS rating"
    )

    def compare_with_next(change: Column, index: Column) -> Column:
        next_change = F.get("changes", index + 1)
        return F.struct(
            F.coalesce(next_change["position"], change["position"]).alias("position"),
            F.when(next_change.isNull(), "final").otherwise("gap").alias("kind"),
            change["new"].alias("expected"),
            F.when(next_change.isNull(), F.col("rating"))
            .otherwise(next_change["old"])
            .alias("found"),
        )

    return current_df.select(
        "id", F.inline(F.transform("changes", compare_with_next))
    ).where("NOT expected <=> found")
