"""Exports of the current tables for downstream users and systems."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.text import email_address, pseudonymize
from survey_lake.functions.times import parse_time, utc_date
from survey_lake.model import VERSION_KEY
from survey_lake.operators.versions import rename_version_key
from survey_lake.session import materialize

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def mask_pii(surveys: DataFrame, secret: str) -> DataFrame:
    """Drop names, contact details, tax ids and comments, and pseudonymize the customer id and email."""
    # Pass the secret as a scalar subquery, because a literal would appear in query plans and event logs.
    secret_col = surveys.sparkSession.createDataFrame(
        pa.table({"secret": [secret]})
    ).scalar()
    return surveys.select(
        "id",
        pseudonymize(F.col("customer_id").cast("string"), secret_col).alias(
            "customer_key"
        ),
        pseudonymize(email_address("customer_email"), secret_col).alias("email_key"),
        "store_id",
        "journey",
        "amount",
        "rating_value",
        utc_date("rating_dateTime").alias("answer_date"),
    )


def export_masked(surveys: DataFrame, secret: str, output_path: str) -> DataFrame:
    """Write the masked surveys as a new Parquet table for analysts, and return that table."""
    return materialize(mask_pii(surveys, secret), output_path)


def with_revision_logs(surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each survey with its revisions in a time-ordered ``log`` array. ``revisions`` must be deduplicated."""
    log_entry = F.struct(
        parse_time("revisions_dateTime").alias("revised_at"),
        F.col("revisions_callOperator").alias("operator"),
        F.col("revisions_history_rating_old").alias("rating_old"),
        F.col("revisions_history_rating_new").alias("rating_new"),
    )
    # collect_list is safe here: each log arrived as an array in a single document, so it fits in one row.
    logs = (
        rename_version_key(revisions)
        .groupBy(*VERSION_KEY)
        .agg(F.sort_array(F.collect_list(log_entry)).alias("log"))
    )
    log = F.coalesce("log", F.array())
    return surveys.join(logs, list(VERSION_KEY), "left").select(
        "id",
        "store_id",
        "rating_value",
        F.size(log).cast("bigint").alias("n_revisions"),
        log.alias("log"),
    )


def export_survey_logs(
    surveys: DataFrame, revisions: DataFrame, output_path: str
) -> DataFrame:
    """Write one nested JSON document per survey to a new directory for case handling, and return the documents."""
    documents = with_revision_logs(surveys, revisions)
    documents.write.options(**_JSON_TIMESTAMP_OPTIONS).json(output_path)
    return (
        surveys.sparkSession.read.schema(documents.schema)
        .options(**_JSON_TIMESTAMP_OPTIONS)
        .json(output_path)
    )
