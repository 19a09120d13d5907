"""Classification of free-text comments by type and motive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.text import has_text, label, terms
from survey_lake.functions.times import parse_time
from survey_lake.model import VERSION_KEY
from survey_lake.models import held_out
from survey_lake.operators.naive_bayes import predict_top_labels
from survey_lake.operators.versions import rename_version_key
from survey_lake.reports.motives import extract_cited_motives
from survey_lake.session import materialize


def predict_comment_types(surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each comment's latest operator-assigned type and the type ``predicted`` from its text."""
    operator_labels = rename_version_key(revisions).select(
        *VERSION_KEY,
        parse_time("revisions_dateTime").alias("revised_at"),
        label("revisions_history_commentType_new").alias("label"),
    )
    latest_labels = (
        operator_labels.where("label IS NOT NULL")
        .groupBy(*VERSION_KEY)
        .agg(F.max(F.struct("revised_at", "label"))["label"].alias("label"))
    )
    comments = materialize(
        surveys.where(has_text("rating_comment"))
        .select(*VERSION_KEY, terms("rating_comment").alias("terms"))
        .join(latest_labels, list(VERSION_KEY), "left")
        .select("id", held_out().alias("held_out"), "label", "terms")
    )
    train_df = comments.where("label IS NOT NULL AND NOT held_out").select(
        "terms", F.array("label").alias("labels")
    )
    predictions = predict_top_labels(comments, train_df, limit=1).select(
        "id", F.col("label").alias("predicted")
    )
    return comments.drop("terms").join(predictions, "id", "left")


def suggest_motives(documents: DataFrame, limit: int = 3) -> DataFrame:
    """Predict each comment's most likely negative motives, using customer-selected motives as training labels."""
    comments = materialize(
        extract_cited_motives(documents, "rating.comment AS comment")
        .where(has_text("comment"))
        .select(
            "id", terms("comment").alias("terms"), F.col("negative").alias("labels")
        )
    )
    suggestions = predict_top_labels(comments, comments.where(~held_out()), limit)
    return suggestions.select(
        "id", "rank", held_out().alias("held_out"), F.col("label").alias("motive")
    )
