"""Quarantine: isolate invalid landed lines that would corrupt the current tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.json_text import parse_json_lenient
from survey_lake.functions.ratings import is_valid_rating
from survey_lake.functions.text import has_text
from survey_lake.functions.times import parse_time
from survey_lake.model import DOCUMENT_SCHEMA, TEXT, prune_schema, struct
from survey_lake.session import materialize, run_concurrently


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's survey ``id`` and its ``verdict``: ``ok``, or the first validation error."""
    validation_schema = prune_schema(
        DOCUMENT_SCHEMA, ["id", "datalog", "rating.lastUpdate", "rating.value"]
    )
    rating_value = F.col("document.rating.value")
    # Parsing as a string preserves a value of the wrong type, which distinguishes it from a missing value.
    has_raw_value = parse_json_lenient("line", struct(rating=struct(value=TEXT)))[
        "rating"
    ]["value"].isNotNull()
    validation_status = (
        F.when(~has_text("line"), "blank")
        .when(F.col("document").isNull(), "broken")
        .when(F.col("document.id").isNull(), "no_id")
        .when(parse_time("document.datalog").isNull(), "no_datalog")
        .when(parse_time("document.rating.lastUpdate").isNull(), "no_update_time")
        .when(
            F.when(rating_value.isNull(), has_raw_value).otherwise(
                ~is_valid_rating(rating_value)
            ),
            "bad_rating",
        )
        .otherwise("ok")
    )
    parsed = lines.withColumn("document", parse_json_lenient("line", validation_schema))
    return parsed.select(
        *lines.columns, "document.id", validation_status.alias("verdict")
    )


def quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write each line to exactly one of two new directories, and return the validation results.

    Valid lines are written unchanged to ``clean_path`` in the landing format. Invalid lines are written
    to ``quarantine_path`` as Parquet, with their text, source file and rejection reason.
    """
    validated = materialize(validate_lines(lines))
    valid_lines = validated.where("verdict = 'ok'").select("line")
    invalid_lines = validated.where("verdict != 'ok'")
    run_concurrently(
        lines.sparkSession,
        partial(valid_lines.write.text, clean_path, lineSep="\n"),
        partial(invalid_lines.write.parquet, quarantine_path),
    )
    return validated.drop("line")
