"""The append-only landing zone, which stores every fetched delivery as JSON Lines."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.json_text import encode, append_json_fields
from survey_lake.model import TEXT, struct

# Metadata that ingestion adds to each record alongside datalog: the feed and day it was fetched for.
FEED_FIELD, DAY_FIELD = "_feed_id", "_feed_day"

# By default, a file stream silently skips files copied in with a modification time over a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_TEXT_FILE_SCHEMA = struct(value=TEXT)


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` in the directory, with its ``file_name``."""
    return _select_lines_with_file_name(
        spark.read.schema(_TEXT_FILE_SCHEMA).text(folder, lineSep="\n")
    )


def read_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read the directory's documents with a schema inferred from all of them, for ad hoc exploration.

    Inference takes an extra pass, and a single mismatched value widens the type of its whole column.
    """
    return spark.read.json(folder, lineSep="\n")


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the directory's lines in micro-batches of up to roughly ``max_batch_bytes``."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _select_lines_with_file_name(reader.text(folder, lineSep="\n"))


def append_lines(lines_df: DataFrame, folder: str, *metrics: Column) -> dict[str, int]:
    """Append each ``line`` to the directory without modifying existing files.

    Returns ``n_lines`` and any additional ``metrics``, observed on the input rows of the write tasks.
    """
    observation = Observation()
    observed_df = lines_df.observe(
        observation, F.count("line").alias("n_lines"), *metrics
    )
    observed_df.select("line").write.mode("append").text(folder, lineSep="\n")
    return observation.get


def serialize_documents(
    documents_df: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Serialize nested documents to ``line`` in the landing format. Columns in ``keep`` are passed through instead."""
    document_cols = [name for name in documents_df.columns if name not in keep]
    return documents_df.select(*keep, encode(*document_cols).alias("line"))


def stamped_lines(records_df: DataFrame) -> DataFrame:
    """Convert each fetched ``record`` to a ``line`` that includes its ``datalog``, ``feed_id`` and ``day``."""
    metadata_cols = F.col("feed_id").alias(FEED_FIELD), F.col("day").alias(DAY_FIELD)
    return records_df.withColumn(
        "line", append_json_fields("record", "datalog", *metadata_cols)
    ).drop("record")
