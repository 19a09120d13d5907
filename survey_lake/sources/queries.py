"""Named queries that exercise each source and sink against the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from survey_lake.functions.json_text import parse_json_lenient
from survey_lake.functions.times import business_date, format_date, parse_time
from survey_lake.lake import Lake
from survey_lake.model import DOCUMENT_SCHEMA, LONG, TEXT, prune_schema, struct
from survey_lake.operators import paging, selection
from survey_lake.operators.fetch_windows import parse_cursor_date, with_next_window
from survey_lake.operators.flatten import parse_lines
from survey_lake.session import new_scratch_path
from survey_lake.sources import landing
from survey_lake.sources.api import scan
from survey_lake.sources.tables import open_tables


def api_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every day whose pagination completes, with each record's page and position."""
    records_df = scan(
        open_tables(spark, data_dir).api_pages(), new_scratch_path(spark, "scan")
    ).records
    record_schema = prune_schema(
        DOCUMENT_SCHEMA,
        ["id", "amount", "rating.value", "rating.comment", "rating.lastUpdate"],
    )
    return records_df.withColumn(
        "record", parse_json_lenient("record", record_schema)
    ).select(
        *paging.PAGE,
        "position",
        "record.id",
        "record.amount",
        F.col("record.rating.value").alias("rating_value"),
        F.col("record.rating.comment").alias("comment"),
        F.col("record.rating.lastUpdate").alias("last_update"),
    )


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and records per page, day and feed, with a grand total."""
    return paging.compute_page_counts(open_tables(spark, data_dir).api_pages())


def json_unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses that contain a list of objects into one raw JSON string per record."""
    successful_df = open_tables(spark, data_dir).api_pages().where("status = 200")
    return paging.explode_records(
        successful_df.where(paging.count_records("body") > 0).select(
            "response_id", *paging.PAGE, "body"
        )
    )


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each feed's run timestamp to its API records, serialize them to landing lines and parse them back."""
    tables = open_tables(spark, data_dir)
    run_times_df = tables.feed_cursors().select(
        "feed_id", F.col("run_at").alias("datalog")
    )
    records_df = scan(tables.api_pages(), new_scratch_path(spark, "scan")).records.join(
        run_times_df, "feed_id"
    )
    parsed_df = parse_lines(
        landing.stamped_lines(records_df),
        prune_schema(DOCUMENT_SCHEMA, ["id", "datalog"]),
        keep=paging.PAGE,
    )
    return parsed_df.withColumn("datalog", parse_time("datalog"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each nested document to a JSON line in the landing format."""
    lines_df = landing.serialize_documents(
        open_tables(spark, data_dir).survey_docs(), keep=("delivery_id",)
    )
    return lines_df.withColumnRenamed("line", "json")


def json_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exported lines, then the documents, to a landing directory and read all lines back."""
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    landing.append_lines(tables.landing_lines(), lake.landing)
    landing.append_lines(
        landing.serialize_documents(tables.survey_docs().drop("delivery_id")),
        lake.landing,
    )
    return landing.read_lines(spark, lake.landing).select("line")


def json_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank landing line into a nested document using the fixed schema."""
    return parse_lines(open_tables(spark, data_dir).landing_lines(), keep=["line_id"])


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw surveys table as stored."""
    return open_tables(spark, data_dir).raw_surveys()


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw tables with their own deduplicated rows and return the raw revisions."""
    tables = open_tables(spark, data_dir)
    raw_store = Lake.scratch(spark).raw
    raw_store.replace(
        {"surveys": tables.raw_surveys(), "revisions": tables.raw_revisions()}
    )
    raw_store.replace(
        {name: df.distinct() for name, df in raw_store.read_all().items()}
    )
    return raw_store.read("revisions")


def cursor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each feed's cursor text from pipe-delimited files and parse its date."""
    cursor_store = Lake.scratch(spark).cursors
    cursor_store.save(open_tables(spark, data_dir).feed_cursors())
    return cursor_store.read().withColumn("cursor", parse_cursor_date())


def cursor_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each feed's cursor to the end of its next fetch window, if any, and read the cursor files back."""
    feeds_df = open_tables(spark, data_dir).feed_cursors()
    cursor_store = Lake.scratch(spark).cursors
    cursor_store.save(feeds_df)
    windows_df = with_next_window(
        feeds_df.withColumn("today", business_date("run_at"))
    ).where("date_from <= date_to")
    cursor_store.save(windows_df.withColumn("content", format_date("date_to")))
    return cursor_store.read()


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored documents, landing lines and API records, merging their different schemas."""
    tables = open_tables(spark, data_dir)
    evolved_schema = struct(
        id=LONG, datalog=TEXT, channel=TEXT, rating=struct(value=LONG, effort=LONG)
    )
    docs_df = tables.survey_docs().select(
        "delivery_id", "id", "datalog", F.struct("rating.value").alias("rating")
    )
    landing_df = tables.landing_lines().select(
        F.array(parse_json_lenient("line", evolved_schema)).alias("records")
    )
    successful_df = tables.api_pages().where("status = 200")
    api_df = successful_df.select(
        parse_json_lenient("body", struct(records=ArrayType(evolved_schema)))[
            "records"
        ].alias("records")
    )

    def inline_records(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(F.inline(F.array_compact("records")))

    batches = {
        "docs": docs_df,
        "landing": inline_records(landing_df),
        "api": inline_records(api_df),
    }
    return selection.union_batches(
        *[df.withColumn("origin", F.lit(origin)) for origin, df in batches.items()]
    ).select(
        "origin",
        "delivery_id",
        "id",
        "datalog",
        F.col("rating.value").alias("rating_value"),
        "channel",
        F.col("rating.effort").alias("rating_effort"),
    )
