"""Queries that replay each streaming job over the tables in a directory.

The input is split into micro-batches. After each one is written, the job starts, processes the available
data and stops, so every run but the first resumes from a checkpoint. Results are read from the job's tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from survey_lake.functions.times import parse_date
from survey_lake.lake import Lake
from survey_lake.model import LONG, TEXT, VERSION_KEY, struct
from survey_lake.operators.flatten import parse_lines
from survey_lake.operators.versions import count_rows_per_version
from survey_lake.plans.replay import create_lake_with_cursors
from survey_lake.session import run_concurrently, new_scratch_path
from survey_lake.sources.files import make_folder
from survey_lake.sources.landing import DAY_FIELD, FEED_FIELD, append_lines, read_lines
from survey_lake.sources.store import TableStore
from survey_lake.sources.tables import open_tables
from survey_lake.streaming import monitors, zones

NUM_MICRO_BATCHES = 3


def _split_into_micro_batches(rows: DataFrame, *together: str) -> list[DataFrame]:
    """Hash-partition the rows into micro-batches. Rows with equal ``together`` columns share a batch."""
    bucket = F.width_bucket(
        F.hash(*together or rows.columns),
        F.lit(-(2**31)),
        F.lit(2**31),
        NUM_MICRO_BATCHES,
    )
    return [rows.where(bucket == index) for index in range(1, NUM_MICRO_BATCHES + 1)]


def _replay_landing(
    spark: SparkSession, data_dir: str, start_job: Callable[[Lake], StreamingQuery]
) -> Lake:
    lake = Lake.scratch(spark)
    for lines in _split_into_micro_batches(
        open_tables(spark, data_dir).landing_lines(), "file_name"
    ):
        append_lines(lines, lake.landing)
        start_job(lake).awaitTermination()
    return lake


def _replay_tables(
    create_store: Callable[[SparkSession, str], TableStore],
    start_job: Callable[..., StreamingQuery],
    *tables: DataFrame,
) -> TableStore:
    spark = tables[0].sparkSession
    scratch_dir = new_scratch_path(spark, "monitor")
    store = create_store(spark, f"{scratch_dir}/store")
    input_dirs = [f"{scratch_dir}/inbox-{index}" for index in range(len(tables))]
    for path in input_dirs:
        make_folder(spark, path)
    streams = [
        spark.readStream.schema(df.schema).parquet(path)
        for df, path in zip(tables, input_dirs)
    ]
    for batches in zip(*map(_split_into_micro_batches, tables)):
        run_concurrently(
            spark,
            *[
                partial(df.write.parquet, path, "append")
                for df, path in zip(batches, input_dirs)
            ],
        )
        start_job(*streams, store).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions landed per feed and day when each feed's days arrive out of order."""
    lake, api, runs = create_lake_with_cursors(open_tables(spark, data_dir))
    input_dir = lake.path("inbox")
    for responses in _split_into_micro_batches(api.recording, "feed_id", "day"):
        responses.write.parquet(input_dir, "append")
        zones.stream_responses_to_landing(
            lake, input_dir, as_of=runs
        ).awaitTermination()

    schema = struct(
        **{FEED_FIELD: LONG, DAY_FIELD: TEXT}, id=LONG, rating=struct(lastUpdate=TEXT)
    )
    landed_df = parse_lines(read_lines(spark, lake.landing), schema)
    return landed_df.select(
        F.col(FEED_FIELD).alias("feed_id"),
        parse_date(DAY_FIELD).alias("day"),
        "id",
        F.col("rating.lastUpdate").alias("last_update"),
    ).distinct()


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into both raw tables and return the row counts per version key."""
    return count_rows_per_version(
        **_replay_landing(spark, data_dir, zones.extend_raw).raw.read_all()
    )


def stream_refresh_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current surveys, merged incrementally from the landed lines."""
    return _replay_landing(spark, data_dir, zones.refresh_current).current.read(
        "surveys"
    )


def stream_refresh_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current revisions, merged incrementally from the landed lines."""
    return _replay_landing(spark, data_dir, zones.refresh_current).current.read(
        "revisions"
    )


def stream_daily_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score per store and business day after all deliveries are processed."""
    deliveries = open_tables(spark, data_dir).raw_surveys()
    return _replay_tables(
        monitors.score_store, monitors.keep_daily_score, deliveries
    ).read("scores")


def stream_detractor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log, with one row per survey, store and detractor rating."""
    deliveries = (
        open_tables(spark, data_dir)
        .raw_surveys()
        .select("id", "store_id", "rating_value")
    )
    return _replay_tables(
        monitors.alert_store, monitors.keep_detractor_alerts, deliveries
    ).read("alerts")


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveys and detractor ratings per channel in 24-hour windows that slide every 6 hours."""
    deliveries = (
        open_tables(spark, data_dir)
        .raw_surveys()
        .select("id", "rating_dateTime", "rating_source", "rating_value")
    )
    return _replay_tables(
        monitors.channel_store, monitors.keep_channel_windows, deliveries
    ).read("windows")


def stream_version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision with the store and rating of its version, using a stream-stream join."""
    tables = open_tables(spark, data_dir)
    deliveries = tables.raw_surveys().select(*VERSION_KEY, "store_id", "rating_value")
    store = _replay_tables(
        monitors.match_store,
        monitors.keep_version_matches,
        deliveries,
        tables.raw_revisions(),
    )
    return store.read("matches")


def stream_operator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each operator's actions, starting a new session after a gap of more than 30 minutes."""
    revisions = open_tables(spark, data_dir).raw_revisions()
    actions = revisions.select(
        "satisfaction_survey_id", "revisions_callOperator", "revisions_dateTime"
    )
    return _replay_tables(
        monitors.session_store, monitors.keep_operator_sessions, actions
    ).read("sessions")
