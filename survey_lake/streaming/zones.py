"""Streaming jobs that incrementally update the landing, raw and current zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from survey_lake.lake import Lake
from survey_lake.model import RESPONSES_SCHEMA
from survey_lake.operators.fetch_windows import parse_cursor_date
from survey_lake.operators.flatten import flatten_lines
from survey_lake.operators.joins import join_on
from survey_lake.operators.paging import DAY, PAGE
from survey_lake.operators.versions import deduplicate_by_key
from survey_lake.plans.ingest import IngestPolicy, ingest, build_runs
from survey_lake.plans.merge import merge
from survey_lake.sources.api import ApiSource, RecordedApi
from survey_lake.sources.landing import UNLIMITED_FILE_AGE_OPTIONS, stream_lines
from survey_lake.sources.store import TableChange, TableStore, TableSpec
from survey_lake.streaming.runner import stream_to_store, start

# Ingest up to today, but stop before the first incomplete day and retry it on the next run.
STREAMING_POLICY = IngestPolicy(span_days=None, whole_window=False)

_RESPONSE_KEY = (*PAGE, "attempt", "response_id")


def poll_api(
    lake: Lake,
    api: ApiSource,
    every: timedelta,
    policy: IngestPolicy = STREAMING_POLICY,
) -> StreamingQuery:
    """Poll the API for every feed that has a cursor. The cursors track progress and are saved after landing.

    Every poll re-ingests the cursor date, so poll no more often than the data is needed.
    """

    def poll(batch_df: DataFrame, batch_id: int) -> None:
        ingest(
            lake, api, build_runs(lake.cursors.read(), F.lit(datetime.now(UTC))), policy
        )

    rate_stream = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(rate_stream, poll, lake.path("progress/poll"), every)


def open_days(lake: Lake) -> TableStore:
    """Return the store that buffers ``responses`` for days that their feed's cursor has not passed yet."""
    return TableStore(
        lake.spark,
        lake.path("open_days"),
        {"responses": TableSpec(RESPONSES_SCHEMA, DAY)},
        max_layers=4,
    )


def stream_responses_to_landing(
    lake: Lake,
    input_dir: str,
    every: timedelta | None = None,
    as_of: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest API responses that arrive as Parquet files in ``input_dir`` into the landing zone.

    Each micro-batch runs ingestion for the feeds it contains, using its responses plus those buffered in
    ``open_days``. A day's pages may therefore span batches and days may arrive out of order, yet each file is
    read only once and can be deleted after its batch completes. Responses are deduplicated, and late ones for
    days before the cursor are dropped. ``as_of`` pins ``today`` for each ``feed_id``, for historical replays.
    """
    store = open_days(lake)

    def build_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        runs = build_runs(
            batch_df.select("feed_id").distinct(), F.lit(datetime.now(UTC))
        )
        if as_of is not None:
            runs = runs.drop("today").join(
                as_of.select("feed_id", "today"), "feed_id", "left"
            )
        runs = store.stage("runs", runs)
        buffered_df = store.read_or_empty("responses").join(
            runs, "feed_id", "left_semi"
        )
        deduped_df = deduplicate_by_key(batch_df, _RESPONSE_KEY, ["status", "body"])
        new_df = store.stage(
            "new",
            join_on(
                deduped_df,
                buffered_df.select(*_RESPONSE_KEY),
                _RESPONSE_KEY,
                "left_anti",
            ),
        )
        ingest(
            lake, RecordedApi(buffered_df.unionByName(new_df)), runs, STREAMING_POLICY
        )

        cursors = lake.cursors.read().select(
            F.col("feed_id").alias("followed"), parse_cursor_date().alias("cursor")
        )
        is_before_cursor = F.expr("feed_id = followed AND day < cursor")
        closed_days = (
            buffered_df.select(*DAY)
            .join(cursors, is_before_cursor, "left_semi")
            .distinct()
        )
        return {
            "responses": TableChange(
                new_df.join(cursors, is_before_cursor, "left_anti"), closed_days
            )
        }

    stream = (
        lake.spark.readStream.schema(RESPONSES_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(input_dir)
    )
    return stream_to_store(stream, store, build_changes, every, staged=False)


def extend_raw(lake: Lake, every: timedelta | None = None) -> StreamingQuery:
    """Append each newly landed document to both raw tables exactly once.

    This replaces the batch normalize job and reprocesses from the first landed file. If normalize runs
    again, the stream fails until the raw zone's ``progress`` checkpoint directory is deleted.
    """

    def build_changes(lines: DataFrame) -> dict[str, TableChange]:
        return {
            name: TableChange(df)
            for name, df in lake.retractions.applied_to(*flatten_lines(lines)).items()
        }

    return stream_to_store(
        stream_lines(lake.spark, lake.landing),
        lake.raw,
        build_changes,
        every,
        staged=False,
    )


def refresh_current(lake: Lake, every: timedelta | None = None) -> StreamingQuery:
    """Merge newly landed documents into both current tables. The merge is idempotent, so replays are safe."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        merge(lake.current, **lake.retractions.applied_to(*flatten_lines(lines)))

    return start(
        stream_lines(lake.spark, lake.landing),
        process_batch,
        lake.path("progress/refresh"),
        every,
    )
