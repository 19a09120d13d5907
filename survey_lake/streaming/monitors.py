"""Live reports over streams of flattened deliveries and revisions.

Each report has one function that defines its table store under a directory, and one that starts the
streaming query that maintains it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from survey_lake.functions.ratings import in_rating_class, is_valid_rating, score
from survey_lake.functions.text import label
from survey_lake.functions.times import (
    business_date,
    parse_time,
    shift_timestamp,
    utc_date,
)
from survey_lake.model import (
    DATE,
    LONG,
    SURVEYS_SCHEMA,
    TEXT,
    TIME,
    VERSION_KEY,
    struct,
)
from survey_lake.operators.joins import join_on
from survey_lake.operators.selection import union_batches
from survey_lake.operators.sessions import with_session_start
from survey_lake.operators.versions import rename_version_key
from survey_lake.plans.merge import compare_with_stored
from survey_lake.sources.layouts import BucketedLayout
from survey_lake.sources.store import TableChange, TableStore, TableSpec
from survey_lake.streaming.runner import (
    increment_counts,
    deduplicate_stream,
    stream_to_store,
)

_COUNT_COLUMNS = ("n_answers", "n_promoters", "n_detractors")
_VERSION_KEY_TYPES = {name: SURVEYS_SCHEMA[name].dataType for name in VERSION_KEY}
_RATING_COLUMN_TYPES = {"store_id": LONG, "rating_value": LONG}
_REVISION_COLUMN_TYPES = {"revisions_callOperator": TEXT, "revisions_dateTime": TEXT}


def score_store(spark: SparkSession, folder: str) -> TableStore:
    """Return the table store for daily ``scores`` per ``store_id`` and the current ``surveys`` they aggregate."""
    scores_schema = struct(
        store_id=LONG,
        day=DATE,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
        score=DoubleType()
    )
    surveys_spec = TableSpec(SURVEYS_SCHEMA, ("id",), BucketedLayout(unique=True))
    return TableStore(
        spark,
        folder,
        {
            "surveys": surveys_spec,
            "scores": TableSpec(scores_schema, ("store_id", "day")),
        },
    )


def keep_daily_score(
    deliveries: DataFrame, store: TableStore, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the score per ``store_id`` and business day. A new survey version retracts the old version's counts."""

    def get_count_deltas(surveys_df: DataFrame, sign: int) -> DataFrame:
        return surveys_df.where(is_valid_rating()).select(
            "store_id",
            business_date("rating_dateTime").alias("day"),
            F.lit(sign).alias("n_answers"),
            (in_rating_class("promoter").cast("int") * sign).alias("n_promoters"),
            (in_rating_class("detractor").cast("int") * sign).alias("n_detractors"),
        )

    def compute_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        surveys_change = compare_with_stored(store, batch_df).change()
        superseded_df = store.matching("surveys", surveys_change.removed)
        counts_change = increment_counts(
            store,
            "scores",
            get_count_deltas(surveys_change.added, 1).union(
                get_count_deltas(superseded_df, -1)
            ),
            _COUNT_COLUMNS,
        )
        return {
            "surveys": surveys_change,
            "scores": TableChange(
                counts_change.added.withColumn("score", score()), counts_change.removed
            ),
        }

    return stream_to_store(
        deliveries.where("id IS NOT NULL"), store, compute_changes, every, staged=False
    )


def alert_store(spark: SparkSession, folder: str) -> TableStore:
    """Return the table store for the append-only ``alerts`` log."""
    return TableStore(
        spark, folder, {"alerts": TableSpec(struct(id=LONG, **_RATING_COLUMN_TYPES))}
    )


def keep_detractor_alerts(
    deliveries: DataFrame, store: TableStore, every: timedelta | None = None
) -> StreamingQuery:
    """Log one alert per survey, ``store_id`` and detractor rating, dropping duplicates however late they arrive."""
    detractors_df = deliveries.where(
        F.col("id").isNotNull() & in_rating_class("detractor")
    ).select("id", *_RATING_COLUMN_TYPES)
    return stream_to_store(
        deduplicate_stream(detractors_df),
        store,
        lambda alerts_df: {"alerts": TableChange(alerts_df)},
        every,
    )


def channel_store(spark: SparkSession, folder: str) -> TableStore:
    """Return the table store for the sliding ``windows`` of each channel."""
    windows_schema = struct(
        window_start=TIME, rating_source=TEXT, n_surveys=LONG, n_bad=LONG
    )
    return TableStore(
        spark,
        folder,
        {"windows": TableSpec(windows_schema, ("window_start", "rating_source"))},
    )


def keep_channel_windows(
    deliveries: DataFrame,
    store: TableStore,
    every: timedelta | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Count distinct surveys per channel and sliding window, and those that ever had a detractor rating there."""
    # After deduplication, a survey yields one row for the total count and another on its first detractor rating.
    detractor_flags = F.when(
        in_rating_class("detractor"), F.array(F.lit(False), F.lit(True))
    ).otherwise(F.array(F.lit(False)))
    flagged_df = deliveries.dropna(subset=["id", "rating_dateTime"]).withColumn(
        "bad", F.explode(detractor_flags)
    )
    windowed_df = flagged_df.select(
        F.window("rating_dateTime", length, slide)["start"].alias("window_start"),
        "rating_source",
        "id",
        "bad",
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        deltas_df = batch_df.withColumns(
            {
                "n_surveys": (~F.col("bad")).cast("int"),
                "n_bad": F.col("bad").cast("int"),
            }
        )
        return {
            "windows": increment_counts(
                store, "windows", deltas_df, ["n_surveys", "n_bad"]
            )
        }

    return stream_to_store(
        deduplicate_stream(windowed_df), store, compute_changes, every
    )


def match_store(spark: SparkSession, folder: str) -> TableStore:
    """Return the table store for the joined ``matches``, and the ``surveys`` and ``revisions`` kept as join state."""
    column_types_by_table = {
        "surveys": _RATING_COLUMN_TYPES,
        "revisions": _REVISION_COLUMN_TYPES,
        "matches": _RATING_COLUMN_TYPES | _REVISION_COLUMN_TYPES,
    }
    return TableStore(
        spark,
        folder,
        {
            name: TableSpec(struct(**_VERSION_KEY_TYPES, **fields))
            for name, fields in column_types_by_table.items()
        },
    )


def keep_version_matches(
    deliveries: DataFrame,
    revisions: DataFrame,
    store: TableStore,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join each revision to the ``store_id`` and rating of its survey version, regardless of arrival order.

    A stream-stream join would process all rows of a version in one task. Instead, each micro-batch is joined
    with the stored rows of both sides, which lets Spark split skewed keys.
    """
    combined_df = union_batches(
        deliveries.select(
            *VERSION_KEY, *_RATING_COLUMN_TYPES, F.lit("surveys").alias("side")
        ),
        rename_version_key(revisions).select(
            *VERSION_KEY, *_REVISION_COLUMN_TYPES, F.lit("revisions").alias("side")
        ),
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        staged_df = store.stage("batch", batch_df.distinct())
        # datalog is part of the join key, so the scan can skip stored rows outside the batch's range.
        bounds = staged_df.agg(
            F.unix_micros(F.min("datalog")), F.unix_micros(F.max("datalog"))
        ).first()
        in_range = F.col("datalog").between(
            *[F.timestamp_micros(F.lit(bound).cast(LONG)) for bound in bounds]
        )
        stored_dfs, new_dfs = {}, {}
        for side in ("surveys", "revisions"):
            stored_dfs[side] = store.read_or_empty(side).where(in_range)
            incoming_df = staged_df.where(F.col("side") == side).select(
                *stored_dfs[side].columns
            )
            new_dfs[side] = join_on(
                incoming_df, stored_dfs[side], incoming_df.columns, "left_anti"
            )
        join_keys = list(VERSION_KEY)
        new_survey_matches_df = new_dfs["surveys"].join(
            stored_dfs["revisions"].union(new_dfs["revisions"]), join_keys
        )
        matches_df = new_survey_matches_df.union(
            stored_dfs["surveys"].join(new_dfs["revisions"], join_keys)
        )
        return {
            name: TableChange(added_df)
            for name, added_df in {**new_dfs, "matches": matches_df}.items()
        }

    return stream_to_store(
        combined_df.dropna(subset=VERSION_KEY),
        store,
        compute_changes,
        every,
        staged=False,
    )


def session_store(spark: SparkSession, folder: str) -> TableStore:
    """Return the table store for operator ``sessions`` and the distinct ``actions`` they are built from."""
    sessions_schema = struct(
        operator=TEXT, started_at=TIME, ended_at=TIME, n_actions=LONG, n_surveys=LONG
    )
    actions_schema = struct(operator=TEXT, id=LONG, acted_at=TIME)
    return TableStore(
        spark,
        folder,
        {
            "actions": TableSpec(actions_schema),
            "sessions": TableSpec(sessions_schema, ("operator", "started_at")),
        },
    )


def keep_operator_sessions(
    revisions: DataFrame,
    store: TableStore,
    every: timedelta | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each operator's revisions. A late action may merge two existing sessions.

    Only sessions on days within ``gap`` of a micro-batch's new actions are recomputed.
    """
    actions_df = revisions.select(
        label("revisions_callOperator").alias("operator"),
        F.col("satisfaction_survey_id").alias("id"),
        parse_time("revisions_dateTime").alias("acted_at"),
    ).dropna()

    def explode_days(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.withColumn(
            "day",
            F.explode(
                F.sequence(
                    *[
                        F.unix_date(utc_date(time_col))
                        for time_col in (start_col, end_col)
                    ]
                )
            ),
        )

    def compute_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        gap_ranges_df = batch_df.withColumns(
            {
                "from": shift_timestamp("acted_at", -gap),
                "to": shift_timestamp("acted_at", gap),
            }
        )
        affected_days_df = (
            explode_days(gap_ranges_df, "from", "to")
            .select("operator", "day")
            .distinct()
        )
        session_days_df = explode_days(
            store.read_or_empty("sessions"), "started_at", "ended_at"
        )
        stale_sessions_df = session_days_df.join(
            affected_days_df, ["operator", "day"], "left_semi"
        ).select("operator", "started_at", "ended_at")
        stale_sessions_df = store.stage("touched", stale_sessions_df.distinct())

        stored_actions_df = (
            store.read_or_empty("actions")
            # Actions are stored roughly in time order, so this filter lets the scan skip older data.
            .where(
                F.col("acted_at") >= stale_sessions_df.agg(F.min("started_at")).scalar()
            )
            .withColumn("day", F.unix_date(utc_date("acted_at")))
            .join(
                explode_days(stale_sessions_df, "started_at", "ended_at"),
                ["operator", "day"],
            )
            .where("acted_at BETWEEN started_at AND ended_at")
        )
        affected_actions_df = store.stage(
            "affected",
            batch_df.unionByName(stored_actions_df.select(*batch_df.columns)),
        )
        sessions_df = (
            with_session_start(affected_actions_df, ["operator"], "acted_at", gap)
            .groupBy("operator", "started_at")
            .agg(
                F.max("acted_at").alias("ended_at"),
                F.count("*").alias("n_actions"),
                F.count_distinct("id").alias("n_surveys"),
            )
        )
        return {
            "actions": TableChange(batch_df),
            "sessions": TableChange(sessions_df, stale_sessions_df),
        }

    return stream_to_store(
        deduplicate_stream(actions_df), store, compute_changes, every
    )
