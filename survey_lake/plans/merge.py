"""Merge: incrementally upsert new records into the current tables, without rereading history.

This is correct because a superseded version can never become current again. The merge is
idempotent, so an interrupted run is safe to retry.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.model import DATALOG_COLUMNS, VERSION_COLUMNS
from survey_lake.operators.joins import join_on
from survey_lake.operators.versions import (
    get_current_surveys,
    filter_revisions_by_surveys,
)
from survey_lake.sources.store import TableChange, TableStore


class MergeComparison(NamedTuple):
    """The result of comparing incoming records with the stored surveys.

    ``contenders`` holds the latest incoming record per survey, excluding stale ones, with its ``standing``:
    ``new``, ``ahead`` or ``tied``. ``tied`` is the subset whose version equals the stored one, or None if there
    are no ties; ``tied_since`` is their earliest datalog, in epoch microseconds. ``winners`` holds the records
    to upsert.
    """

    contenders: DataFrame
    tied: DataFrame | None
    winners: DataFrame
    tied_since: int | None = None

    def change(self) -> TableChange:
        """Return the change to apply to the stored survey table."""
        return TableChange(self.winners, self.winners.where("standing != 'new'"))


def compare_with_stored(store: TableStore, incoming: DataFrame) -> MergeComparison:
    """Compare incoming records with the store's ``surveys`` table.

    Only the stored version keys are read, except to break ties. Incoming records are
    repartitioned to match the table's buckets, so stored rows are not shuffled.
    """
    version = F.struct(*VERSION_COLUMNS)
    version_status = (
        F.when(F.col("held").isNull(), "new")
        .when(version > F.col("held"), "ahead")
        .when(version == F.col("held"), "tied")
    )
    joined = store.beside(
        "surveys", get_current_surveys(incoming), version.alias("held")
    )
    candidates = (
        joined.withColumn("standing", version_status)
        .where("standing IS NOT NULL")
        .drop("held")
    )
    candidates = store.stage("contenders", candidates)

    tied = candidates.where("standing = 'tied'")
    earliest_tie = (
        tied.select(F.unix_micros("datalog").alias("micros")).orderBy("micros").first()
    )
    if earliest_tie is None:
        return MergeComparison(candidates, None, candidates)
    # Staging the ties gives Spark accurate size statistics, so it can broadcast them when they are small.
    tied = store.stage("tied", tied)
    stored_matches = store.matching("surveys", tied).where(
        _fetched_since("surveys", earliest_tie.micros)
    )
    # The standing column is the final tie-breaker and "unbeaten" sorts after "tied", so an exact duplicate is a no-op.
    resolved_ties = get_current_surveys(
        tied.unionByName(stored_matches.withColumn("standing", F.lit("unbeaten")))
    )
    tie_updates = store.stage("won_ties", resolved_ties.where("standing = 'tied'"))
    return MergeComparison(
        candidates,
        tied,
        candidates.where("standing != 'tied'").unionByName(tie_updates),
        earliest_tie.micros,
    )


def _fetched_since(table: str, since_micros: int | None) -> Column:
    """Build a datalog filter that lets scans skip older batches, since ties nearly always come from the last one or two."""
    return (
        F.lit(True)
        if since_micros is None
        else F.col(DATALOG_COLUMNS[table]) >= F.timestamp_micros(F.lit(since_micros))
    )


def merge(store: TableStore, surveys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert flattened records into the current tables, committing both atomically.

    Returns the ``id`` of each changed survey with its ``action``, ``inserted`` or ``updated``.
    The result is valid until the store's next merge.
    """
    comparison = compare_with_stored(store, surveys)
    new_revisions = filter_revisions_by_surveys(
        revisions, comparison.contenders
    ).distinct()
    if comparison.tied is not None:
        # All records with the current version contribute to its revision log, so add only revisions not yet stored.
        stored_revisions = store.read("revisions").where(
            _fetched_since("revisions", comparison.tied_since)
        )
        new_revisions = join_on(
            new_revisions,
            filter_revisions_by_surveys(stored_revisions, comparison.tied),
            new_revisions.columns,
            "left_anti",
        )
    superseded_ids = comparison.contenders.where("standing = 'ahead'").select(
        F.col("id").alias("satisfaction_survey_id")
    )
    store.apply(
        {
            "surveys": comparison.change(),
            "revisions": TableChange(new_revisions, superseded_ids),
        }
    )
    action = F.when(F.col("standing") == "new", "inserted").otherwise("updated")
    return comparison.winners.select("id", action.alias("action"))
