"""Idempotent jobs that rebuild the raw and current zones from their upstream zones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from survey_lake.lake import Lake
from survey_lake.operators.flatten import flatten_lines
from survey_lake.operators.joins import join_on
from survey_lake.operators.versions import (
    get_current_revisions,
    get_current_surveys,
    filter_revisions_by_surveys,
)
from survey_lake.sources.landing import read_lines
from survey_lake.sources.store import TableChange


def normalize(lake: Lake, source_path: str | None = None) -> None:
    """Flatten all landed documents and overwrite both raw tables, without a shuffle.

    Bad input never fails the job: an invalid value becomes null, and a malformed line becomes an all-null row.
    ``source_path`` overrides the input directory, for example to read only lines that passed validation.
    Retracted batches are excluded.
    """
    tables = lake.retractions.applied_to(
        *flatten_lines(read_lines(lake.spark, source_path or lake.landing))
    )
    # Reset the batch counter so a stream that was appending to these tables does not resume from its old position.
    lake.raw.replace(tables, batches=0)


def curate(
    lake: Lake,
    raw_tables: Mapping[str, DataFrame] | None = None,
    null_safe: bool = False,
) -> None:
    """Overwrite both current tables with each survey's latest version and that version's revisions.

    ``raw_tables`` provides the input ``surveys`` and ``revisions``, and defaults to the lake's raw zone.
    With ``null_safe``, versions with a null id, update time or datalog also keep their revisions.
    """
    raw_tables = raw_tables or lake.raw.read_all()
    lake.current.replace(
        {
            "surveys": get_current_surveys(raw_tables["surveys"]),
            "revisions": get_current_revisions(
                raw_tables["revisions"], raw_tables["surveys"], null_safe
            ),
        }
    )


def recurate_surveys(
    lake: Lake,
    raw_tables: Mapping[str, DataFrame],
    ids: DataFrame,
    null_safe: bool = False,
) -> None:
    """Curate only the surveys in ``ids``, a table of distinct ``id`` values. Surveys with no raw records are deleted."""
    surveys = lake.current.stage(
        "restored",
        get_current_surveys(join_on(raw_tables["surveys"], ids, ["id"], "left_semi")),
    )
    revisions = filter_revisions_by_surveys(
        raw_tables["revisions"], surveys, null_safe
    ).distinct()
    lake.current.apply(
        {
            "surveys": TableChange(surveys, ids),
            "revisions": TableChange(revisions, ids.toDF("satisfaction_survey_id")),
        }
    )
