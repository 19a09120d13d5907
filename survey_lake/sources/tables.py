"""Input tables for the named queries: one per pipeline stage, read from an export or a live lake."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.lake import ENVIRONMENTS, Lake
from survey_lake.model import (
    LONG,
    DOCUMENT_WITH_ID_SCHEMA,
    RESPONSES_SCHEMA,
    REVISIONS_SCHEMA,
    SURVEY_FIELDS,
    SURVEYS_SCHEMA,
    TEXT,
    TIME,
    struct,
)
from survey_lake.operators import versions
from survey_lake.operators.flatten import parse_lines
from survey_lake.session import configure_session
from survey_lake.sources.landing import read_lines

SCHEMAS = {
    "feed_cursors": struct(feed_id=LONG, content=TEXT, run_at=TIME),
    "api_pages": RESPONSES_SCHEMA,
    "landing_lines": struct(line_id=LONG, file_name=TEXT, line=TEXT),
    "survey_docs": DOCUMENT_WITH_ID_SCHEMA,
    "raw_surveys": SURVEYS_SCHEMA,
    "raw_revisions": REVISIONS_SCHEMA,
}


@dataclass(frozen=True)
class ExportedTables:
    """Tables exported as ``<folder>/<name>.parquet``. The current tables are not exported and are derived on read."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feed_cursors(self) -> DataFrame:
        """Read each feed's cursor text and the timestamp of its next run."""
        return self._read("feed_cursors")

    def api_pages(self) -> DataFrame:
        """Read the recorded API responses."""
        return self._read("api_pages")

    def landing_lines(self) -> DataFrame:
        """Read the lines exported from a landing directory."""
        return self._read("landing_lines")

    def survey_docs(self) -> DataFrame:
        """Read the landing documents parsed with the fixed schema, each with its line number."""
        return self._read("survey_docs")

    def raw_surveys(self) -> DataFrame:
        """Read the raw surveys, with one flattened row per delivery."""
        return self._read("raw_surveys")

    def raw_revisions(self) -> DataFrame:
        """Read the raw revisions, with one flattened row per delivery and revision log entry."""
        return self._read("raw_revisions")

    def deliveries(self) -> DataFrame:
        """Return the raw surveys without the motive list columns.

        These columns are the last tie-breakers in deduplication, so dropping them does not affect any other
        column of the selected row.
        """
        return self.raw_surveys().drop(
            *[field.name for field in SURVEY_FIELDS if field.listed]
        )

    def surveys(self, with_motives: bool = False) -> DataFrame:
        """Return the current surveys with a non-null id, which are the input to reports."""
        deliveries_df = self.raw_surveys() if with_motives else self.deliveries()
        return versions.get_current_surveys(deliveries_df.where("id IS NOT NULL"))

    def revisions(self) -> DataFrame:
        """Return the current revisions."""
        return versions.get_current_revisions(self.raw_revisions(), self.raw_surveys())


class LakeTables(ExportedTables):
    """The same tables read from the lake environment at ``folder``, where the current tables are materialized."""

    @property
    def _lake(self) -> Lake:
        root, _, environment = self.folder.rpartition("/")
        return Lake(self.spark, root or ".", environment)

    def feed_cursors(self) -> DataFrame:
        """Read each feed's cursor text, with ``run_at`` set to the current time."""
        return self._lake.cursors.read().withColumn("run_at", F.lit(datetime.now(UTC)))

    def api_pages(self) -> DataFrame:
        """Read the API responses from the latest fetch."""
        return self.spark.read.schema(RESPONSES_SCHEMA).parquet(self._lake.responses)

    def landing_lines(self) -> DataFrame:
        """Read the landing lines. ``line_id`` is stable only until another file is added."""
        return read_lines(self.spark, self._lake.landing).select(
            F.monotonically_increasing_id().alias("line_id"), "*"
        )

    def survey_docs(self) -> DataFrame:
        """Parse the landing lines with the fixed schema."""
        return parse_lines(
            self.landing_lines().withColumnRenamed("line_id", "delivery_id"),
            keep=["delivery_id"],
        )

    def raw_surveys(self) -> DataFrame:
        """Read the stored raw surveys."""
        return self._lake.raw.read("surveys")

    def raw_revisions(self) -> DataFrame:
        """Read the stored raw revisions."""
        return self._lake.raw.read("revisions")

    def surveys(self, with_motives: bool = False) -> DataFrame:
        """Read the stored current surveys with a non-null id."""
        return self._lake.surveys()

    def revisions(self) -> DataFrame:
        """Read the stored current revisions."""
        return self._lake.revisions()


def open_tables(spark: SparkSession, path: str) -> ExportedTables:
    """Open the tables at ``path``. A directory named after an environment is treated as part of a lake."""
    path = path.rstrip("/")
    return (LakeTables if path.rpartition("/")[2] in ENVIRONMENTS else ExportedTables)(
        spark, path
    )
