"""Storage layout of one environment: the landing, raw and current zones under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from survey_lake.model import (
    DATALOG_COLUMNS,
    REVISIONS_SCHEMA,
    SURVEYS_SCHEMA,
    WIDE_SURVEYS_SCHEMA,
)
from survey_lake.session import configure_session, new_scratch_path
from survey_lake.sources.cursors import CursorStore
from survey_lake.sources.layouts import DatePartitionedLayout, BucketedLayout
from survey_lake.sources.retractions import RetractionLog
from survey_lake.sources.store import TableStore, TableSpec

ENVIRONMENTS = ("prd", "stg")


@dataclass(frozen=True)
class Lake:
    """A data lake environment. All job inputs and outputs are stored under ``<root>/<environment>``.

    ``n_buckets`` sets the bucket count of the current tables; by default it is derived from their size.
    """

    spark: SparkSession
    root: str
    environment: str
    n_buckets: int | None = None

    _schemas = {"surveys": SURVEYS_SCHEMA, "revisions": REVISIONS_SCHEMA}
    _suffix = ""

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )
        configure_session(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty staging lake in the shared scratch directory, to test a job without touching real data."""
        return cls(spark, new_scratch_path(spark, "lake"), "stg")

    def path(self, name: str) -> str:
        """Return the path of a directory in this environment."""
        return f"{self.root.rstrip('/')}/{self.environment}/{name}"

    @property
    def landing(self) -> str:
        """The landing zone directory, which holds JSON Lines files."""
        return self.path("landing")

    @property
    def ingest_log(self) -> str:
        """The directory where each ingest run logs its outcome per feed and day."""
        return self.path("ingest_log")

    @property
    def responses(self) -> str:
        """The directory that holds the API responses from the latest live fetch."""
        return self.path("responses")

    @property
    def cursors(self) -> CursorStore:
        """The cursor store that tracks each feed's ingestion progress."""
        return CursorStore(self.spark, self.path("cursors"))

    @property
    def retractions(self) -> RetractionLog:
        """The log of landed batches that have been rolled back."""
        return RetractionLog(self.spark, self.path("retractions"))

    @property
    def raw(self) -> TableStore:
        """The raw ``surveys`` and ``revisions`` tables: all ingested records, flattened, partitioned by batch date."""
        tables = {
            name: TableSpec(schema, layout=DatePartitionedLayout(DATALOG_COLUMNS[name]))
            for name, schema in self._schemas.items()
        }
        return TableStore(self.spark, self.path(f"raw{self._suffix}"), tables)

    @property
    def current(self) -> TableStore:
        """The current ``surveys`` and ``revisions`` tables: each survey's latest version and log, bucketed by id."""
        tables = {
            "surveys": TableSpec(
                self._schemas["surveys"], ("id",), BucketedLayout(unique=True)
            ),
            "revisions": TableSpec(
                self._schemas["revisions"],
                ("satisfaction_survey_id",),
                BucketedLayout(),
            ),
        }
        return TableStore(
            self.spark,
            self.path(f"current{self._suffix}"),
            tables,
            n_buckets=self.n_buckets,
        )

    @property
    def wide(self) -> "Lake":
        """A view of this environment whose raw and current zones use the upgraded wide-schema tables."""
        return _WideLake(self.spark, self.root, self.environment, self.n_buckets)

    def surveys(self) -> DataFrame:
        """Read the current surveys with a non-null id, which are the input to reports."""
        return self.current.read("surveys").where("id IS NOT NULL")

    def revisions(self) -> DataFrame:
        """Read the current revisions."""
        return self.current.read("revisions")


class _WideLake(Lake):
    _schemas = {"surveys": WIDE_SURVEYS_SCHEMA, "revisions": REVISIONS_SCHEMA}
    _suffix = "_wide"
