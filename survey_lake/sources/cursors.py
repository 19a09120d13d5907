"""Per-feed ingestion cursors, stored in headerless pipe-delimited files as ``feed_id|content``.

The content is the feed's cursor value, normally ``yyyy-MM-dd``. Unparseable values are preserved
verbatim for manual inspection. All feeds share the same files, since one file per feed would
require a small write for every feed on every run.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from survey_lake.model import LONG, TEXT, struct
from survey_lake.operators.fetch_windows import parse_cursor_date
from survey_lake.sources.layouts import Layout
from survey_lake.sources.store import TableStore, TableSpec

_PIPE_DELIMITED_OPTIONS = {
    "sep": "|",
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CURSOR_TABLE = TableSpec(
    struct(feed_id=LONG, content=TEXT),
    layout=Layout(format="csv", options=_PIPE_DELIMITED_OPTIONS),
)


@dataclass(frozen=True)
class CursorStore:
    """Feed cursors stored in one directory and overwritten atomically."""

    spark: SparkSession
    folder: str

    @property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.folder, {"cursors": _CURSOR_TABLE})

    def exist(self) -> bool:
        """Return whether any cursors have been saved."""
        return self._store.head() is not None

    def read(self) -> DataFrame:
        """Return the ``feed_id`` and ``content`` of every feed that has a cursor."""
        # The CSV reader parses empty strings as null.
        return self._store.read("cursors").fillna({"content": ""})

    def save(self, cursors_df: DataFrame) -> None:
        """Upsert cursors by ``feed_id``. A null ``content`` deletes the feed's cursor."""
        cursors_df = cursors_df.select("feed_id", "content")
        if self.exist():
            cursors_df = (
                self.read()
                .join(cursors_df, "feed_id", "left_anti")
                .unionByName(cursors_df)
            )
        self._store.replace({"cursors": cursors_df.where("content IS NOT NULL")})

    def start(self, feed_id: int, first_day: date) -> None:
        """Set a feed's cursor so that its next run starts on ``first_day``."""
        self.save(
            self.spark.createDataFrame(
                [(feed_id, first_day.isoformat())], _CURSOR_TABLE.schema
            ).coalesce(1)
        )

    def adopt(self, feed_id: int, path: str) -> None:
        """Import a feed's cursor from a headerless pipe-delimited file containing only that cursor."""
        cursor_df = self.spark.read.schema(struct(content=TEXT)).csv(path, sep="|")
        first_row = cursor_df.select(parse_cursor_date()).first()
        if first_row is None or first_row[0] is None:
            raise ValueError(f"{path} does not begin with a date as yyyy-MM-dd")
        self.start(feed_id, first_row[0])
