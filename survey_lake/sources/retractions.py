"""Log of rolled-back batches. They remain in the landing zone, so its readers must filter them out."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.times import micros
from survey_lake.model import DATALOG_COLUMNS
from survey_lake.sources.files import create_marker, get_last_file_name, read_text

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _date_range_to_micros(start_date: date, end_date: date) -> tuple[int, int]:
    """Convert an inclusive UTC date range to a half-open interval in epoch microseconds."""
    start = datetime.combine(start_date, time.min, UTC)
    end = datetime.combine(end_date, time.max, UTC)
    return micros(start - _EPOCH), micros(end - _EPOCH) + 1


@dataclass(frozen=True)
class RetractionLog:
    """Retracted ``datalog`` intervals. Each change writes a numbered snapshot to ``folder``; the latest is current."""

    spark: SparkSession
    folder: str

    def add(self, start_date: date, end_date: date) -> None:
        """Retract the batches in an inclusive UTC date range. If it includes today, future batches are unaffected."""
        (start, end), now = _date_range_to_micros(start_date, end_date), micros(
            datetime.now(UTC) - _EPOCH
        )
        self._save(self._spans() | {(start, now if start <= now < end else end)})

    def lift(self, dates: Iterable[date]) -> None:
        """Reinstate the batches of the given UTC dates by subtracting those dates from the retracted intervals."""
        intervals = self._spans()
        for day_start, day_end in (_date_range_to_micros(day, day) for day in dates):
            remainders = [
                part
                for start, end in intervals
                for part in ((start, min(end, day_start)), (max(start, day_end), end))
            ]
            intervals = {(start, end) for start, end in remainders if start < end}
        self._save(intervals)

    def applied_to(
        self, surveys_df: DataFrame, revisions_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Filter retracted batches out of both flattened tables and return them keyed by table name."""
        tables = {"surveys": surveys_df, "revisions": revisions_df}
        intervals = self._spans()
        for name in tables if intervals else ():
            datalog_micros = F.unix_micros(DATALOG_COLUMNS[name])
            is_retracted = reduce(
                or_,
                [datalog_micros.between(start, end - 1) for start, end in intervals],
            )
            tables[name] = tables[name].where(datalog_micros.isNull() | ~is_retracted)
        return tables

    def _spans(self) -> set[tuple[int, int]]:
        file_name = get_last_file_name(self.spark, self.folder)
        return (
            set(
                map(
                    tuple,
                    json.loads(read_text(self.spark, f"{self.folder}/{file_name}")),
                )
            )
            if file_name
            else set()
        )

    def _save(self, intervals: set[tuple[int, int]]) -> None:
        if intervals != self._spans():
            version = int(get_last_file_name(self.spark, self.folder) or 0) + 1
            create_marker(
                self.spark,
                f"{self.folder}/{version:010d}",
                json.dumps(sorted(intervals)),
            )
