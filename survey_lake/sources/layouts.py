"""Partition layouts for table writes. Each partition is a directory that can be replaced independently."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from survey_lake.functions.times import utc_date
from survey_lake.sources.files import list_names, qualify_path

# The row key as a single struct. Struct equality treats null fields as equal, so joins need no null-safe operator.
KEY_COLUMN = "_key"
BATCH_DATE = "batch_date"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Overwrite the whole directory regardless of session config. Skip _SUCCESS files, as the store has its own markers.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Layout:
    """Single-partition layout in any Spark file format."""

    _: KW_ONLY
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: str, n_buckets: int) -> list[str]:
        """Overwrite ``folder`` and return the names of the partitions written."""
        self._writer(df).save(folder)
        return [""]

    def read(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        schema: StructType,
        n_buckets: int,
    ) -> DataFrame:
        """Read the given partition ``folders``, which are relative to ``root``."""
        return spark.read.load(
            [f"{root}/{folder}" for folder in folders],
            self.format,
            schema,
            **self.options,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.format)
            .mode("overwrite")
            .options(**_WRITE_OPTIONS, **self.options)
        )


@dataclass(frozen=True)
class DatePartitionedLayout(Layout):
    """Layout partitioned by the UTC date of the ``time`` column, with a separate partition for nulls.

    No shuffle is needed because the rows of a batch are already co-located.
    """

    time: str

    @staticmethod
    def partition_of(day: date | str | None) -> str:
        """Return the partition name for a date."""
        return f"{BATCH_DATE}={day or _NULL_PARTITION}"

    @staticmethod
    def date_of(partition: str) -> str | None:
        """Return a partition's date as an ISO string, or None for the null partition."""
        day = partition.removeprefix(f"{BATCH_DATE}=")
        return None if day == _NULL_PARTITION else day

    def write(self, df: DataFrame, folder: str, n_buckets: int) -> list[str]:
        self._writer(df.withColumn(BATCH_DATE, utc_date(self.time))).partitionBy(
            BATCH_DATE
        ).save(folder)
        return list_names(df.sparkSession, folder, f"{BATCH_DATE}=*")


@dataclass(frozen=True)
class BucketedLayout(Layout):
    """Layout with one partition per hash bucket of the key.

    If keys are ``unique``, buckets are evenly sized and registered with Spark, so a join on the key shuffles only
    the other side. Otherwise keys may be skewed, so bucketing is not registered and Spark can split large partitions.
    """

    unique: bool = False

    def write(self, df: DataFrame, folder: str, n_buckets: int) -> list[str]:
        spark = df.sparkSession
        bucketed_df = df.withColumn(
            "bucket", F.pmod(F.hash(KEY_COLUMN), F.lit(n_buckets))
        )
        if self.unique:
            writer = (
                self._writer(bucketed_df.repartition(n_buckets, KEY_COLUMN))
                .partitionBy("bucket")
                .bucketBy(n_buckets, KEY_COLUMN)
            )
            with _temporary_table_name(spark) as table_name:
                writer.saveAsTable(
                    table_name, path=unquote(qualify_path(spark, folder))
                )
        else:
            self._writer(bucketed_df.hint("rebalance", "bucket")).partitionBy(
                "bucket"
            ).save(folder)
        return list_names(spark, folder, "bucket=*")

    def read(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        schema: StructType,
        n_buckets: int,
    ) -> DataFrame:
        if not self.unique:
            return super().read(spark, root, folders, schema, n_buckets)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING {self.format}"
                f" CLUSTERED BY ({KEY_COLUMN}) INTO {n_buckets} BUCKETS LOCATION :folders",
                {
                    "folders": f"{unquote(qualify_path(spark, root))}/{{{','.join(folders)}}}"
                },
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, then drop the table while keeping its files.

    Spark supports bucketing only for tables registered in its catalog.
    """
    table_name = f"survey_lake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
