"""Materialized intermediate tables that survive executor loss and are deleted when their operator finishes."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from survey_lake.session import new_scratch_path

# Every step is materialized to a table, so its shuffle files are not needed afterwards.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
# Per-row memory overhead in a broadcast, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64


class Scratch:
    """A new folder inside ``spark.checkpoint.dir``, which is removed at the end of the ``with`` block."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._purpose = spark, name
        self._folder = new_scratch_path(spark, name)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is readable until the context exits."""
        return self._write(df, f"{self._folder}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a sibling directory that persists after the context exits."""
        return self._write(df, new_scratch_path(self._spark, self._purpose))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_bytes: int = 48 << 20) -> DataFrame:
    """Add a broadcast hint to a DataFrame of numbers and numeric arrays if it fits in ``max_bytes`` of memory.

    The size is estimated by counting values, since compressed file size is unreliable. Larger inputs are shuffled.
    """
    array_sizes = [
        F.zeroifnull(F.array_size(field.name))
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    n_values = sum(array_sizes, F.lit(len(df.columns)).cast("long"))
    estimated_bytes = df.agg(
        F.zeroifnull(F.sum(_ROW_OVERHEAD_BYTES + 8 * n_values))
    ).first()[0]
    return F.broadcast(df) if estimated_bytes <= max_bytes else df
