"""Required Spark configuration and the shared directory for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    # Data can be heavily skewed toward one survey, customer or store. Split skewed join partitions,
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp encoding has no usable statistics, which prevents row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each API page is one row of up to several megabytes. By default, Parquet buffers 100 rows
    # before checking the size of a row group, which is later read into memory as a whole.
    "parquet.page.size.row.check.min": "1",
    # A JSON type mismatch nulls only the affected field.
    "spark.sql.json.enablePartialResults": "true",
    # Keep the last value for duplicate JSON keys, matching from_json.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Push day and feed filters down to the API data source to avoid unnecessary requests.
    "spark.sql.python.filterPushdown.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``SPARK_CONF`` to an existing session. The time zone is unchanged, as no result depends on it."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


def start_session(
    app_name: str = "survey-lake", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. The master and cluster size come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every expression dominates build time for wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One micro-batch generates more classes than the default cache holds, so every batch would recompile.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(extra_conf or {})}
    )
    return configure_session(builder.getOrCreate())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="survey-lake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def materialize(
    rows: DataFrame, path: str | None = None, reuse: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet, by default in the shared directory, and read the result back.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it supports column
    pruning and has accurate size statistics, which Spark uses to choose broadcast joins.
    ``path`` must not exist unless ``reuse`` is set, in which case it is overwritten.
    """
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, "overwrite" if reuse else "error")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
