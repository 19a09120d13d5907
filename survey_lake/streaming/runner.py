"""Shared helpers for streaming jobs: triggers, checkpointing and exactly-once batch writes."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from survey_lake.operators.joins import join_on
from survey_lake.sources.store import TableChange, TableStore

# State is never evicted, so default to RocksDB on the executors' disks unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` at least once per micro-batch and checkpoints after each."""
    conf = stream.sparkSession.conf
    for key, default in _STATE_STORE_CONF.items():
        conf.set(key, conf.get(key, default))
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def stream_to_store(
    stream: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Mapping[str, TableChange]],
    every: timedelta | None = None,
    staged: bool = True,
) -> StreamingQuery:
    """Apply each micro-batch's table changes to a store exactly once.

    The first batch overwrites the store. The store then tracks how many batches it has committed,
    so a batch that is replayed after a restart is skipped. A stateful stream must be ``staged``,
    because its state only advances if each batch is fully consumed.
    """
    checkpoint_dir = f"{store.root}/progress"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = store.stage("batch", batch_df) if staged else batch_df
        head = store.head()
        n_committed = head.batches if head else 0
        if n_committed == batch_id == 0:
            store.replace(
                {name: change.added for name, change in build_changes(df).items()},
                batches=1,
            )
        elif n_committed == batch_id:
            store.apply(build_changes(df), batches=batch_id + 1)
        elif n_committed != batch_id + 1:
            # Continuing would drop or duplicate rows, e.g. after a rebuild or a lost checkpoint.
            raise RuntimeError(
                f"{store.root} has taken in {n_committed} batches, but {checkpoint_dir} has reached {batch_id}"
            )

    return start(stream, process_batch, checkpoint_dir, every)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if it has been seen with only one batch timestamp.
    """
    batch_timestamp = F.current_timestamp()
    grouped = stream.withColumn("_clock", batch_timestamp).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_clock") == F.max("_clock")).alias("_new"))
        .where("_new")
        .drop("_new")
    )


def increment_counts(
    store: TableStore, table_name: str, increments: DataFrame, count_cols: Sequence[str]
) -> TableChange:
    """Build an upsert that adds ``increments`` by key. A row is deleted when its first count drops to 0."""
    key = store.tables[table_name].key
    sum_exprs = [F.sum(column).alias(column) for column in count_cols]
    increments = store.stage("increments", increments.groupBy(*key).agg(*sum_exprs))
    existing_df = join_on(
        store.read_or_empty(table_name).select(*key, *count_cols),
        increments.select(*key),
        key,
        "left_semi",
    )
    totals_df = existing_df.unionByName(increments).groupBy(*key).agg(*sum_exprs)
    return TableChange(totals_df.where(F.col(count_cols[0]) > 0), increments)
