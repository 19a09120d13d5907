"""A file-based table store with atomic multi-table commits.

Spark cannot overwrite a directory it is reading, and two overwrites are never atomic. Each write therefore
creates a *layer* alongside the live data and is committed by creating a single marker file::

    commits/<number>                   commit markers; the latest lists the live partitions of each layer
    <table>/layer=a/<partition>        base layer with the full table; overwrites alternate between a and b
    <table>/layer=<n>/<partition>      delta layer with later inserts and tombstones, or rewritten partitions

A run that fails before writing its marker leaves the current snapshot unchanged and is safe to retry. Concurrent
writers are not supported. A superseded layer's directory is eventually reused, but never by the write that
supersedes it, so a reader's snapshot stays valid at least until the second subsequent write.
"""

import json
import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from survey_lake.model import FLAG, INT, struct
from survey_lake.session import run_concurrently
from survey_lake.sources.files import (
    create_marker,
    get_last_file_name,
    list_names,
    read_text,
    get_folder_size,
)
from survey_lake.sources.layouts import (
    KEY_COLUMN,
    DatePartitionedLayout,
    BucketedLayout,
    Layout,
)

# Delta layer numbers wrap around after this many commits, so their directories are reused.
_CYCLE = 128


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Rows are deleted by ``key``; a table without a key is append-only."""

    schema: StructType
    key: tuple[str, ...] = ()
    layout: Layout = field(default_factory=Layout)

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema. Keyed tables add the key struct, the commit number and a tombstone flag."""
        metadata_fields = (
            struct(**{KEY_COLUMN: self._key_type}, _commit=INT, _removes=FLAG)
            if self.key
            else ()
        )
        return StructType([*self.schema, *metadata_fields])

    @property
    def _key_type(self) -> StructType:
        return struct(**{name: self.schema[name].dataType for name in self.key})

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the key as a single struct column."""
        return df.withColumn(KEY_COLUMN, F.struct(*self.key).cast(self._key_type))

    def stored_rows(
        self, added_df: DataFrame, removed_df: DataFrame | None, commit_number: int
    ) -> DataFrame:
        """Build the rows and tombstones that a commit writes, in the ``stored_schema``."""
        df = added_df.select(*self.schema.names)
        if not self.key:
            return df
        df = df.withColumn("_removes", F.lit(False))
        if removed_df is not None:
            df = df.unionByName(
                removed_df.select(*self.key, F.lit(True).alias("_removes")),
                allowMissingColumns=True,
            )
        return self.keyed(df).withColumn("_commit", F.lit(commit_number))


class TableChange(NamedTuple):
    """The rows to insert into a table and the distinct keys whose existing rows are deleted."""

    added: DataFrame
    removed: DataFrame | None = None


class Layer(NamedTuple):
    """Metadata for one write: its live ``partitions``, their mean size, and whether it ``removes`` earlier rows."""

    folder: str
    partitions: list[str]
    mean_bytes: int
    removes: bool


class Commit(NamedTuple):
    """A snapshot of the store: the number of micro-batches processed and each table's layers."""

    number: int
    batches: int
    n_buckets: int
    layers: dict[str, list[Layer]]

    def depths(self, name: str) -> Counter[str]:
        """Count the layers in each partition of a table."""
        return Counter(
            partition for layer in self.layers[name] for partition in layer.partitions
        )


@dataclass(frozen=True)
class TableStore:
    """Named tables under one ``root``. A partition with more than ``max_layers`` layers is compacted into one.

    A new store has one bucket per cluster core and is rebucketed whenever the mean bucket size reaches twice
    ``bucket_bytes``. Setting ``n_buckets`` fixes the bucket count instead, starting with the next overwrite.
    """

    spark: SparkSession
    root: str
    tables: Mapping[str, TableSpec]
    max_layers: int = 16
    n_buckets: int | None = None
    bucket_bytes: int = 256 << 20

    def head(self) -> Commit | None:
        """Return the latest commit, or None before the first write."""
        marker = get_last_file_name(self.spark, f"{self.root}/commits")
        if marker is None:
            return None
        commit = Commit(
            **json.loads(read_text(self.spark, f"{self.root}/commits/{marker}"))
        )
        return commit._replace(
            layers={
                name: [Layer(*layer) for layer in table_layers]
                for name, table_layers in commit.layers.items()
            }
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self._read(name, self._written_head())

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table from the current snapshot, or return an empty DataFrame before the first write."""
        return self._read(name, self._head_or_empty())

    def read_all(
        self, dates: Iterable[date | str | None] | None = None
    ) -> dict[str, DataFrame]:
        """Read all tables from the same snapshot. With ``dates``, other partitions are pruned before file listing."""
        head = self._written_head()
        partitions = (
            None
            if dates is None
            else set(map(DatePartitionedLayout.partition_of, dates))
        )
        return {name: self._read(name, head, partitions) for name in self.tables}

    def dates(self) -> set[str | None]:
        """Return the dates that have rows, as ISO strings. The tables must be partitioned by date."""
        head = self._head_or_empty()
        return {
            DatePartitionedLayout.date_of(partition)
            for name in self.tables
            for partition in head.depths(name)
        }

    def matching(self, name: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, using a null-safe semi join."""
        spec = self.tables[name]
        stored_df = self._live(name, self._head_or_empty())
        return stored_df.join(
            spec.keyed(df).select(KEY_COLUMN), KEY_COLUMN, "left_semi"
        ).select(*spec.schema.names)

    def beside(self, name: str, df: DataFrame, *values: Column) -> DataFrame:
        """Left join ``df`` to the stored table on its key, adding ``values``. They are null for unmatched rows."""
        stored_df = self._live(name, self._head_or_empty()).select(KEY_COLUMN, *values)
        return (
            self.tables[name]
            .keyed(df)
            .join(stored_df, KEY_COLUMN, "left")
            .drop(KEY_COLUMN)
        )

    def replace(
        self, contents: Mapping[str, DataFrame], batches: int | None = None
    ) -> None:
        """Overwrite every table. The new contents may be derived from the current snapshot.

        The micro-batch count is unchanged unless ``batches`` is given.
        """
        head = self._head_or_empty()
        n_buckets = self.n_buckets or max(head.n_buckets, self._buckets_filled(head))
        changes = {name: TableChange(contents[name]) for name in self.tables}
        all_partitions = {name: head.depths(name) for name in self.tables}
        self._commit(
            head._replace(n_buckets=n_buckets), changes, all_partitions, batches
        )

    def replace_dates(
        self, contents: Mapping[str, DataFrame], dates: Iterable[date | str | None]
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``contents``, leaving the files of other dates untouched.

        A table omitted from ``contents`` has those partitions dropped.
        """
        partitions = set(map(DatePartitionedLayout.partition_of, dates))
        changes = {name: TableChange(df) for name, df in contents.items()}
        self._commit(
            self._head_or_empty(),
            changes,
            dict.fromkeys(self.tables, partitions),
            only=partitions,
        )

    def apply(
        self, changes: Mapping[str, TableChange], batches: int | None = None
    ) -> None:
        """Commit the changes as delta layers, then compact partitions that have too many layers.

        Compaction is staggered to spread its cost: each call compacts at most about one in
        ``max_layers`` partitions.
        """
        head = self._commit(self._head_or_empty(), changes, {}, batches)
        if self.n_buckets is None and self._buckets_filled(head) >= 2 * head.n_buckets:
            self.replace(self.read_all())
            return
        to_compact = {}
        for name in changes:
            layer_counts = head.depths(name)
            candidates = layer_counts.most_common(
                math.ceil(len(layer_counts) / self.max_layers)
            )
            if partitions := [
                partition
                for partition, n_layers in candidates
                if n_layers > self.max_layers
            ]:
                to_compact[name] = partitions
        if to_compact:
            self._commit(
                head,
                {
                    name: TableChange(self._read(name, head, to_compact[name]))
                    for name in to_compact
                },
                to_compact,
            )

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame. The result is valid until the same name is staged again."""
        path = f"{self.root}/work/{name}"
        df.write.parquet(path, "overwrite")
        # Read with the store's own session, because a stateful stream's session cannot split skewed keys.
        return self.spark.read.schema(df.schema).parquet(path)

    def superseded(self) -> list[str]:
        """List directories that the current snapshot does not reference. They can be deleted while no job is running."""
        unused_paths = []
        for name, layers in self._head_or_empty().layers.items():
            live_partitions, table_path = {
                layer.folder: set(layer.partitions) for layer in layers
            }, f"{self.root}/{name}"
            for folder in list_names(self.spark, table_path, "layer=*"):
                subdirs = (
                    list_names(self.spark, f"{table_path}/{folder}", "*=*")
                    if folder in live_partitions
                    else [""]
                )
                unused_paths += [
                    f"{table_path}/{folder}/{subdir}"
                    for subdir in subdirs
                    if subdir not in live_partitions.get(folder, ())
                ]
        return unused_paths

    def _buckets_filled(self, at: Commit) -> int:
        """Return the size of the largest bucketed table in whole multiples of ``bucket_bytes``."""
        bucketed_layers = [
            at.layers[name]
            for name, spec in self.tables.items()
            if isinstance(spec.layout, BucketedLayout)
        ]
        table_sizes = [
            sum(layer.mean_bytes * len(layer.partitions) for layer in layers)
            for layers in bucketed_layers
        ]
        return max(table_sizes, default=0) // self.bucket_bytes

    def _written_head(self) -> Commit:
        if (head := self.head()) is None:
            raise FileNotFoundError(f"nothing has been written to {self.root} yet")
        return head

    def _head_or_empty(self) -> Commit:
        n_buckets = self.n_buckets or self.spark.sparkContext.defaultParallelism
        return self.head() or Commit(
            -1, 0, n_buckets, {name: [] for name in self.tables}
        )

    def _read(
        self, name: str, at: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self._live(name, at, partitions).select(*self.tables[name].schema.names)

    def _live(
        self, name: str, at: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows not deleted by a later tombstone, optionally restricted to ``partitions``."""
        spec = self.tables[name]

        def scan_layers(layers: list[Layer]) -> DataFrame:
            folders = [
                f"{layer.folder}/{partition}"
                for layer in layers
                for partition in layer.partitions
                if partitions is None or partition in partitions
            ]
            if not folders:
                return self.spark.createDataFrame([], spec.stored_schema).limit(0)
            return spec.layout.read(
                self.spark,
                f"{self.root}/{name}",
                folders,
                spec.stored_schema,
                at.n_buckets,
            )

        df = scan_layers(at.layers[name])
        if tombstone_layers := [layer for layer in at.layers[name] if layer.removes]:
            tombstones_df = (
                scan_layers(tombstone_layers)
                .where("_removes")
                .select(KEY_COLUMN, "_commit")
                .toDF("_removed", "_removed_by")
            )
            is_deleted = F.expr(f"{KEY_COLUMN} = _removed AND _commit < _removed_by")
            return df.where("NOT _removes").join(tombstones_df, is_deleted, "left_anti")
        return df

    def _commit(
        self,
        head: Commit,
        changes: Mapping[str, TableChange],
        dropped_partitions: Mapping[str, Collection[str]],
        batches: int | None = None,
        only: set[str] | None = None,
    ) -> Commit:
        """Write one layer per change, then commit a snapshot that adds them and excludes ``dropped_partitions``."""
        commit_number, layers = head.number + 1, {}
        for name, table_layers in head.layers.items():
            to_drop = dropped_partitions.get(name, ())
            pruned_layers = [
                layer._replace(
                    partitions=[p for p in layer.partitions if p not in to_drop]
                )
                for layer in table_layers
            ]
            layers[name] = [layer for layer in pruned_layers if layer.partitions]

        def write_layer(
            name: str, added_df: DataFrame, removed_df: DataFrame | None
        ) -> None:
            spec = self.tables[name]
            live_folders = {layer.folder for layer in head.layers[name]}
            candidate_ids = (
                count(commit_number % _CYCLE, _CYCLE) if layers[name] else "ab"
            )
            folder = next(
                folder
                for folder in map("layer={}".format, candidate_ids)
                if folder not in live_folders
            )
            removed_df = removed_df if spec.key and layers[name] else None
            path = f"{self.root}/{name}/{folder}"
            partitions = spec.layout.write(
                spec.stored_rows(added_df, removed_df, commit_number),
                path,
                head.n_buckets,
            )
            if only is not None and not only.issuperset(partitions):
                raise ValueError(
                    f"{name} was given rows of {min(set(partitions) - only)}, which is not replaced"
                )
            if partitions:
                mean_bytes = get_folder_size(self.spark, path) // len(partitions)
                layers[name].append(
                    Layer(folder, partitions, mean_bytes, removed_df is not None)
                )

        run_concurrently(
            self.spark,
            *[partial(write_layer, name, *change) for name, change in changes.items()],
        )
        commit = Commit(
            commit_number,
            head.batches if batches is None else batches,
            head.n_buckets,
            layers,
        )
        create_marker(
            self.spark,
            f"{self.root}/commits/{commit_number:010d}",
            json.dumps(commit._asdict()),
        )
        return commit
