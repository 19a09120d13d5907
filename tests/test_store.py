"""Test that TableStore commits are atomic across tables and tolerate writer failures."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from survey_lake.model import LONG, TEXT, TIME, struct
from survey_lake.session import get_shared_folder
from survey_lake.sources.files import create_marker, get_last_file_name, read_text
from survey_lake.sources.layouts import DatePartitionedLayout, BucketedLayout
from survey_lake.sources.store import TableChange, TableStore, TableSpec
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    get_input_files,
    frame,
    parse_utc,
)

ROW_SCHEMA = struct(key=LONG, value=TEXT)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark,
        str(tmp_path),
        {"left": TableSpec(ROW_SCHEMA, ("key",)), "right": TableSpec(ROW_SCHEMA)},
        max_layers=3,
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(
        spark, [{"key": key, "value": value} for key, value in pairs], ROW_SCHEMA
    )


def test_uninitialized_store_is_distinguished_from_empty_store(store):
    with pytest.raises(FileNotFoundError):
        store.read("left")
    assert store.read_or_empty("left").count() == 0


def test_delete_by_key_affects_only_earlier_rows(store, rows):
    store.replace(
        {"left": rows((1, "a"), (1, "b"), (None, "c"), (2, "d")), "right": rows()}
    )
    store.apply(
        {
            "left": TableChange(rows((1, "e")), rows((1, None), (None, None))),
            "right": TableChange(rows((5, "x"))),
        }
    )
    assert sorted_column_values(store.read("left"), "value") == ["d", "e"]
    store.apply(
        {"left": TableChange(rows((None, "f"))), "right": TableChange(rows((5, "x")))}
    )
    assert sorted_column_values(store.read("left"), "value") == ["d", "e", "f"]
    assert sorted_column_values(store.read("right"), "value") == ["x", "x"]


def test_layers_are_compacted_and_folders_reused(store, rows):
    for i in range(8):
        store.apply(
            {
                "left": TableChange(rows((1, str(i))), rows((1, None))),
                "right": TableChange(rows((i, ""))),
            },
            i + 1,
        )
    assert (store.head().batches, store.head().depths("left")) == (8, {"": 2})
    assert sorted_column_values(store.read("left"), "value") == ["7"]
    assert sorted_column_values(store.read("right"), "key") == list(range(8))
    assert [layer.folder for layer in store.head().layers["left"]] == [
        "layer=a",
        "layer=9",
    ]


@pytest.mark.parametrize("unique", [True, False])
def test_buckets_are_compacted_incrementally(spark, rows, tmp_path, unique):
    table_specs = {"t": TableSpec(ROW_SCHEMA, ("key",), BucketedLayout(unique))}
    expected = dict.fromkeys([None, *range(30)], "first")
    store = TableStore(
        spark, str(tmp_path / "with space"), table_specs, max_layers=2, n_buckets=4
    )
    store.replace({"t": rows(*expected.items())})
    for i, expected_depths in enumerate([[2, 2, 2, 2], [1, 1, 3, 3], [1, 1, 2, 2]]):
        upserts = dict.fromkeys([None, *range(5 + 5 * i, 25 + 5 * i)], str(i))
        store.apply(
            {
                "t": TableChange(
                    rows(*upserts.items()), rows(*upserts.items(), (i, expected.pop(i)))
                )
            }
        )
        expected |= upserts
        assert sorted(store.head().depths("t").values()) == expected_depths
        assert_same_rows(store.read("t"), rows(*expected.items()))

    lookup_df = rows((None, "a"), (0, "b"), (4, "c"))
    assert sorted_column_values(store.matching("t", lookup_df), "value") == [
        "2",
        "first",
    ]
    assert sorted_column_values(
        store.beside("t", lookup_df, F.col("value").alias("held")), "held"
    ) == [None, "2", "first"]

    for folder in store.superseded():
        shutil.rmtree(folder)
    TableStore(spark, store.root, table_specs, n_buckets=2).replace(store.read_all())
    assert store.head().depths("t") == {"bucket=0": 1, "bucket=1": 1}
    assert_same_rows(
        store.matching("t", rows(*expected.items())), rows(*expected.items())
    )


def test_growing_table_is_rebucketed(spark, rows, tmp_path):
    table_specs = {"t": TableSpec(ROW_SCHEMA, ("key",), BucketedLayout(unique=True))}
    TableStore(spark, str(tmp_path), table_specs, n_buckets=1).replace(
        {"t": rows((0, "old"), (None, "stays"))}
    )
    store = TableStore(spark, str(tmp_path), table_specs, bucket_bytes=50_000)
    added_df = spark.range(3000).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )
    store.apply({"t": TableChange(added_df, rows((0, None)))}, batches=7)
    head = store.head()
    assert (
        head.n_buckets > 2
        and head.batches == 7
        and list(head.depths("t").values()) == [1] * head.n_buckets
    )
    assert (store.matching("t", added_df).count(), store.read("t").count()) == (
        3000,
        3001,
    )


def test_date_partitions_are_replaced_and_read_independently(spark, tmp_path):
    def make_dated_df(**timestamps_by_value):
        return frame(
            spark,
            [
                {"at": ts and parse_utc(ts), "value": value}
                for value, ts in timestamps_by_value.items()
            ],
            schema,
        )

    schema = struct(at=TIME, value=TEXT)
    store = TableStore(
        spark,
        str(tmp_path),
        {
            name: TableSpec(schema, layout=DatePartitionedLayout("at"))
            for name in ("t", "u")
        },
    )
    initial_df = make_dated_df(a="2024-01-01 23:59:59.999999", b="2024-01-02", c=None)
    store.replace({"t": initial_df, "u": initial_df})
    other_partition_files = get_input_files(
        *store.read_all(["2024-01-01", None]).values()
    )
    assert other_partition_files and not any(
        "2024-01-02" in path for path in other_partition_files
    )

    with pytest.raises(ValueError, match="2024-01-03, which is not replaced"):
        store.replace_dates({"t": make_dated_df(x="2024-01-03")}, ["2024-01-02"])
    store.replace_dates(
        {"t": make_dated_df(d="2024-01-02 05:00"), "u": make_dated_df()},
        [date(2024, 1, 2)],
    )
    assert [sorted_column_values(df, "value") for df in store.read_all().values()] == [
        ["a", "c", "d"],
        ["a", "c"],
    ]
    assert {
        path
        for path in get_input_files(*store.read_all().values())
        if "2024-01-02" not in path
    } == other_partition_files
    assert store.dates() == {None, "2024-01-01", "2024-01-02"}
    superseded_folders = [
        "t/layer=a/batch_date=2024-01-02",
        "u/layer=1/",
        "u/layer=a/batch_date=2024-01-02",
    ]
    assert store.superseded() == [
        f"{tmp_path}/{folder}" for folder in superseded_folders
    ]


def test_create_marker_does_not_overwrite_existing_marker(spark, tmp_path):
    create_marker(spark, f"{tmp_path}/1", "first")
    with pytest.raises(FileExistsError):
        create_marker(spark, f"{tmp_path}/1", "second")
    assert (
        get_last_file_name(spark, str(tmp_path)),
        read_text(spark, f"{tmp_path}/1"),
    ) == ("1", "first")


@pytest.mark.parametrize("whole", [True, False])
def test_failed_write_leaves_tables_unchanged_and_can_be_retried(store, rows, whole):
    def write_tables(right_df):
        tables = {"left": rows((2, "new")), "right": right_df}
        if whole:
            store.replace(tables)
        else:
            store.apply(
                {
                    name: TableChange(added_df, rows((1, None)))
                    for name, added_df in tables.items()
                }
            )

    store.replace({"left": rows((1, "old")), "right": rows()})
    snapshot_df = store.read("left")
    with pytest.raises(Exception, match="lost"):
        write_tables(
            rows((2, "new")).withColumn("key", F.raise_error(F.lit("lost")).cast(LONG))
        )
    assert sorted_column_values(store.read("left"), "value") == ["old"]

    write_tables(rows((2, "new")))
    assert [sorted_column_values(df, "value") for df in store.read_all().values()] == [
        ["new"],
        ["new"],
    ]
    assert sorted_column_values(snapshot_df, "value") == ["old"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
