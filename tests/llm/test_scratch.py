"""Tests for intermediate table cleanup and the broadcast size check."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from survey_lake.llm.scratch import Scratch, broadcast_if_small
from survey_lake.session import get_shared_folder


def test_deletes_intermediate_tables_on_failure_and_keeps_results(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    with pytest.raises(ZeroDivisionError), Scratch(spark, "trial") as scratch:
        result_df = scratch.result(scratch.table(spark.range(3)))
        assert len(list(shared_dir.glob("trial-*"))) == 2
        raise ZeroDivisionError
    assert len(list(shared_dir.glob("trial-*"))) == 1 and result_df.count() == 3


def test_broadcast_check_uses_uncompressed_array_size(spark):
    short_arrays_df, long_arrays_df = (
        spark.range(10).withColumn("zeros", F.array_repeat(F.lit(0), size))
        for size in (1, 1000)
    )
    assert broadcast_if_small(short_arrays_df, max_bytes=10_000) is not short_arrays_df
    assert broadcast_if_small(long_arrays_df, max_bytes=10_000) is long_arrays_df
