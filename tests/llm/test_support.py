import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docmart.llm.quality import add_text_metrics
from docmart.llm.support.batches import slice_by_size
from docmart.llm.support.frames import repartition_if_small
from docmart.llm.support.packed import pack, unpack
from docmart.llm.support.scratch import ScratchStorage
from tests.helpers import assert_rows_equal, to_local_path


def test_pack_round_trips_mixed_integer_widths():
    rng = np.random.default_rng(0)
    parts = [
        {"a": rng.integers(low, high, 100), "b": np.arange(100)}
        for low, high in ((0, 1), (0, 70_000), (-9, 9))
    ]
    tables = [
        pa.table(pack(part, part["b"] % 7)).select(
            ["bucket", "size", "widths", "a", "b"]
        )
        for part in parts
    ]
    actual = unpack(pa.concat_tables(tables))
    assert sorted(zip(actual["a"], actual["b"])) == sorted(
        pair for part in parts for pair in zip(part["a"], part["b"])
    )


def test_slice_by_size_respects_limit_without_splitting_or_skipping_values():
    assert list(slice_by_size(np.array([4, 6, 0, 1, 25, 0, 3]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 7),
    ]


def test_scratch_storage_releases_only_its_own_tables(spark):
    storage = ScratchStorage(spark)
    other_storage = ScratchStorage(spark)
    df = storage.write(spark.range(3))
    other_df = other_storage.write(spark.range(3))
    table_dir = to_local_path(df.inputFiles()[0]).parent
    storage.release(df)
    with pytest.raises(KeyError):
        storage.release(other_df)
    assert not table_dir.exists() and other_df.count() == 3


def test_metrics_overwrite_existing_column_and_count_invalid_utf8_as_one_character(
    spark,
):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1).select(
        F.lit(b"a\xff b").cast("string").alias("text"), F.lit("old").alias("N_WORDS")
    )
    assert_rows_equal(add_text_metrics(df).select("n_words", "word_chars"), [(2, 3)])


def test_repartitions_only_single_file_input(spark):
    df = spark.range(40_000).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    single_file_df, multi_file_df = (
        ScratchStorage(spark).write(df.repartition(n_files)) for n_files in (1, 2)
    )
    assert repartition_if_small(multi_file_df) is multi_file_df
    n_partitions = (
        repartition_if_small(single_file_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert n_partitions >= min(2, spark.sparkContext.defaultParallelism)
    assert (
        repartition_if_small(single_file_df).exceptAll(df).isEmpty()
        and repartition_if_small(single_file_df).count() == df.count()
    )
