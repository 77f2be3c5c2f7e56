from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from docmart.session import session_settings, get_shared_dir
from docmart.sources import warehouse as warehouse_module
from docmart.sources.warehouse import ConflictError, Warehouse
from tests.helpers import assert_rows_equal, make_df, to_local_path

SCHEMA = "id string, value int"


@pytest.fixture
def put(spark, warehouse):
    def replace_table(table_name, records):
        with warehouse.transaction() as transaction:
            transaction.replace(table_name, make_df(spark, SCHEMA, records))

    return replace_table


def test_create_adds_missing_table_and_preserves_existing_table(warehouse, put):
    put("old", [("a", 1)])
    schema = warehouse.read("old").schema
    with warehouse.transaction() as transaction:
        transaction.create("old", schema)
        transaction.create("new", schema)
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert_rows_equal(reopened.read("old"), [("a", 1)])
    assert reopened.read("new").isEmpty() and reopened.read("new").schema == schema


def test_failed_write_rolls_back_transaction(spark, warehouse, put):
    put("first", [("a", 1)])
    with pytest.raises(
        Exception, match="disk on fire"
    ), warehouse.transaction() as transaction:
        transaction.replace("first", make_df(spark, SCHEMA, [("b", 2)]))
        transaction.progress["step"] = 1
        transaction.replace(
            "second",
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "disk on fire").isNull()
            ),
        )
    assert warehouse.tables().names == ["first"] and not warehouse.tables().progress
    assert_rows_equal(warehouse.read("first"), [("a", 1)])


def test_replacing_table_from_itself_keeps_earlier_snapshot_readable(warehouse, put):
    put("table", [("a", 1)])
    snapshot_df = warehouse.read("table")
    files = set(to_local_path(warehouse.root).rglob("*"))
    with warehouse.transaction() as transaction:
        transaction.replace(
            "table", snapshot_df.withColumn("value", F.col("value") + 1)
        )
    assert_rows_equal(warehouse.read("table"), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert files and all(path.exists() for path in files)


@pytest.mark.parametrize("keys_per_range", [2, 1_000])
def test_replace_keys_upserts_and_deletes_regardless_of_range_partitioning(
    spark, warehouse, put, monkeypatch, keys_per_range
):
    monkeypatch.setattr(warehouse_module, "KEYS_PER_RANGE", keys_per_range)
    unchanged_key = "kept 1"
    duplicate_key = "twice 0 "
    deleted_key = "gone 4"
    reinserted_key = "back"
    transient_key = "brief " + "9" * 30
    put(
        "table",
        [
            (unchanged_key, 0),
            (duplicate_key, 0),
            (duplicate_key, 0),
            (deleted_key, 0),
            (reinserted_key, 0),
            (None, 0),
        ],
    )
    batches = [
        (
            [(duplicate_key, 1), (None, 1), (transient_key, 1)],
            [deleted_key, reinserted_key],
        ),
        ([(duplicate_key, 2)] * 2, [transient_key]),
        ([(reinserted_key, 3)], []),
    ]
    for records, keys_to_delete in batches:
        keys_df = make_df(
            spark, "id string", zip([key for key, _ in records] + keys_to_delete)
        )
        with warehouse.transaction() as transaction:
            transaction.replace_keys("table", keys_df, make_df(spark, SCHEMA, records))
    assert_rows_equal(
        warehouse.read("table"),
        [
            (unchanged_key, 0),
            (duplicate_key, 2),
            (duplicate_key, 2),
            (reinserted_key, 3),
            (None, 1),
        ],
    )
    for lookup_df in (
        make_df(spark, "value int", [(0,), (1,)]),
        make_df(spark, "id string", zip([unchanged_key, None, deleted_key])),
    ):
        assert_rows_equal(
            warehouse.tables().matching("table", lookup_df),
            [(unchanged_key, 0), (None, 1)],
        )


def test_rewrite_rejects_dropped_columns(spark, warehouse, put):
    put("table", [("a", 1)])
    with pytest.raises(
        ValueError, match="value"
    ), warehouse.transaction() as transaction:
        transaction.rewrite(
            "table", warehouse.read("table"), lambda df: df.drop("value")
        )


def test_append_preserves_existing_folders(spark, warehouse):
    folders = []
    for value in range(3):
        with warehouse.transaction() as transaction:
            transaction.append("log", make_df(spark, SCHEMA, [("a", value)]))
        assert transaction.folders("log")[:-1] == folders
        folders = transaction.folders("log")
    assert_rows_equal(warehouse.read("log"), [("a", value) for value in range(3)])


def test_finds_latest_commit_with_logarithmic_existence_checks(warehouse, monkeypatch):
    for step in range(70):
        with warehouse.transaction() as transaction:
            assert transaction.progress.get("step", -1) == step - 1
            transaction.progress["step"] = step
    checked_paths = []
    original_exists = warehouse._files.exists
    monkeypatch.setattr(
        warehouse._files,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    assert warehouse.tables().progress == {"step": 69} and len(checked_paths) <= 14


def test_session_config_is_restored_after_writes_and_overlapping_overrides(spark, put):
    original_conf = spark.conf.getAll
    conf_key = "spark.sql.shuffle.partitions"
    put("table", [("a", 1)])
    first_override = session_settings(spark, {conf_key: "2"})
    second_override = session_settings(spark, {conf_key: "3"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.getAll == original_conf


def test_plan_check_detects_cross_join_in_table_write(spark, warehouse, checked_plans):
    with pytest.raises(
        AssertionError, match="NestedLoopJoin"
    ), warehouse.transaction() as transaction:
        transaction.replace(
            "pairs", spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse, put):
    with warehouse.transaction() as transaction:
        transaction.replace("ours", make_df(spark, SCHEMA, [("a", 1)]))
        put("theirs", [("b", 2)])
    assert warehouse.tables().names == ["ours", "theirs"]


def test_concurrent_writes_to_same_table_fail_later_commit(spark, warehouse, put):
    with pytest.raises(
        ConflictError, match="table"
    ), warehouse.transaction() as transaction:
        transaction.replace("table", make_df(spark, SCHEMA, [("a", 1)]))
        put("table", [("b", 2)])
    assert_rows_equal(warehouse.read("table"), [("b", 2)])


def test_commit_that_loses_race_fails_without_changing_tables(
    spark, warehouse, put, monkeypatch
):
    with pytest.raises(FileExistsError), warehouse.transaction() as transaction:
        transaction.replace("ours", make_df(spark, SCHEMA, [("a", 1)]))
        stale_results = [warehouse._latest()]
        original_latest = warehouse._latest
        put("theirs", [("b", 2)])
        monkeypatch.setattr(
            warehouse,
            "_latest",
            lambda: stale_results.pop() if stale_results else original_latest(),
        )
    assert warehouse.tables().names == ["theirs"]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
