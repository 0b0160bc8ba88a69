from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martsmith.sinks.folders import append_batch, read_batches
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sinks.targets import (
    FolderTarget,
    WarehouseTarget,
    target_from_environment,
)
from martsmith.sources.schemas import LONG, TEXT, build_schema
from martsmith.workspace import (
    IterationCheckpointer,
    frees_scratch,
    materialize,
    scratch_scope,
)
from tests.support import assert_same_rows, settings

SCHEMA = build_schema(key=TEXT, amount=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)


def test_merge_replaces_or_deletes_all_rows_for_matching_keys(table, rows):
    assert not table.exists() and table.read().isEmpty()
    table.merge(rows(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("c", 4)))
    table.merge(
        rows(("a", 5), (None, 6), ("c", 0), ("d", 0)), remove_when=col("amount") == 0
    )
    assert_same_rows(table.read(), [("a", 5), ("b", 2), ("b", 2), (None, 6)])


def test_retried_merge_overwrites_previous_attempt(table, rows):
    table.add(rows(("a", 1), ("b", 1)), version=0)
    table.add(rows(("a", 2), ("a", 3), ("b", 7)), version=1)
    table.add(rows(("a", 2), ("a", 3)), version=1)
    assert_same_rows(table.read(), [("a", 6), ("b", 1)])
    with pytest.raises(ValueError, match="already holds"):
        table.merge(rows(), version=0)


def test_uncommitted_merge_is_ignored(table, rows, tmp_path):
    table.merge(rows(("a", 1)))
    table.merge(rows(("a", 2)))
    (tmp_path / "00000001-changes" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(rows(("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_compaction_preserves_rows_and_expires_old_folders(table, rows):
    for amount, key in enumerate("abcab"):
        table.merge(rows((key, amount)), remove_when=col("key") == "c")
    assert_same_rows(table.read(), [("a", 3), ("b", 4)])
    assert ("c", 2) in table.log().collect()
    expired = [Path(folder).name for folder in table.expired_folders()]
    assert expired == ["00000000-full", "00000001-changes", "00000002-changes"]


def test_point_lookup_prunes_buckets(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_bytes=10_000)
    initial_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "string(id) AS key", "id AS amount"
    )
    table.merge(initial_df)
    changes_df = initial_df.filter("amount % 5 = 0").withColumn(
        "amount", -col("amount")
    )
    table.merge(changes_df, remove_when=col("key") == "10")
    table.merge(rows(("15", 0)))

    def get_input_bytes(df):
        return sum(
            Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
        )

    point_lookup_df = table.read(keys_of=rows(("5", 0)))
    assert_same_rows(point_lookup_df, [("5", -5)])
    assert get_input_bytes(point_lookup_df) < get_input_bytes(table.read()) / 10
    lookup_keys_df = rows(
        *((key, 0) for key in ("4", "5", "5", "10", "15", "unknown", None))
    )
    assert_same_rows(
        table.read(keys_of=lookup_keys_df), [("4", 4), ("5", -5), ("15", 0)]
    )
    assert table.read(keys_of=initial_df).count() == table.read().count() == 29_999
    assert table.read(keys_of=rows()).isEmpty()


def test_failed_replace_preserves_published_table(spark, rows, tmp_path):
    target = FolderTarget(str(tmp_path))
    target.replace("amounts", rows(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.replace(
            "amounts", rows(("a", 0)).withColumn("amount", 1 / col("amount"))
        )
    assert_same_rows(target.read(spark, "amounts"), [("a", 1)])


def test_append_batch_overwrites_only_same_batch_id(spark, rows, tmp_path):
    for batch_id, amount in [(0, 1), (1, 2), (1, 3)]:
        append_batch(rows(("a", amount)), str(tmp_path), batch_id)
    assert_same_rows(read_batches(spark, str(tmp_path), SCHEMA), [("a", 1), ("a", 3)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, rows, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            outer_scope_df = materialize(rows(("a", 1)))
            with scratch_scope(spark):
                materialize(outer_scope_df)
                assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert_same_rows(outer_scope_df, [("a", 1)])


def test_iterations_and_operators_retain_only_latest_checkpoint(spark, rows, tmp_path):
    @frees_scratch
    def increment_amounts(df):
        checkpointer = IterationCheckpointer()
        for _ in range(3):
            df = checkpointer.store(df.withColumn("amount", col("amount") + 1))
            assert len(list(tmp_path.iterdir())) == 1
        return df

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert_same_rows(increment_amounts(rows(("a", 1))), [("a", 4)])
    assert len(list(tmp_path.iterdir())) == 1


def test_target_from_environment_resolves_folder_or_warehouse():
    assert target_from_environment({"MARTSMITH_TARGET_PATH": "/marts"}) == FolderTarget(
        "/marts"
    )
    # The password is a dummy test value.
    warehouse = target_from_environment(
        {
            "MARTSMITH_TARGET_FORMAT": "jdbc",
            "MARTSMITH_TARGET_SCHEMA": "shop",
            "MARTSMITH_TARGET_OPTION_PASSWORD": "made-up",
            "MARTSMITH_TARGET_OPTION_numPartitions": "4",
        }
    )
    options = {"password": "made-up", "numPartitions": "4"}
    assert warehouse == WarehouseTarget("jdbc", options, "shop")
    assert "made-up" not in repr(warehouse)
    with pytest.raises(ValueError, match="no target"):
        target_from_environment({})
