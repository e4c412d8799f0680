from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from martflow.sources.files import Folder
from martflow.sources.journal import Journal
from martflow.sources.scratch import ScratchSpace, create_scratch_dir
from martflow.sources.warehouse import Warehouse
from tests.support import (
    with_failing_column,
    list_data_files,
    interrupted,
    collect_sorted_rows,
)

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
DAYS_SCHEMA = "day date, n int"
COUNTS_SCHEMA = "id bigint, n bigint"


@pytest.fixture
def days(spark, warehouse):
    table = warehouse.partitioned_table("days", DAYS_SCHEMA, "day")
    table.overwrite(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], DAYS_SCHEMA))
    return table


@pytest.fixture
def counts(spark, warehouse):
    table = warehouse.snapshot_table("counts", COUNTS_SCHEMA, "id >> 4")
    table.upsert(
        spark.createDataFrame([(-1, 1), (1, 1), (100, 1)], COUNTS_SCHEMA), ["id"]
    )
    return table


def test_replace_partitions_ignores_rows_from_other_partitions(spark, days):
    df = spark.createDataFrame([(MONDAY, 7), (TUESDAY, 8), (None, 9)], DAYS_SCHEMA)
    assert days.replace_partitions(df, [MONDAY]) == 1
    assert collect_sorted_rows(days.read()) == [(MONDAY, 7), (TUESDAY, 2)]


def test_cleared_partition_can_be_repopulated(spark, days):
    df = spark.createDataFrame([(MONDAY, 7)], DAYS_SCHEMA)
    assert days.replace_partitions(df.limit(0), [MONDAY, date(2026, 1, 7)]) == 0
    assert collect_sorted_rows(days.read()) == [(TUESDAY, 2)]
    days.replace_partitions(df, [MONDAY])
    assert collect_sorted_rows(days.read()) == [(MONDAY, 7), (TUESDAY, 2)]


def test_overwrite_removes_old_partitions(spark, days):
    days.overwrite(spark.createDataFrame([(MONDAY, 7)], DAYS_SCHEMA))
    assert collect_sorted_rows(days.read()) == [(MONDAY, 7)]


def test_failed_overwrite_preserves_existing_data(spark, warehouse):
    table = warehouse.table("ids", "id bigint")
    assert table.overwrite(spark.range(5)) == 5
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(with_failing_column(spark.range(9), "id"))
    table.append(spark.range(1))
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_anew")
    reopened.restore_catalog()
    assert (
        spark.table(table.name).count()
        == spark.table(reopened.qualified("ids")).count()
        == 6
    )


def test_sql_insert_overwrite_preserves_other_partitions(spark, days):
    spark.sql(f"INSERT OVERWRITE {days.name} SELECT 7, DATE '2026-01-05'")
    assert collect_sorted_rows(days.read()) == [(MONDAY, 7), (TUESDAY, 2)]


def test_table_data_survives_catalog_loss(spark, warehouse, days):
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_anew")
    assert reopened.table_names() == []
    table = reopened.partitioned_table("days", DAYS_SCHEMA, "day")
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_restore_catalog_registers_all_tables_and_views(spark, warehouse, days):
    warehouse.table("other", DAYS_SCHEMA)
    for table in ("other", "days"):
        warehouse.view("a_view", table, "n + 1 AS more")
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_anew")
    reopened.restore_catalog()
    assert reopened.table_names() == ["a_view", "days", "other"]
    assert collect_sorted_rows(spark.table(reopened.qualified("a_view"))) == [
        (2,),
        (3,),
    ]


def test_table_names_with_sql_injection_or_path_traversal_are_rejected(warehouse):
    for name in ("a; DROP TABLE b", "../a"):
        with pytest.raises(ValueError, match="letters"):
            warehouse.table(name, DAYS_SCHEMA)


def test_merge_rewrites_only_affected_shards(spark, counts):
    files_before = set(counts.read().inputFiles())
    counts.upsert(spark.createDataFrame([(1, 5), (2, 6)], COUNTS_SCHEMA), ["id"])
    assert collect_sorted_rows(counts.read()) == [(-1, 1), (1, 5), (2, 6), (100, 1)]
    assert len(files_before & set(counts.read().inputFiles())) == 2
    assert [Path(folder).name for folder in counts.superseded_folders()] == ["shard=0"]


def test_merge_rejects_writes_to_unread_shards(spark, counts):
    rows_before = collect_sorted_rows(counts.read())
    updates_df = spark.createDataFrame([(1, 5)], COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="never read"):
        counts.merge(updates_df, lambda _, df: df.withColumn("id", F.col("id") + 100))
    assert collect_sorted_rows(counts.read()) == rows_before


def test_reopened_table_keeps_original_sharding(spark, warehouse, counts):
    reopened = warehouse.snapshot_table("counts", COUNTS_SCHEMA, "id")
    reopened.upsert(spark.createDataFrame([(100, 5)], COUNTS_SCHEMA), ["id"])
    assert collect_sorted_rows(counts.read()) == [(-1, 1), (1, 1), (100, 5)]


def test_merge_preserves_snapshot_isolation_for_readers(spark, counts):
    snapshot_df = counts.read()
    counts.upsert(spark.createDataFrame([(1, 5)], COUNTS_SCHEMA), ["id"])
    assert collect_sorted_rows(snapshot_df) == [(-1, 1), (1, 1), (100, 1)]


def test_accumulate_is_atomic_and_idempotent(spark, counts):
    rows_before = collect_sorted_rows(counts.read())
    increments_df = spark.createDataFrame([(1, 5)], COUNTS_SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        counts.accumulate(with_failing_column(increments_df, "n"), ["id"], 0, n=F.sum)
    with interrupted(Journal, "append"):
        counts.accumulate(increments_df, ["id"], 0, n=F.sum)
    assert collect_sorted_rows(counts.read()) == rows_before
    for _ in range(2):
        counts.accumulate(increments_df, ["id"], 0, n=F.sum)
    assert collect_sorted_rows(counts.read()) == [(-1, 1), (1, 6), (100, 1)]


def test_journal_preserves_order_and_rejects_conflicting_writes(spark, warehouse):
    journal = warehouse.journal("notes")
    assert journal.last() is None
    for number in range(12):
        journal.append({"number": number, "odd": number % 2 == 1, "text": "é\n"})
    assert [record["number"] for record in journal] == list(range(12))
    assert journal.last(odd=False) == {"number": 10, "odd": False, "text": "é\n"}
    with pytest.raises(FileExistsError):
        journal.append({}, position=11)
    assert spark.read.json(journal.path).count() == 12


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    other_df = ScratchSpace(spark).keep(spark.range(3))
    files_before = list_data_files(checkpoint_dir)
    with ScratchSpace(spark) as scratch:
        assert scratch.keep_counted(spark.range(5))[1] == 5
        assert list_data_files(checkpoint_dir).keys() > files_before.keys()
    assert list_data_files(checkpoint_dir) == files_before
    assert other_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_journal_reflects_appends_from_other_instances(warehouse):
    reader = warehouse.journal("notes")
    for length in range(1, 20):
        warehouse.journal("notes").append({})
        assert len(warehouse.journal("notes")) == length
        if length % 5 == 0:
            assert len(reader) == length


def test_concurrent_journal_appends_are_both_recorded(warehouse):
    original_add_text = Folder.add_text

    def add_text_with_conflict(folder, name, text):
        if not folder.size():
            original_add_text(folder, name, '{"job": "lookup"}')
        original_add_text(folder, name, text)

    with patch.object(Folder, "add_text", add_text_with_conflict):
        warehouse.journal("runs").append({"job": "reload"})
    assert list(warehouse.journal("runs")) == [{"job": "lookup"}, {"job": "reload"}]
