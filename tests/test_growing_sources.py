"""Tests for sources that receive new files between runs, and for small-file compaction."""

from datetime import date

from martflow.ingest.compaction import DailyLanding
from martflow.ingest.extract import LandingZone
from martflow.ingest.queries import landing_compaction
from martflow.mart.late_data import refresh_late_data
from martflow.mart.stored import StoredMart
from martflow.sources.catalog_table import PartitionedTable
from martflow.sources.journal import Journal
from martflow.sources.tables import ORDERS, Sources, read_table
from tests.support import (
    arrow_table,
    parse_test_time,
    write_input_batch,
    list_data_files,
    frame,
    interrupted,
    order,
    collect_sorted_rows,
    create_sources,
    write_tables,
)

MARCH_1 = date(2026, 3, 1)
MARCH_2 = date(2026, 3, 2)


def test_late_file_with_equal_or_older_timestamp_is_ingested_once_and_refreshes_its_day(
    spark, warehouse, tmp_path
):
    landing = LandingZone(warehouse)
    mart = StoredMart(warehouse)
    for day, timestamp in enumerate(("03-09 10:00", "03-09 10:00", "03-08 07:00"), 1):
        batch = arrow_table(
            "raw_orders", [order(day, f"03-0{day}", ingested=timestamp)]
        )
        write_input_batch(tmp_path, "raw_orders.parquet", batch)
        raw = create_sources(spark).replace(
            orders=read_table(spark, tmp_path, "raw_orders")
        )
        assert [
            landing.extract_one(ORDERS, raw, cutoff)
            for cutoff in (parse_test_time("03-10"), None)
        ] == [1, 0]
        assert refresh_late_data(mart, raw).touched == [date(2026, 3, day)]
    assert collect_sorted_rows(landing.read().orders) == collect_sorted_rows(raw.orders)
    assert collect_sorted_rows(mart.read(), "n_orders") == [(1,)] * 3


def test_file_extended_in_place_ingests_only_new_rows(spark, warehouse, tmp_path):
    landing = LandingZone(warehouse)
    first_order = order(1, "03-01")
    for rows, n_new in (
        ([first_order], 1),
        ([first_order, first_order, order(2, None)], 2),
    ):
        raw = Sources.read(spark, write_tables(tmp_path / "data", raw_orders=rows))
        assert landing.extract_one(ORDERS, raw) == n_new
    assert collect_sorted_rows(landing.read().orders) == collect_sorted_rows(raw.orders)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, warehouse):
    landing = DailyLanding(warehouse, ORDERS)
    batch_df = frame(
        spark, "raw_orders", *(order(n, None, ingested=f"03-0{n}") for n in (1, 2))
    )
    for _ in range(2):
        landing.append(batch_df)
    rows = collect_sorted_rows(landing.table.read())
    files = list_data_files(landing.table.location)
    with interrupted(Journal, "append"):
        landing.compact(before=MARCH_2)
    assert list_data_files(landing.table.location) == files
    with interrupted(PartitionedTable, "replace_partitions"):
        landing.compact(before=MARCH_2)
    # Simulate the worst-case failure: old files are deleted but the new file is not yet in place.
    landing.table.replace_partitions(landing.table.read().limit(0), [MARCH_1])

    landing.compact(before=MARCH_2)
    assert collect_sorted_rows(landing.table.read()) == rows
    assert collect_sorted_rows(landing.files(), "ingest_date", "n_files") == [
        (MARCH_1, 1),
        (MARCH_2, 2),
    ]
    files = list_data_files(landing.table.location)
    assert landing.compact(before=MARCH_2) == []
    assert list_data_files(landing.table.location) == files


def test_compaction_merges_closed_days_into_one_file_and_skips_open_days(
    spark, tmp_path
):
    timestamps = (
        "03-30 05:55",
        "03-30 06:00",
        "03-30 23:55",
        "03-31 00:00",
        "03-31 12:00",
    )
    orders = [
        order(n // 2, None, n, ingested=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    assert collect_sorted_rows(
        landing_compaction(spark, write_tables(tmp_path, raw_orders=orders))
    ) == [
        (date(2026, 3, 30), 3, 2, 30, 3, 1),
        (date(2026, 3, 31), 2, 2, 20, 2, 2),
    ]
