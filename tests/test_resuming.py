"""Test that streaming and incremental jobs give complete results however their input arrives.

Each job receives the edge-case dataset (`odd_shop`) in three out-of-order batches. During the
second batch, a failure is injected right after the first write and the job is then restarted.
"""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from tests.odd_shop import odd_shop
from tests.support import (
    TABLES,
    add_rows,
    assert_matches_definition,
    assert_same_rows,
    create_df,
    write_simple_dataset,
    values,
    write_tables,
)
from tillsight.cli import discover_jobs
from tillsight.incremental.accounts import CustomerDimension
from tillsight.incremental.totals import CustomerTotals
from tillsight.sources.batch_table import BatchTable
from tillsight.sources.schema import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from tillsight.storage import run_concurrently
from tillsight.streaming.customers import LapseAlerts
from tillsight.streaming.sales import CleanSales, DailyCityRevenue
from tillsight.warehouse.feeds import FeedLoader

JOBS = discover_jobs()

# The input tables that receive new rows between runs of each job.
APPENDED_TABLES_BY_JOB = {
    "stream_clean_sales": ["sales_feed"],
    "stream_customer_rfm": ["fact_sales"],
    "stream_daily_city_revenue": ["fact_sales"],
    "stream_cohort_retention": ["fact_sales"],
    "stream_basket_pairs": ["fact_sales"],
    "stream_lapse_alerts": ["fact_sales"],
    "stream_return_matching": ["fact_sales", "order_returns"],
    "sales_feed_load": ["sales_feed"],
    "customer_upsert": ["customer_feed"],
    "customer_history": ["customer_feed"],
    "rfm_incremental_refresh": ["sales_feed"],
    "cohort_incremental_refresh": ["sales_feed"],
}


def fail_after_first_write(monkeypatch):
    """Patch `BatchTable.write` to always raise; only the first call writes before raising."""
    original_write = BatchTable.write
    attempts = count()

    def failing_write(table, batch, rows):
        if next(attempts) == 0:
            original_write(table, batch, rows)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(BatchTable, "write", failing_write)


@pytest.mark.parametrize("name", APPENDED_TABLES_BY_JOB)
def test_incremental_runs_recover_from_failure_and_are_idempotent(
    spark, tmp_path, monkeypatch, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    dataset = odd_shop()
    folder = write_tables(
        tmp_path / "in", {**dataset, **dict.fromkeys(APPENDED_TABLES_BY_JOB[name], [])}
    )

    def append_batch(batch_index):
        for table in APPENDED_TABLES_BY_JOB[name]:
            add_rows(folder, TABLES[table], dataset[table][batch_index::3])

    def run_job():
        return JOBS[name](session, folder, str(tmp_path / "out"))

    append_batch(0)
    run_job()
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        fail_after_first_write(patch)
        run_job()
    append_batch(2)
    assert_matches_definition(run_job(), folder, name)
    assert_matches_definition(run_job(), folder, name)


def test_streams_read_existing_and_new_partitions(spark, odd_folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    partition_columns = dict(
        fact_sales="store_id", sales_feed="store_id", order_returns="order_id"
    )
    for name in TABLES.keys() - partition_columns.keys():
        shutil.copytree(TABLES[name].path(odd_folder), TABLES[name].path(tmp_path))
    streams = [name for name in APPENDED_TABLES_BY_JOB if name.startswith("stream_")]
    jobs = [
        partial(JOBS[name], session, str(tmp_path), str(tmp_path / "out"))
        for name in streams
    ]

    for predicate in ("{} % 2 = 0", "NOT {} % 2 <=> 0"):
        for name, column in partition_columns.items():
            df = TABLES[name].read(session, odd_folder).filter(predicate.format(column))
            df.write.mode("append").partitionBy(column).parquet(
                TABLES[name].path(tmp_path)
            )
        results = run_concurrently(session, jobs)
    for name, result_df in zip(streams, results):
        assert_matches_definition(result_df, odd_folder, name)


def test_stream_reads_dates_from_partition_paths(spark, tmp_path):
    folder = write_simple_dataset(tmp_path / "in", [(1, 1, "a", "2024-01-01", 1)])
    for day, mode in ((1, "overwrite"), (2, "append")):
        sales_df = create_df(
            spark, SALES.ddl, [(day, 1, 0, 1, date(2024, 1, day), 1, Decimal(day))]
        )
        sales_df.write.mode(mode).partitionBy("order_date").parquet(SALES.path(folder))
        result_df = JOBS["stream_daily_city_revenue"](spark, folder, str(tmp_path))
    assert sorted(values(result_df.selectExpr("day(order_date)", "revenue"))) == [
        (1, 1),
        (2, 2),
    ]


def test_merge_writes_only_changed_accounts(spark, odd_folder, tmp_path):
    feed_df = CUSTOMER_FEED.read(spark, odd_folder)
    update_df = create_df(
        spark,
        CUSTOMER_FEED.ddl,
        [(999, datetime(2025, 1, 1), 2, "New", "A", "B", None)],
    )
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.initialize(CUSTOMERS.read(spark, odd_folder))
    dimension.merge(feed_df)
    written_paths = set(tmp_path.rglob("*"))
    dimension.merge(feed_df)
    assert set(tmp_path.rglob("*")) == written_paths

    dimension.merge(feed_df.union(update_df))
    assert values(
        dimension.accounts.read_batch(2).select("customer_id", "change_id")
    ) == [(2, 999)]
    assert not list(tmp_path.rglob("snapshots"))


def test_stream_quarantines_all_rejected_messages_unmodified(
    spark, odd_folder, tmp_path
):
    stream = CleanSales(spark, odd_folder, str(tmp_path))
    stream.catch_up()
    rejected_df = (
        SALES_FEED.read(spark, odd_folder)
        .distinct()
        .join(stream.current(), "feed_id", "anti")
    )
    quarantined_df = stream.quarantine.read()
    assert_same_rows(quarantined_df.drop("reason").collect(), rejected_df.collect())
    assert {"bad_date", "missing_date", "unknown_or_incomplete_store"} < {
        row.reason for row in quarantined_df.collect()
    }


def test_loader_quarantines_raw_text(spark, odd_folder, tmp_path):
    feed_df = SALES_FEED.read(spark, odd_folder)
    loader = FeedLoader(spark, str(tmp_path))
    loader.load(feed_df)
    rejected_df = feed_df.distinct().join(loader.lines.read(), "feed_id", "anti")
    assert_same_rows(
        loader.quarantine.read().drop("status").collect(), rejected_df.collect()
    )
    assert loader.lines.read().drop("feed_id").dtypes == list(SALES.columns.items())


def test_rejected_account_changes_are_quarantined_once(spark, odd_folder, tmp_path):
    dimension = CustomerDimension(spark, str(tmp_path))
    for _ in range(2):
        dimension.merge(CUSTOMER_FEED.read(spark, odd_folder))
    rejected_df = dimension.quarantine.read().select("change_id", "reason")
    assert sorted(values(rejected_df)) == [
        (80, "missing_customer_id"),
        (81, "city_too_long"),
    ]


def test_totals_are_merged_in_one_batch_per_month(spark, odd_folder, tmp_path):
    JOBS["rfm_incremental_refresh"](spark, odd_folder, str(tmp_path))
    assert CustomerTotals(spark, str(tmp_path)).totals.batches() == [0, 1, 2, 3]


def test_late_arriving_sale_retracts_alert_in_running_stream(spark, tmp_path):
    lines = [(1, 1, "a", "2023-10-01", 1), (2, 1, "a", "2024-03-01", 1)]
    folder = write_simple_dataset(tmp_path / "in", lines)
    alerts = LapseAlerts(spark, folder, str(tmp_path))
    query = alerts.start()
    try:
        query.processAllAvailable()
        (alert,) = alerts.current().collect()
        assert list(map(str, alert)) == ["1", "2023-10-01", "2023-12-31", "2024-03-01"]
        add_rows(folder, SALES, [(3, 1, 0, 1, "2023-12-31", 1, 1)])
        query.processAllAvailable()
        assert values(alerts.current()) == []
    finally:
        query.stop()


def test_stream_limits_files_per_batch_and_does_not_skip_old_files(spark, tmp_path):
    folder = write_simple_dataset(tmp_path / "in", [(1, 1, "a", "2024-01-01", 1)])
    add_rows(folder, SALES, [(2, 1, 0, 1, "2024-01-01", 1, 2)])
    stream = DailyCityRevenue(spark, folder, str(tmp_path), files_per_batch=1)
    stream.catch_up()
    assert stream.days.batches() == [0, 1]
    assert values(stream.current().select("revenue", "line_count")) == [(3, 2)]

    add_rows(folder, SALES, [(3, 1, 0, 1, "2024-01-01", 1, 4)])
    os.utime(f"{SALES.path(folder)}/part-002.parquet", (1e9, 1e9))
    stream.catch_up()
    assert values(stream.current().select("revenue", "line_count")) == [(7, 3)]
