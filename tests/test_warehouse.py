"""Tests for warehouse tables, published reports and exports, including reruns and interruptions."""

from __future__ import annotations

import logging
import shutil
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    read_csv_export,
    run_sql_definition,
    create_df,
    write_simple_dataset,
    values,
)
from tillsight import Star, cli
from tillsight.cohorts.jobs import cohort_counts, cohort_pivot, retention_matrix
from tillsight.customers.jobs import customer_segments, monthly_segment_history
from tillsight.plans import reporting
from tillsight.quality.jobs import clean_sales
from tillsight.sources.schema import SALES, SALES_TABLES, STAR_TABLES, STORES
from tillsight.warehouse import jobs
from tillsight.warehouse.catalog import Warehouse, with_rejection_reason
from tillsight.warehouse.published import ReportPublisher


def stop(*_):
    raise InterruptedError


def test_rows_are_loaded_unchanged_or_quarantined(spark, odd_folder, tmp_path):
    jobs.star_schema_load(spark, odd_folder, str(tmp_path), "unchanged")
    for table in SALES_TABLES:
        rejected_df = spark.read.parquet(str(tmp_path / "rejected" / table.name)).drop(
            "rejection"
        )
        combined_df = spark.table(f"unchanged.{table.name}").union(rejected_df)
        assert_same_rows(combined_df.collect(), table.read(spark, odd_folder).collect())


def test_invalid_keys_and_overlong_strings_are_rejected(spark):
    max_len_city = "\N{GRINNING FACE}" * 50
    rows = [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (2, max_len_city),
        (3, max_len_city + " "),
        (4, None),
    ]
    result_df = with_rejection_reason(create_df(spark, STORES.ddl, rows), STORES)
    reasons = [
        "duplicate_key",
        "duplicate_key",
        "null_key",
        None,
        "store_city_too_long",
        None,
    ]
    assert_same_rows(
        result_df.collect(), [(*row, reason) for row, reason in zip(rows, reasons)]
    )


def test_rows_are_appended_by_position_and_cast_to_schema(spark, tmp_path):
    warehouse = Warehouse.open(spark, "appended", str(tmp_path / "a folder's name"))
    warehouse.create_star_schema()
    for _ in range(2):
        warehouse.load_table(
            SALES, spark.sql("VALUES (1, 2, 3, 4, '2024-01-10', 1, 60000)")
        )
    expected_row = (1, 2, 3, 4, date(2024, 1, 10), 1, Decimal("60000.00"))
    assert values(warehouse.star().sales) == [expected_row] * 2
    assert Warehouse.open(spark, "appended").location.endswith("a folder's name")


def test_recreating_schema_empties_tables_and_preserves_other_files(spark, tmp_path):
    warehouse = Warehouse.open(spark, "recreated", str(tmp_path))
    (tmp_path / "notes.txt").write_text("not the warehouse's")
    for _ in range(2):
        warehouse.create_star_schema()
        assert values(warehouse.star().stores) == []
        warehouse.load_table(STORES, spark.sql("VALUES (1, 'Port')"))
    assert values(warehouse.star().stores) == [(1, "Port")]
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_warehouse_run_can_be_restarted(
    spark, odd_folder, tmp_path, monkeypatch
):
    # A report run earlier in this session on different data must not shadow the persisted one.
    jobs.rfm_report(
        spark, write_simple_dataset(tmp_path / "other", [(1, 1, "a", "2024-01-01", 1)])
    )
    run_args = (spark, odd_folder, str(tmp_path / "warehouse"), "restarted")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting.reports, "order_sequence", stop)
        reporting.sql_reports_run(*run_args)

    totals_df = reporting.sql_reports_run(*run_args)
    assert_matches_definition(totals_df, odd_folder, "sql_reports_run")
    counts = {report: count for report, count, _ in totals_df.collect()}
    session = Warehouse.open(spark, "restarted").session()
    for view in ("customer_profile", "live_customer_profile"):
        assert session.table(view).count() == counts["customer_profile_view"]
    assert (
        session.sql("SELECT * FROM rfm_report(current_date())").count()
        == counts["rfm_report"]
    )


def test_persisted_reports_reuse_aggregates_and_match_definitions(
    sharded, odd_folder, tmp_path, scanned
):
    out_dir = tmp_path / "warehouse"
    loaded_dir = str(tmp_path / "loaded")
    totals_df = reporting.sql_reports_run(
        sharded, odd_folder, str(out_dir), "shared_sums"
    )
    # One scan each for details, orders and products, plus one hot-key scan per dimension.
    assert scanned.count(out_dir / SALES.name) == 3 + 3

    assert_matches_definition(totals_df, odd_folder, "sql_reports_run")
    for table in STAR_TABLES:
        shutil.copytree(out_dir / table.name, table.path(loaded_dir))
    for name, *_ in totals_df.collect():
        assert_matches_definition(
            sharded.read.parquet(f"{out_dir}/reports/{name}"), loaded_dir, name
        )
    for name in ("labelled_rfm", "rfm_report"):
        spend = (
            pq.read_table(out_dir / "reports" / name)["monetary"]
            .drop_null()
            .to_pylist()
        )
        assert spend == sorted(spend, reverse=True)


def test_published_view_reflects_sales_loaded_after_run(spark, tmp_path):
    data_dir = write_simple_dataset(tmp_path / "in", [(1, 1, "a", "2024-01-01", None)])
    totals_df = reporting.sql_reports_run(
        spark, data_dir, str(tmp_path / "warehouse"), "followed"
    )
    assert {row[1:] for row in totals_df.collect()} == {(1, None)}
    new_sale_df = spark.sql("VALUES (2, 1, 0, 1, '2024-01-02', 1, 5)")
    Warehouse.open(spark, "followed").load_table(SALES, new_sale_df)
    profile_df = spark.table("followed.customer_profile")
    assert values(profile_df.select("total_orders", "total_spent")) == [(2, 5)]


def test_profile_view_rounds_half_away_from_zero_and_supports_current_date(
    spark, tmp_path
):
    amounts = [(1, 0.02), (1, 0.03), (2, -0.02), (2, -0.03)]
    lines = [
        (i, cust_id, "a", "2024-01-01", amount)
        for i, (cust_id, amount) in enumerate(amounts)
    ]
    ReportPublisher.in_session(
        Star.from_folder(spark, write_simple_dataset(tmp_path, lines))
    ).profile_view(None)
    profile_df = spark.sql("""
        SELECT avg_order_value, last_purchase_date + days_since_purchase = current_date()
        FROM customer_profile ORDER BY customer_id""")
    assert values(profile_df) == [(Decimal("0.03"), True), (Decimal("-0.03"), True)]


def test_clean_sales_logs_row_and_null_counts(spark, odd_folder, caplog):
    with caplog.at_level(logging.INFO, "tillsight"):
        clean_sales(spark, odd_folder)
    (counts,) = run_sql_definition(odd_folder, "cleaning_counts")
    assert f"rows before cleaning: {counts['joined_rows']}" in caplog.messages
    assert f"rows after cleaning: {counts['clean_rows']}" in caplog.messages
    for column in run_sql_definition(odd_folder, "null_profile"):
        assert f"'{column['column_name']}': {column['null_count']}" in caplog.text


def test_retention_has_only_observed_offsets_and_rounds_half_to_even(spark, tmp_path):
    lines = [(i, i, "a", "2024-01-31", 1) for i in range(16)] + [
        (99, 0, "a", "2024-03-01", 1)
    ]
    retention_matrix(spark, write_simple_dataset(tmp_path / "in", lines), str(tmp_path))
    assert read_csv_export(tmp_path / "retention_matrix") == (
        ["cohort_month", "0", "2"],
        [["2024-01", "100.0", "6.2"]],
    )


def test_cohort_pivot_matches_cohort_counts(spark, odd_folder):
    pivoted_df = cohort_pivot(spark, odd_folder)
    cells = [
        (month, int(offset), customer_count)
        for month, *counts in pivoted_df.collect()
        for offset, customer_count in zip(pivoted_df.columns[1:], counts)
        if customer_count is not None
    ]
    assert_same_rows(
        cells, cohort_counts(spark, odd_folder).drop("cohort_size").collect()
    )


def test_snapshot_rerun_overwrites_only_target_snapshot(spark, tmp_path):
    initial_dir = write_simple_dataset(
        tmp_path / "first", [(1, 1, "a", "2024-01-05", 10)]
    )
    updated_dir = write_simple_dataset(
        tmp_path / "corrected", [(1, 2, "a", "2024-02-05", 20)]
    )
    monthly_segment_history(spark, initial_dir, str(tmp_path))
    rerun_df = monthly_segment_history(
        spark, updated_dir, str(tmp_path), date(2024, 3, 1), months=1
    )
    assert values(rerun_df) == [(date(2024, 3, 1), "Recent Customer", 1, 20)]
    snapshots_df = spark.read.parquet(str(tmp_path / "segment_snapshots")).orderBy(
        "snapshot_date"
    )
    assert values(snapshots_df.select("customer_id", "segment")) == [
        (1, "Recent Customer"),
        (2, "Recent Customer"),
        (1, "Average"),
    ]

    empty_df = monthly_segment_history(
        spark, updated_dir, str(tmp_path), date(2024, 2, 1), months=1
    )
    assert values(empty_df) == []
    assert spark.read.parquet(str(tmp_path / "segment_snapshots")).count() == 2


def test_cli_passes_options_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_simple_dataset(tmp_path / "in", [(1, 1, "a", "2024-01-01", 10)])
    cli.main(
        ["rfm_raw", data_dir, "--as-of", "2024-01-31", "--save", str(tmp_path / "out")]
    )
    assert values(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, date(2024, 1, 1), 30, 1, 10)
    ]
    assert "last_purchase" in capsys.readouterr().out


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
