"""Test that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import assert_matches_definition, data_folder, write_simple_dataset
from tillsight.baskets.encoding import Catalogue
from tillsight.baskets.sequences import next_order_transitions
from tillsight.cli import discover_jobs
from tillsight.sources.star import Star
from tillsight.storage import run_concurrently

JOBS = discover_jobs()


def physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet during the test."""
    dfs, original_write = [], DataFrameWriter.parquet

    def record_write(writer, *args):
        dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs


@pytest.fixture
def small_tasks(spark) -> SparkSession:
    """Return a session that targets 20 rows per task, with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.tillsight.taskRows", "20")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_repeat_customer_dataset(folder, num_customers: int) -> str:
    """Write a dataset with 20 sales lines per customer: two orders of ten products each."""
    lines = [
        (
            2 * customer_id + month,
            customer_id,
            f"p{(customer_id + n) % 12}",
            f"2024-0{month}-01",
            1 + n,
        )
        for customer_id in range(num_customers)
        for month in (1, 2)
        for n in range(10)
    ]
    return write_simple_dataset(folder, lines)


def fixed_partition_counts(dfs: list[DataFrame], key: str) -> set[int]:
    """Return the partition counts of the shuffles on `key` that AQE cannot coalesce."""
    pattern = rf"hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return {
        int(count) for df in dfs for count in re.findall(pattern, physical_plan(df))
    }


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(spark, odd_folder, written):
    results = run_concurrently(
        spark, [partial(job, spark, odd_folder) for job in JOBS.values()]
    )
    assert len(written) > len(JOBS)
    for df in written + results:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
        )


@pytest.mark.parametrize(
    ("name", "full_scans"),
    [("summary_report", 1), ("customer_master_table", 1), ("segment_basket_pairs", 2)],
)
def test_fact_table_is_scanned_once_per_rollup_and_hot_key_column(
    sharded, odd_folder, written, name, full_scans
):
    written.append(JOBS[name](sharded, odd_folder))
    key_scans, other_scans = [], []
    for plan in map(physical_plan, written):
        scans = re.findall(
            r"fact_sales.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.+)>", plan
        )
        # The hot key detection scan appears twice in the plan, but Spark reuses its shuffle.
        key_scans += {columns for columns in scans if columns.count(":") == 1}
        other_scans += [columns for columns in scans if columns.count(":") > 1]
    assert len(key_scans) == len(set(key_scans)) >= 2
    assert len(other_scans) == full_scans


def test_cleaning_filters_are_pushed_down(spark):
    plan = physical_plan(JOBS["cohort_counts"](spark, data_folder("sf0.001")))
    assert "GreaterThan(total_amount,0.00)" in plan
    assert "GreaterThan(quantity,0)" in plan
    assert "IsNotNull(store_city)" in plan


def test_unused_columns_are_pruned(spark):
    plan = physical_plan(
        JOBS["top_product_per_category"](spark, data_folder("sf0.001"))
    )
    assert "ReadSchema: struct<product_id:bigint,total_amount:decimal(10,2)>" in plan


def test_small_dimension_joins_do_not_shuffle_fact_table(spark):
    plan = physical_plan(JOBS["order_details"](spark, data_folder("sf0.001")))
    assert "hashpartitioning" not in plan


def test_basket_joins_and_aggregations_exclude_string_columns(spark, odd_folder):
    plan = (
        JOBS["order_baskets"](spark, odd_folder)._jdf.queryExecution().optimizedPlan()
    )
    schemas = []
    while plan.children().nonEmpty():
        if plan.nodeName() in ("Join", "Aggregate"):
            schemas.append(plan.schema().catalogString())
        plan = plan.children().head()
    assert len(schemas) == 4
    assert not [schema for schema in schemas if "string" in schema]


def test_segment_sample_is_limited_before_shuffle(spark, odd_folder):
    plan = physical_plan(JOBS["segment_scatter_sample"](spark, odd_folder))
    assert "row_number(), 200, Partial" in plan


@pytest.mark.parametrize(
    "name", ["labelled_rfm", "customer_profile_view", "rfm_report"]
)
def test_joins_respect_broadcast_threshold(sharded, odd_folder, name):
    assert "Broadcast" not in physical_plan(JOBS[name](sharded, odd_folder))


def test_order_sequence_is_sorted_with_balanced_partitions(sharded, odd_folder):
    sequence_df = JOBS["order_sequence"](sharded, odd_folder)
    rows = sequence_df.selectExpr("*", "spark_partition_id() AS task").collect()
    keys = [(row.customer_id, str(row.order_date or ""), row.order_id) for row in rows]
    assert keys == sorted(keys)
    assert max(Counter(row.task for row in rows).values()) < 0.4 * len(rows)


def test_cube_partitions_scale_with_row_count(small_tasks, tmp_path, written):
    num_customers = small_tasks.sparkContext.defaultParallelism + 3
    folder = write_repeat_customer_dataset(tmp_path, num_customers)
    assert_matches_definition(
        JOBS["revenue_cube"](small_tasks, folder), folder, "revenue_cube"
    )
    for key in ("order_id", "customer_id", "_piece"):
        assert fixed_partition_counts(written, key) == {num_customers}


@pytest.mark.parametrize(("task_pairs", "key"), [(100, "customer_id"), (99, "item_b")])
def test_transition_partitions_scale_with_pair_count(
    small_tasks, tmp_path, written, task_pairs, key
):
    num_customers = small_tasks.sparkContext.defaultParallelism // 5 + 5
    folder = write_repeat_customer_dataset(tmp_path, num_customers)
    star = Star.from_folder(small_tasks, folder)
    lines_df = star.sales.join(star.products, "product_id")
    result_df = next_order_transitions(
        lines_df, Catalogue(star.products), task_pairs=task_pairs
    )
    assert_matches_definition(result_df, folder, "next_order_transitions")
    # Each customer's 100 pairs need five partitions at 20 rows per task.
    assert 5 * num_customers in fixed_partition_counts(written, key)
