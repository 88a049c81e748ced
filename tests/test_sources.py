"""Test batch table round trips, input validation and scratch storage."""

from __future__ import annotations

import logging
import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.support import (
    create_df,
    values,
    write_tables,
)
from tillsight import storage
from tillsight.quality.cleaning import normalize_dates
from tillsight.sources.batch_table import BatchTable, upsert_by, sum_deltas_by
from tillsight.sources.schema import SALES, SALES_TABLES, STORES
from tillsight.sources.star import Star, validate_input_schemas


def test_batch_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    table = BatchTable(spark, str(tmp_path), schema, upsert_by("key"), snapshot_every=2)
    assert values(table.read()) == []
    expected = [{}]
    for batch_id, keys in enumerate([[1, None], [2], [], [1, 3], [None]]):
        table.write(
            batch_id, create_df(spark, schema, [(key, batch_id) for key in keys])
        )
        expected.append(expected[-1] | dict.fromkeys(keys, batch_id))
    assert list(tmp_path.glob("snapshots/*"))
    assert [dict(values(table.read(batch_id))) for batch_id in range(-1, 5)] == expected


def test_batch_table_counts_replays_once_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    schema = "key int, n bigint"
    table = BatchTable(
        spark, str(tmp_path), schema, sum_deltas_by("key", count="n"), snapshot_every=1
    )
    table.write(0, create_df(spark, schema, [(1, 5), (2, 1)]))
    for _ in range(2):
        table.write(1, create_df(spark, schema, [(1, 2), (2, -1)]))
    uncommitted_writer = create_df(spark, schema, [(1, 100)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "changes/batch=2"))
    assert table.last_batch() == 1
    assert values(table.read()) == [(1, 7)]


def test_batch_table_skips_commit_checks_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    for folder in [*(f"changes/batch={n}" for n in range(100)), "snapshots/batch=97"]:
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "_SUCCESS").touch()
    (tmp_path / "snapshots/batch=99").mkdir()
    table = BatchTable(spark, str(tmp_path), "key int", upsert_by("key"))
    table.write(98, create_df(spark, "key int", [(7,)]))

    patterns = []
    monkeypatch.setattr(
        "tillsight.sources.batch_table.matching_paths",
        lambda spark, pattern: patterns.append(pattern)
        or storage.matching_paths(spark, pattern),
    )
    assert values(table.read()) == [(7,)]
    checked_batches = {
        pattern.split("/")[-2] for pattern in patterns if pattern.endswith("_SUCCESS")
    }
    assert checked_batches == {"batch=97", "batch=98", "batch=99"}


@pytest.fixture(scope="module")
def database_url(spark, odd_folder):
    """Load the edge-case dataset into in-memory Derby in Spark's JVM and return the JDBC URL."""
    system = spark.sparkContext._jvm.java.lang.System
    system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    url = "jdbc:derby:memory:odd_shop"
    for table in SALES_TABLES:
        df = table.read(spark, odd_folder)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{url};create=true", table.name
        )
    return url


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    validate_input_schemas(spark, write_tables(tmp_path / "sound", {}), SALES_TABLES)
    spark.sql("SELECT '1' AS store_id").write.parquet(STORES.path(str(tmp_path)))
    with pytest.raises(
        ValueError, match="store_id should be bigint but is string.*is missing"
    ):
        validate_input_schemas(spark, str(tmp_path), [STORES])


def test_star_from_frames_requires_only_accessed_tables(spark):
    stores_df = create_df(spark, STORES.ddl, [(1, "Port")])
    assert values(Star.from_frames(dim_store=stores_df).stores) == [(1, "Port")]


def test_normalize_dates_casts_valid_strings_and_rejects_invalid(spark):
    result_df = normalize_dates(spark.sql("SELECT '2024-03-01' AS order_date"))
    assert values(result_df) == [(date(2024, 3, 1),)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        normalize_dates(spark.sql("SELECT 'soon' AS order_date")).collect()


def test_scratch_tables_are_written_under_shared_root(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.get_shared_root(spark).removeprefix("file:") in file


def test_relative_output_dir_resolves_to_absolute_path(spark):
    assert storage.resolve_output_dir(spark, "out/") == f"file:{Path.cwd()}/out"


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(1))
    with storage.short_lived_scratch(spark):
        (scoped_df,) = storage.run_concurrently(
            spark, [lambda: storage.materialize(spark.range(1))]
        )
    assert not storage.matching_paths(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_drop_scratch_tables_ignores_derived_and_saved_dataframes(spark, tmp_path):
    scratch_df = storage.materialize(spark.range(1))
    saved_df = storage.save(spark.range(1), str(tmp_path))
    storage.drop_scratch_tables(scratch_df.select("id"), saved_df)
    assert scratch_df.count() == saved_df.count() == 1
    storage.drop_scratch_tables(scratch_df)
    assert not storage.matching_paths(spark, scratch_df.inputFiles()[0])


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
