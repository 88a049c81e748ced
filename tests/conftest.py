"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.odd_shop import odd_shop
from tests.support import write_tables
from tillsight import build_session


def pytest_configure() -> None:
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sharded(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large inputs.

    The time zone is far from UTC to verify that results do not depend on it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_shop"), odd_shop())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture
def scanned(monkeypatch) -> list[Path]:
    """Record the input directories of every DataFrame written to Parquet during the test."""
    input_dirs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        files = writer._df.inputFiles()
        input_dirs.extend({Path(unquote(urlparse(file).path)).parent for file in files})
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return input_dirs
