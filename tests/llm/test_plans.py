"""Test that the operators' physical plans scale to large corpora."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import data_folder
from tillsight.llm import corpus
from tillsight.llm.boilerplate import drop_boilerplate
from tillsight.llm.bpe import encode
from tillsight.llm.compression import apply_quality_rules
from tillsight.llm.substrings import remove_repeated_passages
from tillsight.llm.winnowing import drop_contaminated


@pytest.fixture
def docs(sharded) -> DataFrame:
    return corpus.read_table(sharded, data_folder("sf0.001"), "documents")


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_filters_and_encoding_run_in_one_pass_without_shuffle(sharded, docs):
    benchmark_df = corpus.read_table(sharded, data_folder("sf0.001"), "benchmark")
    for result in (
        apply_quality_rules(docs).where("kept"),
        drop_contaminated(docs, benchmark_df),
        encode(docs, corpus.byte_pair_codec()),
    ):
        plan = final_plan(result.drop("lang", "source", "n_chars"))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
        assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_boilerplate_removal_avoids_python_udfs_and_cross_joins(docs, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(final_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(final_plan(drop_boilerplate(docs)))
    assert len(plans) > 1
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))


def test_passage_deduplication_reuses_text_shuffle(docs):
    plan = final_plan(remove_repeated_passages(docs.select("doc_id", "text")))
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", plan)


def test_pickled_codec_runs_without_package_installed(tmp_path):
    script = """if True:
        import pickle, sys
        sys.modules["tillsight"] = None
        print(pickle.load(sys.stdin.buffer).encode([b"a"])[0].hex())"""
    payload = cloudpickle.dumps(corpus.byte_pair_codec())
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"40000000"
