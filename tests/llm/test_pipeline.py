"""End-to-end tests for the corpus pipeline's stage outputs and checkpoint recovery."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import read_corpus_rows, write_corpus
from tests.support import assert_same_rows, values
from tillsight.llm import corpus
from tillsight.llm.neighbours import score_quality


def test_each_stage_produces_expected_output(any_corpus, monkeypatch):
    session, folder = any_corpus
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(session, folder)
    assert all(df.dtypes == inputs[0].dtypes for df in inputs)
    _, filtered, stripped, deduped, clean = (
        values(df.select("doc_id", "text")) for df in inputs
    )

    scored_df = score_quality(inputs[0], corpus.train_quality_model(session, folder))
    assert_same_rows(
        filtered, scored_df.filter("predicted = 1").select("doc_id", "text").collect()
    )

    pages = values(inputs[1].select("source", "text", "doc_id"))
    texts = brute_force.remove_boilerplate([page[:2] for page in pages], 0.02, 3)
    assert_same_rows(stripped, [(page[2], text) for page, text in zip(pages, texts)])
    assert inputs[2].filter("NOT n_chars <=> length(text)").isEmpty()

    clusters = brute_force.near_duplicates(stripped)
    canonical = {
        (doc_id, fp) for doc_id, fp, component_id in clusters if doc_id == component_id
    }
    assert Counter(doc_id for doc_id, _ in deduped) == Counter(
        doc_id for doc_id, _ in canonical
    )
    assert set(deduped) <= set(stripped)

    items = read_corpus_rows(folder, "benchmark", "item_id", "text")
    assert_same_rows(
        clean, [r for r in deduped if not brute_force.benchmark_hits(r[1], items)[1]]
    )

    tokenizer = Tokenizer.from_file(str(corpus.tokenizer_file("byte_bpe_50k.json")))
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in clean
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids", "n_tokens", "lossless").collect(),
        [(doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in expected],
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_corpus(tmp_path, [(1, "a"), (2, "b")])
    output_dir = str(tmp_path / "stages")

    def run_with_suffixes(*suffixes):
        def make_append_stage(suffix):
            return lambda spark, docs, sf_dir: docs.withColumn(
                "text", F.concat("text", suffix)
            )

        stages = [
            (f"stage_{n}", make_append_stage(suffix))
            for n, suffix in enumerate(suffixes)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            values(
                corpus_pipeline.run(spark, folder, output_dir).select("doc_id", "text")
            )
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_with_suffixes(F.lit("-first"), F.raise_error("stopped"))
    expected = [(1, "a-first-second"), (2, "b-first-second")]
    assert run_with_suffixes(F.lit("-again"), F.lit("-second")) == expected
    assert run_with_suffixes(F.lit("-again"), F.lit("-again")) == expected
