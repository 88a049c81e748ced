"""Test each job against its reference definition on generated, edge-case and empty corpora."""

from __future__ import annotations

import zlib
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import pack_token_ids, sha256
from tests.llm.corpora import read_corpus_rows
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    data_folder,
    values,
)
from tillsight.cli import get_module_jobs, run_command
from tillsight.llm import jobs
from tillsight.llm.corpus import tokenizer_file


def _rows(folder: str) -> list[tuple]:
    return read_corpus_rows(folder, "documents", "doc_id", "text")


def _reference_token_ids(folder: str, filename: str) -> tuple[Tokenizer, list[tuple]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    rows = _rows(folder)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return tokenizer, [
        (doc_id, encoding.ids) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def _in_fold(doc_id: int | None, fold: int, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def test_token_export(any_corpus):
    session, folder = any_corpus
    result = sorted(
        jobs.token_export(session, folder).collect(), key=lambda row: row.start
    )
    _, encoded = _reference_token_ids(folder, "word_bpe_49k.json")
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in result],
        [
            (doc_id, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 1])))
            for doc_id, ids in encoded
        ],
    )
    offsets = list(accumulate((row.n_tokens for row in result), initial=0))
    assert [row.start for row in result] == offsets[:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in result]
    assert sort_keys == sorted(sort_keys)


def test_near_duplicates(any_corpus):
    session, folder = any_corpus
    expected = brute_force.near_duplicates(_rows(folder))
    assert_same_rows(jobs.near_duplicates(session, folder).collect(), expected)


def test_repeated_passages(any_corpus):
    session, folder = any_corpus
    expected = brute_force.repeated_passages(_rows(folder))
    assert_same_rows(jobs.repeated_passages(session, folder).collect(), expected)


def test_document_languages(any_corpus):
    session, folder = any_corpus
    result = jobs.document_languages(session, folder).collect()
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in result],
        [
            (n, _in_fold(n, 1, 3), any(map(str.isalpha, text or "")))
            for n, text in _rows(folder)
        ],
    )
    known_langs = {
        "und",
        *(lang for (lang,) in read_corpus_rows(folder, "documents", "lang") if lang),
    }
    assert all(0 <= row.score <= 1 and row.lang_pred in known_langs for row in result)


def test_quality_verdicts(any_corpus):
    session, folder = any_corpus
    result = jobs.quality_verdicts(session, folder).collect()
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text))
        for doc_id, text in _rows(folder)
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert all(row.kept is (row.reason is None) for row in result)
    assert not any(row.kept and row.base_failed for row in result)


def test_benchmark_contamination(any_corpus):
    session, folder = any_corpus
    items = read_corpus_rows(folder, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in _rows(folder):
        n_words, hits, ids = brute_force.benchmark_hits(text, items)
        expected.append(
            (doc_id, n_words, len(hits), len(ids), sha256(",".join(ids)), bool(hits))
        )
    assert_same_rows(jobs.benchmark_contamination(session, folder).collect(), expected)


def test_token_round_trip(any_corpus):
    session, folder = any_corpus
    tokenizer, encoded = _reference_token_ids(folder, "byte_bpe_50k.json")
    expected = [
        (
            n,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for n, ids in encoded
    ]
    assert_same_rows(jobs.token_round_trip(session, folder).collect(), expected)


def test_boilerplate_free_texts(any_corpus):
    session, folder = any_corpus
    texts = brute_force.remove_boilerplate(
        read_corpus_rows(folder, "documents", "source", "text"), 0.02, 3
    )
    expected = [(doc_id, text) for (doc_id, _), text in zip(_rows(folder), texts)]
    result = jobs.boilerplate_free_texts(session, folder)
    assert_same_rows(values(result.select("doc_id", "text")), expected)


def test_document_shards(any_corpus):
    session, folder = any_corpus
    result = jobs.document_shards(session, folder, max_bytes=200_000).collect()
    expected = [(doc_id, len((text or "").encode())) for doc_id, text in _rows(folder)]
    assert_same_rows([row[:2] for row in result], expected)
    for row in result:
        assert row.shard_bytes == sum(
            other.n_bytes for other in result if other.shard == row.shard
        )
        assert (
            row.shard_bytes == row.n_bytes
            if row.oversized
            else row.shard_bytes <= 200_000
        )


def test_quality_scores(any_corpus):
    session, folder = any_corpus
    result = jobs.quality_scores(session, folder).collect()
    expected = [(doc_id, _in_fold(doc_id, 0, 5)) for doc_id, _ in _rows(folder)]
    assert_same_rows([row[:2] for row in result], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )


@pytest.mark.parametrize(
    "job",
    [jobs.repeated_passages, jobs.benchmark_contamination, jobs.boilerplate_free_texts],
)
def test_job_matches_reference_sql(spark, job):
    folder = data_folder("sf0.01")
    assert_matches_definition(job(spark, folder), folder, job.__name__)


def test_job_runs_from_cli(spark, capsys):
    args = ["benchmark_contamination", data_folder("sf0.001"), "--window", "8"]
    run_command("tillsight.llm", "", get_module_jobs(jobs), args)
    assert "contaminated" in capsys.readouterr().out
