"""Winnowing finds every shared window, whether the benchmark is broadcast or shuffled."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import edge_case_items, edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, create_df, values
from tillsight.llm import corpus
from tillsight.llm.winnowing import (
    ItemIndex,
    benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tillsight.llm.words import Words

ITEMS_SCHEMA = "item_id long, text string"

small_vocab_texts = st.lists(
    st.text("ab", max_size=40).map(" ".join), min_size=1, max_size=5
)


def test_selects_a_third_of_ngrams_and_covers_every_window():
    starts, _ = winnow(Words([generate_text(1, 30_000).encode()]), 10)
    assert np.diff(starts).max() == 5
    assert len(starts) == pytest.approx(10_000, rel=0.03)


@settings(max_examples=300)
@given(small_vocab_texts, small_vocab_texts, st.integers(1, 12))
def test_overlap_matches_brute_force_on_two_word_vocabulary(texts, items, window):
    ids = pa.array(map(str, range(len(items))))
    index = ItemIndex(ids, [item.encode() for item in items], window)
    _, n_hit, spans, matched_ids = index.overlap([text.encode() for text in texts])
    for n, text in enumerate(texts):
        _, hit_positions, item_ids = brute_force.benchmark_hits(
            text, list(enumerate(items)), window
        )
        assert {
            pos for span in spans[n].as_py() for pos in range(*span.values())
        } == hit_positions
        assert (n_hit[n], matched_ids[n]) == (len(hit_positions), item_ids)


def test_overlap_handles_phrase_repeated_across_items_and_positions():
    index = ItemIndex(pa.array(map(str, range(300))), [b"la " * 12] * 300, 10)
    _, n_hit, _, matched_ids = index.overlap([b"la " * 1000, b"la " * 9])
    assert (list(n_hit), list(map(len, matched_ids))) == ([1000, 0], [300, 0])


def test_shuffle_and_broadcast_paths_return_same_rows(sharded, awkward_corpus):
    docs = corpus.read_table(sharded, awkward_corpus, "documents")
    items = corpus.read_table(sharded, awkward_corpus, "benchmark")
    shuffled, broadcast = (
        benchmark_overlap(docs, items, broadcast_bytes=n) for n in (0, 10**6)
    )
    assert shuffled.columns == broadcast.columns
    assert_same_rows(shuffled.collect(), broadcast.collect())


def test_shuffle_path_matches_brute_force_for_long_and_short_items(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(150)]
    items = list(
        enumerate(" ".join(rng.choices("ab", k=size)) for size in (5, 7, 9, 10, 11, 40))
    )
    docs = documents(spark, enumerate(texts))
    result = benchmark_overlap(
        docs, create_df(spark, ITEMS_SCHEMA, items), broadcast_bytes=0
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        hit_positions = {pos for span in row.hit_spans for pos in range(*span)}
        assert (row.n_words, hit_positions, row.item_ids) == brute_force.benchmark_hits(
            row.text, items
        )


def test_common_phrase_does_not_cause_join_explosion(sharded):
    # Cross-joining these synthetic texts and items would give 400 million pairs for 10,000 hits.
    text_expr = "concat('which one of the following is the right answer ', id) AS text"
    docs = sharded.range(20_000).selectExpr("id AS doc_id", text_expr)
    items = sharded.range(10_000, 30_000).selectExpr("id AS item_id", text_expr)
    result = benchmark_overlap(docs, items, broadcast_bytes=0).select(
        "doc_id", "n_hit", "item_ids"
    )
    expected = [(n, 10, [str(n)]) if n >= 10_000 else (n, 0, []) for n in range(20_000)]
    assert sorted(values(result)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_only_contaminated_rows_are_dropped(spark, broadcast_bytes):
    rows = random.Random(1).sample(edge_case_rows()[:17], 17)
    items = create_df(spark, ITEMS_SCHEMA, edge_case_items())
    result = drop_contaminated(
        documents(spark, rows), items, broadcast_bytes=broadcast_bytes
    )
    expected = [
        row
        for row in rows
        if not brute_force.benchmark_hits(row[1], edge_case_items())[1]
    ]
    assert 0 < len(expected) < len(rows)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_words_has_no_matches(spark, items):
    result = benchmark_overlap(
        documents(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, items), 10, 0
    )
    assert values(result) == [(1, "a b", 2, 0, [], [])]
