"""Difference-cover anchors find every repeated window, regardless of offsets or shared anchors."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, words
from tests.support import assert_same_rows, values
from tillsight.llm.substrings import DifferenceCover, remove_repeated_passages

SMALL_COVER = DifferenceCover(7, (0, 1, 3))


def test_finds_minimum_length_match_at_every_offset_pair(spark):
    rows, expected = [], []
    for n in range(2 * 31 * 31):
        length = 49 + n % 2
        for copy, offset in enumerate(divmod(n // 2, 31)):
            prefix = [f"lead{n}.{copy}"] * offset
            rows.append(
                (2 * n + copy, " ".join([*prefix, *words(n, length), f"end{n}.{copy}"]))
            )
            expected.append(
                (2 * n + copy, [(offset, offset + 50)] if copy and length == 50 else [])
            )
    result = remove_repeated_passages(documents(spark, rows))
    assert sorted(values(result.select("doc_id", "removed_spans"))) == expected


def test_finds_match_when_earlier_document_shares_only_anchors(spark):
    passage = words(1, 50)
    partial_copies = " ".join([*passage[:49], *["gap"] * 14, *passage[1:]])
    rows = [(1, partial_copies), (2, " ".join(passage)), (3, " ".join(passage))]
    result = remove_repeated_passages(documents(spark, rows))
    assert sorted(values(result.select("doc_id", "n_removed"))) == [
        (1, 0),
        (2, 0),
        (3, 50),
    ]


@pytest.mark.parametrize("window", [7, 11])
def test_matches_brute_force_on_two_word_vocabulary(sharded, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    rows = [(rng.randrange(60), text) for text in texts]
    result = remove_repeated_passages(documents(sharded, rows), window, SMALL_COVER)
    digests = result.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(trim(text), 256)"
    )
    assert_same_rows(digests.collect(), brute_force.repeated_passages(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(1, 7)
    rows = [
        (1, f"{passage}\n{passage}"),
        (2, f" Title\n\n{passage}\tend \n"),
        (3, None),
    ]
    result = remove_repeated_passages(documents(spark, rows), 7, SMALL_COVER)
    expected = [rows[0], (2, " Title\n\nend \n"), rows[2]]
    assert sorted(values(result.select("doc_id", "text"))) == expected


def test_rejects_invalid_cover_and_window_shorter_than_period(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=30)
