"""Test segment tree merges against a naive rescan, and the BPE codec against `tokenizers`."""

from __future__ import annotations

from array import array
from functools import cache
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents
from tests.support import create_df, values
from tillsight.llm.bpe import BytePairCodec, decode, encode, merge_pairs
from tillsight.llm.corpus import byte_pair_codec, tokenizer_file
from tillsight.llm.memo import TokenCache

codec = cache(byte_pair_codec)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


def assert_encoding_matches_library(text: str) -> None:
    (packed,) = codec().encode([text.encode()])
    assert (
        array("I", packed).tolist()
        == library().encode(text, add_special_tokens=False).ids
    )


@given(
    st.lists(st.integers(0, 2), max_size=70),
    st.permutations(list(product(range(4), repeat=2))),
)
def test_merges_leftmost_lowest_rank_pair_first(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs[:10])}
    merged_ids = [rank % 5 for rank in range(10)]
    expected = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(expected)) if p in ranks
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [merged_ids[rank]]
    assert merge_pairs(symbols, ranks, merged_ids) == expected


@given(
    st.lists(
        st.text() | st.sampled_from([" ", "  ", "\n", "'s", "\xa0", "<|endoftext|>"])
    )
)
def test_encode_matches_reference_tokenizer(parts):
    assert_encoding_matches_library("".join(parts))


def test_pretokenization_matches_reference_across_unicode_versions():
    code_points = [code for code in range(0, 0x34000, 7) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(code_points), 4):
        assert_encoding_matches_library(
            "".join(f"{chr(c)}'s" for c in code_points[start : start + 4])
        )


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    (text,) = codec().decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == library().decode(ids, skip_special_tokens=False)


def test_encode_decode_round_trip(spark):
    texts = [(1, "Hello,  wörld!\n"), (2, ""), (3, None), (4, "a<|endoftext|>")]
    encoded_df = encode(documents(spark, texts), codec()).drop("text")
    assert dict(values(encoded_df))[4] == [64, 50256]
    decoded_df = decode(encoded_df, codec()).select("doc_id", "text")
    assert sorted(values(decoded_df)) == [
        (doc_id, text or "") for doc_id, text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([None, 64, -1, 99_999],)]
    )
    assert values(decode(ids_df, codec()).select("text")) == [("",), ("a",)]


def test_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_file("word_bpe_49k.json"))


def test_full_cache_retains_earliest_entries_and_returns_correct_results():
    token_cache = TokenCache(max_bytes=40)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    assert token_cache.joined(pa.array([["a", "a"], []]), encode_words) == [b"aa", b""]
    for _ in range(2):
        assert (
            token_cache.joined(pa.array([list("bcdefga")] * 2), encode_words)
            == [b"bcdefga"] * 2
        )
    assert (cache_misses.count("a"), cache_misses.count("g")) == (1, 2)
