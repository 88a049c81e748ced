"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Both are map-only transformations: there is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.batches import (
    broadcast,
    to_list_array,
    apply_text_kernel,
    with_struct_fields,
)
from tillsight.llm.memo import TEXT_BYTES_PER_CALL, TokenCache

# Byte-level pre-tokenization: English contractions, runs of letters, digits, symbols or whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the full `text` into `token_ids`, overwriting any existing column of that name.

    Null or empty text produces no tokens, and pairs of equal rank merge left to right. Rows are
    encoded independently, so duplicates get the same ids. Empty input returns an empty result.
    """
    codec_bc = broadcast(docs.sparkSession, codec)

    def encode_texts(texts: list[bytes]) -> list:
        return [_unpack_token_ids(codec_bc.value.encode(texts))]

    ids = apply_text_kernel(
        encode_texts, "token_ids array<int>", max_bytes=TEXT_BYTES_PER_CALL
    )
    return with_struct_fields(docs, ids)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `text` column, keeping special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec_bc = broadcast(encoded.sparkSession, codec)
    decode_udf = F.arrow_udf(lambda ids: codec_bc.value.decode(ids), "string")
    return encoded.withColumn("text", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, adding `token_ids` and `decoded` columns.

    If `packed` is true, the ids are one binary value of little-endian unsigned 32-bit integers.
    """
    codec_bc = broadcast(docs.sparkSession, codec)

    def encode_and_decode(texts: list[bytes]) -> list:
        packed_ids = codec_bc.value.encode(texts)
        ids = _unpack_token_ids(packed_ids)
        return [packed_ids if packed else ids, codec_bc.value.decode(ids)]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_struct_fields(
        docs,
        apply_text_kernel(encode_and_decode, schema, max_bytes=TEXT_BYTES_PER_CALL),
    )


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a `tokenizers` JSON file."""

    def __init__(self, tokenizer_file: str | Path) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]

        char_to_byte = _byte_alphabet()
        self._byte_ids = [vocab[char] for char in char_to_byte]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        # The last entry is an empty sentinel that all unknown ids map to.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._memo = TokenCache()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed 32-bit token ids. Special tokens keep their ids."""
        pretokens = [self._split(text.decode(errors="replace")) for text in texts]
        pretoken_lists = to_list_array(
            [len(row) for row in pretokens], pa.concat_arrays(pretokens)
        )
        return self._memo.joined(pretoken_lists, self._encode_pieces)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        unk_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        joined = pc.binary_join(
            to_list_array(id_lists.value_lengths().fill_null(0), tokens), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str) -> pa.StringArray:
        pretokens = []
        for part in self._special_pattern.split(text):
            pretokens += [part] if part in self._special else _pieces(part)
        return pa.array(pretokens, pa.string())

    def _encode_pieces(self, pretokens: list[str]) -> list[bytes]:
        return [
            array("I", self._piece_ids(pretoken)).tobytes() for pretoken in pretokens
        ]

    def _piece_ids(self, pretoken: str) -> list[int]:
        if pretoken in self._special:
            return [self._special[pretoken]]
        symbols = [self._byte_ids[byte] for byte in pretoken.encode()]
        return merge_pairs(symbols, self._ranks, self._merged)


def merge_pairs(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge the leftmost lowest-rank pair into `merged_ids[rank]` until no ranked pair remains.

    Leaf i of a segment tree stores `rank * width + i` for the pair starting at symbol i, and each
    internal node stores the minimum of its children. The root identifies the next merge, which
    updates three leaves, so n symbols take O(n log n) time.
    """
    width = 1 << (len(symbols) - 1).bit_length()
    unranked = len(merged_ids)
    tokens = [*symbols, None]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))

    leaves = [
        ranks.get(pair, unranked) * width + pos
        for pos, pair in enumerate(pairwise(tokens))
    ]
    tree = [0] * width + leaves + [unranked * width] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < unranked * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        tokens[left], tokens[right] = merged_ids[rank], None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, prev_pos[left], left) if left else (right, left):
            node = width + pos
            min_key = (
                ranks.get((tokens[pos], tokens[next_pos[pos]]), unranked) * width + pos
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [token for token in tokens if token is not None]


def _pieces(text: str) -> list[str]:
    """Split text into pre-tokens, whose boundaries merges never cross."""
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)
    # Libraries disagree on whether new Unicode characters are letters, so defer to `tokenizers`.
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:stop] for _, (start, stop) in spans]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    return to_list_array(
        [len(ids) // 4 for ids in packed], np.frombuffer(b"".join(packed), np.int32)
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Unprintable bytes use code points from U+0100 up."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        "merges" not in model
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only plain byte-level BPE models without a normalizer are supported"
        )
