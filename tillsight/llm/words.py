"""Tokenize a batch of texts into a flat array of word hashes, with sliding-window operations."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillsight.llm.batches import to_list_array, sizes_to_offsets

# Zero-based word ranges within a text; `stop` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Odd bases for two independent polynomial rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Per word, `hashes` holds its 64-bit hash, `owner` the index of its text and `position` its index
    within that text. `counts` holds the word count of each text.
    """

    def __init__(self, texts: Iterable[bytes]) -> None:
        tokens = [text.split() for text in texts]
        self.counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        total = int(self.counts.sum())
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, chain(*tokens)), np.uint64, total
        )
        self.owner = np.repeat(np.arange(len(tokens), dtype=np.int32), self.counts)
        self.position = (
            np.arange(total) - sizes_to_offsets(self.counts)[self.owner]
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self.hashes)

    def fits(self, length: int | np.ndarray) -> np.ndarray:
        """Return a mask of the start positions where a `length`-word window fits in its text."""
        return self.position + length <= self.counts[self.owner]

    def window_hashes(self, length: int, variant: int = 0) -> np.ndarray:
        """Hash the `length`-word window starting at each word. Only valid where `fits` is true."""
        base = _HASH_BASES[variant]
        sums = np.zeros(len(self) + length, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self)), out=sums[1 : len(self) + 1])
        return (sums[length:] - sums[: len(self)]) * _powers(
            pow(base, -1, 1 << 64), len(self)
        )

    def repeated_windows(self, length: int) -> np.ndarray:
        """Return the start indices of all windows that occur more than once in the same text."""
        starts = np.flatnonzero(self.fits(length))
        keys = self.window_hashes(length)[starts] + self.owner[starts].astype(np.uint64)
        order = np.argsort(keys)
        same_key = keys[order[1:]] == keys[order[:-1]]
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[1:][same_key]] = is_repeated[order[:-1][same_key]] = True
        return starts[is_repeated]

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any `[start, stop)` range."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            stops, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's contiguous spans of words selected by `mask`, as `SPANS_TYPE`."""
        is_start = mask & ((self.position == 0) | ~np.roll(mask, 1))
        is_end = mask & ~(self.fits(2) & np.roll(mask, -1))
        bounds = [self.position[is_start], self.position[is_end] + 1]
        return to_list_array(
            self.count(is_start), pa.StructArray.from_arrays(bounds, ["start", "stop"])
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
