"""Per-word cache of token ids, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.batches import to_list_array, to_record_batch

# Each call scans the whole cache, so batch about this much text to amortize the cost.
TEXT_BYTES_PER_CALL = 4 << 20

_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CHUNKS = 16


class TokenCache:
    """Cache mapping words to token ids, stored as packed 32-bit integers.

    Above `max_bytes`, the newest quarter of entries is evicted, since frequent words appear early.
    """

    def __init__(self, max_bytes: int = 40 << 20) -> None:
        self._max_bytes = max_bytes
        self._known = _ENTRY_SCHEMA.empty_table()

    def joined(
        self, word_lists: pa.ListArray, encode: Callable[[list], list[bytes]]
    ) -> list[bytes]:
        """Return the packed token ids for each list of words, calling `encode` on cache misses."""
        words = word_lists.flatten().dictionary_encode()
        hits = self._known.filter(pc.is_in(self._known["word"], words.dictionary))
        misses = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, hits["word"]))
        )
        new_entries = pa.table(
            to_record_batch([misses, encode(misses.to_pylist())], _ENTRY_SCHEMA)
        )
        self._remember(new_entries)

        entries = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(words.dictionary, entries["word"]).take(words.indices)
        ids = entries["ids"].combine_chunks().take(indices)
        return pc.binary_join(
            to_list_array(word_lists.value_lengths(), ids), b""
        ).to_pylist()

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        while len(cache) and cache.nbytes > self._max_bytes:
            cache = cache[: len(cache) * 3 // 4]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )
