"""Detect benchmark contamination in training documents using winnowing.

Both sides keep only the minimum of every w consecutive k-gram hashes. Matching runs of w + k - 1
words are then guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting", 2003). Fingerprints are joined, and each match is extended
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    broadcast,
    sizes_to_offsets,
    apply_text_kernel,
    flat_map_texts,
    temp_column_name,
    with_struct_fields,
)
from tillsight.llm.words import SPANS_TYPE, Words
from tillsight.operators.joins import lookup
from tillsight.storage import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)

# Maximum size of benchmark text to index and broadcast. The index is about four times as large.
BROADCAST_BYTES = 8 << 20

_HITS_PER_STEP = 1 << 18


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the benchmark overlap columns `n_words`, `n_hit`, `hit_spans` and `item_ids`.

    `items` has `item_id` and `text`. A word is a hit if it is part of a run that matches `window`
    consecutive words of an item, or all of a shorter item. ASCII case and punctuation are ignored.
    Item ids are deduplicated and sorted as strings; an item with a null id produces hits but isn't
    listed. Null texts have no words, and each row is evaluated independently on its full text.
    Empty input gives empty output, and an empty benchmark gives no hits. Output columns overwrite
    columns of the same name.

    Benchmarks up to `broadcast_bytes` are broadcast and matched during the scan. Larger ones use a
    shuffle join, which gives the same result and collects only the reported hits for each text.
    """
    df, overlap = _compute_overlap(docs, items, window, broadcast_bytes)
    return with_struct_fields(df, overlap).drop(temp_column_name(docs))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which `benchmark_overlap` finds no hits, unchanged."""
    df, overlap = _compute_overlap(docs, items, window, broadcast_bytes)
    return df.filter(overlap["n_hit"] == 0).drop(temp_column_name(docs))


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint offsets and hashes. Equal runs of `span` words share a fingerprint."""
    ngram_size = span // 2 + 1
    hashes = words.window_hashes(ngram_size).view(np.int64)
    starts = np.flatnonzero(words.fits(span))
    min_hashes = hashes[starts]
    selected_starts = starts
    for shift in range(1, span - ngram_size + 1):
        candidate_hashes = hashes[starts + shift]
        selected_starts = np.where(
            candidate_hashes <= min_hashes, starts + shift, selected_starts
        )
        min_hashes = np.minimum(candidate_hashes, min_hashes)
    selected_starts = selected_starts[np.diff(selected_starts, prepend=-1) > 0]
    return selected_starts, hashes[selected_starts]


class ItemIndex:
    """Sorted fingerprint index over benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: Sequence[bytes], window: int) -> None:
        self.item_ids = item_ids
        self.words = _normalized_words(texts)
        self.window = window
        self.fingerprints = {}
        for span, starts, hashes in _item_fingerprints(self.words, window):
            order = np.argsort(hashes)
            self.fingerprints[span] = starts[order], hashes[order]

    def overlap(self, texts: Sequence[bytes]) -> list:
        """Compute the `_OVERLAP_SCHEMA` columns for a batch of texts."""
        words = _normalized_words(texts)
        hit_mask = np.zeros(len(words), bool)
        matched_ids = [set() for _ in texts]
        for doc_offsets, item_offsets in self._hits(words):
            n_backward = self._agreement(words, doc_offsets, item_offsets, -1)
            n_forward = self._agreement(words, doc_offsets, item_offsets, 1)
            item_indices = self.words.owner[item_offsets]
            is_hit = n_backward + n_forward - 1 >= np.minimum(
                self.words.counts[item_indices], self.window
            )
            hit_mask |= words.covered(
                (doc_offsets - n_backward + 1)[is_hit],
                (doc_offsets + n_forward)[is_hit],
            )
            doc_indices, item_indices = np.unique(
                [words.owner[doc_offsets][is_hit], item_indices[is_hit]], axis=1
            )
            for doc_index, item_id in zip(
                doc_indices, self.item_ids.take(item_indices).to_pylist()
            ):
                matched_ids[doc_index].add(item_id)
        sorted_ids = [sorted(item_ids - {None}) for item_ids in matched_ids]
        return [words.counts, words.count(hit_mask), words.spans(hit_mask), sorted_ids]

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets of matching fingerprints in `words` and in the items, in batches."""
        for span, (item_starts, item_hashes) in self.fingerprints.items():
            starts, hashes = winnow(words, span)
            lower_bounds = np.searchsorted(item_hashes, hashes)
            has_match = item_hashes.take(lower_bounds, mode="clip") == hashes
            starts = starts[has_match]
            lower_bounds = lower_bounds[has_match]
            offsets = sizes_to_offsets(
                np.searchsorted(item_hashes, hashes[has_match], "right") - lower_bounds
            )
            for batch_start in range(0, offsets[-1], _HITS_PER_STEP):
                hit_indices = np.arange(
                    batch_start, min(batch_start + _HITS_PER_STEP, offsets[-1])
                )
                probe = np.searchsorted(offsets, hit_indices, "right") - 1
                yield starts[probe], item_starts[
                    lower_bounds[probe] + hit_indices - offsets[probe]
                ]

    def _agreement(
        self, words: Words, doc_offsets: np.ndarray, item_offsets: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching words from each hit in direction `step`, up to `window`."""
        max_lengths = np.minimum(
            _words_to_boundary(words, doc_offsets, step),
            _words_to_boundary(self.words, item_offsets, step),
        )
        match_lengths = np.zeros(len(doc_offsets), np.int64)
        active = np.arange(len(doc_offsets))
        for distance in range(self.window):
            active = active[max_lengths[active] > distance]
            shift = distance * step
            is_match = (
                words.hashes[doc_offsets[active] + shift]
                == self.words.hashes[item_offsets[active] + shift]
            )
            active = active[is_match]
            match_lengths[active] += 1
        return match_lengths


def _compute_overlap(
    docs: DataFrame, items: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with a temporary column, and an `_OVERLAP_SCHEMA` struct."""
    items = items.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
    items = items.filter("text IS NOT NULL")
    (total_bytes,) = items.selectExpr(
        "sum(8 + length(text) + nvl(octet_length(item_id), 0))"
    ).first()

    if (total_bytes or 0) <= broadcast_bytes:
        item_ids, texts = (column.combine_chunks() for column in items.toArrow())
        broadcast_index = broadcast(
            docs.sparkSession, ItemIndex(item_ids, texts.to_pylist(), window)
        )

        def probe_index(texts: list[bytes]) -> list:
            return broadcast_index.value.overlap(texts)

        return docs, apply_text_kernel(probe_index, _OVERLAP_SCHEMA)

    def mark_hits(texts: list[bytes], matches: pa.StructArray) -> list:
        words, (windows, item_ids) = _normalized_words(texts), matches.flatten()
        doc_starts = _first_word_offsets(words, windows)
        hit_mask = words.covered(
            *(doc_starts + bound.to_numpy() for bound in windows.flatten().flatten())
        )
        sorted_ids = [sorted(ids or []) for ids in item_ids.to_pylist()]
        return [words.counts, words.count(hit_mask), words.spans(hit_mask), sorted_ids]

    temp_col = temp_column_name(docs)
    keyed_df = docs.select(_content_hash(), F.struct("*").alias("row"))
    df = lookup(keyed_df, _shared_windows(docs, items, window), "content", "left")
    return df.select("row.*", F.col("found").alias(temp_col)), apply_text_kernel(
        mark_hits, _OVERLAP_SCHEMA, temp_col
    )


def _shared_windows(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return a `found` struct of matched `windows` and `item_ids` per `content` hash with hits.

    Each shared fingerprint is extended to its surrounding windows, which are joined to the item
    windows by hash. A phrase common to many items and texts therefore only fans out on actual hits.
    """

    def hash_item_windows(texts: list[bytes], item_ids: pa.Array) -> list:
        words = _normalized_words(texts)
        lengths = np.minimum(words.counts, window)[words.owner]
        hashes = np.zeros(len(words), np.uint64)
        for length in np.unique(lengths).tolist():
            np.copyto(hashes, words.window_hashes(length), where=lengths == length)
        starts = np.flatnonzero(words.fits(lengths))
        return [
            hashes[starts].view(np.int64),
            lengths[starts],
            item_ids.take(words.owner[starts]),
        ]

    schema = "hash long, length int, item_id string"
    item_windows_df = materialize(
        flat_map_texts(items, hash_item_windows, schema, "item_id").distinct()
    )
    (lengths,) = item_windows_df.agg(F.collect_set("length")).first()

    def extend_seeds(
        texts: list[bytes], content_hashes: pa.Array, seeds: pa.ListArray
    ) -> np.ndarray:
        words = _normalized_words(texts)
        chunks = [np.empty((4, 0), np.int64)]
        positions = seeds.flatten().to_numpy()
        offsets = _first_word_offsets(words, seeds) + positions
        is_candidate = words.covered(
            offsets - np.minimum(positions, window - 1), offsets + 1
        )
        for length in lengths:
            starts = np.flatnonzero(is_candidate & words.fits(length))
            hashes = words.window_hashes(length)[starts].view(np.int64)
            content_keys = content_hashes.to_numpy()[words.owner[starts]]
            chunks.append(
                [
                    hashes,
                    np.full(len(starts), length),
                    content_keys,
                    words.position[starts],
                ]
            )
        return np.hstack(chunks)

    spans = np.unique(_span_lengths(np.array(lengths, np.int64), window)).tolist()
    seeded_df = lookup(
        docs.select(_content_hash(), "text"),
        _find_seeds(docs, items, window, spans),
        "content",
    )
    schema = "hash long, length int, content long, start int"
    candidates_df = materialize(
        flat_map_texts(seeded_df, extend_seeds, schema, "content", "seeds").distinct()
    )
    agg_expr = F.expr("""struct(
        collect_set(struct(start, start + length AS stop)) AS windows,
        collect_set(item_id) AS item_ids) AS found""")
    return materialize(
        lookup(candidates_df, item_windows_df, ["hash", "length"])
        .groupBy("content")
        .agg(agg_expr)
    )


def _find_seeds(
    docs: DataFrame, items: DataFrame, window: int, spans: Sequence[int]
) -> DataFrame:
    """Return `seeds` per `content` hash: the positions of fingerprints shared with an item."""

    def fingerprint_items(texts: list[bytes]) -> list:
        hashes = [
            span_hashes
            for _, _, span_hashes in _item_fingerprints(
                _normalized_words(texts), window
            )
        ]
        return [np.concatenate([np.empty(0, np.int64), *hashes])]

    def fingerprint_docs(texts: list[bytes], content_hashes: pa.Array) -> np.ndarray:
        words = _normalized_words(texts)
        chunks = [np.empty((3, 0), np.int64)]
        for span in spans:
            starts, hashes = winnow(words, span)
            chunks.append(
                [
                    hashes,
                    content_hashes.to_numpy()[words.owner[starts]],
                    words.position[starts],
                ]
            )
        return np.hstack(chunks)

    item_hashes_df = materialize(
        flat_map_texts(items, fingerprint_items, "hash long").distinct()
    )
    schema = "hash long, content long, position int"
    doc_hashes_df = flat_map_texts(docs, fingerprint_docs, schema, _content_hash())
    matched_df = lookup(doc_hashes_df, item_hashes_df, "hash", "left_semi")
    return materialize(
        matched_df.groupBy("content").agg(F.collect_set("position").alias("seeds"))
    )


def _item_fingerprints(
    words: Words, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each span length with the fingerprint offsets and hashes of the items that use it."""
    spans = _span_lengths(words.counts, window)
    for span in np.unique(spans[words.counts > 0]).tolist():
        starts, hashes = winnow(words, span)
        uses_span = spans[words.owner[starts]] == span
        yield span, starts[uses_span], hashes[uses_span]


def _span_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the winnowing span for each item length.

    Lengths below `window` are rounded down to a power of two, which limits the number of winnowing
    passes over the documents.
    """
    powers = 2 ** np.log2(np.maximum(lengths, 1)).astype(np.int64)
    return np.where(lengths >= window, window, powers)


def _content_hash() -> Column:
    """Return the text hash, used as a join key so that duplicate texts share their results."""
    return F.xxhash64("text").alias("content")


def _first_word_offsets(words: Words, values_by_doc: pa.ListArray) -> np.ndarray:
    """For each flattened list element, return the offset of its document's first word."""
    return np.repeat(
        sizes_to_offsets(words.counts)[:-1], values_by_doc.value_lengths().fill_null(0)
    )


def _normalized_words(texts: Sequence[bytes]) -> Words:
    return Words(text.translate(_NORMALIZATION_TABLE) for text in texts)


def _words_to_boundary(words: Words, offsets: np.ndarray, step: int) -> np.ndarray:
    """Count the words from each offset to the end of its text, or to the start if `step` < 0."""
    position = words.position[offsets]
    return position + 1 if step < 0 else words.counts[words.owner[offsets]] - position
