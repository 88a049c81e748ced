"""Remove long passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose differences take every value modulo its period.
Regardless of alignment, two occurrences of a passage reach a cover position at the same offset
within one period. So only the short windows at cover positions (the anchors) are compared across
the corpus, which is a fifth of all windows.

Each shared anchor is then extended to all the full windows that contain it. These are grouped by
hash rather than compared pairwise, so each occurrence of a passage costs one row per window no
matter how many documents contain it, and a match between any two of them is still found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    apply_text_kernel,
    flat_map_texts,
    temp_column_name,
    with_struct_fields,
)
from tillsight.llm.words import SPANS_TYPE, Words

_WORD_AND_GAP = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences take every value modulo `period`. Defaults to a perfect cover."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def anchors(self, words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and hashes of the longest anchors that equal windows always share."""
        anchor_length = window - self.period + 1
        in_cover = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        is_eligible = words.fits(anchor_length) & (words.counts >= window)[words.owner]
        starts = np.flatnonzero(is_eligible & in_cover[words.position % self.period])
        return starts, words.window_hashes(anchor_length)[starts].view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from `text` every run of `window` words also found in a document with a lower id.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`. Words are split on ASCII
    whitespace and compared exactly; removing a word also removes its trailing whitespace. Windows
    are matched on the original input, using 96-bit hashes.

    Repeats within a document or between rows with the same id are kept. Rows with a null id are
    excluded from matching. Null, empty and short texts are unchanged, long texts are processed in
    full, and empty input gives empty output. Output columns overwrite columns of the same name.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    shared_anchors_df = _shared_anchors(docs, window, cover)
    duplicates_df = _repeated_windows(docs, shared_anchors_df, window, cover)

    def remove_windows(texts: list[bytes], duplicate_hashes: pa.ListArray) -> list:
        has_duplicates = duplicate_hashes.is_valid().to_pylist()
        words = Words(
            text if is_affected else b""
            for text, is_affected in zip(texts, has_duplicates)
        )
        starts = np.flatnonzero(words.fits(window))
        window_hashes = words.window_hashes(window)[starts].view(np.int64)
        starts = starts[
            _in_document_hashes(window_hashes, words.owner[starts], duplicate_hashes)
        ]
        removed_mask = words.covered(starts, starts + window)
        keep_masks = np.split(~removed_mask, np.cumsum(words.counts)[:-1])
        cleaned_texts = [
            _filter_words(text, mask) if len(mask) else None
            for text, mask in zip(texts, keep_masks)
        ]
        n_words = [
            count or len(text.split()) for count, text in zip(words.counts, texts)
        ]
        return [
            cleaned_texts,
            n_words,
            words.count(removed_mask),
            words.spans(removed_mask),
        ]

    temp_col = temp_column_name(docs)
    schema = (
        f"{temp_col} string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    joined_df = docs.join(duplicates_df.toDF("doc_id", temp_col), "doc_id", "left")
    result_df = with_struct_fields(
        joined_df, apply_text_kernel(remove_windows, schema, temp_col)
    )
    return result_df.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def _shared_anchors(docs: DataFrame, window: int, cover: DifferenceCover) -> DataFrame:
    """Return each `doc_id` with the `hashes` of the anchors it shares with another document."""

    def extract_anchors(texts: list[bytes], doc_ids: pa.Array) -> list:
        words = Words(texts)
        starts, hashes = cover.anchors(words, window)
        hashes, anchor_doc_ids, is_duplicate = _deduplicate_keys(
            [hashes], doc_ids.to_numpy()[words.owner[starts]]
        )
        return [
            hashes,
            anchor_doc_ids,
            is_duplicate,
            is_duplicate | np.roll(is_duplicate, -1),
        ]

    schema = "hash long, doc_id long, later boolean, shared boolean"
    df = flat_map_texts(
        _with_deterministic_order(docs.filter("doc_id IS NOT NULL")),
        extract_anchors,
        schema,
        "doc_id",
    )
    is_shared = F.count("*").over(_salted_key_window("hash")) > 1
    return _collect_hashes_by_document(
        df.withColumn("shared", F.col("shared") | is_shared).filter("shared")
    )


def _repeated_windows(
    docs: DataFrame, shared_anchors_df: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return each `doc_id` with the `hashes` of its windows that also occur under a lower id."""

    def extend_anchors(
        texts: list[bytes], doc_ids: pa.Array, shared_hashes: pa.ListArray
    ) -> list:
        words = Words(texts)
        starts, anchor_hashes = cover.anchors(words, window)
        seeds = starts[
            _in_document_hashes(anchor_hashes, words.owner[starts], shared_hashes)
        ]
        min_starts = seeds - np.minimum(words.position[seeds], cover.period - 1)
        starts = np.flatnonzero(
            words.covered(min_starts, seeds + 1) & words.fits(window)
        )
        hashes, tag_hashes = (
            words.window_hashes(window, n)[starts].view(np.int64) for n in (0, 1)
        )
        window_doc_ids = doc_ids.fill_null(0).to_numpy()[words.owner[starts]]
        return _deduplicate_keys([hashes, tag_hashes >> 32], window_doc_ids)

    # An outer join shuffles the same texts as the final join, so Spark can reuse the exchange.
    seeded_df = docs.select("doc_id", "text").join(shared_anchors_df, "doc_id", "left")
    seeded_df = seeded_df.withColumn("text", F.expr("if(hashes IS NULL, NULL, text)"))
    schema = "hash long, tag int, doc_id long, later boolean"
    df = flat_map_texts(
        _with_deterministic_order(seeded_df), extend_anchors, schema, "doc_id", "hashes"
    )
    is_duplicate = F.col("doc_id") > F.min("doc_id").over(
        _salted_key_window("hash", "tag")
    )
    return _collect_hashes_by_document(
        df.withColumn("later", F.col("later") | is_duplicate).filter("later")
    )


def _with_deterministic_order(docs: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task produces the same slices and shuffle output."""
    return docs.sortWithinPartitions("doc_id", F.xxhash64("text"))


def _deduplicate_keys(
    key_arrays: list[np.ndarray], doc_ids: np.ndarray
) -> list[np.ndarray]:
    """Deduplicate keys per document, setting `later` if a lower id in this slice has the key."""
    rows = np.array([*key_arrays, doc_ids], np.int64)
    rows = rows[:, np.lexsort(rows[::-1])]
    equals_previous = np.zeros(rows.shape, bool)
    equals_previous[:, 1:] = rows[:, 1:] == rows[:, :-1]
    is_first = ~equals_previous.all(axis=0)
    return [
        *np.compress(is_first, rows, axis=1),
        equals_previous[:-1].all(axis=0)[is_first],
    ]


def _salted_key_window(*key_cols: str) -> WindowSpec:
    """Build a window over each key's unresolved rows, at most one per input slice.

    Rows already flagged as duplicates within their slice are salted with their id to avoid skew.
    """
    return Window.partitionBy(*key_cols, F.when(F.col("later"), F.col("doc_id")))


def _collect_hashes_by_document(df: DataFrame) -> DataFrame:
    return df.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def _in_document_hashes(
    hashes: np.ndarray, doc_indices: np.ndarray, hashes_by_doc: pa.ListArray
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own document's hash list."""
    parent_indices = np.repeat(
        np.arange(len(hashes_by_doc)), hashes_by_doc.value_lengths().fill_null(0)
    )
    lookup_keys = pa.array(hashes_by_doc.flatten().to_numpy() + parent_indices)
    return pc.is_in(pa.array(hashes + doc_indices), lookup_keys).to_numpy(
        zero_copy_only=False
    )


def _filter_words(text: bytes, keep_mask: np.ndarray) -> str:
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    words = compress(_WORD_AND_GAP.findall(text), keep_mask.tolist())
    return (leading_whitespace + b"".join(words)).decode(errors="replace")
