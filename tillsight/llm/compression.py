"""Compression-based quality rules: prose of similar length has a similar compression ratio.

Text that compresses much better is repetitive, and text that compresses much worse is encoded data
or noise. Each document is evaluated independently in a single pass, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from tillsight.llm.batches import apply_text_kernel, with_struct_fields
from tillsight.llm.words import Words

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each entry in `bands` is (length in bytes, min ratio, max ratio), where the ratio is compressed
    size over uncompressed size. Other lengths are interpolated on a log scale. The defaults allow
    for scripts that use two or three bytes per character.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.80, 2.00),
        (64, 0.55, 1.20),
        (256, 0.38, 1.00),
        (1024, 0.25, 0.75),
        (4096, 0.18, 0.68),
        (16384, 0.14, 0.64),
        (65536, 0.12, 0.62),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given lengths."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(np.maximum(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_size, knots, min_ratios), np.interp(
            log_size, knots, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a `kept` flag and, for rejected documents, a `reason`.

    `base_failed` marks documents with too few words, or too many words in repeated n-grams. The
    rest are rejected if their zstandard ratio is out of range for their length, or if too many
    fixed-size chunks are. The chunk check catches junk that the overall ratio would average out.

    Null text is treated as empty: counts are 0, the ratio is null and it is rejected as too short.
    Rows are evaluated independently on their full text, so ids and duplicates have no effect. A
    value exactly at a threshold passes. Empty input returns an empty result. Output columns
    overwrite existing columns of the same name.
    """

    def compute_metrics(texts: list[bytes]) -> list:
        return [
            *_base_metrics(texts, rules.repeat_window),
            *_compression_metrics(texts, rules),
        ]

    too_short = f"n_words < {rules.min_words}"
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    reason = f"""CASE
        WHEN {too_short} THEN 'too_short'
        WHEN {too_repetitive} THEN 'repeated_words'
        WHEN compression_ratio < min_ratio THEN 'repetitive'
        WHEN compression_ratio > max_ratio THEN 'incompressible'
        WHEN 100 * (n_repetitive_chunks + n_incompressible_chunks)
            <= {rules.max_odd_chunk_percent} * n_chunks THEN NULL
        WHEN n_repetitive_chunks >= n_incompressible_chunks THEN 'repetitive_chunks'
        ELSE 'incompressible_chunks' END"""
    return (
        with_struct_fields(docs, apply_text_kernel(compute_metrics, _METRICS_SCHEMA))
        .withColumns(
            {
                "base_failed": F.expr(f"{too_short} OR {too_repetitive}"),
                "reason": F.expr(reason),
            }
        )
        .withColumn("kept", F.isnull("reason"))
    )


def _base_metrics(texts: list[bytes], window: int) -> list:
    words = Words(texts)
    repeat_starts = words.repeated_windows(window)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return [
        words.counts,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.count(words.covered(repeat_starts, repeat_starts + window)),
    ]


def _compression_metrics(texts: list[bytes], rules: QualityRules) -> list:
    compress = ZstdCompressor(rules.level).compress
    size = rules.chunk_bytes

    def compute_chunk_ratios(text: bytes) -> list[float]:
        # Align the last chunk to the end of the text, allowing overlap, so all are full size.
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) > size
            else []
        )
        return [len(compress(text[start : start + size])) / size for start in starts]

    chunk_ratios = [compute_chunk_ratios(text) for text in texts]
    min_ratio, max_ratio = map(float, rules.band(size))
    return [
        [len(compress(text)) / len(text) if text else None for text in texts],
        *rules.band(np.array([len(text) for text in texts])),
        [len(ratios) for ratios in chunk_ratios],
        [sum(ratio < min_ratio for ratio in ratios) for ratios in chunk_ratios],
        [sum(ratio > max_ratio for ratio in ratios) for ratios in chunk_ratios],
    ]
