"""A k-nearest neighbours (k-NN) quality classifier.

Texts are compared in a latent semantic space: TF-IDF vectors of words and word shapes, projected
onto the top singular vectors of the training examples. The example vectors are broadcast, and each
batch of texts is compared with all of them, so scoring needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import broadcast, apply_text_kernel, with_struct_fields
from tillsight.llm.examples import draw, with_texts
from tillsight.llm.vectors import (
    inverse_document_frequencies,
    term_counts,
    normalize_rows,
)
from tillsight.llm.words import Words

# A word's shape is a bitmask of the character classes it contains (these or "other"), whether it
# starts a phrase repeated in its text, and whether it occurs twice in a row. Non-ASCII bytes count
# as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
)
_OTHER, _REPEATED, _DOUBLED = (flag << len(_CHAR_CLASSES) for flag in (1, 2, 4))
_CHAR_CLASS_BITS = bytes(
    sum(1 << bit for bit, char_class in enumerate(_CHAR_CLASSES) if byte in char_class)
    or (0 if bytes([byte]).isspace() else _OTHER)
    for byte in range(256)
)
_PHRASE_WORDS = 4

_NUM_WORD_TERMS = 1024
_NUM_SHAPE_TERMS = 2 * _DOUBLED
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS

_TEXTS_PER_BLOCK = 128

# Weight votes by similarity to this power, so a few close neighbours outweigh many distant ones.
_VOTE_SHARPNESS = 8

# Similarities within this tolerance are ties, so rounding error never affects neighbour selection.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The latent space (`idf`, `basis`) with the examples' unit-norm `vectors` and `labels`."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Embed texts as unit vectors in the latent space."""
        return normalize_rows(
            _tfidf_vectors(_term_counts(texts), self.idf) @ self.basis
        )

    def vote(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        scores = np.full(len(texts), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if len(self.labels):
            similarities = self.embed(texts) @ self.vectors.T
            kth = max(len(self.labels) - neighbours, 0)
            cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
            indices = np.flatnonzero(
                similarities >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            rows, neighbour_ids = np.divmod(indices, len(self.labels))
            weights = similarities.take(indices) ** _VOTE_SHARPNESS
            total_weight = np.bincount(rows, weights, len(texts))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_ids], len(texts)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return scores.round(9)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000, dimensions: int = 48
) -> QualityModel:
    """Fit a model on up to `max_examples` distinct texts whose `doc_id` has a `quality` of 0 or 1.

    Other labels and null ids are ignored, and a text with both labels is an example of each class.
    `max_examples` and `dimensions` bound the data collected and broadcast, at any text length.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    hashes = (
        docs.select("doc_id", draw())
        .join(valid_labels.distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sample = hashes.orderBy("draw", "quality").limit(max_examples)

    def count_terms(texts: list[bytes]) -> list:
        return [[row.tobytes() for row in _term_counts(texts)]]

    terms = apply_text_kernel(count_terms, "counts binary", max_rows=_TEXTS_PER_BLOCK)
    examples = (
        with_struct_fields(with_texts(sample, docs), terms).drop("text").toArrow()
    )
    examples = examples.sort_by([("draw", "ascending"), ("quality", "ascending")])
    counts = np.frombuffer(
        b"".join(examples["counts"].to_pylist()), np.float32
    ).reshape(-1, _NUM_TERMS)

    idf = inverse_document_frequencies(np.count_nonzero(counts, axis=0), len(counts))
    blocks = np.array_split(counts, len(counts) // 512 + 1)
    gram_matrix = sum(
        rows.T @ rows for rows in (_tfidf_vectors(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    basis = eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:].copy()
    vectors = normalize_rows(
        np.vstack([_tfidf_vectors(block, idf) @ basis for block in blocks])
    )
    return QualityModel(idf, basis, vectors, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, threshold: float = 0.3
) -> DataFrame:
    """Add a k-NN `score` in [0, 1] and `predicted`: 1 if `score >= threshold`, otherwise 0.

    All examples tied with the k-th neighbour are included. Text with no similar examples, such as
    null or empty text, gets the smoothed positive class prior (0.5 if there are no examples).
    Scores depend only on the full `text`, so duplicates get the same score. Empty input returns an
    empty result. Output columns overwrite existing columns of the same name.
    """
    scored = with_struct_fields(docs, _knn_score(docs, model, neighbours))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, threshold: float = 0.3
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, without adding columns."""
    return docs.filter(_knn_score(docs, model, neighbours)["score"] >= threshold)


def _knn_score(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    model_bc = broadcast(docs.sparkSession, model)

    def score_texts(texts: list[bytes]) -> list:
        return [model_bc.value.vote(texts, neighbours)]

    return apply_text_kernel(score_texts, "score double", max_rows=_TEXTS_PER_BLOCK)


def _term_counts(texts: list[bytes]) -> np.ndarray:
    words = Words(texts)
    class_bits = np.frombuffer(
        b" ".join([b"", *texts]).translate(_CHAR_CLASS_BITS), np.uint8
    )
    starts = np.flatnonzero((class_bits[:-1] == 0) & (class_bits[1:] > 0))
    shapes = np.bitwise_or.reduceat(class_bits, starts).astype(np.int32)
    shapes[words.repeated_windows(_PHRASE_WORDS)] |= _REPEATED
    shapes[words.fits(2) & (words.hashes == np.roll(words.hashes, -1))] |= _DOUBLED
    terms = [
        (words.hashes % _NUM_WORD_TERMS).astype(np.int32),
        shapes + _NUM_WORD_TERMS,
    ]
    return term_counts(
        np.tile(words.owner, 2), np.concatenate(terms), (len(texts), _NUM_TERMS)
    )


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors, giving equal weight to word and word-shape features."""
    weights = np.sqrt(counts, dtype=np.float64) * idf
    return np.hstack(
        [normalize_rows(part) for part in np.hsplit(weights, [_NUM_WORD_TERMS])]
    )
