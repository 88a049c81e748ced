"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalized TF-IDF vector of hashed character n-grams. Examples are
clustered per language, so that each register or script of a language gets its own centroid.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    broadcast,
    to_list_array,
    apply_text_kernel,
    with_struct_fields,
)
from tillsight.llm.examples import draw, sample_per_label, with_texts
from tillsight.llm.vectors import (
    inverse_document_frequencies,
    term_counts,
    normalize_rows,
)
from tillsight.storage import materialize_with_metrics

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_TERM_BITS = 14
_NUM_TERMS = 1 << _TERM_BITS
_TEXTS_PER_BLOCK = 64

_KMEANS_ITERATIONS = 15
_EXAMPLES_PER_CENTROID = 10

# Beyond roughly this many n-grams, distance to the centroid stops decreasing with text length.
_SATURATION_NGRAMS = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm `centroids`, each with its language and that language's median distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    spreads: np.ndarray

    def classify(self, texts: list[bytes], tolerance: float) -> list[np.ndarray]:
        """Return the predicted language, cosine similarity and rejection flag for each text."""
        if not len(self.centroids):
            return [np.full(len(texts), value) for value in (UNDETERMINED, 0.0, True)]
        counts = _ngram_counts(texts)
        similarities = _tfidf_vectors(counts, self.idf) @ self.centroids.T
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1)
        has_letters = counts.any(axis=1)
        is_outlier = (
            _length_normalized_distance(score, counts.sum(axis=1))
            > tolerance * self.spreads[nearest]
        )
        language = np.where(has_letters, self.languages[nearest], UNDETERMINED)
        return [language, score.round(9), is_outlier | ~has_letters]


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = 500,
    centroids_per_language: int = 4,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on at most `examples_per_language` distinct `text` values per `lang`.

    Rows with a null language or no letters are ignored. Each language is clustered in its own task,
    and only the centroids (128 KiB each) are collected. Raises ValueError if there are more than
    `max_languages` labels, which bounds the size of the model that is later broadcast.
    """
    labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    hashes = labelled.select(F.col("lang").cast("string"), draw())
    sample = sample_per_label(hashes, "lang", examples_per_language)

    def count_ngrams(texts: list[bytes]) -> list:
        counts = _ngram_counts(texts)
        sizes = np.count_nonzero(counts, axis=1)
        indices = np.nonzero(counts)
        return [to_list_array(sizes, indices[1]), to_list_array(sizes, counts[indices])]

    sparse_schema = "terms array<int>, counts array<float>"
    ngrams = apply_text_kernel(count_ngrams, sparse_schema, max_rows=_TEXTS_PER_BLOCK)
    examples, n_examples = materialize_with_metrics(
        with_struct_fields(with_texts(sample, docs), ngrams).drop("text"), "count(*)"
    )
    if (
        n_examples > max_languages
        and examples.select("lang").distinct().count() > max_languages
    ):
        raise ValueError(
            f"lang has over {max_languages} values; clean it or raise max_languages"
        )
    terms, doc_freqs = (
        examples.select(F.explode("terms")).groupBy("col").count().toArrow()
    )
    idf = inverse_document_frequencies(
        np.bincount(terms, doc_freqs, _NUM_TERMS), n_examples
    )

    def fit_centroids(group):
        group = group.sort_by("draw").combine_chunks().to_batches()[0]
        term_ids, columns = np.unique(group["terms"].flatten(), return_inverse=True)
        counts = np.zeros((len(group), len(term_ids)), np.float32)
        counts[group["terms"].value_parent_indices(), columns] = group[
            "counts"
        ].flatten()
        vectors = _tfidf_vectors(counts, idf[term_ids])
        centres = _spherical_k_means(vectors, centroids_per_language)
        spread = np.median(
            _length_normalized_distance(
                (vectors @ centres.T).max(axis=1), counts.sum(axis=1)
            )
        )
        centroids = [np.bincount(term_ids, centre, _NUM_TERMS) for centre in centres]
        return pa.table(
            {"lang": group["lang"][:1], "spread": [spread], "centroids": [centroids]}
        )

    schema = "lang string, spread double, centroids array<array<double>>"
    fitted = (
        examples.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = fitted["centroids"].combine_chunks()
    metadata = fitted.select(["lang", "spread"]).take(centroids.value_parent_indices())
    matrix = centroids.flatten().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    return LanguageModel(
        idf, matrix, metadata["lang"].to_numpy(), metadata["spread"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 4.0
) -> DataFrame:
    """Add the nearest centroid's language (`lang_pred`), its cosine `score` and a `rejected` flag.

    A text is rejected if its length-normalized distance exceeds `tolerance` times the language's
    median, as is typical of junk and unknown languages. Text that is null or has no letters is
    rejected as `und` with score 0, as is all text if the model had no training examples. Ties go to
    the language that sorts first. Predictions depend only on the full `text`, so duplicates get the
    same result. Empty input returns an empty result. Output columns overwrite existing columns of
    the same name.
    """
    model_bc = broadcast(docs.sparkSession, model)

    def classify(texts: list[bytes]) -> list:
        return model_bc.value.classify(texts, tolerance)

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, apply_text_kernel(classify, schema, max_rows=_TEXTS_PER_BLOCK)
    )


def _ngram_counts(texts: list[bytes]) -> np.ndarray:
    """Count lowercase character n-grams, collapsing each run of non-letters into one separator."""
    decoded = [text.decode(errors="replace") for text in texts]
    padded = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else "" for text in decoded
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )

    letter_lookup = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(letter_lookup):
        letter_lookup[code] = code if unicodedata.category(chr(code))[0] in "LM" else 0
    codes = letter_lookup.take(codes)
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (row_ids[1:] != row_ids[:-1])
    codes = codes[keep_mask] + 1
    row_ids = row_ids[keep_mask]

    hashes = np.zeros(len(codes) + 1, np.uint32)
    rows = []
    terms = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
        same_row = row_ids[: len(hashes)] == row_ids[offset:]
        rows.append(row_ids[offset:][same_row])
        terms.append(hashes[same_row] >> (32 - _TERM_BITS))
    return term_counts(
        np.concatenate(rows), np.concatenate(terms), (len(texts), _NUM_TERMS)
    )


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return normalize_rows((np.sqrt(counts) * idf).astype(np.float64))


def _length_normalized_distance(
    similarities: np.ndarray, n_ngrams: np.ndarray
) -> np.ndarray:
    """Convert cosine similarities to distances that are comparable across text lengths.

    Like sampling variance, the squared tangent of the angle to a centroid decreases with the number
    of n-grams, so it is scaled up to compensate.
    """
    return (1 / np.maximum(similarities, 1e-9) ** 2 - 1) / (
        1 / (n_ngrams + 1) + 1 / _SATURATION_NGRAMS
    )


def _spherical_k_means(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Return up to `max_clusters` unit-norm centroids. Rows must be in random order."""
    centres = vectors[
        : min(max_clusters, max(1, len(vectors) // _EXAMPLES_PER_CENTROID))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = normalize_rows((nearest == np.unique(nearest)[:, None]) @ vectors)
    return centres
