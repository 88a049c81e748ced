"""Dense TF-IDF vectors for bounded-size batches of texts."""

from __future__ import annotations

import numpy as np


def term_counts(
    doc_indices: np.ndarray, term_indices: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a count matrix with one row per document and one column per term."""
    flat_counts = np.bincount(
        doc_indices * shape[1] + term_indices, minlength=shape[0] * shape[1]
    )
    return flat_counts.reshape(shape).astype(np.float32)


def inverse_document_frequencies(
    doc_frequencies: np.ndarray, n_docs: int
) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term."""
    return (np.log((1 + n_docs) / (1 + doc_frequencies)) + 1).astype(np.float32)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row so that dot products are cosine similarities. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
