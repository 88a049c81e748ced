"""SimHash near-duplicate detection: fingerprint, group and deduplicate documents."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillsight.llm.batches import apply_text_kernel
from tillsight.llm.covering import link_fingerprints
from tillsight.operators.graph import connected_components
from tillsight.operators.joins import lookup
from tillsight.storage import materialize, materialize_with_metrics

_SEED = 42

# Row b holds the bits of byte b, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency. A
    text shorter than `shingle_words` is a single shingle, and one that is null or has no words
    hashes to 0.
    """

    def compute_simhash(texts: list[bytes]) -> list[np.ndarray]:
        hashes = [_shingle_hashes(text, shingle_words) for text in texts]
        shingle_counts = np.array([len(shingles) for shingles in hashes])
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return [np.packbits(majority_bits, bitorder="little").view("<i8")]

    return apply_text_kernel(compute_simhash, "fingerprint long")["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the lowest id in the connected component. Long texts are not truncated, and
    null and empty texts share fingerprint 0. Duplicate rows are preserved, and empty input gives
    empty output. `component_id` is null only if every id in the component is null.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    components_df = _fingerprint_components(fingerprints_df, max_distance)
    return lookup(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from `near_duplicate_groups`.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    row_key = F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)"
    )
    fingerprints_df = materialize(
        docs.select(
            row_key.alias("doc_id"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    canonical_keys_df, max_rows_per_key = materialize_with_metrics(
        lookup(
            fingerprints_df,
            _fingerprint_components(fingerprints_df, max_distance),
            "fingerprint",
        )
        .filter("doc_id = component_id")
        .groupBy(F.col("doc_id").alias("identity"))
        .count(),
        "coalesce(max(count), 0)",
    )
    canonical_df = lookup(
        docs.select(row_key.alias("identity"), F.struct("*").alias("row")),
        canonical_keys_df.select("identity"),
        "identity",
        "left_semi",
        skewed_like=fingerprints_df.selectExpr("doc_id AS identity"),
    )
    return (
        canonical_df.dropDuplicates(["identity"])
        if max_rows_per_key > 1
        else canonical_df
    ).select("row.*")


def _fingerprint_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its `component_id`, collapsing exact duplicates first."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    edges_df = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(components_df.join(distinct_df, "fingerprint"))
    min_ids_df = members_df.groupBy("component").agg(F.min("lowest").alias("reached"))
    labels_df = lookup(members_df, min_ids_df, "component").select(
        "fingerprint", "reached"
    )
    return distinct_df.join(labels_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "lowest").alias("component_id")
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
