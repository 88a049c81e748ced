"""Tests for SimHash deduplication: pair recall, skewed anchors and keeping one row per cluster."""

from __future__ import annotations

import random
from functools import reduce
from itertools import combinations
from operator import xor

import pytest

from tests.llm import brute_force
from tests.llm.corpora import generate_text, words
from tests.support import assert_same_rows, create_df, reference_components, values
from tillsight.llm.covering import assign_anchors, link_fingerprints
from tillsight.llm.simhash import drop_near_duplicates


def flip_bits(fingerprint: int, bits) -> int:
    """Flip the given bit positions and return the fingerprint as a signed 64-bit integer."""
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def fingerprints(session, hashes):
    return create_df(session, "fingerprint long", zip(set(hashes)))


def test_fingerprint_probes_all_code_words_within_radius_plus_threshold(spark):
    fingerprint = 0x1234_5678_9ABC_DEF1
    assignments = (
        assign_anchors(fingerprints(spark, [fingerprint]), 3)
        .filter("anchor < 4294967296")
        .collect()
    )
    low_bits = fingerprint % 2**32
    neighbours = [
        flip_bits(low_bits, bits)
        for size in range(3)
        for bits in combinations(range(32), size)
    ]
    code_words = [
        w
        for w in neighbours
        if reduce(xor, (bit for bit in range(32) if w >> bit & 1)) == 0
    ]
    assert sorted(row.anchor for row in assignments if not row.resident) == sorted(
        code_words
    )
    (primary_anchor,) = [row.anchor for row in assignments if row.resident]
    assert primary_anchor in code_words and (primary_anchor ^ low_bits).bit_count() <= 1


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_only_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(400))]
    hashes = centres + [
        flip_bits(c, rng.sample(range(64), rng.randint(1, 5))) for c in centres
    ]
    edges = values(link_fingerprints(fingerprints(spark, hashes), distance))
    assert reference_components(edges) == brute_force.near_duplicate_components(
        hashes, distance
    )


def test_splitting_skewed_anchors_preserves_connected_components(sharded):
    rng = random.Random(1)
    # All fingerprints have the same upper 32 bits, so they share one hot anchor. Most pairs can
    # only be found through that anchor.
    centres = [rng.getrandbits(32) for _ in range(200)]
    hashes = centres + [
        flip_bits(c, rng.sample(range(32), rng.randint(2, 4))) for c in centres
    ]
    edges = values(link_fingerprints(fingerprints(sharded, hashes), 3, block_size=16))
    assert reference_components(edges) == brute_force.near_duplicate_components(
        hashes, 3
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges = values(link_fingerprints(fingerprints(spark, range(4096)), 3))
    assert reference_components(edges) == dict.fromkeys(range(4096), 0)
    # Each fingerprint has 298 neighbours within Hamming distance 3.
    assert len(edges) < 4096 * 298 / 2 / 5


def test_keeps_exactly_one_row_per_cluster(sharded):
    base_words = words(1, 2000)
    edited_text = " ".join([*base_words[:-1], "changed"])
    rows = [
        (7, " ".join(base_words), "later copy"),
        (3, edited_text, "first"),
        (3, edited_text, "first"),
        (None, edited_text, "no id"),
        (None, generate_text(2, 50), "only one"),
        (3, generate_text(3, 50), "same id, other text"),
        (9, None, "null"),
        (8, " ", "blank"),
    ]
    docs = create_df(sharded, "doc_id long, text string, identity string", rows)
    assert_same_rows(
        drop_near_duplicates(docs).collect(), [rows[n] for n in (1, 4, 5, 7)]
    )
