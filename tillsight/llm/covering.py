"""Hamming-distance self-join of 64-bit fingerprints using the anchor points algorithm.

The anchors are the codewords of a covering code: every word is within the covering radius of one,
its home anchor. Each fingerprint is indexed at its home anchor and probes every anchor within that
radius plus the threshold, which includes the home anchors of all its matches. Indexed (`resident`)
rows are compared only with probe rows that share their anchor (Afrati, Das Sarma, Menestrina,
Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012).

The code is applied to each 32-bit half, since fingerprints within distance d have a half within
d // 2. For d = 3 this needs a replication factor of 33 and 2^28 anchors; a code of the same radius
over all 64 bits would need a replication factor above 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.storage import materialize

# Hamming code: a word is a codeword if the positions of its set bits XOR to zero. For any other
# word, that XOR (the syndrome) is the position of the one bit that differs from its home anchor.
_CODE_BITS = 32
_COVERING_RADIUS = 1


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges (`one`, `two`) with the same connectivity as all pairs within `max_distance`.

    `fingerprint` must be unique in the input. To handle skew, each anchor's indexed and probe rows
    are split into blocks of about `block_size`, and each pair of blocks is a tile that any task can
    process. Tiles emit spanning trees instead of all pairs, which keeps the output small for large
    clusters of near-duplicates.
    """
    assignments = assign_anchors(fingerprints, max_distance)
    block_counts = assignments.groupBy("anchor").agg(
        F.ceil(F.count_if("resident") / block_size).alias("down"),
        F.ceil(F.count_if(~F.col("resident")) / block_size).alias("across"),
    )
    skewed_anchors = materialize(block_counts.filter("across > 1"))
    tile_expr = """explode(if(resident,
        sequence(pmod(draw, down) * across, (pmod(draw, down) + 1) * across - 1),
        sequence(pmod(draw, across), down * across - 1, across))) AS tile"""
    return (
        lookup(assignments, skewed_anchors, "anchor", "left")
        .fillna(1, ["down", "across"])
        .filter("down > 0")
        .withColumn("draw", F.xxhash64("fingerprint"))
        .selectExpr("anchor", tile_expr, "resident", "fingerprint")
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", F.desc("resident"))
        .mapInArrow(partial(_compare_tiles, max_distance), "one long, two long")
        .distinct()
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each half of a `fingerprint` to its home `anchor` (`resident`) and probe anchors."""
    syndrome = " + ".join(
        f"shiftleft(bit_count(word & {_parity_check_mask(bit)}L) & 1, {bit})"
        for bit in range(_CODE_BITS.bit_length() - 1)
    )
    # Bit 32 prevents anchors of the two halves from colliding.
    halves = "array(fingerprint & 4294967295, shiftrightunsigned(fingerprint, 32) | 4294967296)"
    flip_masks = _anchor_flip_masks(_COVERING_RADIUS + max_distance // 2)[
        F.expr(syndrome)
    ]
    return (
        fingerprints.selectExpr("fingerprint", f"explode({halves}) AS word")
        .select("*", F.posexplode(flip_masks).alias("place", "move"))
        .selectExpr("word ^ move AS anchor", "fingerprint", "place = 0 AS resident")
    )


def _parity_check_mask(bit: int) -> int:
    return sum(1 << position for position in range(_CODE_BITS) if position >> bit & 1)


def _anchor_flip_masks(radius: int) -> Column:
    """Build XOR masks by syndrome: the home anchor first, then every anchor within `radius`."""
    masks = [[1 << syndrome if syndrome else 0] for syndrome in range(_CODE_BITS)]
    for distance in range(radius + 1):
        for positions in combinations(range(_CODE_BITS), distance):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return F.from_json(F.lit(str(masks)), "array<array<long>>")


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, _, is_indexed, hashes), bounds in _rebatch_by_tile(batches):
        starts, stops = bounds[:-1], bounds[1:]
        probe_starts = starts + np.add.reduceat(is_indexed, starts)
        has_distinct = np.minimum.reduceat(hashes, starts) < np.maximum.reduceat(
            hashes, starts
        )
        pairs = []
        for tile in np.flatnonzero(has_distinct & (starts < probe_starts)):
            indexed = hashes[starts[tile] : probe_starts[tile], None]
            probes = hashes[probe_starts[tile] : stops[tile]]
            is_match = (
                np.bitwise_count((indexed ^ probes).view(np.uint64)) <= max_distance
            )
            # Both fingerprints in a pair probe each other's home anchor, so keep one direction.
            rows, columns = np.nonzero(is_match & (indexed < probes))
            pairs.append([indexed[rows, 0], probes[columns]])
        if pairs:
            yield pa.record_batch(_spanning_edges(np.hstack(pairs)), ["one", "two"])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding their columns and tile offsets."""
    remainder = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [remainder, [column.to_numpy(zero_copy_only=False) for column in batch]]
        )
        starts = np.flatnonzero((columns[:2, 1:] != columns[:2, :-1]).any(axis=0)) + 1
        bounds = np.concatenate([[0], starts])
        remainder = columns[:, bounds[-1] :]
        if len(starts):
            yield columns[:, : bounds[-1]], bounds
    if remainder.size:
        yield remainder, np.array([0, remainder.shape[1]])


def _spanning_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce a 2 x n array of pairs to one edge from each node to its component's minimum."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = root != np.arange(len(nodes))
    return [nodes[non_root], nodes[root[non_root]]]
