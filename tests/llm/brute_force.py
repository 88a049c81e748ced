"""Brute-force reference implementations of the corpus operators in plain, unoptimized Python."""

from __future__ import annotations

import hashlib
import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

import xxhash

from tests.support import reference_components

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence[str], length: int) -> list[str]:
    return [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]


def covered(starts: Sequence[int], length: int) -> set[int]:
    return {i for start in starts for i in range(start, start + length)}


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words((text or "").translate(_LOWER))
    shingles = windows(words, min(shingle_words, len(words))) if words else []
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * bits[63 - bit :: 64].count("1") > len(shingles)
    )


def near_duplicate_components(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint that has a near duplicate to the minimum of its connected component."""
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance
    )


def near_duplicates(rows: Sequence[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = near_duplicate_components([fp for _, fp in fingerprints], 3)
    ids = defaultdict(set)
    for doc_id, fp in fingerprints:
        ids[components.get(fp, fp)].add(doc_id)
    return [
        (doc_id, f"{fp:016x}", min(ids[components.get(fp, fp)] - {None}, default=None))
        for doc_id, fp in fingerprints
    ]


def repeated_passages(rows: Sequence[tuple], length: int = 50) -> list[tuple]:
    min_doc_id, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in windows(split_words(text), length):
            min_doc_id.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = [] if doc_id is None else windows(words, length)
        removed = covered(
            [i for i, ngram in enumerate(ngrams) if min_doc_id[ngram] < doc_id], length
        )
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results.append(
            (doc_id, len(words), len(removed), sha256(" ".join(remaining_words)))
        )
    return results


def base_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(words, 8)
    counts = Counter(ngrams)
    n_repeated_words = len(
        covered([i for i, ngram in enumerate(ngrams) if counts[ngram] > 1], 8)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def benchmark_hits(text: str | None, items: Sequence[tuple], length: int = 10) -> tuple:
    """Return the word count, matched word positions and sorted ids of matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    index_by_size = defaultdict(lambda: defaultdict(set))
    for item_id, item_text in items:
        if size := min(length, len(tokenize(item_text))):
            for ngram in windows(tokenize(item_text), size):
                index_by_size[size][ngram].add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size, ngram_index in index_by_size.items():
        for i, ngram in enumerate(windows(words, size)):
            if ngram in ngram_index:
                matched_positions |= covered([i], size)
                matched_ids |= ngram_index[ngram]
    return len(words), matched_positions, sorted(map(str, matched_ids - {None}))


def remove_boilerplate(
    pages: Sequence[tuple], max_ratio: float, min_pages: int
) -> list[str | None]:
    """Return the text of each (host, text) pair with its host's boilerplate lines removed."""
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in pages
        for line in {line.strip(" \t\v\f\r") for line in (text or "").split("\n")}
        - {""}
    )

    def should_keep_line(host: str | None, line: str) -> bool:
        count = pages_per_line[host, line.strip(" \t\v\f\r")]
        return count < min_pages or count / pages_per_host[host] <= max_ratio

    return [
        text
        and "\n".join(line for line in text.split("\n") if should_keep_line(host, line))
        for host, text in pages
    ]
