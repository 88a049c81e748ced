"""Test that compression ratio bounds accept prose of any length and reject repetition and noise."""

from __future__ import annotations

import base64
import random

from tests.llm.corpora import documents, generate_text
from tests.support import data_folder, values
from tillsight.llm import corpus
from tillsight.llm.compression import apply_quality_rules


def generate_encoded_noise(n_words: int) -> str:
    """Generate space-separated words of Base85-encoded random bytes."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(32)).decode() for _ in range(n_words)
    )


def generate_log_text(n_lines: int) -> str:
    """Generate synthetic log lines, each with a counter so that no word 8-gram repeats."""
    return "\n".join(
        f"connection accepted from the-usual-gateway port {n}" for n in range(n_lines)
    )


def test_each_rule_reports_its_rejection_reason(spark):
    cases = [
        (None, "too_short"),
        (generate_text(1, 19), "too_short"),
        *[(generate_text(1, length), None) for length in (20, 200, 2000, 200_000)],
        (f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}", None),
        (
            f"{generate_text(1, 15)} {generate_text(2, 69)} {generate_text(1, 15)}",
            "repeated_words",
        ),
        (generate_log_text(100), "repetitive"),
        (generate_encoded_noise(100), "incompressible"),
        (f"{generate_text(1, 3000)}\n{generate_log_text(300)}", "repetitive_chunks"),
        (
            f"{generate_text(1, 3000)}\n{generate_encoded_noise(350)}",
            "incompressible_chunks",
        ),
        (f"{generate_text(1, 3000)}\n{generate_encoded_noise(60)}", None),
    ]
    result = apply_quality_rules(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    reasons = [
        reason for _, reason in sorted(values(result.select("doc_id", "reason")))
    ]
    assert reasons == [reason for _, reason in cases]


def test_max_compression_ratio_is_lower_for_long_texts(spark):
    result = apply_quality_rules(
        documents(spark, [(1, generate_text(1, 20)), (2, generate_encoded_noise(1000))])
    )
    short_doc, long_doc = result.orderBy("doc_id").collect()
    assert short_doc.compression_ratio > long_doc.max_ratio
    assert short_doc.kept and not long_doc.kept


def test_compression_bounds_reject_only_low_quality_documents(spark):
    folder = data_folder("sf0.1")
    docs, labels = (
        corpus.read_table(spark, folder, table) for table in ("documents", "labels")
    )
    rejected_df = (
        apply_quality_rules(docs)
        .filter("NOT (base_failed OR kept)")
        .join(labels, "doc_id")
    )
    assert values(rejected_df.select("quality").distinct()) == [(0,)]
