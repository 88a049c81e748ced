"""Jobs that run each operator over the full `documents` table of a corpus directory.

Each job returns one row per document. Large outputs are hashed so that runs can be compared
cheaply; call the operators directly to get the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import corpus
from tillsight.llm.boilerplate import drop_and_count_boilerplate
from tillsight.llm.bpe import round_trip
from tillsight.llm.compression import apply_quality_rules
from tillsight.llm.corpus import read_documents
from tillsight.llm.language import fit_languages, identify_languages
from tillsight.llm.neighbours import score_quality
from tillsight.llm.sharding import read_shards, write_shards
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.substrings import remove_repeated_passages
from tillsight.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from tillsight.llm.winnowing import benchmark_overlap
from tillsight.operators.joins import lookup
from tillsight.storage import resolve_output_dir


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    sequence_length: int = 2048,
) -> DataFrame:
    """Export the corpus as Arrow files of token sequences and read them back for verification.

    Returns each document's offset, token count and checksum from the written files.
    """
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer_path = corpus.tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoder = DocumentEncoder(tokenizer_path, end_id=1, by_word=True)
    write_token_files(
        read_documents(spark, data_dir), tokens_dir, encoder, sequence_length
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents by SimHash, labelling each group with its minimum id."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove long passages duplicated from earlier documents and hash the remaining words."""
    normalized_text = (
        r"trim(regexp_replace(nvl(text, ''), '[\\t-\\r ]{2,}|[\\t-\\r]', ' '))"
    )
    return remove_repeated_passages(read_documents(spark, data_dir), window).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document."""
    held_out = corpus.is_language_holdout()
    model = fit_languages(
        corpus.read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(read_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag texts that are too short, repetitive or incompressible."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "reason", "compression_ratio"],
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    items = corpus.read_table(spark, data_dir, "benchmark")
    return benchmark_overlap(read_documents(spark, data_dir), items, window).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the ids and the decoded text."""
    codec = corpus.byte_pair_codec(tokenizer_dir)
    return round_trip(read_documents(spark, data_dir), codec, packed=True).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def boilerplate_free_texts(
    spark: SparkSession, data_dir: str, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Remove lines repeated across documents of the same source and return the cleaned text."""
    docs = read_documents(spark, data_dir)
    cleaned = drop_and_count_boilerplate(docs, "source", max_ratio, min_pages)
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Write the corpus as size-bounded shards and read back each document's shard assignment."""
    shards_dir = f"{resolve_output_dir(spark, output_dir)}/shards"
    buckets = write_shards(
        corpus.read_table(spark, data_dir, "documents"), shards_dir, max_bytes
    )
    assignments = read_shards(spark, shards_dir).selectExpr(
        "doc_id", "shard", "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    )
    return lookup(
        assignments, buckets.withColumnRenamed("n_bytes", "shard_bytes"), "shard"
    ).select(
        "doc_id", "n_bytes", "shard", "prefix", "depth", "shard_bytes", "oversized"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels, then score every document."""
    scored = score_quality(
        read_documents(spark, data_dir), corpus.train_quality_model(spark, data_dir)
    )
    held_out = corpus.is_quality_holdout().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")
