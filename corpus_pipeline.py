"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the `documents`, `labels` and `benchmark` tables. Every stage but the last preserves its input
schema, including any extra columns regardless of their names. Texts are never truncated, and all
stages accept an empty table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.cli import run_command
from tillsight.llm import corpus
from tillsight.llm.boilerplate import drop_boilerplate
from tillsight.llm.bpe import round_trip
from tillsight.llm.neighbours import drop_low_quality
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.llm.winnowing import drop_contaminated
from tillsight.storage import (
    matching_paths,
    write_if_absent,
    get_scratch_dir,
    short_lived_scratch,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. With no training labels, keep all rows.

    Null and empty texts are scored with the positive class prior. Duplicate rows get equal scores.
    """
    return drop_low_quality(docs, corpus.train_quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across documents from the same source, and recompute `n_chars`.

    Every row is kept and counts as a page, including duplicates and rows with no remaining lines.
    A null text stays null and gets a null `n_chars`. Rows with a null source count as one site.
    """
    return drop_boilerplate(docs, "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Null and empty texts count as duplicates of each other. A null id is kept only if its cluster
    has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty texts are kept, and duplicate
    rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `token_ids`, `n_tokens` and `lossless`.

    `lossless` is true if the ids decode to the original text. Null text is encoded as an empty
    string. Each input row yields one output row, and existing columns with these names are
    overwritten.
    """
    encoded_df = round_trip(docs, corpus.byte_pair_codec())
    column_exprs = {
        "n_tokens": "bigint(size(token_ids))",
        "lossless": "decoded = nvl(text, '')",
    }
    result_df = encoded_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, checkpointing each stage's output as Parquet.

    With `output_dir`, checkpoints persist and a rerun resumes after the last completed stage, so
    use a new directory if the corpus changes. Otherwise they last until the application exits.
    A stage's scratch tables are cleaned up as soon as its output is written.
    """
    checkpoint_dir = output_dir or f"{get_scratch_dir(spark)}/{uuid4().hex}"
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = _find_completed_attempt(spark, f"{checkpoint_dir}/{name}")
        if not stage_path:
            stage_path = f"{checkpoint_dir}/{name}/attempt-{uuid4().hex}"
            with short_lived_scratch(spark):
                write_if_absent(stage(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the output path of a completed stage attempt, or None if there is none.

    Each attempt writes to its own directory, so existing output is never overwritten.
    """
    markers = matching_paths(spark, f"{folder}/attempt-*/_SUCCESS")
    return min(markers).removesuffix("/_SUCCESS") if markers else None


if __name__ == "__main__":
    run_command(
        "corpus_pipeline.py", "Turn a corpus into training tokens.", {"run": run}
    )
