"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bpe import BytePairCodec
from tillsight.llm.neighbours import QualityModel, fit_quality
from tillsight.operators.joins import estimated_bytes

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning a single small file so it isn't processed on one core."""
    docs = read_table(spark, data_dir, "documents")
    if estimated_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return Path(tokenizer_dir, name)


def byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec used to encode the corpus."""
    return BytePairCodec(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out from language ID training."""
    return _in_fold(1, 3)


def is_quality_holdout() -> Column:
    """Return a predicate for the fifth of documents held out from quality model training."""
    return _in_fold(0, 5)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
