"""Test the k-NN quality classifier against brute-force search and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, read_corpus_rows
from tests.support import data_folder, create_df, values
from tillsight.llm import corpus
from tillsight.llm.jobs import quality_scores
from tillsight.llm.neighbours import fit_quality, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def test_batched_knn_scores_match_brute_force(spark):
    folder = data_folder("sf0.01")
    docs = corpus.read_table(spark, folder, "documents")
    # Use arbitrary labels so that each document's neighbours include both classes.
    labels = docs.selectExpr("doc_id", "length(text) % 2 AS quality")
    model = fit_quality(docs, labels, max_examples=200, dimensions=12)
    assert model.vectors.shape == (200, 12)

    scores = dict(
        values(score_quality(docs, model, neighbours=7).select("doc_id", "score"))
    )
    for doc_id, text in read_corpus_rows(folder, "documents", "doc_id", "text"):
        similarities = model.vectors @ model.embed([text.encode()])[0]
        is_neighbour = similarities >= sorted(similarities)[-7] - 1e-9
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour] ** 8
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-8)


def test_includes_tied_neighbours_and_uses_prior_for_empty_texts(spark):
    docs = documents(
        spark,
        enumerate(
            [generate_text(1, 50), generate_text(1, 50), "$$$ " * 9, "", None], 1
        ),
    )
    model = fit_quality(
        docs,
        create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0), (3, 0), (3, 0), (4, None)]),
    )
    scored_df = (
        score_quality(docs, model, neighbours=1)
        .orderBy("doc_id")
        .select("score", "predicted")
    )
    assert values(scored_df) == [(0.5, 1), (0.5, 1), (0, 0), (0.4, 1), (0.4, 1)]


def test_accepts_all_documents_when_labels_are_empty(spark):
    docs = documents(spark, [(1, generate_text(1, 50))])
    scored_df = score_quality(
        docs, fit_quality(docs, create_df(spark, LABELS_SCHEMA, []))
    )
    assert values(scored_df.select("score", "predicted")) == [(0.5, 1)]


def test_predicts_holdout_quality_without_label_leakage(spark, tmp_path):
    folder = data_folder("sf0.01")
    docs, labels = (
        corpus.read_table(spark, folder, table) for table in ("documents", "labels")
    )
    result = quality_scores(spark, folder)
    holdout_rows = result.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([r.predicted == label for r in holdout_rows if r.quality == label])
            >= 0.9
        )

    flipped_label = F.col("quality").bitwiseXOR(corpus.is_quality_holdout().cast("int"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(values(quality_scores(spark, str(tmp_path)))) == sorted(
        values(result)
    )
