"""Test language identification accuracy on held-out texts and rejection of unknown languages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import data_folder, create_df, values
from tillsight.llm import corpus
from tillsight.llm.jobs import document_languages
from tillsight.llm.language import fit_languages, identify_languages

LATIN = "abcdefghijklmnoprstuvw"
GREEK = str.maketrans(LATIN, "αβγδεζηθικλμνξοπρστυφχ")
CYRILLIC = str.maketrans(LATIN, "абвгдежзиклмнопрстуфхц")
REVERSED_LATIN = str.maketrans(LATIN, LATIN[::-1])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages, one of which is written in two scripts."""
    rows = [
        ("two", generate_text(n, 150).translate(CYRILLIC if n % 2 else {}))
        for n in range(60)
    ]
    rows += [("one", generate_text(n, 150).translate(GREEK)) for n in range(60)]
    rows += [(None, generate_text(0, 9)), ("mute", "1 2 3"), ("mute", None)]
    return fit_languages(
        create_df(spark, "lang string, text string", rows), examples_per_language=50
    )


def test_fits_unit_norm_centroids_per_language_and_script(spark, model):
    assert set(model.languages) == {"one", "two"} and len(model.languages) > 2
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1)
    texts = [
        generate_text(100, 200).translate(script) for script in ({}, CYRILLIC, GREEK)
    ]
    result = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.lang_pred for row in result] == ["two", "two", "one"]
    assert all(row.score > 0.9 and not row.rejected for row in result)


def test_rejects_out_of_distribution_texts_but_accepts_short_texts(spark, model):
    texts = [
        generate_text(100, 5),
        generate_text(100, 200).translate(REVERSED_LATIN),
        "漢字 かな",
        "12 + 3",
        "",
        None,
    ]
    result = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.rejected for row in result] == [False, *[True] * 5]
    assert [(row.lang_pred, row.score) for row in result[3:]] == [("und", 0)] * 3


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 3000)} {generate_text(2, 40_000).translate(GREEK)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "one"
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs = create_df(
        spark,
        "lang string, text string",
        [(str(n), generate_text(n, 9)) for n in range(4)],
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(docs, max_languages=3)


def test_identifies_holdout_languages_without_label_leakage(spark, tmp_path):
    docs = corpus.read_table(spark, data_folder("sf0.01"), "documents")
    result = document_languages(spark, data_folder("sf0.01"))
    holdout_rows = result.filter("held_out").join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in holdout_rows]) >= 0.98

    masked_lang = F.when(corpus.is_language_holdout(), "hidden").otherwise(
        F.col("lang")
    )
    relabelled_df = docs.withColumns({"lang": masked_lang, "source": F.lit("other")})
    relabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(values(document_languages(spark, str(tmp_path)))) == sorted(
        values(result)
    )
