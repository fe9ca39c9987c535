"""Test language identification on held-out texts."""

import random

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_numbered_documents_df,
    generate_prose,
)
from tests.tables import make_df
from webvane.llm.language import fit_language_model, identify_language


def fitted(spark, rows, **fit_kwargs):
    return fit_language_model(
        make_df(spark, rows, "text string, lang string"), **fit_kwargs
    )


def predicted(spark, model, texts) -> list[tuple]:
    predictions = collect_by_doc_id(
        identify_language(make_numbered_documents_df(spark, texts), model)
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    return [(row.lang_pred, row.rejected) for row in predictions]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, rng.randint(5, 300), lang), lang)
        for lang in ["aa"] * 200 + ["bb"] * 40
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (generate_prose(rng, 99, "cc"), None),
    ]
    return fitted(spark, rows + edge_cases + rows[:1] * 99, sample_size=50)


def test_identifies_language_at_any_text_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, n_words)
        for lang in ("aa", "bb")
        for n_words in [3, 20, 200] * 20 + [50_000]
    ]
    texts = [generate_prose(rng, n_words, lang) for lang, n_words in cases]
    assert predicted(spark, model, texts) == [(lang, False) for lang, _ in cases]


def test_rejects_unknown_languages(spark, model):
    rng = random.Random(3)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=600))
    predictions = predicted(spark, model, [generate_prose(rng, 100, "cc"), noise])
    assert all(lang in ("aa", "bb") and rejected for lang, rejected in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert predicted(spark, model, [None, "", "12 + 3 = ½ 😀"]) == [("und", True)] * 3


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    assert predicted(spark, fitted(spark, []), ["kalo", "1"]) == [
        ("und", False),
        ("und", True),
    ]


def test_language_with_two_scripts_gets_centroid_per_script(spark):
    rng = random.Random(4)
    rows = [
        (generate_prose(rng, 150, lang), lang.replace("cc", "aa"))
        for lang in list(SYLLABLES) * 40
    ]
    docs = make_numbered_documents_df(
        spark, [generate_prose(rng, 150, "aa"), generate_prose(rng, 150, "cc")]
    )

    def compute_min_score(n_centroids: int) -> float:
        predictions_df = identify_language(
            docs, fitted(spark, rows, centroids_per_language=n_centroids)
        )
        return min(row.score for row in predictions_df.collect())

    assert compute_min_score(1) < 0.8 < 0.9 < compute_min_score(4)
