"""Tests for language identification on held-out texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    create_df,
    collect_ordered_column,
)
from tillhouse.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
    load_model,
    save_model,
)
from tillhouse.llm.queries import read_corpus_table, document_languages

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la ra mo te ci ón ue",
    "pt": "la ra mo te ci ão nh",
    "it": "la ra mo te ci zz gli",
    "de": "sch en ge ber un ß ü",
    "nl": "sch en ge ber un ij oe",
    "qq": "ко ва ни шу",
}


def random_language_text(rng: random.Random, language: str) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(10, 60))
    )


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (random_language_text(rng, language), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    return rows + rows[:1] * 200 + [(None, "es"), ("123", "zz"), ("la ra", None)]


@pytest.fixture(scope="module")
def model(spark, lessons):
    training_df = add_conflicting_columns(
        create_df(spark, lessons, LABELLED_SCHEMA), "draw side"
    )
    return fit_languages(training_df, texts_per_class=40)


def test_fits_pairwise_classifiers_between_and_within_families(model):
    assert model.families == {
        "germanic": ["de", "nl"],
        "romance": ["es", "it", "pt"],
        "other": ["qq"],
    }
    assert (
        sorted(pair_key[0] for pair_key in model.machines)
        == [""] * 3 + ["germanic"] + ["romance"] * 3
    )


def test_distinguishes_similar_languages_in_unseen_texts(spark, model):
    rng = random.Random(2)
    true_labels = list(SYLLABLES) * 50
    texts = [random_language_text(rng, language) for language in true_labels]
    predictions = collect_ordered_column(
        identify_languages(create_documents_df(spark, texts), model), "language"
    )
    num_correct = sum(
        prediction.label == language
        for prediction, language in zip(predictions, true_labels)
    )
    assert num_correct >= 0.97 * len(true_labels)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = " ".join(
        random_language_text(rng, language) for language in ["de"] * 50 + ["pt"] * 900
    )
    assert (
        identify_languages(create_documents_df(spark, [text]), model)
        .first()
        .language.label
        == "pt"
    )


def test_model_is_independent_of_row_order(spark, lessons, model):
    refitted_model = fit_languages(
        create_df(spark, lessons[::-1], LABELLED_SCHEMA, parts=3), texts_per_class=40
    )
    assert all(
        (refitted_model.machines[pair_key] == model.machines[pair_key]).all()
        for pair_key in model.machines
    )


def test_save_and_load_preserve_predictions(spark, lessons, model, out):
    save_model(spark, model, out)
    texts = pa.array([text or "" for text, _ in lessons])
    assert load_model(spark, out).predict(texts) == model.predict(texts)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_ordered_column(
        identify_languages(create_documents_df(spark, EDGE_CASE_TEXTS), model),
        "language",
    )
    assert [
        i for i, prediction in enumerate(predictions) if prediction == ("und", 0.0)
    ] == [0, 1, 2, 4]
    assert all(0 <= prediction.score <= 1 for prediction in predictions)


def test_filter_preserves_other_columns_and_duplicates(spark, model):
    text = random_language_text(random.Random(4), "nl")
    docs = add_conflicting_columns(
        create_documents_df(spark, [text, None, "?!", text]), "language lang score"
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == [
        (doc_id, text, "extra", "nl", "extra") for doc_id in (0, 3)
    ]


@pytest.mark.parametrize("rows, label", [([], "und"), ([("la ra", "es")], "es")])
def test_handles_zero_or_one_training_language(spark, rows, label):
    model = fit_languages(create_df(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, ["abc"]), model)
        .first()
        .language.label
        == label
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    assert collect_ordered_column(
        filter_by_language_score(create_documents_df(spark, ["abc", "1"]), model),
        "text",
    ) == ["abc"]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_languages(
            create_df(spark, [("abc", f"label{n}") for n in range(40)], LABELLED_SCHEMA)
        )


def test_accuracy_on_held_out_documents(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    predictions_df = document_languages(spark, sample).join(docs, "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    count, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 100 and accuracy > 0.97
