"""Tests for word-level language identification, using three synthetic languages."""

import random

import pytest

from curbside.llm.language import fit_language_model
from curbside.operators.frames import local_frame
from tests.llm.support import apply_to_texts, generate_text, with_conflicting_columns

SYLLABLES = {"aa": "ba ko ri tu me", "bb": "sch ön ig zu me", "cc": "жа мо ли ку me"}
LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (generate_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    edge_cases = [(None, "dd"), ("", "dd"), ("123", "aa"), ("ba ko", None), rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            local_frame(spark, rows + edge_cases, LABELLED_TEXT_SCHEMA)
        )
    )


def test_identifies_language_of_unseen_texts(spark, model, dice):
    cases = [
        (lang, generate_text(dice, num_words, SYLLABLES[lang]))
        for lang in SYLLABLES
        for num_words in (4, 40, 20_000)
    ]
    predictions = apply_to_texts(spark, model.identify, [text for _, text in cases])
    assert model.languages == ["aa", "bb", "cc"]
    assert [prediction.lang for prediction in predictions] == [
        lang for lang, _ in cases
    ]
    assert all(0.8 < prediction.score <= 1 for prediction in predictions)


def test_segments_mixed_language_text_and_resolves_shared_words_from_context(
    spark, model
):
    segments = [
        ("aa", "Bako me ritu kori tuba"),
        ("cc", "жамо me ЛИКУ кужа"),
        ("aa", "koba tu riri"),
    ]
    text = "😀 " + ", ".join(words for _, words in segments)
    (prediction,) = apply_to_texts(spark, model.identify, [text])
    assert [
        (lang, text[start:end]) for lang, start, end in prediction.segments
    ] == segments
    assert (prediction.lang, prediction.score) == (
        "aa",
        pytest.approx(8 / 12, abs=0.03),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    *no_letters, unknown_script = apply_to_texts(
        spark, model.identify, [None, "", " 12 😀 ½_", "́", "岚" * 70_000]
    )
    assert [tuple(prediction) for prediction in no_letters] == [("und", 0.0, [])] * 4
    assert unknown_script.lang in SYLLABLES
    assert apply_to_texts(spark, model.identify, []) == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([("ba", "aa")], ("aa", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, answer):
    model = fit_language_model(local_frame(spark, rows, LABELLED_TEXT_SCHEMA))
    assert apply_to_texts(spark, model.identify, ["zu"])[0][:2] == answer
