"""Tests for multiple-instance toxicity scoring. The insults are synthetic nonsense words."""

import math
import random
from dataclasses import replace

import pytest

from curbside.llm.toxicity import drop_toxic, fit_toxicity_model
from curbside.operators.frames import local_frame
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["grobnak", "snurf", "wet sock"]
SPAM_TEXT = generate_text(random.Random(1), 120, "xa ye zi wo qu")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(3), [], []
    for doc_id in range(500):
        is_toxic = doc_id % 5 == 0
        phrase = rng.choice(INSULTS if is_toxic else ["wet", "sock", "sock wet", ""])
        texts.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(1, 150))} {phrase} {generate_text(rng, 20)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    texts += [
        (1_000 + i, f"{generate_text(rng, 2)} {SPAM_TEXT} snurf") for i in range(200)
    ]
    labels += [(1_000 + i, 1) for i in range(200)]
    texts += [(500, None), (501, "?"), (None, "snurf"), *texts[:5]]
    labels += [(500, 1), (501, 1), (None, 0), (1, None), (2, 7), (999, 1), *labels[:5]]
    return fit_toxicity_model(
        *(
            with_conflicting_columns(local_frame(spark, *table))
            for table in [(texts, DOCUMENT_SCHEMA), (labels, LABEL_SCHEMA)]
        )
    )


def test_locates_single_toxic_sentence_in_long_text(spark, model, dice):
    clean_text = generate_text(dice, 30_000) + ".\n"
    texts = [
        clean_text,
        *(f"😀 {clean_text}Ba {insult.upper()} ko! {clean_text}" for insult in INSULTS),
    ]
    clean_result, *toxic_results = apply_to_texts(spark, model.assess, texts)
    assert clean_result.score < 0.5 and clean_result.offending == []
    for text, insult, result in zip(texts[1:], INSULTS, toxic_results, strict=True):
        assert result.score > 0.9
        assert [text[start:end].strip() for start, end, _ in result.offending] == [
            f"Ba {insult.upper()} ko!"
        ]


def test_words_of_toxic_bigram_are_not_flagged_separately(spark, model):
    assert (
        max(
            result.score
            for result in apply_to_texts(
                spark, model.assess, ["ba wet", "sock ko", "wet. Sock"]
            )
        )
        < 0.5
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_their_benign_words(
    spark, model
):
    assert apply_to_texts(spark, model.assess, [SPAM_TEXT])[0].score < 0.5


def test_generalizes_to_unseen_inflection_from_few_examples(spark, dice):
    suffixes = iter("a e i o u y an en in on un yn".split())
    toxic_texts = [
        ". ".join(f"{generate_text(dice, 20)} grobn{next(suffixes)}" for _ in range(3))
        for _ in range(4)
    ]
    texts = [*toxic_texts, *(f"{generate_text(dice, 60)} grobn" for _ in range(40))]
    labels_df = local_frame(
        spark,
        [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    unseen_form, bare_stem = apply_to_texts(
        spark, model.assess, ["Ba grobnest ko.", "Ba grobn ko."]
    )
    assert bare_stem.score < 0.5 < unseen_form.score


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["Ba wet ko.", "Snurf!", "Ri tu\n", "Sock?"]
    doc_result, *sentence_results = apply_to_texts(
        spark, replace(model, leak=0.0).assess, [" ".join(sentences), *sentences]
    )
    assert 1 - doc_result.score == pytest.approx(
        math.prod(1 - result.score for result in sentence_results)
    )


def test_filter_preserves_edge_case_texts_and_extra_columns(spark, model):
    assert [
        tuple(result)
        for result in apply_to_texts(spark, model.assess, EDGE_CASE_TEXTS[:3])
    ] == [(0.0, [])] * 3
    docs_df = with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "snurf"]))
    assert (
        collect_sorted_rows(drop_toxic(docs_df.union(docs_df), model))
        == collect_sorted_rows(docs_df.union(docs_df))[:-2]
    )
    assert drop_toxic(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("ratings", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_single_class_or_empty_labels_produce_constant_model(spark, ratings, is_toxic):
    model = fit_toxicity_model(
        documents(spark, ["snurf"] * len(ratings)),
        local_frame(spark, ratings, LABEL_SCHEMA),
    )
    assert [
        result.score >= 0.5
        for result in apply_to_texts(spark, model.assess, ["snurf", "ba"])
    ] == [is_toxic] * 2
