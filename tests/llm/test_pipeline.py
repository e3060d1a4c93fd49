"""Tests for the corpus pipeline stages. The insult and email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from curbside.llm.tokens import Vocabulary
from curbside.operators.frames import local_frame
from curbside.workspace import materialize
from tests.llm.support import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_stage_outputs_propagate_downstream(spark, tmp_path, dice):
    texts = {
        doc_id: generate_text(dice, 60) + " snurf" * (doc_id % 6 == 5)
        for doc_id in range(120)
    }
    texts |= {
        200: texts[0].upper(),
        201: f"Mail ann@example.org {generate_text(dice, 20_000)}",
        202: None,
        203: "",
        None: "ba",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id % 6 == 5)) for doc_id in range(100)]
    local_frame(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = input_df = with_conflicting_columns(
        local_frame(spark, [*rows, rows[1]], DOCUMENT_SCHEMA)
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df)
    non_toxic_ids, deduplicated_ids, redacted_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs[:-1]
    )

    assert non_toxic_ids.keys() == texts.keys() - set(range(5, 120, 6))
    assert (
        deduplicated_ids == redacted_ids == Counter(non_toxic_ids.keys() - {200, 203})
    )
    email_row = stage_outputs[2].filter("doc_id = 201").first()
    assert (email_row.text, email_row.n_chars) == (
        texts[201].replace("ann@example.org", "[EMAIL]"),
        len(texts[201]) - 8,
    )
    assert set(mixed_ids.values()) == {1, 2}
    token_counts_df = stage_outputs[3].select(
        "doc_id", Vocabulary.load().count("text").alias("length")
    )
    packed_counts, expected_counts = (
        dict(df.groupBy("doc_id").sum("length").collect())
        for df in (stage_outputs[4], token_counts_df)
    )
    assert packed_counts == expected_counts


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5]], ids=["no documents", "nothing but nulls"]
)
def test_empty_or_all_null_corpus_produces_no_sequences(spark, tmp_path, rows):
    local_frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    local_frame(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
