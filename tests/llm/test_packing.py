"""Tests for best-fit packing: small hand-computed cases and a text-to-sequence round trip."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array_remove

from curbside.llm import tokens
from curbside.llm.packing import build_sequences, pack_documents, sequence_costs
from curbside.llm.tokens import Vocabulary
from curbside.operators.frames import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKEN_COUNT_SCHEMA = "doc_id long, tokens long"
MERGES = [b"ba", b" ba", b"ko", b"  ", b"\n\n"]
VOCABULARY = Vocabulary(
    {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *MERGES])
    }
)


def collect_sequences(plan_df) -> list[tuple[int, list[int]]]:
    """Return each sequence's capacity and chunk lengths, asserting that its chunks are contiguous and fit."""
    chunk_lengths = defaultdict(list)
    for sequence_id, capacity, offset, length in collect_sorted_rows(
        plan_df.select("sequence_id", "capacity", "offset", "length")
    ):
        assert offset == sum(chunk_lengths[sequence_id, capacity]) <= capacity - length
        chunk_lengths[sequence_id, capacity].append(length)
    assert len(chunk_lengths) == len({sequence_id for sequence_id, _ in chunk_lengths})
    return sorted(
        (capacity, lengths) for (_, capacity), lengths in chunk_lengths.items()
    )


@pytest.mark.parametrize(
    ("sizes", "costs", "expected"),
    [
        pytest.param(
            [8, 5, 4, 1],
            {10: 10},
            [(10, [5, 4, 1]), (10, [8])],
            id="the tightest fit wins, not the first",
        ),
        pytest.param(
            [4, 4, 3],
            {4: 6, 10: 10},
            [(4, [3]), (10, [4, 4])],
            id="long bins open and then shrink",
        ),
        pytest.param(
            [8, 3],
            {3: 4, 8: 9, 20: 20},
            [(3, [3]), (8, [8])],
            id="short bins open where that is cheaper",
        ),
        pytest.param(
            [23],
            {4: 6, 10: 10},
            [(4, [3]), (10, [10]), (10, [10])],
            id="only overlong documents are cut",
        ),
        pytest.param([None, 0, -1], {4: 6}, [], id="no tokens give no pieces"),
        pytest.param([], {4: 6}, [], id="no documents give no pieces"),
    ],
)
def test_packs_small_inputs(spark, sizes, costs, expected):
    assert (
        collect_sequences(
            pack_documents(
                local_frame(spark, enumerate(sizes), TOKEN_COUNT_SCHEMA),
                "tokens",
                costs,
            )
        )
        == expected
    )


def test_grouped_packing_is_dense_lossless_and_independent_of_partitioning(spark, dice):
    rows = (
        [(doc_id, int(dice.lognormvariate(4, 1.2)) + 1) for doc_id in range(2_000)]
        + [(7, 50)] * 1_000
        + [(None, 9)] * 2
    )
    df = with_conflicting_columns(local_frame(spark, rows, TOKEN_COUNT_SCHEMA))
    costs = sequence_costs([128, 256, 512])
    plan_df = pack_documents(df, "tokens", costs, group_pieces=700)
    token_counts = Counter()
    for doc_id, num_tokens in rows:
        token_counts[doc_id] += num_tokens
    assert dict(plan_df.groupBy("doc_id").sum("length").collect()) == token_counts
    assert (
        token_counts.total()
        / sum(capacity for capacity, _ in collect_sequences(plan_df))
        > 0.98
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        pack_documents(df.repartition(3), "tokens", costs, group_pieces=700)
    )


def test_texts_round_trip_through_packed_sequences(spark, dice):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(dice, num_words) for num_words in (5, 50, 500)),
    ]
    docs_df = documents(spark, texts)
    token_bytes = list(VOCABULARY.ranks)
    plan_df = pack_documents(
        docs_df, VOCABULARY.count("text"), sequence_costs([256, 1024])
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in build_sequences(
            plan_df, docs_df, VOCABULARY.encode("text"), padding=-1
        ).collect()
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, _, length, sequence_id, offset, capacity in collect_sorted_rows(
        plan_df
    ):
        tokens_by_doc[doc_id] += sequences[sequence_id].tokens[offset : offset + length]
        assert sequences[sequence_id].tokens.count(-1) == capacity - sum(
            sequences[sequence_id].lengths
        )
    plan_df.unpersist()
    assert [token_ids.pop() for token_ids in tokens_by_doc.values()] == [
        VOCABULARY.end_of_text
    ] * len(texts)
    assert [
        b"".join(token_bytes[token_id] for token_id in token_ids).decode()
        for token_ids in tokens_by_doc.values()
    ] == [text or "" for text in texts]


def test_chunked_encoding_of_long_text_preserves_tokens(spark):
    phrase = "ba   ko\n\n ba!"
    repeats = 3 * tokens.MAX_CHUNK_CHARS // len(phrase)
    phrase_tokens, long_text_tokens = apply_to_texts(
        spark,
        lambda text: array_remove(VOCABULARY.encode(text), VOCABULARY.end_of_text),
        [phrase, phrase * repeats],
    )
    assert long_text_tokens == phrase_tokens * repeats
