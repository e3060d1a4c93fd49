"""Tests for source mixing: target sizes, sampling against a reference loop, and output against the plan."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, nullif

from curbside.llm.mixing import (
    MixConfig,
    cycled_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
    prose_quality,
)
from curbside.operators.frames import local_frame
from tests.llm.support import apply_to_texts, with_conflicting_columns
from tests.support import collect_sorted_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 80, "é": 200, None: 110}
    df = local_frame(
        spark,
        [(0, source, "w " * size) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    plan = plan_mix(df, MixConfig(cycled_weights((5, 2, 1)), budget=1.5, max_epochs=2))
    assert dict(plan.select("source", "target").collect()) == pytest.approx(
        {"B": 20, "a": 160, "é": 200, None: 220}
    )


def test_allocates_full_epochs_then_samples_remainder_in_key_order(spark, dice):
    rows = [
        (doc_id, dice.choice("aaabcd"), "w " * dice.randrange(60))
        for doc_id in range(400)
    ]
    config = MixConfig(fixed_weights({"a": 1, "b": 2, "c": 1}), budget=1, max_epochs=5)
    df = local_frame(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan = sorted(
        plan_mix(df, config).collect(), key=lambda row: (row.source, row.sampling_key)
    )
    for source, source_rows in groupby(plan, lambda row: row.source):
        source_rows = list(source_rows)
        assert (
            source_rows[0].target
            == sum(row.size for row in plan)
            * {"a": 0.25, "b": 0.5, "c": 0.25, "d": 0}[source]
        )
        epochs, remaining = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 < remaining)
            remaining -= row.size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 30
    assert sorted(plan) == sorted(plan_mix(df.repartition(3), config).collect())


def test_samples_documents_in_proportion_to_quality(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'s' AS source", "string(id % 4) AS text"
    )
    config = MixConfig(
        fixed_weights({"s": 1}),
        budget=0.05,
        quality=lambda text: nullif(col(text), lit("2")),
    )
    sampled_sizes = dict(
        plan_mix(df, config).groupBy(col("doc_id") % 4).sum("taken").collect()
    )
    assert sampled_sizes[0] == sampled_sizes[2] == 0
    assert sampled_sizes[3] / sampled_sizes[1] == pytest.approx(3, abs=0.4)
    clean_score, null_score, noisy_score = apply_to_texts(
        spark, prose_quality, ["Ba, ko.", None, "ba$$$ ko###"]
    )
    assert clean_score == null_score == 1 > 10 * noisy_score


@pytest.mark.usefixtures("either_join")
def test_mix_matches_planned_counts_when_cutoff_splits_duplicates(spark):
    rows = [
        *[(1, "same", "w w")] * 30,
        *((doc_id, None, "w " * doc_id) for doc_id in range(2, 12)),
        (None, None, None),
    ]
    df = with_conflicting_columns(
        local_frame(
            spark,
            [*rows, (20, "empty", ""), (21, "long", "w" * 70_000)],
            SOURCE_DOCUMENT_SCHEMA,
        )
    )
    config = MixConfig(cycled_weights([1]), budget=1.3)
    planned_counts = Counter(
        dict(plan_mix(df, config).groupBy("doc_id").sum("copies").collect())
    )
    mixed_df = mix_documents(df, config)
    assert mixed_df.columns == df.columns
    assert Counter(row[0] for row in collect_sorted_rows(mixed_df)) == planned_counts
    assert (
        30 < planned_counts[1] < 60
        and (planned_counts[20], planned_counts[21]) == (0, 2)
        and planned_counts[None] >= 1
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(
            local_frame(spark, [], SOURCE_DOCUMENT_SCHEMA),
            MixConfig(cycled_weights([1])),
        ).count()
        == 0
    )
