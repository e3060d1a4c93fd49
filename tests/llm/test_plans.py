"""Tests for corpus plans on sample data. Exact results are checked against SQL, and models on held-out rows."""

import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from curbside.llm import plans, plans_sql
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_documents_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return collect_sorted_rows(connection.sql(query).to_arrow_table())


def test_shard_manifest_covers_every_document(spark, data_dir):
    manifest = (
        plans.shard_manifest(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "documents"), how="outer")
    )
    assert manifest["size"].tolist() == [
        len(text.encode()) + 1 for text in manifest.text
    ]
    assert manifest.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in manifest.text
    ]
    assert set(manifest.shard) == set(range(8))
    assert set(manifest.grown_shard[manifest.grown_shard != manifest.shard]) == {8}


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions = plans.toxicity_scores(spark, data_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    positive_rates = (
        predictions[predictions.held_out]
        .merge(table(data_dir, "labels"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir):
    predictions = plans.document_languages(spark, data_dir).where("held_out").toPandas()
    predictions = predictions.merge(table(data_dir, "documents"))
    assert (predictions.lang == predictions.lang_pred).mean() > 0.98


def test_pii_pattern_counts_match_sql_and_tagger_total_is_within_tolerance(
    spark, data_dir
):
    result = plans.personal_data_spans(spark, data_dir).toArrow()
    counts = collect_sorted_rows(result.select(range(5)))
    assert counts == run_documents_sql(plans_sql.PATTERN_COUNTS, data_dir)
    assert result["n_tagged"].to_numpy().sum() == pytest.approx(
        np.array(counts)[:, 1:].sum(), rel=0.05
    )


def test_extracts_text_blocks_from_article_element(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in table(data_dir, "pages").values
    ]
    assert collect_sorted_rows(plans.page_articles(spark, data_dir)) == sorted(expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    embeddings = table(data_dir, "embeddings").set_index("vec_id").embedding
    vectors = np.stack(embeddings).astype(float)
    scores = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    query_ids = scores.index[scores.index % 20 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in scores[query_id].drop(query_id).nlargest(20).index
    }
    actual = set(
        collect_sorted_rows(
            plans.embedding_neighbours(spark, data_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_source_targets_match_sql_and_are_met_within_tolerance(spark, data_dir):
    sources = plans.source_mix(spark, data_dir).toPandas().groupby("source")
    names, sizes, targets = zip(
        *run_documents_sql(plans_sql.SOURCE_TARGETS, data_dir), strict=True
    )
    assert sources.source_size.first().to_dict() == dict(zip(names, sizes, strict=True))
    assert sources.target.first().tolist() == pytest.approx(targets)
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
