"""End-to-end corpus jobs over a data directory. Each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from curbside.llm import corpus
from curbside.llm.extraction import main_text
from curbside.llm.fingerprints import quartile_digest
from curbside.llm.language import fit_language_model
from curbside.llm.mixing import MixConfig, cycled_weights, plan_mix
from curbside.llm.neighbours import nearest_neighbours
from curbside.llm.packing import pack_documents
from curbside.llm.pii import KINDS, bootstrap_tagger, find_personal_data
from curbside.llm.sharding import ShardTree, assign_slots
from curbside.llm.simhash import near_duplicate_groups
from curbside.llm.tokens import Vocabulary
from curbside.llm.toxicity import fit_toxicity_model
from curbside.operators.frames import repartition_small_scan

NUM_SHARDS = 8

TRAINING_MIX = MixConfig(cycled_weights((5, 2, 1)), budget=1.5, max_epochs=2)
"""A word budget of 1.5 times the corpus size, with at most two epochs per source."""


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quartile digest for later comparison with other versions."""
    return repartition_small_scan(corpus.documents(spark, data_dir)).select(
        "doc_id", quartile_digest("text").alias("digest")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment after adding one shard.

    The size is the text's UTF-8 byte length plus a separator; null text counts as empty. The eight shards fill two
    regions, so the ninth starts a new region and rows move only to that shard.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    entries = corpus.documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    assigned = assign_slots(
        entries, ShardTree.regular(NUM_SHARDS), ties=["size", "text_crc32"]
    )
    new_shard = ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    strategy = lit("key").alias("law")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences. A fifth of the labels is held out."""
    documents = corpus.documents(spark, data_dir)
    prediction = (
        fit_toxicity_model(documents, training_labels(spark, data_dir))
        .assess("text")
        .alias("verdict")
    )
    scored = repartition_small_scan(documents).select(
        "doc_id", _toxicity_holdout().alias("held_out"), prediction
    )
    predicted_label = (col("verdict.score") >= 0.5).cast("int").alias("predicted")
    toxic_spans = _listed(col("verdict.offending"), "start", "end").alias(
        "offending_sentences"
    )
    return scored.select(
        "doc_id", "held_out", "verdict.score", predicted_label, toxic_spans
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the toxicity labels. The rest are held out for evaluation."""
    return corpus.labels(spark, data_dir).filter(~_toxicity_holdout())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched spans."""
    documents = corpus.documents(spark, data_dir)
    tagger = bootstrap_tagger(documents)
    detections = repartition_small_scan(documents).select(
        "doc_id", find_personal_data("text", tagger).alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(_listed(pattern_spans, "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(col("found"), "kind", "start", "end").alias("spans"),
        size(F.filter("found", lambda span: span["by_tagger"]))
        .cast("long")
        .alias("n_tagged"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and its segments. A quarter of the documents is held out."""
    documents = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold("doc_id", 2, 4)
    prediction = (
        fit_language_model(documents.filter(~held_out))
        .identify("text")
        .alias("verdict")
    )
    scored = repartition_small_scan(documents).select(
        "doc_id", held_out.alias("held_out"), prediction
    )
    segments = _listed(col("verdict.segments"), "lang", "start", "end").alias(
        "segments"
    )
    return scored.select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        segments,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack their chunks into training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        repartition_small_scan(corpus.documents(spark, data_dir)),
        Vocabulary.load().count("text"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every HTML page."""
    articles = repartition_small_scan(corpus.pages(spark, data_dir)).select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        repartition_small_scan(corpus.documents(spark, data_dir))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = corpus.embeddings(spark, data_dir)
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(corpus.documents(spark, data_dir), TRAINING_MIX).drop(
        "epochs", "sampling_key"
    )


def _toxicity_holdout() -> Column:
    return corpus.in_fold("doc_id", 0, 5)


def _listed(spans: Column, *fields: str) -> Column:
    """Serialize an array of structs to a string, with colons between fields and commas between items."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
