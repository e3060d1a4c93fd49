"""Build a training sequence plan from raw documents: filter toxic text, deduplicate, redact PII, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. ``sf_dir`` is the data directory containing ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbside.llm import cli, corpus
from curbside.llm.mixing import mix_documents
from curbside.llm.packing import pack_documents
from curbside.llm.pii import bootstrap_tagger, redact
from curbside.llm.plans import TRAINING_MIX, training_labels
from curbside.llm.simhash import drop_near_duplicates
from curbside.llm.tokens import Vocabulary
from curbside.llm.toxicity import drop_toxic, fit_toxicity_model
from curbside.operators.frames import repartition_small_scan
from curbside.workspace import drop_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop the documents it predicts to be toxic.

    Null and empty texts are kept, and duplicate rows get the same prediction. With no toxic labels, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (3-word shingles, Hamming distance <= 3) and keep the smallest id per cluster.

    Null texts and texts with no words form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped. Null text stays null and has a null length.
    """
    redacted_df = docs.withColumn("text", redact("text", bootstrap_tagger(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled documents appear as duplicate rows.

    Null is treated as a separate source. Null and empty texts are included once per full epoch of their source.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences and return one row per document chunk.

    Texts over the maximum sequence length are split into chunks. Null or empty text yields only the end token.
    """
    return pack_documents(docs, Vocabulary.load().count("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an executor only reruns
    tasks from the current stage. Each intermediate table is dropped once the next one is written.
    """
    docs = repartition_small_scan(corpus.documents(spark, sf_dir))
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir), name), docs
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    cli.main(jobs=[run])
