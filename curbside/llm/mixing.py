"""Mixing sources to target weights by weighted sampling without replacement.

Each source is allocated a share of the token budget and repeated for as many full epochs as fit. For the remainder,
each document gets an exponential sampling key divided by its quality weight, and documents are selected in key order
until the target is reached (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    when,
)

from curbside.llm.columns import as_column, hash_to_exponential, word_count
from curbside.llm.ordering import with_prefix_sum
from curbside.operators.frames import unused_column_names, local_frame
from curbside.operators.joins import null_safe_join, salted_join
from curbside.workspace import materialize, materialize_with_count

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a materialized DataFrame of ``source`` and ``source_size``."""

MIN_QUALITY = 1e-6
"""Lower, null and NaN quality weights are clamped to this value, so those documents are sampled last."""


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Sources missing from ``weights`` are excluded from the mix."""
    rows = [(source, float(weight)) for source, weight in weights.items()]

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = local_frame(
            sources.sparkSession, rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left")

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources, [], [asc_nulls_last("source")], lit(1), "rank"
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def prose_quality(text: Column | str) -> Column:
    """Score a text from 1 (plain prose) towards 0 (high symbol density). Null and empty strings score 1."""
    symbol_count = regexp_count(as_column(text), lit(r"[!#$%&*+<=>@\\^_`{|}~]"))
    return 1 / (
        1 + 50 * coalesce(try_divide(symbol_count, octet_length(text)), lit(0.0))
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: Assigns a weight to each source. Null, NaN and negative weights are treated as 0.
        budget: Size of the mix, as a multiple of the total corpus size.
        max_epochs: Maximum epochs per source. Excess budget is redistributed to the other sources by weight.
        size: Returns the token count of a document's ``text``.
        quality: Returns the sampling weight of a ``text``; at twice the weight, it is twice as likely to be drawn next.
        seed: Random seed for sampling.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    size: Callable[[str], Column] = word_count
    quality: Callable[[str], Column] = prose_quality
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs >= 0):
            raise ValueError("the budget and the number of epochs must not be negative")

    def sampling_key(self) -> Column:
        """Return a document's sort key for sampling within its source. It depends only on the id, text and seed."""
        quality = greatest(
            nanvl(self.quality("text").cast("double"), lit(0.0)), lit(MIN_QUALITY)
        )
        return hash_to_exponential(lit(self.seed), col("doc_id"), col("text")) / quality


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document in the mix, from its ``doc_id``, ``source`` and ``text``.

    Documents are never split. The last one is included if it brings the total closer to the target, so a source is off
    by at most half a document. Only ids, sizes and keys are shuffled, and large sources are summed across many tasks.

    Null is treated as a regular source. A null or negative size counts as 0; such documents use no budget but are
    included in every full epoch of their source. Duplicate rows and rows with null ids are separate documents, and key
    ties are broken by id. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per document: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (size times
        copies), ``source``, ``copies``, the source's full ``epochs`` and the ``sampling_key``.
    """
    size = greatest(config.size("text").cast("long"), lit(0))
    doc_stats = documents.select(
        "doc_id",
        _source_column(),
        size.alias("size"),
        config.sampling_key().alias("sampling_key"),
    )
    doc_stats, doc_count = materialize_with_count(doc_stats, "mix-documents")
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    sources = materialize(sources, "mix-sources")
    targets = _allocate_budget(sources.drop("count"), config)

    cumulative = with_prefix_sum(
        doc_stats, ["source"], ["sampling_key", "doc_id", "size"], col("size"), "before"
    )
    cumulative = salted_join(
        cumulative, targets, ["source"], "sampling_key", counts=sources, total=doc_count
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = col("before") + col("size") / 2 < col("target") - epochs * col(
        "source_size"
    )
    copies = epochs + in_partial_epoch.cast("long")
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        epochs.alias("epochs"),
        "sampling_key",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as specified by :func:`plan_mix`.

    The plan is reduced to one cutoff key per source, and each document's sampling key is compared with it. Duplicate
    rows are numbered only when the cutoff falls among them. Texts are shuffled only if there are too many sources to
    broadcast, in which case large sources are salted across many tasks.
    """
    plan = plan_mix(documents, config).withColumn(
        "drawn", col("copies") > col("epochs")
    )
    per_source = plan.groupBy("source", "epochs").agg(
        F.max(when(col("drawn"), col("sampling_key"))).alias("last_key"),
        F.min(when(~col("drawn"), col("sampling_key"))).alias("next_key"),
        count("*").alias("count"),
    )
    cutoffs = materialize(
        per_source.withColumn("splits_tie", expr("last_key = next_key IS TRUE")),
        "mix-cuts",
    )

    source, cutoff, key, extra, copy = unused_column_names(
        documents, "source", "cut", "key", "extra", "copy"
    )
    lookup = cutoffs.select(
        col("source").alias(source),
        struct("epochs", "last_key", "splits_tie").alias(cutoff),
    )
    counts = cutoffs.withColumnRenamed("source", source)
    total = cutoffs.agg(F.sum("count")).first()[0] or 0
    keyed = documents.withColumns(
        {source: _source_column(), key: config.sampling_key()}
    )
    keyed = salted_join(keyed, lookup, [source], key, counts=counts, total=total)
    flagged = keyed.withColumn(
        extra, coalesce(col(key) <= col(cutoff)["last_key"], lit(False))
    )

    tied_cutoffs = cutoffs.filter("splits_tie").select(
        "source", col("last_key").alias("sampling_key")
    )
    if not tied_cutoffs.isEmpty():
        is_tied_at_cutoff = col(cutoff)["splits_tie"] & (
            col(key) == col(cutoff)["last_key"]
        )
        quotas = (
            null_safe_join(
                plan.filter("drawn"), tied_cutoffs, ["source", "sampling_key"], "semi"
            )
            .groupBy("source")
            .count()
        )
        tied = with_prefix_sum(
            materialize(keyed.filter(is_tied_at_cutoff), "mix-ties"),
            [source],
            [],
            lit(1),
            copy,
        )
        tied = null_safe_join(tied, quotas.toDF(source, extra), [source]).withColumn(
            extra, col(copy) < col(extra)
        )
        flagged = flagged.filter(~is_tied_at_cutoff).unionByName(tied.drop(copy))

    copies = (col(cutoff)["epochs"] + col(extra).cast("long")).cast("int")
    return flagged.withColumn(copy, explode(array_repeat(lit(0), copies))).drop(
        source, cutoff, key, extra, copy
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources (water-filling)."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted = materialize(
        config.weights(sources).select("source", "source_size", weight.alias("weight")),
        "weights",
    )
    cap = col("source_size") * float(config.max_epochs)

    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        capped = (col("weight") > 0) & (col("weight") * tokens_per_weight >= cap)
        remaining_budget, uncapped_weight, num_capped = weighted.agg(
            F.sum("source_size") * config.budget
            - F.sum(col("source_size") * capped.cast("int")) * config.max_epochs,
            F.sum(when(~capped, col("weight"))),
            count_if(capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
    return weighted.select(
        "source",
        "source_size",
        least(col("weight") * tokens_per_weight, cap).alias("target"),
    )
