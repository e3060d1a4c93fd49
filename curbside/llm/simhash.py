"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Their 64 bits are then split into enough blocks that any two fingerprints within
the Hamming radius match on some combination of whole blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for
Web Crawling", 2007). Fingerprints that match on a combination form a shard, and each shard gets a BK-tree that only its
own members need to query. A large shard is split into a few trees, which are broadcast to all its members. A shard too
large for that is resharded on blocks of the bits that vary among its members.

The search is exact, and each task returns only a spanning forest of its matches, never all pairs. Joins on
fingerprint, shard or group are salted to handle skew, since a single key may cover much of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbside.llm.bk_trees import BKForest, build_trees
from curbside.llm.texts import map_texts
from curbside.operators.components import connected_components
from curbside.operators.frames import unused_column_names, union_all
from curbside.operators.joins import null_safe_join, salted_join
from curbside.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
RADIUS = 3

TREE_SIZE = 2_048
"""Target number of fingerprints per tree. Larger shards are hash-partitioned into multiple trees."""

TREES_PER_SHARD = 8
"""Shards that need more trees than this are resharded, to avoid work that is quadratic in the shard size."""

BROADCAST_ROWS = 1_000_000
"""Broadcast threshold, as an actual count of tree nodes or row keys (about 16 bytes each). Larger inputs are shuffled."""

_SHINGLES_AT_ONCE = 65_535
_TREE = "shard long, parts long, part long, members array<long>, parents array<int>, edges array<tinyint>"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text as a signed long. Returns 0 for null text or text with no words.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or all words of a
    shorter text) is joined by spaces and hashed with XXH64, seed 42. A bit is set if over half the hashes have it set.
    """
    return map_texts(
        text,
        lambda texts: [_fingerprint(data, shingle_words) for data in texts],
        "long",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components, linking fingerprints within ``radius`` bits.

    Texts are read once and never shuffled. Null texts and texts with no words get fingerprint 0, which is matched like
    any other. Duplicate rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group (null
        only if every id in the group is null).
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        "simhashes",
    )
    representatives = _group_representatives(
        fingerprints, col("doc_id"), radius, tree_size
    )
    grouped = salted_join(fingerprints, representatives, ["fingerprint"], "doc_id")
    return grouped.select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Deduplicate documents to exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. Rows with the same id and text are
    reduced to one. Texts are shuffled only if there are too many rows to drop to broadcast their keys.
    """
    (key_col,) = unused_column_names(documents, "identity")
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    keyed = documents.withColumn(key_col, row_key)
    fingerprints = materialize(
        keyed.select(key_col, simhash("text", shingle_words).alias("fingerprint")),
        "simhashes",
    )
    representatives = _group_representatives(
        fingerprints, col(key_col), radius, tree_size
    )

    key_counts = (
        salted_join(fingerprints, representatives, ["fingerprint"], key_col)
        .groupBy(key_col, "first")
        .count()
    )
    key_counts = key_counts.withColumn("stays", col(key_col) == col("first"))
    duplicates = materialize(
        key_counts.filter("NOT stays OR count > 1").select(key_col, "stays"),
        "duplicates",
    )
    num_duplicates, num_to_restore = duplicates.agg(
        F.count("*"), count_if("stays")
    ).first()
    deduped = null_safe_join(
        keyed,
        _broadcast_if_small(duplicates.select(key_col), num_duplicates),
        [key_col],
        "anti",
    )
    if num_to_restore:
        keys_to_restore = _broadcast_if_small(
            duplicates.filter("stays").select(key_col), num_to_restore
        )
        deduped = deduped.unionByName(
            null_safe_join(keyed, keys_to_restore, [key_col], "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    entries = shard_fingerprints(fingerprints, radius, tree_size)
    entries = entries.withColumn("parts", ceil(col("count") / tree_size))
    parts = entries.groupBy(
        "shard", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
    )
    members = parts.agg(sort_array(collect_list("fingerprint")).alias("members"))
    trees = materialize(members.mapInArrow(_with_trees, _TREE), "bk-trees")

    tree_cols = ["members", "parents", "edges"]
    searches = trees.select(col("members").alias("probes"), *tree_cols)
    split_trees = trees.filter("parts > 1")
    if num_nodes := split_trees.agg(F.sum(size("members"))).first()[0]:
        earlier_parts = explode(sequence(lit(0).cast("long"), col("part") - 1))
        cross_searches = split_trees.filter("part > 0").select(
            "shard", col("members").alias("probes"), earlier_parts.alias("part")
        )
        repartitioned = cross_searches.repartition(
            fingerprints.sparkSession.sparkContext.defaultParallelism,
            *cross_searches.columns,
        )
        cross_searches = repartitioned.join(
            _broadcast_if_small(split_trees, num_nodes), ["shard", "part"]
        )
        searches = searches.union(cross_searches.select("probes", *tree_cols))
    return searches.mapInArrow(
        partial(_spanning_edges, radius=radius), "a long, b long"
    )


def shard_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Assign distinct, materialized fingerprints to overlapping shards so any two within ``radius`` share a shard.

    Each iteration splits oversized shards on another block of bits, so only a few iterations are needed. An oversized
    shard is left unsplit only if the radius is so large that the blocks would be too short to reduce its size.

    Returns:
        ``fingerprint``, ``shard`` and the shard's member ``count``, for all shards with more than one member.
    """
    fingerprint = col("fingerprint")
    count = col("count")
    num_blocks = radius + 1
    varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
    should_split = (count > TREES_PER_SHARD * tree_size) & (
        bit_count("varying") >= num_blocks * num_blocks.bit_length()
    )
    next_masks = when(should_split, _split_mask(col("varying"), num_blocks)).alias(
        "masks"
    )
    next_shard = xxhash64("shard", "mask", fingerprint.bitwiseAND(col("mask"))).alias(
        "shard"
    )

    num_fingerprints = fingerprints.count()
    masks = _shard_masks(num_fingerprints, radius, tree_size)
    pending = fingerprints.select(
        fingerprint,
        lit(0).alias("shard"),
        lit(masks).cast("array<long>").alias("masks"),
    )
    completed = []
    num_entries = num_fingerprints * len(masks)
    while True:
        entries = pending.withColumn("mask", explode("masks")).select(
            fingerprint, next_shard
        )
        shards = (
            entries.groupBy("shard")
            .agg(F.count("*").alias("count"), varying_bits)
            .filter(count > 1)
        )
        shards, metrics = materialize_with_metrics(
            shards.select("shard", count, next_masks),
            "simhash-shards",
            largest=F.max(count),
            crowded=F.sum(when(isnotnull("masks"), count)),
        )
        entries = salted_join(
            entries,
            shards,
            ["shard"],
            "fingerprint",
            counts=shards,
            total=num_entries,
            largest=metrics["largest"],
        )
        completed.append(entries.filter(isnull("masks")).drop("masks"))
        if not metrics["crowded"]:
            return union_all(completed)
        pending = materialize(entries.filter(isnotnull("masks")), "crowded-shards")
        num_entries = metrics["crowded"] * num_blocks


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of a mask round-robin across an array of ``num_blocks`` masks."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)


def _group_representatives(
    fingerprints: DataFrame, row_key: Column, radius: int, tree_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``first``, the smallest row key in its connected component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("first")),
        "distinct-simhashes",
    )
    components = connected_components(link_fingerprints(distinct, radius, tree_size))
    linked = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked, count = materialize_with_count(linked, "linked")
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    linked = salted_join(
        linked.drop("first"), representatives, ["component"], "fingerprint", total=count
    )
    min_key = coalesce("group_first", "first").alias("first")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", min_key)


def _broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    return broadcast(df) if count <= BROADCAST_ROWS else df


def _shard_masks(count: int, radius: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    At most ``radius`` blocks can differ, so there is one mask for each way to omit that many blocks. More blocks give
    more masks, each more selective. Uses the fewest blocks for ``count`` random fingerprints to fit one tree per shard.
    """
    num_blocks = radius + 1
    while (
        num_blocks < 64
        and count >> (64 * (num_blocks - radius) // num_blocks) > tree_size
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(64) if bit * num_blocks // 64 == block)
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _with_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes = _flatten_lists(batch["members"])
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        for name, nodes in zip(
            ("parents", "edges"),
            build_trees(values.view(np.uint64), sizes),
            strict=True,
        ):
            batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, nodes))
        yield batch


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each row's tree with its probes and link each fingerprint to the smallest in its batch-local component."""
    for batch in batches:
        (members, sizes), (probes, probe_counts) = _flatten_lists(
            batch["members"]
        ), _flatten_lists(batch["probes"])
        forest = BKForest(
            members.view(np.uint64),
            sizes,
            _flatten_lists(batch["parents"])[0],
            _flatten_lists(batch["edges"])[0],
        )
        values, inverse = np.unique(
            np.concatenate([probes, members]), return_inverse=True
        )
        parents = np.arange(len(values))
        tree_ids = np.repeat(np.arange(len(sizes)), probe_counts)
        for probe, node in forest.search(probes.view(np.uint64), tree_ids, radius):
            _union(parents, inverse[probe], inverse[len(probes) + node])
        linked = np.flatnonzero(parents != np.arange(len(values)))
        yield pa.record_batch(
            {"a": values[_find(parents, linked)], "b": values[linked]}
        )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _find(parents, a), _find(parents, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
