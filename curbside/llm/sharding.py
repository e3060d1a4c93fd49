"""Placing rows on shards with a weighted hash tree of regions, racks and shards, in built-in functions only.

At each level every child of the node reached so far makes an exponential draw from the hash of the row's key and its
own name, divided by its weight, and the lowest draw wins (the "straw" buckets of Weil et al., "CRUSH", 2006). So a
shard gets rows in proportion to its weight, and a row's place depends on its key and the tree alone.

When weights change, a row can switch between two siblings only if the weight of one of the two changed. Rows never
move between untouched regions, racks or shards. A shard that opens a new region takes rows only into itself; one that
joins an existing rack also draws some rows from elsewhere to the other shards of its region.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, from_json, get, lit, struct, transform

from curbside.llm.columns import as_column, hash_to_exponential
from curbside.llm.ordering import with_prefix_sum
from curbside.workspace import materialize

_TREE_DEPTH = 3
_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, target: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's name need only be unique within its region. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Shards in racks in regions. A rack or region weighs as much as its shards together."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be above 0"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def regular(
        cls, count: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Fill racks and regions in turn with equal shards numbered from 0. A larger count only adds to the tree."""
        racks = [number // shards_per_rack for number in range(count)]
        return cls(
            [
                Shard(n, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for n, rack in enumerate(racks)
            ]
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the number of the shard for a key, which is taken as text. All null keys share one shard.

        This costs one draw per child on the way down, not one per shard, and needs no shuffle.
        """
        key = as_column(key).cast("string")

        def straw(child: Column) -> Column:
            draw = hash_to_exponential(key, child["name"]) / child["weight"]
            return struct(draw.alias("draw"), child["target"].alias("target"))

        node = lit(0)
        for level in range(_TREE_DEPTH):
            children = from_json(lit(json.dumps(self._children(level))), _CHILDREN_TYPE)
            node = array_min(transform(get(children, node), straw))["target"]
        return node

    def _children(self, level: int) -> list[list[dict]]:
        """List the children of each node of a level. A target is a place in the next level, or a shard's number."""
        weights: dict[tuple, list[float]] = defaultdict(list)
        for shard in self.shards:
            if shard.weight > 0:
                weights[(shard.region, shard.rack, shard.number)[: level + 1]].append(
                    shard.weight
                )
        children: dict[tuple, list[dict]] = defaultdict(list)
        for place, path in enumerate(sorted(weights)):
            target = path[-1] if level == _TREE_DEPTH - 1 else place
            children[path[:-1]].append(
                {
                    "name": json.dumps(path),
                    "weight": math.fsum(weights[path]),
                    "target": target,
                }
            )
        return list(children.values())


def assign_slots(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, which numbers the shard's rows from 0 without gaps.

    Slots follow the key, null first, and then the columns ``ties``. Repeated keys share a shard and get a slot each.
    All rows and columns are kept, but columns named ``shard`` or ``slot`` are replaced. No rows give no rows. A shard
    is numbered by many tasks. The rows are shuffled twice, so leave out the columns that a manifest does not need.
    """
    placed = materialize(rows.withColumn("shard", tree.shard_of(key)), "placed")
    return with_prefix_sum(placed, ["shard"], [key, *ties], lit(1), "slot")


def write_shards(
    rows: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new Parquet folder, with a subfolder ``shard=<number>`` for each shard that has any.

    A large shard is written by many tasks. A column named ``shard`` is replaced.
    """
    rows.withColumn("shard", tree.shard_of(key)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def find_reassigned_rows(
    rows: DataFrame, before: ShardTree, after: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that a change of the tree moves, with ``old_shard`` and ``new_shard`` added or replaced."""
    placed = rows.withColumns(
        {"old_shard": before.shard_of(key), "new_shard": after.shard_of(key)}
    )
    return placed.filter("old_shard != new_shard")
