"""Size estimation that decides whether changed keys can be broadcast when joining with stored rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from curbside.table.files import partition_label
from curbside.table.spec import TableSpec

BROADCAST_KEY_BYTES = 64 * 2**20
"""Maximum estimated size of keys to broadcast. Above this threshold, both sides of the join are shuffled."""

_BYTES_PER_ENTRY = 96


class ChangedKeys(NamedTuple):
    """Labels of the affected ``partitions``, and the changed identities to ``broadcast`` (``None`` if too large)."""

    partitions: set[str]
    broadcast: DataFrame | None


def estimate_key_size(changes_df: DataFrame, spec: TableSpec) -> ChangedKeys:
    """Estimate total key size in one aggregation; return the affected partitions and, if broadcastable, the keys."""
    key_text = concat_ws("", *(col(name).cast("string") for name in spec.identity))
    sizes_df = changes_df.groupBy(partition_label(spec)).agg(
        F.sum(octet_length(key_text) + _BYTES_PER_ENTRY)
    )
    sizes = dict(sizes_df.collect())
    can_broadcast = sum(sizes.values()) <= BROADCAST_KEY_BYTES
    return ChangedKeys(
        set(sizes),
        F.broadcast(changes_df.select(*spec.identity)) if can_broadcast else None,
    )
