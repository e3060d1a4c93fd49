"""Stream deduplication without a watermark, so duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, unhex

from curbside.operators.kernels import first_of_each

_DIGEST = "_digest"


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], output_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream on ``key_columns`` and select ``output_columns``.

    Keys are compared byte for byte; nulls match each other but not empty values. Keys can be large, so the state
    store holds only one SHA-256 digest per distinct key.

    A streaming ``dropDuplicates`` shuffles every row, so all duplicates of a hot key would go to a single task. To
    limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_parts = []
    for name in key_columns:
        value = col(name).cast("string").cast("binary")
        key_parts.append(
            coalesce(concat(length(value).cast("string"), lit(":"), value), lit("-"))
        )
    hashed = stream.select(
        *output_columns, unhex(sha2(concat(*key_parts), 256)).alias(_DIGEST)
    )
    locally_deduplicated = hashed.mapInArrow(
        partial(first_of_each, column=_DIGEST), hashed.schema
    )
    return locally_deduplicated.dropDuplicates([_DIGEST]).drop(_DIGEST)
