"""Table definitions: key, partitioning and conflict resolution."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

COMMIT_TIME = "_commit_time"
"""Column holding the instant, ``yyyyMMddHHmmssSSS``, of the commit that wrote a row."""

DELETED = "_deleted"
"""Tombstone column that marks a change as the deletion of its key."""


class Storage(StrEnum):
    """Whether changes are merged at write time or at read time."""

    COPY_ON_WRITE = "copy_on_write"
    """A commit rewrites the affected partitions, and reads are plain scans."""

    MERGE_ON_READ = "merge_on_read"
    """A commit only appends its changes, and reads merge them until the table is compacted."""


class Precedence(StrEnum):
    """How conflicts are resolved when a commit upserts an existing key."""

    COMMIT = "commit"
    """The incoming row always replaces the stored row."""

    EVENT = "event"
    """The incoming row wins unless it ranks lower on the ``order`` columns, so late data cannot overwrite newer data."""


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table, fixed by its first commit.

    Attributes:
        name: The table's name, also its default name in SQL.
        key: Columns that identify a row within its partition.
        order: Columns that rank rows with the same key; the highest is kept, and nulls rank lowest.
        partition: An optional string column to partition by, one folder per value. Empty strings are stored as null.
        storage: Whether to merge on write or on read.
        precedence: How conflicts between commits are resolved. A deletion always overrides earlier commits.
        nullable_key: Whether null is a valid key value, as in an aggregate table. If not, a null key fails the write.
    """

    name: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    partition: str | None = None
    storage: Storage = Storage.COPY_ON_WRITE
    precedence: Precedence = Precedence.COMMIT
    nullable_key: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a table needs at least one key column")
        if self.precedence is Precedence.EVENT and not self.order:
            raise ValueError("event precedence needs order columns")

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row. Keys are unique only within a partition."""
        return [*self.key, self.partition] if self.partition else list(self.key)

    @classmethod
    def from_json(cls, data: dict) -> TableSpec:
        """Deserialize a table spec from parsed JSON."""
        typed_fields = {
            "key": tuple(data["key"]),
            "order": tuple(data["order"]),
            "storage": Storage(data["storage"]),
            "precedence": Precedence(data["precedence"]),
        }
        return cls(**data | typed_fields)
