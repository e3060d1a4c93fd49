"""Map codes and numeric ranges to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when


def label(
    code: Column,
    labels: Mapping[int, str],
    default: str | None = None,
    strict: bool = False,
) -> Column:
    """Map a code to its label, preserving nulls. Unmapped codes return ``default``, or fail the job if ``strict``."""
    label_expr = when(code.isNull(), lit(None).cast("string"))
    for value, name in labels.items():
        label_expr = label_expr.when(code == value, name)
    if strict:
        return label_expr.otherwise(
            raise_error(concat(lit("unknown code "), code.cast("string")))
        )
    return label_expr.otherwise(lit(default))


@dataclass(frozen=True)
class Band:
    """A named range from ``low`` to ``high`` inclusive. Without ``high``, it matches values strictly above ``low``."""

    name: str
    low: float
    high: float | None = None

    def holds(self, value: Column) -> Column:
        """Check whether the value falls within the band."""
        return (
            value > self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


def band_label(value: Column, bands: Sequence[Band]) -> Column:
    """Return the name of the first band containing the value, or null if none matches."""
    return coalesce(*(when(band.holds(value), band.name) for band in bands))
