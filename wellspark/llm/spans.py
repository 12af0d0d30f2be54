"""Spans found in texts: their column type and written form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``rank`` orders kinds at the same start; places are code points, the end exclusive.
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
