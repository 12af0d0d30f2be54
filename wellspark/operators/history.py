"""Reports over a period of long, untyped records.

A report about one month needs little of the whole history: its first and last date, which
bound the period, and the ids, which give the default selection.  Both come from one
row per id (``spans``), aggregated map-side.  Records outside the period are then dropped
by their date before they are compared with their copies, typed or summed: copies are
equal in their date text too, so none of them is separated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import month_label
from wellspark.operators.loading import with_read_date
from wellspark.operators.periods import in_period, period_dates


@dataclass(frozen=True)
class History:
    """``records``: raw records with their date text as ``data``; ``spans``: an id and a
    ``ts`` per row, holding each id's first and last reading; ``typed`` loads records."""

    records: DataFrame
    spans: DataFrame
    typed: Callable[[DataFrame], DataFrame]

    def within(self, period, times: DataFrame | None = None) -> DataFrame:
        """The typed rows of a period, counted back from the latest of ``times`` (default:
        of these records)."""
        if period == "all":
            return self.typed(self.records)
        start, end = period_dates(times if times is not None else self.spans, period)
        dated = with_read_date(self.records)
        return self.typed(dated.filter(in_period(F.col("read_date"), start, end)).drop("read_date"))


@dataclass(frozen=True)
class StoredHistory:
    """Typed ``rows`` partitioned by ``month`` (``yyyy-MM``), and their ``spans``.

    The bounds of a period come from the spans; only the folders of its months are read.
    """

    rows: DataFrame
    spans: DataFrame

    def within(self, period, times: DataFrame | None = None) -> DataFrame:
        """The rows of a period, counted back from the latest of ``times`` (default: of the spans)."""
        if period == "all":
            return self.rows.drop("month")
        start, end = period_dates(times if times is not None else self.spans, period)
        months = F.col("month").between(month_label(start), month_label(end))
        return self.rows.filter(months & in_period(F.col("ts"), start, end)).drop("month")
