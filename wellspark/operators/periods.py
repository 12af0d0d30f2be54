"""Reporting periods and running totals.

A period preset counts back from the latest reading date of the whole table (not
of the selected wells) and is clamped to its earliest.  The two bounds are scalar
subqueries: Spark computes the one-row ``min``/``max`` aggregate once and inlines
the values into the filter, so the big table is never joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Presets: days back for weeks, calendar months back for months.
PRESET_DAYS = {"1w": 7, "2w": 14}
PRESET_MONTHS = {"1m": 1, "2m": 2, "6m": 6, "12m": 12}


def period_dates(source: DataFrame, period="1m", ts_col: str = "ts") -> tuple[Column, Column]:
    """(start, end) dates of a period over ``source``'s timestamps.

    ``period`` is a preset (``1w``, ``2w``, ``1m``, ``2m``, ``6m``, ``12m``,
    ``all``) or a ``(start, end)`` pair of dates or ISO strings, either of which
    may be None to mean the table's earliest or latest date.
    """
    bounds = source.agg(F.to_date(F.min(ts_col)).alias("first"), F.to_date(F.max(ts_col)).alias("last"))
    earliest = bounds.select("first").scalar()
    latest = bounds.select("last").scalar()
    if isinstance(period, (tuple, list)):
        start, end = period
        start_c = F.to_date(F.lit(str(start))) if start is not None else earliest
        end_c = F.to_date(F.lit(str(end))) if end is not None else latest
        return start_c, end_c
    if period == "all":
        return earliest, latest
    if period in PRESET_DAYS:
        back = F.date_sub(latest, PRESET_DAYS[period])
    elif period in PRESET_MONTHS:
        back = F.add_months(latest, -PRESET_MONTHS[period])
    else:
        raise ValueError(f"unknown period {period!r}")
    return F.greatest(back, earliest), latest


def in_period(ts: Column, start: Column, end: Column) -> Column:
    """On or after the start date's midnight and before the day after the end date."""
    return (ts >= start.cast("timestamp_ntz")) & (ts < F.date_add(end, 1).cast("timestamp_ntz"))


def filter_period(df: DataFrame, period="1m", source: DataFrame | None = None, ts_col: str = "ts") -> DataFrame:
    """Rows of ``df`` inside the period; bounds come from ``source`` (default ``df``)."""
    start, end = period_dates(source if source is not None else df, period, ts_col)
    return df.filter(in_period(F.col(ts_col), start, end))


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running total of ``value_col`` in ``order_col`` order, with unique ``order_col``.

    A window without a partition would move every row to one task.  The total
    is computed as a two-level prefix sum instead: running sums within each
    month, plus the sum of all earlier months from a one-row-per-month table.
    """
    month = "_month"
    d = df.withColumn(month, F.date_trunc("month", F.col(order_col)))
    within = Window.partitionBy(month).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.sum(value_col).over(within))
    totals = d.groupBy(month).agg(F.sum(value_col).alias("_month_total"))
    before = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(month, F.coalesce(F.sum("_month_total").over(before), F.lit(0.0)).alias("_offset"))
    return (
        d.join(offsets, month, "left")
        .withColumn(out_col, F.col("_within") + F.col("_offset"))
        .drop(month, "_within", "_offset")
    )
