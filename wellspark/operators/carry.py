"""Carry the last remark forward within a well, without one task per well.

A blank level reading inherits the well's latest earlier remark in the same
column; numbers neither receive nor stop the carry.  A plain window over each
well would send a busy well - possibly a third of all readings - to one task.
Instead the carry runs as a two-level prefix scan:

1. within each (well, day) chunk, ordered by ``(ts, sheet_id, row)``;
2. across chunks, over one summary row per (well, day) holding the chunk's last
   remark - a table bounded by the calendar, not by the number of readings;
3. the value entering each chunk is joined back and fills what step 1 left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["ts", "sheet_id", "row"]


def carry_remarks(df: DataFrame, by: str, remark_cols: list[str], out_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Add ``out_cols``: each record's own remark, or, when it has neither a
    remark nor a value, the latest earlier remark of its ``by`` group.

    ``df`` needs ``ts``, ``sheet_id`` and ``row``; ``ts`` must not be null.
    """
    chunk = "_chunk_day"
    d = df.withColumn(chunk, F.to_date("ts"))
    within = Window.partitionBy(by, chunk).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    for r in remark_cols:
        d = d.withColumn(f"_in_{r}", F.last(r, ignorenulls=True).over(within))

    order_key = F.struct(*ORDER)
    summary = d.groupBy(by, chunk).agg(
        *[F.max_by(F.col(r), F.when(F.col(r).isNotNull(), order_key)).alias(f"_last_{r}") for r in remark_cols]
    )
    before = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    entering = summary.select(
        by, chunk, *[F.last(f"_last_{r}", ignorenulls=True).over(before).alias(f"_enter_{r}") for r in remark_cols]
    )
    joined = d.join(entering, [by, chunk], "left")
    for r, out, v in zip(remark_cols, out_cols, value_cols):
        carried = F.coalesce(F.col(f"_in_{r}"), F.col(f"_enter_{r}"))
        joined = joined.withColumn(out, F.coalesce(F.col(r), F.when(F.col(v).isNull(), carried)))
    drop = [chunk] + [f"_in_{r}" for r in remark_cols] + [f"_enter_{r}" for r in remark_cols]
    return joined.drop(*drop)


def neighbours(df: DataFrame, by: list[str], order: list[str], cols: list[str], day_of: str = "ts") -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the previous and next row's values of
    ``cols`` within each ``by`` group in ``order``, without one task per group.

    Rows are split into (group, day) chunks; neighbours inside a chunk come from
    a window over the chunk, and the chunk's first and last rows take theirs
    from the adjacent chunks through a per-(group, day) summary, whose size is
    bounded by the calendar.  ``day_of`` must not be null.
    """
    chunk = "_chunk_day"
    d = df.withColumn(chunk, F.to_date(day_of))
    within = Window.partitionBy(*by, chunk).orderBy(*order)
    key = F.struct(*order)
    d = d.withColumn("_pos", F.row_number().over(within))
    d = d.withColumn("_rev", F.row_number().over(Window.partitionBy(*by, chunk).orderBy(*[F.col(o).desc() for o in order])))
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(within)).withColumn(f"_lead_{c}", F.lead(c).over(within))
    edges = d.groupBy(*by, chunk).agg(
        *[F.min_by(F.col(c), key).alias(f"_first_{c}") for c in cols],
        *[F.max_by(F.col(c), key).alias(f"_last_{c}") for c in cols],
    )
    across = Window.partitionBy(*by).orderBy(chunk)
    edges = edges.select(
        *by, chunk,
        *[F.lag(f"_last_{c}").over(across).alias(f"_before_{c}") for c in cols],
        *[F.lead(f"_first_{c}").over(across).alias(f"_after_{c}") for c in cols],
    )
    out = d.join(edges, [*by, chunk], "left")
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_pos") == 1, F.col(f"_before_{c}")).otherwise(F.col(f"_lag_{c}")))
        out = out.withColumn(f"next_{c}", F.when(F.col("_rev") == 1, F.col(f"_after_{c}")).otherwise(F.col(f"_lead_{c}")))
    helpers = [chunk, "_pos", "_rev"] + [f"_{k}_{c}" for c in cols for k in ("lag", "lead", "before", "after")]
    return out.drop(*helpers)
