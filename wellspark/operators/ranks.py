"""Exact ranks without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_rank(df: DataFrame, name: str, groups: list[str], buckets: list[str], order: list[Column | str]) -> DataFrame:
    """``df`` with the gapless rank (from 0) of each row in its group.

    Rows are ranked by ``buckets`` first and by ``order`` inside a bucket.  Only a
    bucket is sorted in a task; the ranks before it come from the buckets' counts, so
    the buckets, not the groups, bound what a task holds.  ``groups`` and ``buckets``
    must not hold nulls.  ``df`` is read twice: store it first if it isn't cheap or
    may come out differently.
    """
    keys = groups + buckets
    earlier = Window.partitionBy(*groups).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    ranked = df.withColumn("_inside", inside.cast("long")).join(before, keys)
    return ranked.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")
