"""Pumped and infiltrated volume reports.

Volumes are summed per exact reading time and well (or outlet); a group whose
volumes are all null reports 0.  The cumulative line has two sources: when the
period holds rows of the pseudo-well ``Acumulado`` (a running total written by
the field team) those are reported as they are; otherwise the per-time totals of
the selected wells are summed up from the period start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import month_label
from wellspark.functions.text import fold
from wellspark.operators.periods import filter_period, period_dates, in_period, running_sum

CUMULATIVE = "CUMULATIVE"
ACUMULADO = "acumulado"


def is_accumulated(c) -> F.Column:
    """Whether an id is the reported-total pseudo-well."""
    return fold(c) == ACUMULADO


def real_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys other than the reported-total pseudo-well."""
    return df.select(key).filter(F.col(key).isNotNull() & ~is_accumulated(key)).distinct()


def default_selection(df: DataFrame, key: str, k: int = 12) -> DataFrame:
    """The first ``k`` sorted keys: the default well or outlet selection."""
    return real_keys(df, key).orderBy(key).limit(k)


def select_keys(df: DataFrame, key: str, keys, bounded: bool = False) -> DataFrame:
    """Rows whose key is selected.  ``keys`` is None (all real keys), a list, or
    a one-column DataFrame; a DataFrame is broadcast only when ``bounded`` says
    its size is capped (the default selection of ``k`` keys), and otherwise the
    planner picks the join by its measured size."""
    if keys is None:
        return df.filter(F.col(key).isNotNull() & ~is_accumulated(key))
    if isinstance(keys, DataFrame):
        chosen = keys.select(F.col(keys.columns[0]).alias(key))
        return df.join(F.broadcast(chosen) if bounded else chosen, key, "left_semi")
    return df.filter(F.col(key).isin(list(keys)))


def volume_by_point(df: DataFrame, key: str = "well", keys=None, bounded: bool = False) -> DataFrame:
    """Volume per (ts, key) of the selected keys, 0 when all volumes are null."""
    chosen = select_keys(df, key, keys, bounded)
    return chosen.groupBy("ts", key).agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))


def monthly_volumes(df: DataFrame, key: str = "well") -> DataFrame:
    """Per month and key: ``volume``, its ``readings``, and the first and last reading time.

    ``volume`` is 0 if no reading has one.  The pseudo-well of reported totals is a key too.
    Readings are grouped by the first day of their month, and only the sums get its label.
    """
    sums = df.groupBy(F.trunc("ts", "month").alias("_first_day"), key).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return add_months(sums.withColumn("month", month_label("_first_day")), key)


def add_months(sums: DataFrame, key: str = "well") -> DataFrame:
    """``monthly_volumes`` of separate sets of rows as those of all rows."""
    return sums.groupBy("month", key).agg(
        F.sum("volume").alias("volume"), F.sum("readings").alias("readings"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def cumulative_volume(period_rows: DataFrame, key: str = "well", keys=None) -> DataFrame:
    """``ts, cumulative, source`` for rows already inside a period."""
    reported = (
        period_rows.filter(is_accumulated(key))
        .groupBy("ts")
        .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("cumulative"))
        .withColumn("source", F.lit("reported"))
    )
    has_reported = period_rows.filter(is_accumulated(key)).select(F.count(F.lit(1)) > 0).scalar()
    per_ts = volume_by_point(period_rows, key, keys).groupBy("ts").agg(F.sum("volume").alias("total"))
    computed = (
        running_sum(per_ts, "ts", "total", "cumulative")
        .select("ts", "cumulative", F.lit("computed").alias("source"))
        .filter(~has_reported)
    )
    return reported.unionByName(computed)


def volume_report(df: DataFrame, key: str = "well", keys=None, period="1m", k: int = 12,
                  whole: DataFrame | None = None) -> DataFrame:
    """``ts, series, source, volume``: per selected key and ts, plus the cumulative line.

    ``keys`` defaults to the first ``k`` sorted keys of the whole table.
    ``whole`` supplies the period bounds and default keys; pass any table with
    the same ``ts`` and key values as ``df`` (such as its valid raw rows before
    de-duplication) to spare a pass over ``df``.
    """
    whole = whole if whole is not None else df
    bounded = keys is None
    if keys is None:
        keys = default_selection(whole, key, k)
    rows = filter_period(df, period, source=whole)
    per_key = volume_by_point(rows, key, keys, bounded)
    totals = per_key.groupBy("ts").agg(F.sum("volume").alias("total"))
    reported = (
        rows.filter(is_accumulated(key))
        .groupBy("ts")
        .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
    )
    has_reported = reported.select(F.count(F.lit(1)) > 0).scalar()
    computed = running_sum(totals, "ts", "total", "volume").filter(~has_reported)
    return (
        per_key.select("ts", F.col(key).alias("series"), F.lit("well").alias("source"), "volume")
        .unionByName(reported.select("ts", F.lit(CUMULATIVE).alias("series"), F.lit("reported").alias("source"), "volume"))
        .unionByName(computed.select("ts", F.lit(CUMULATIVE).alias("series"), F.lit("computed").alias("source"), "volume"))
    )


def cumulative_balance(pumped: DataFrame, infiltrated: DataFrame, period="1m",
                       times: DataFrame | None = None) -> DataFrame:
    """Cumulative pumped beside cumulative infiltrated volume, over all wells and outlets.

    ``times`` (default: both tables' ``ts``) supplies the period bounds.
    """
    both = times if times is not None else pumped.select("ts").unionByName(infiltrated.select("ts"))
    start, end = period_dates(both, period)
    p = cumulative_volume(pumped.filter(in_period(F.col("ts"), start, end)), "well").select(
        "ts", F.col("cumulative").alias("pumped"), F.col("source").alias("pumped_source")
    )
    i = cumulative_volume(infiltrated.filter(in_period(F.col("ts"), start, end)), "outlet").select(
        "ts", F.col("cumulative").alias("infiltrated"), F.col("source").alias("infiltrated_source")
    )
    return p.join(i, "ts", "full")


def level_vs_infiltration(levels: DataFrame, infiltrated: DataFrame) -> DataFrame:
    """Mean depth to water over all wells beside the total infiltrated volume, per ts."""
    na = levels.groupBy("ts").agg(F.avg("na_val").alias("mean_na"))
    vol = infiltrated.groupBy("ts").agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("infiltrated"))
    return na.join(vol, "ts", "full")


def pivot_wide(long: DataFrame, index: str, key: str, value: str, keys: list[str]) -> DataFrame:
    """The wide presentation: one column per key, in the given order."""
    return long.groupBy(index).pivot(key, keys).agg(F.first(value)).orderBy(index)
