"""Series jobs over the field readings: a series is (point, parameter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import series as se
from wellspark.plans import inputs


def series_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.field(spark, base_dir)


def filter_series(spark: SparkSession, base_dir: str, predicate=None, allow=None, start=None, end=None) -> DataFrame:
    """Field rows by predicate, allow-lists and time range."""
    return se.filter_series(series_input(spark, base_dir), predicate, allow, start, end)


def latest_points(spark: SparkSession, base_dir: str, n: int = 200_000) -> DataFrame:
    """Rows at the latest ``n`` distinct reading times."""
    rows = se.latest_points(se.filter_series(series_input(spark, base_dir)), n)
    return rows.select("sheet_id", "row", "ts", "point", "parameter", "value")


def clip_quantiles(spark: SparkSession, base_dir: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Each value clamped between its series' exact quantiles."""
    rows = se.filter_series(series_input(spark, base_dir))
    return se.clip_quantiles(rows, lo, hi).select("sheet_id", "row", "value_clipped")


def approx_clip_quantiles(spark: SparkSession, base_dir: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Each value clamped between sketched quantiles of its series."""
    rows = se.filter_series(series_input(spark, base_dir))
    return se.approx_clip_quantiles(rows, lo, hi).select("sheet_id", "row", "value_clipped")


def resample(spark: SparkSession, base_dir: str, rule: str = "day", agg: str = "mean") -> DataFrame:
    """Series bucketed by a calendar rule, empty buckets filled."""
    return se.resample(se.filter_series(series_input(spark, base_dir)), rule, agg)


def rolling_mean(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Mean of each series over its last ``n`` rows."""
    return se.rolling_mean(se.filter_series(series_input(spark, base_dir)), n).select("sheet_id", "row", "rolling")


def encode_states(spark: SparkSession, base_dir: str, order=None) -> DataFrame:
    """State codes by a given order or by first appearance."""
    rows = se.filter_series(series_input(spark, base_dir))
    return se.encode_states(rows, order).select("sheet_id", "row", "status", "code")


def numeric_insights(spark: SparkSession, base_dir: str, n: int = 200_000) -> DataFrame:
    """First, last, change, range and trend per series."""
    return se.numeric_insights(se.latest_points(se.filter_series(series_input(spark, base_dir)), n))


def state_insights(spark: SparkSession, base_dir: str, n: int = 200_000) -> DataFrame:
    """State counts, last state and changes per series."""
    return se.state_insights(se.latest_points(se.filter_series(series_input(spark, base_dir)), n))


def state_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds spent in each state per series."""
    return se.state_durations(se.filter_series(series_input(spark, base_dir)))


def prepare_series(spark: SparkSession, base_dir: str, n: int = 200_000, specs=None) -> DataFrame:
    """Chart series after filtering, the latest rows, clipping, resampling and rolling."""
    return se.prepare_series(series_input(spark, base_dir), n=n, specs=specs)
