"""Field (in-situ) and laboratory chemistry: scopes, means, overlays and lab views.

Field readings are long: one row per point, time and parameter.  Means are
grouped by reading time and point (or time only for plant-wide figures) with
map-side partial aggregation, so a busy point does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import fold, trim_ws, words
from wellspark.operators.periods import filter_period

# Folded point names that stand for the whole plant rather than one well.
GENERAL_POINTS = ["entrada", "saida", "geral", "acumulado", "media", "total"]
# Folded words marking summary rows of measurement tables.
SUMMARY_WORDS = ["max", "maximo", "maxima", "min", "minimo", "minima", "media", "acumulado"]
# Folded prefixes of plant inlet and outlet points.
PLANT_PREFIXES = ["entrada", "saida"]


def classify_insitu_scope(raw: DataFrame) -> DataFrame:
    """Per sheet: ``general`` when it names no point or only plant-wide ones, else ``points``."""
    f = fold("ponto")
    named = F.when(f.isNotNull() & (f != ""), f)
    return raw.groupBy("sheet_id").agg(
        F.bool_and(F.when(named.isNotNull(), named.isin(*GENERAL_POINTS))).alias("_only_general")
    ).select(
        "sheet_id",
        F.when(F.coalesce(F.col("_only_general"), F.lit(True)), F.lit("general")).otherwise(F.lit("points")).alias("scope"),
    )


def general_rows(field: DataFrame, scopes: DataFrame) -> DataFrame:
    """Field rows of plant-wide sheets."""
    general = scopes.filter(F.col("scope") == "general").select("sheet_id")
    return field.join(general, "sheet_id", "left_semi")


def matches_parameter(name: str) -> Column:
    return F.lower(trim_ws("parameter")) == name.strip().lower()


def matches_any_parameter(names) -> Column:
    return F.lower(trim_ws("parameter")).isin([n.strip().lower() for n in names])


def is_summary_measurement(c) -> Column:
    """Plant inlet/outlet points and summary rows (max, min, mean, accumulated)."""
    f = fold(c)
    prefix = F.lit(False)
    for p in PLANT_PREFIXES:
        prefix = prefix | f.startswith(p)
    return F.coalesce(prefix | F.arrays_overlap(words(c), F.array(*[F.lit(w) for w in SUMMARY_WORDS])), F.lit(False))


def is_summary_volume(c) -> Column:
    """The reported-total pseudo-well, as a whole word."""
    return F.coalesce(F.array_contains(words(c), "acumulado"), F.lit(False))


def exclude_summary_rows(pumped: DataFrame, field: DataFrame) -> DataFrame:
    """Rows of both tables that remain after removing pseudo-wells and summary rows."""
    p = pumped.filter(~is_summary_volume("well")).select(
        F.lit("pumped").alias("source"), "sheet_id", "row", "ts", F.col("well").alias("id")
    )
    f = field.filter(~is_summary_measurement("point")).select(
        F.lit("field").alias("source"), "sheet_id", "row", "ts", F.col("point").alias("id")
    )
    return p.unionByName(f)


def insitu_by_point(field: DataFrame, parameter: str = "pH", points=None) -> DataFrame:
    """Mean of one parameter per (ts, point), over non-null values."""
    rows = field.filter(matches_parameter(parameter) & F.col("value").isNotNull())
    if points:
        rows = rows.filter(F.col("point").isin(list(points)))
    return rows.groupBy("ts", "point").agg(F.avg("value").alias("mean"))


def inlet_vs_outlet(general: DataFrame, parameters=None) -> DataFrame:
    """Means per (ts, parameter, point) of plant-wide sheets, marking the inlet."""
    rows = general.filter(F.col("value").isNotNull())
    if parameters:
        rows = rows.filter(matches_any_parameter(parameters))
    return rows.groupBy("ts", trim_ws("parameter").alias("parameter"), "point").agg(
        F.avg("value").alias("mean")
    ).select("ts", "parameter", "point", fold("point").contains("entr").alias("is_inlet"), "mean")


def insitu_general_mean(general: DataFrame, parameter: str = "pH", point: str | None = None) -> DataFrame:
    """Plant-wide mean of one parameter per ts (null when all values are null)."""
    rows = general.filter(matches_parameter(parameter))
    if point:
        rows = rows.filter(F.col("point") == point.strip().upper())
    return rows.groupBy("ts").agg(F.avg("value").alias("mean"))


def compare_parameters(field: DataFrame, a: str = "pH", b: str = "ORP (mV)", period="12m") -> DataFrame:
    """Per-point means of two parameters aligned by ts over a period."""
    rows = field.filter(~is_summary_measurement("point"))
    rows = filter_period(rows, period)
    rows = rows.filter(matches_parameter(a) | matches_parameter(b))
    return rows.groupBy("ts", "point").agg(
        F.avg(F.when(matches_parameter(a), F.col("value"))).alias("a_mean"),
        F.avg(F.when(matches_parameter(b), F.col("value"))).alias("b_mean"),
    )


def overlay_insitu_points(series: DataFrame, means: DataFrame) -> DataFrame:
    """The well series beside each well's in-situ mean, on the union of times."""
    m = means.select("ts", F.col("point").alias("well"), F.col("mean").alias("insitu_mean"))
    return series.select("ts", "well", "pumped", "na", "level_line").join(m, ["ts", "well"], "full")


def overlay_insitu_general(series: DataFrame, general_means: DataFrame) -> DataFrame:
    """The well series beside the plant-wide mean of its ts, plus general-only times."""
    g = general_means.select("ts", F.col("mean").alias("general_mean"))
    s = series.select("ts", "well", "pumped", "na")
    with_mean = s.join(g, "ts", "left")
    only_general = g.join(s.select("ts").distinct(), "ts", "left_anti").select(
        "ts", F.lit(None).cast("string").alias("well"), F.lit(None).cast("double").alias("pumped"),
        F.lit(None).cast("double").alias("na"), "general_mean",
    )
    return with_mean.select("ts", "well", "pumped", "na", "general_mean").unionByName(only_general)


def filter_lab_results(lab: DataFrame, parameters=None, samples=None, period="all") -> DataFrame:
    """Lab rows with a real unit, selected by parameter, sample and period.

    The period counts back from the latest of all rows, not of the selected ones.
    """
    rows = lab.filter(F.col("unit").isNull() | (F.lower(trim_ws("unit")) != "no unit"))
    if parameters:
        rows = rows.filter(F.col("parameter").isin(list(parameters)))
    if samples:
        rows = rows.filter(F.col("sample_id").isin(list(samples)))
    return filter_period(rows, period, source=lab)


def lab_pivot(rows: DataFrame) -> DataFrame:
    """Mean result per (ts, parameter), pooling samples and units."""
    return rows.filter(F.col("value").isNotNull()).groupBy("ts", "parameter").agg(F.avg("value").alias("mean"))


DETAIL_COLUMNS = ["sheet_id", "row", "ts", "sample_no", "sample_id", "parameter", "result_text", "value",
                  "unit", "method", "cas"]


def detail_listing(rows: DataFrame) -> DataFrame:
    """The filtered lab rows with fixed columns, in collection-time order."""
    return rows.select(*DETAIL_COLUMNS).orderBy("ts", "sheet_id", "row")
