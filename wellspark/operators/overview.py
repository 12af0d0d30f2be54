"""Upload and campaign overview: counts, spans, well types and catalogues.

One-row summaries are assembled from scalar subqueries, so each figure is its
own small aggregate and nothing is joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import month_label
from wellspark.functions.text import column_form, fold, ident, key, slug, trim_ws
from wellspark.operators.ranks import add_rank
from wellspark.operators.volumes import ACUMULADO

# Strict well-id rule: two letters, an optional separator, then a digit.
STRICT_WELL_ID = r"(?U)^(\p{L}{2})[-_ ]?[0-9]"


def has_entry(c) -> Column:
    t = trim_ws(c)
    return t.isNotNull() & (t != "")


def any_level_entry() -> Column:
    return has_entry("na") | has_entry("no") | has_entry("fl")


def months_between_inclusive(first: Column, last: Column) -> Column:
    return (F.year(last) * 12 + F.month(last)) - (F.year(first) * 12 + F.month(first)) + 1


def campaign_summary(dated: DataFrame) -> DataFrame:
    """First and last reading, months spanned, and dated readings with any entry."""
    return dated.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(any_level_entry()).cast("bigint").alias("samples"),
    ).select(
        "first_ts", "last_ts",
        months_between_inclusive(F.col("first_ts"), F.col("last_ts")).cast("bigint").alias("months_spanned"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
    )


def samples_by_month(dated: DataFrame) -> DataFrame:
    """Readings with any entry per ``yyyy-MM``; months of blank readings give 0."""
    return dated.groupBy(month_label("ts").alias("month")).agg(
        F.count_if(any_level_entry()).cast("bigint").alias("samples")
    )


def well_prefix(well) -> Column:
    return F.substring(well, 1, 2)


def strict_type(well: str) -> Column:
    letters = F.regexp_extract(F.col(well), STRICT_WELL_ID, 1)
    return F.when(F.col(well).isNull(), F.lit("UNK")).when(letters != "", letters).otherwise(F.lit("PONTO"))


def tag_well_type(raw_wells: DataFrame) -> DataFrame:
    """Distinct ids with the two-character prefix and the strict type."""
    wells = raw_wells.select(F.upper(trim_ws("poco")).alias("well")).distinct()
    return wells.select("well", well_prefix("well").alias("prefix"), strict_type("well").alias("strict_type"))


def well_type_counts(raw_wells: DataFrame) -> DataFrame:
    """Distinct wells per two-character prefix; a blank id is no well."""
    wells = raw_wells.select(ident("poco").alias("well")).filter(F.col("well").isNotNull()).distinct()
    return wells.groupBy(well_prefix("well").alias("prefix")).agg(F.count(F.lit(1)).cast("bigint").alias("wells"))


def is_dry_row() -> Column:
    return F.exists(
        F.array(*[fold(c) for c in ("na", "no", "fl", "status", "observacao")]),
        lambda x: F.coalesce(x.contains("seco"), F.lit(False)),
    )


def latest_dry_flags(dated: DataFrame) -> DataFrame:
    """Per well, whether its latest record mentions a dry well."""
    order = F.struct("ts", "sheet_id", "row")
    return dated.filter(F.col("well").isNotNull()).groupBy("well").agg(F.max_by(is_dry_row(), order).alias("dry"))


def dry_well_counts(dated: DataFrame) -> DataFrame:
    flags = latest_dry_flags(dated)
    return flags.agg(
        F.count_if(F.col("dry")).cast("bigint").alias("dry_wells"),
        F.count_if(~F.col("dry")).cast("bigint").alias("normal_wells"),
    )


def dataset_overview(spark: SparkSession, uploads: DataFrame, sheets: DataFrame, dated: DataFrame) -> DataFrame:
    """Files, sheets, level span, samples, wells and dry wells, as one row."""
    unreadable = uploads.join(sheets.select("upload_id"), "upload_id", "left_anti")
    summary = campaign_summary(dated)
    dry = dry_well_counts(dated)
    wells = dated.filter(F.col("well").isNotNull()).select("well").distinct()
    return spark.range(1).select(
        uploads.select(F.count(F.lit(1))).scalar().cast("bigint").alias("files"),
        unreadable.select(F.count(F.lit(1))).scalar().cast("bigint").alias("unreadable_files"),
        sheets.select(F.count(F.lit(1))).scalar().cast("bigint").alias("sheets"),
        summary.select("first_ts").scalar().alias("first_ts"),
        summary.select("last_ts").scalar().alias("last_ts"),
        summary.select("months_spanned").scalar().alias("months_spanned"),
        summary.select("samples").scalar().alias("samples"),
        wells.select(F.count(F.lit(1))).scalar().cast("bigint").alias("wells"),
        dry.select("dry_wells").scalar().alias("dry_wells"),
        dry.select("normal_wells").scalar().alias("normal_wells"),
    )


def well_catalog(pumped: DataFrame, levels: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct real well ids of the pumped and level tables."""
    wells = pumped.select("well").unionByName(levels.select("well")).distinct()
    wells = wells.filter(F.col("well").isNotNull() & (fold("well") != ACUMULADO))
    if prefix:
        wells = wells.filter(F.col("well").startswith(prefix.upper()))
    return wells


def dimension_values(dimensions: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Sorted distinct values per dimension, the first ``k`` marked as default.

    ``dimensions`` maps a name to (one-column DataFrame of values, k).  Values are
    ranked among those that begin alike, so no task sorts a whole dimension.
    """
    parts = None
    for name, (values, k) in dimensions.items():
        v = values.select(F.col(values.columns[0]).alias("value")).filter(F.col("value").isNotNull()).distinct()
        v = v.select(F.lit(name).alias("dimension"), "value", F.lit(k).alias("_k"))
        parts = v if parts is None else parts.unionByName(v)
    parts = parts.withColumn("_start", F.left("value", F.lit(6)))
    ranked = add_rank(parts, "rank", ["dimension"], ["_start"], ["value"]).withColumn("rank", F.col("rank") + 1)
    return ranked.select("dimension", "value", "rank", (F.col("rank") <= F.col("_k")).alias("is_default"))


def normalize_labels(raw: DataFrame, column: str = "poco") -> DataFrame:
    """Every distinct raw label with its folded, key, slug, column and id forms."""
    labels = raw.select(F.col(column).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return labels.select(
        "raw",
        fold("raw").alias("folded"),
        key("raw").alias("key"),
        slug("raw").alias("slug"),
        column_form("raw").alias("column_form"),
        ident("raw").alias("id"),
    )
