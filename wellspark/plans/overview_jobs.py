"""Overview jobs: upload counts, campaign span, well types and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.functions.text import fold
from wellspark.operators import overview as ov
from wellspark.operators.chemistry import is_summary_measurement
from wellspark.operators.volumes import ACUMULADO
from wellspark.plans import inputs
from wellspark.sources.tables import read_table, sheets, uploads


def campaign_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last level reading, months spanned and readings with any entry."""
    return ov.campaign_summary(inputs.levels_dated(spark, base_dir))


def samples_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated level readings with any entry, per calendar month."""
    return ov.samples_by_month(inputs.levels_dated(spark, base_dir))


def well_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wells per type prefix in the level readings."""
    return ov.well_type_counts(read_table(spark, base_dir, "level_readings", ["poco"]))


def tag_well_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct level well id with its prefix and strict type."""
    return ov.tag_well_type(read_table(spark, base_dir, "level_readings", ["poco"]))


def dry_well_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wells dry or normal by their latest reading."""
    return ov.dry_well_counts(inputs.levels_dated(spark, base_dir))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, sheets, level span, samples, wells and dry wells, as one row."""
    dated = inputs.once(inputs.levels_dated(spark, base_dir))
    return ov.dataset_overview(spark, uploads(spark, base_dir), sheets(spark, base_dir), dated)


def well_catalog(spark: SparkSession, base_dir: str, prefix: str | None = None) -> DataFrame:
    """Distinct real wells of the pumped and level tables."""
    return ov.well_catalog(inputs.pumped(spark, base_dir), inputs.level_depths(spark, base_dir), prefix)


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted values of every selectable dimension with the default selection marked.

    The distinct values are kept, since ranking reads them twice and the records are many.
    """
    pumped = inputs.once(inputs.pumped(spark, base_dir).select("well").distinct())
    infiltrated = inputs.once(inputs.infiltrated(spark, base_dir).select("outlet").distinct())
    field = inputs.once(inputs.field(spark, base_dir, ["point"]).distinct())
    lab = inputs.once(inputs.lab(spark, base_dir, ["parameter", "sample_id"]).distinct())
    return ov.dimension_values({
        "well": (pumped.filter(fold("well") != ACUMULADO).select("well"), 12),
        "outlet": (infiltrated.filter(fold("outlet") != ACUMULADO).select("outlet"), 12),
        "point": (field.select("point"), 8),
        "detailed_well": (field.filter(~is_summary_measurement("point")).select("point"), 1),
        "lab_parameter": (lab.select("parameter"), 6),
        "sample": (lab.select("sample_id"), 3),
    })
