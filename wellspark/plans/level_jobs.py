"""Level jobs: the typed levels table and the views built on it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wellspark.operators import levels as lv
from wellspark.operators import drawdown, loading
from wellspark.plans import inputs
from wellspark.plans.writing import write_loaded


def load_levels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, de-duplicate and enrich level readings; write the table and its quarantine."""
    loaded = inputs.levels_loaded(spark, base_dir, keep=True)
    return write_loaded(spark, replace(loaded, typed=loaded.typed.select(*loading.LEVELS_OUT)), "levels", out_dir)


def carry_status_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept reading's remark per measure, carried from earlier readings when blank."""
    return inputs.level_remarks(spark, base_dir).select("sheet_id", "row", "na_status", "no_status", "fl_status")


def derive_free_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """The free-product phase of each kept reading."""
    return inputs.levels(spark, base_dir).select("sheet_id", "row", "fl_phase")


def derive_dry_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dry-well depth of each kept reading."""
    return inputs.levels(spark, base_dir).select("sheet_id", "row", "dry_depth")


def level_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading time and well: mean depths, first remarks and base level."""
    return lv.level_daily(inputs.levels(spark, base_dir))


def resolve_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned status list of each reading with no number and no phase."""
    return lv.resolve_statuses(inputs.levels(spark, base_dir))


def well_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air column, water depth, product thickness and top per well and time."""
    return lv.well_column_profile(level_daily(spark, base_dir))


def well_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field events to mark per well and time."""
    return lv.well_events(level_daily(spark, base_dir))


def latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well's most recent note status."""
    return lv.latest_status(inputs.levels(spark, base_dir))


def daily_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """``level_daily`` for views that read it several times."""
    return inputs.once(level_daily(spark, base_dir))


def depths_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The depths of ``level_daily`` for views that read them several times."""
    return inputs.once(lv.level_daily(inputs.level_depths(spark, base_dir)))


def well_series(spark: SparkSession, base_dir: str, wells=None) -> DataFrame:
    """Pumped volume beside level series for the chosen wells (default all)."""
    return lv.well_series(inputs.pumped(spark, base_dir), depths_once(spark, base_dir), wells)


def pumping_between_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per well and depth reading, the previous reading and the volume pumped in between."""
    return drawdown.pumping_between_levels(depths_once(spark, base_dir), inputs.pumped_volumes(spark, base_dir))


def prepare_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed levels table (values, carried remarks, phase, note status, dry depth) without writing it."""
    return inputs.levels(spark, base_dir)
