"""Field and laboratory chemistry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators import chemistry as ch
from wellspark.operators import levels as lv
from wellspark.operators.periods import filter_period
from wellspark.operators.volumes import select_keys
from wellspark.plans import inputs
from wellspark.plans.level_jobs import daily_once, well_series
from wellspark.plans.writing import write_loaded
from wellspark.sources.tables import read_table


def load_field_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type probe readings into long measurements; write them and their quarantine.

    The files are partitioned by parameter, for views of one of them.
    """
    loaded = inputs.field_loaded(spark, base_dir, keep=True)
    return write_loaded(spark, loaded, "measurements", out_dir, by={"parameter_key": F.lower("parameter")})


def load_lab_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type laboratory results; write them and the rows set aside."""
    return write_loaded(spark, inputs.lab_loaded(spark, base_dir, keep=True), "lab", out_dir)


def scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.classify_insitu_scope(read_table(spark, base_dir, "field_readings", ["sheet_id", "ponto"]))


def classify_insitu_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each in-situ sheet as plant-wide or per-point."""
    return scopes(spark, base_dir)


def general(spark: SparkSession, base_dir: str, parameter: str | None = None) -> DataFrame:
    """Readings of plant-wide sheets, of one parameter or all."""
    field = inputs.field_of(spark, base_dir, parameter) if parameter else inputs.field(spark, base_dir)
    return ch.general_rows(field, scopes(spark, base_dir))


def exclude_summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pumped and field rows left after removing pseudo-wells and summary rows."""
    return ch.exclude_summary_rows(inputs.pumped(spark, base_dir), inputs.field(spark, base_dir))


def insitu_by_point(spark: SparkSession, base_dir: str, parameter: str = "pH", points=None,
                    loaded: str | None = None) -> DataFrame:
    """Mean of one parameter per reading time and point.

    ``loaded``, the output folder of ``load_field_readings``, spares typing the readings.
    """
    return ch.insitu_by_point(inputs.field_of(spark, base_dir, parameter, loaded), parameter, points)


def inlet_vs_outlet(spark: SparkSession, base_dir: str, parameters=None) -> DataFrame:
    """Plant-wide means per time, parameter and point, inlet marked."""
    return ch.inlet_vs_outlet(general(spark, base_dir), parameters)


def insitu_general_mean(spark: SparkSession, base_dir: str, parameter: str = "pH") -> DataFrame:
    """Plant-wide mean of one parameter per reading time."""
    return ch.insitu_general_mean(general(spark, base_dir, parameter), parameter)


def compare_parameters(spark: SparkSession, base_dir: str, a: str = "pH", b: str = "ORP (mV)", period="12m") -> DataFrame:
    """Per-point means of two parameters aligned by time over a period."""
    return ch.compare_parameters(inputs.field(spark, base_dir), a, b, period)


def overlay_insitu_points(spark: SparkSession, base_dir: str, wells=None, parameter: str = "pH") -> DataFrame:
    """The chosen wells' series beside their own in-situ means."""
    series = inputs.once(well_series(spark, base_dir, wells))
    means = ch.insitu_by_point(inputs.field_of(spark, base_dir, parameter), parameter, wells)
    of_wells = means.join(series.select(F.col("well").alias("point")).distinct(), "point", "left_semi")
    return ch.overlay_insitu_points(series, of_wells)


def overlay_insitu_general(spark: SparkSession, base_dir: str, wells=None, parameter: str = "pH",
                           point: str | None = None) -> DataFrame:
    """The chosen wells' series beside the plant-wide in-situ mean."""
    series = inputs.once(well_series(spark, base_dir, wells))
    means = inputs.once(ch.insitu_general_mean(general(spark, base_dir, parameter), parameter, point))
    return ch.overlay_insitu_general(series, means)


def filter_lab_results(spark: SparkSession, base_dir: str, parameters=None, samples=None, period="all") -> DataFrame:
    """Lab rows with a real unit, selected by parameter, sample and period."""
    rows = ch.filter_lab_results(inputs.lab(spark, base_dir), parameters, samples, period)
    return rows.select("sheet_id", "row", "ts", "parameter", "sample_id", "value", "unit")


def lab_pivot(spark: SparkSession, base_dir: str, parameters=None, samples=None, period="all") -> DataFrame:
    """Mean lab result per collection time and parameter."""
    return ch.lab_pivot(ch.filter_lab_results(inputs.lab(spark, base_dir), parameters, samples, period))


def detail_listing(spark: SparkSession, base_dir: str, parameters=None, samples=None, period="all") -> DataFrame:
    """Filtered lab rows with fixed columns in collection-time order."""
    return ch.detail_listing(ch.filter_lab_results(inputs.lab(spark, base_dir), parameters, samples, period))


def well_drilldown(spark: SparkSession, base_dir: str, wells=None, parameter: str = "pH", period="all") -> DataFrame:
    """The drill-down view of chosen wells, one row per reading time and well.

    Pumped volume and levels (``well_series``), the well's own in-situ mean and
    the plant-wide mean of ``parameter``, the depth profile, and the field events
    of that reading as ``kind:label`` strings.
    """
    daily = select_keys(daily_once(spark, base_dir), "well", wells)
    series = inputs.once(lv.well_series(inputs.pumped(spark, base_dir), daily, wells))
    field = inputs.once(inputs.field_of(spark, base_dir, parameter))
    own = ch.insitu_by_point(field, parameter, wells).select(
        "ts", F.col("point").alias("well"), F.col("mean").alias("insitu_mean"))
    own = own.join(series.select("well").distinct(), "well", "left_semi")
    plant = ch.insitu_general_mean(ch.general_rows(field, scopes(spark, base_dir)), parameter)
    plant = plant.select("ts", F.col("mean").alias("general_mean"))
    profile = lv.well_column_profile(daily).select("ts", "well", "air", "thickness", "product_top", "lower_pump")
    events = lv.well_events(daily).groupBy("ts", "well").agg(
        F.array_sort(F.collect_list(F.concat_ws(":", "kind", "label"))).alias("events"))
    view = (
        series.join(own, ["ts", "well"], "full")
        .join(plant, "ts", "left")
        .join(profile, ["ts", "well"], "left")
        .join(events, ["ts", "well"], "left")
    )
    return filter_period(view, period)


def prepare_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed lab table without writing it: collection time, parameter, value beside its text."""
    return inputs.lab(spark, base_dir)
