"""Monitoring jobs over all datasets: standing readings, wrong dates, monthly wells, connections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators import loading, monitoring
from wellspark.plans.writing import write_table
from wellspark.sources.tables import records_with_lineage, sheets, uploads

# Per dataset: its record table, that table's columns, and how its readings are taken.
DATASETS = {
    "pumped": ("pumping_log", loading.PUMPED_COLS, monitoring.pumped_readings),
    "infiltrated": ("infiltration_log", loading.INFILTRATED_COLS, monitoring.infiltrated_readings),
    "levels": ("level_readings", loading.LEVEL_COLS, monitoring.level_readings),
    "insitu": ("field_readings", loading.FIELD_COLS, monitoring.field_readings),
    "lab": ("lab_results", loading.LAB_COLS, monitoring.lab_readings),
}


def _standing(spark: SparkSession, base_dir: str, datasets: list[str]) -> DataFrame:
    """The readings of some datasets in the latest version of every file."""
    current = monitoring.current_sheets(uploads(spark, base_dir), sheets(spark, base_dir))
    parts = []
    for name in datasets:
        table, columns, readings = DATASETS[name]
        parts.append(readings(records_with_lineage(spark, base_dir, table, columns).join(current, "sheet_id", "left_semi")))
    return reduce(DataFrame.unionByName, parts)


def current_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every reading that stands once re-sent files replace their earlier versions.

    Corrected volumes are then not added to the wrong ones.  One row per record and measure.
    """
    return write_table(spark, _standing(spark, base_dir, list(DATASETS)), "current_readings", out_dir)


def monthly_well_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything measured at a well in a month in one row: the basis of the monitoring report."""
    return monitoring.monthly_well_report(_standing(spark, base_dir, [d for d in DATASETS if d != "infiltrated"]))


def misdated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records dated after their file was uploaded, with the date probably meant.

    One such typing error shifts every period that is counted from the latest date.
    """
    dates = {"lab": "data_coleta"}
    parts = []
    for name, (table, _, _) in DATASETS.items():
        date = dates.get(name, "data")
        records = records_with_lineage(spark, base_dir, table, [date]).withColumnRenamed(date, "data")
        parts.append(monitoring.misdated(records, name))
    return reduce(DataFrame.unionByName, parts)


def connected_wells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of wells of one site with the correlation of their daily depths to water.

    Levels that rise and fall together are a sign that the wells are connected underground.
    """
    records = records_with_lineage(spark, base_dir, "level_readings", loading.LEVEL_COLS)
    depths = monitoring.level_readings(records).filter(F.col("measure") == "na")
    return monitoring.connected_wells(depths.select("sheet_id", "ts", F.col("id").alias("well"), F.col("value").alias("na")))
