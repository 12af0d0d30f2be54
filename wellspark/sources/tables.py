"""Readers for the upload tables.

Uploads arrive as three catalogue tables (``uploads``, ``sheets``, ``cells``) and
five record tables of sheets that were already cut to a table:
``pumping_log``, ``infiltration_log``, ``level_readings``, ``field_readings`` and
``lab_results``.  Each lives as ``<base_dir>/<name>.parquet``.  Readers select
only the columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to so many sheets (some 60 MB) their lineage is sent to every executor.
BROADCAST_SHEETS = 250_000
RECORD_TABLES = ("pumping_log", "infiltration_log", "level_readings", "field_readings", "lab_results")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The path of a table for a stream, whether it is one file or a folder of files.

    A stream refuses the plain path of a single file; as a pattern with one choice it
    finds both.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a table that is read as a single split to all cores.

    Typing parses every value, which one task would do alone.  A single split is at
    most ``spark.sql.files.maxPartitionBytes`` of file, so this never moves a large
    table; tables of several splits are read as they are.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def sheet_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sheet with its upload's file name and arrival time.

    Both tables hold one row per file or sheet, far fewer than the records.  The
    planner takes their join for as large as the product of their sizes and would
    shuffle all records by sheet, so it is told to broadcast them while they are few.
    """
    sheets = read_table(spark, base_dir, "sheets", ["sheet_id", "upload_id", "sheet_idx", "sheet_name"])
    uploads = read_table(spark, base_dir, "uploads", ["upload_id", "file_name", "uploaded_at"])
    return broadcast_few(sheets.join(uploads, "upload_id", "left"), sheets)


def broadcast_few(lineage: DataFrame, sheets: DataFrame) -> DataFrame:
    """``lineage`` marked for a broadcast join if ``sheets``, its rows at most, are few enough."""
    return F.broadcast(lineage) if sheets.count() <= BROADCAST_SHEETS else lineage


def records_with_lineage(spark: SparkSession, base_dir: str, name: str, columns) -> DataFrame:
    """A record table with ``upload_id``, ``uploaded_at``, ``file_name`` and ``sheet_name``."""
    records = spread(read_table(spark, base_dir, name, ["sheet_id", "row", *columns]))
    return records.join(sheet_lineage(spark, base_dir), "sheet_id", "left")


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cells", ["sheet_id", "row", "col", "text", "num", "dt"])


def sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheets", ["sheet_id", "upload_id", "sheet_idx", "sheet_name", "has_charts"])


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploads", ["upload_id", "file_name", "uploaded_at", "size_bytes"])
