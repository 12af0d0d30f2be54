"""Typed tables read from a folder of upload tables, as lazy DataFrames.

Every job below starts from these, so each query plan reads the raw Parquet
files, types and de-duplicates them, and lets Catalyst prune what it does not
use.  ``base_dir`` is the folder holding ``<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import parse_date_text
from wellspark.functions.text import collapse_ws, ident
from wellspark.operators import loading
from wellspark.operators.history import History, StoredHistory
from wellspark.session import work_dir
from wellspark.sources.tables import read_table, records_with_lineage, spread
from wellspark.streaming import incremental


MEASUREMENTS = ("sheet_id bigint, row int, ts timestamp_ntz, point string, parameter string, value double, status string, "
                "parameter_key string")


def pumped_loaded(spark: SparkSession, base_dir: str, keep: bool = False) -> loading.Loaded:
    return loading.load_pumped(records_with_lineage(spark, base_dir, "pumping_log", loading.PUMPED_COLS), keep=keep)


def infiltrated_loaded(spark: SparkSession, base_dir: str, keep: bool = False) -> loading.Loaded:
    records = records_with_lineage(spark, base_dir, "infiltration_log", loading.INFILTRATED_COLS)
    return loading.load_infiltrated(records, keep=keep)


def levels_loaded(spark: SparkSession, base_dir: str, keep: bool = False) -> loading.Loaded:
    return loading.load_levels(records_with_lineage(spark, base_dir, "level_readings", loading.LEVEL_COLS), keep)


def field_loaded(spark: SparkSession, base_dir: str, keep: bool = False) -> loading.Loaded:
    raw = read_table(spark, base_dir, "field_readings", ["sheet_id", "row", *loading.FIELD_COLS])
    return loading.load_field_readings(spread(raw), keep)


def lab_loaded(spark: SparkSession, base_dir: str, keep: bool = False) -> loading.Loaded:
    raw = read_table(spark, base_dir, "lab_results", ["sheet_id", "row", *loading.LAB_COLS])
    return loading.load_lab_results(spread(raw), keep)


def once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder.

    For reports that read a table in several branches (period bounds, selection, sums,
    the cumulative line): the records are typed once, lost executors take nothing with
    them, and no memory stays taken.  Spark deletes the files when no DataFrame reads
    them any more (``spark.cleaner.referenceTracking.cleanCheckpoints``).  Select the
    rows and columns that the report needs first.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def pumped(spark: SparkSession, base_dir: str) -> DataFrame:
    return pumped_loaded(spark, base_dir).typed


def infiltrated(spark: SparkSession, base_dir: str) -> DataFrame:
    return infiltrated_loaded(spark, base_dir).typed


def pumped_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ts, well, volume`` of all time, for views that read them several times."""
    return once(pumped(spark, base_dir).select("ts", "well", "volume"))


def pumped_history(spark: SparkSession, base_dir: str, loaded: str | None = None) -> History | StoredHistory:
    """Pumping records by well, from the upload tables or from the folder ``loaded`` that
    ``append_new_uploads`` keeps up to date."""
    if loaded:
        return incremental.volume_history(spark, loaded, "pumped")
    records = records_with_lineage(spark, base_dir, "pumping_log", loading.PUMPED_COLS)
    return History(records, once(loading.id_spans(records, "poco", "well")), lambda rows: loading.load_pumped(rows).typed)


def infiltrated_history(spark: SparkSession, base_dir: str, loaded: str | None = None) -> History | StoredHistory:
    """Infiltration records by outlet; ``loaded`` as for ``pumped_history``."""
    if loaded:
        return incremental.volume_history(spark, loaded, "infiltrated")
    records = records_with_lineage(spark, base_dir, "infiltration_log", loading.INFILTRATED_COLS)
    by_well = loading.outlet_by_well(records)
    return History(records, once(loading.outlet_spans(records, by_well)), lambda rows: loading.load_infiltrated(rows, by_well).typed)


def _level_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return loading.level_records(records_with_lineage(spark, base_dir, "level_readings", loading.LEVEL_COLS))


def levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed levels.  Records are typed once, though carrying remarks reads them twice."""
    records = _usable(_level_records(spark, base_dir).select(*loading.LEVEL_RECORD, "reason"))
    return loading.carried_levels(records).select(*loading.LEVELS_OUT)


def level_remarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed levels without what their notes say."""
    columns = [c for c in loading.LEVEL_RECORD if not c.startswith("obs_") and c != "dry_depth"]
    return loading.carried_remarks(_usable(_level_records(spark, base_dir).select(*columns, "reason")))


def level_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ts, well`` and the depths of the typed levels, for views that show no remarks."""
    records = _level_records(spark, base_dir).filter("reason IS NULL")
    return records.select("ts", "well", "na_val", "no_val", "fl_val")


def _usable(typed: DataFrame) -> DataFrame:
    """Typed records that no rule sets aside.

    They are chosen from the kept table: a filter on a parsed column would move down
    to the scan and parse every value twice.
    """
    return once(typed).filter("reason IS NULL").drop("reason")


def field(spark: SparkSession, base_dir: str, columns=loading.FIELD_OUT) -> DataFrame:
    """The typed probe readings, or only these ``columns`` of them."""
    raw = spread(read_table(spark, base_dir, "field_readings", ["sheet_id", "row", *loading.FIELD_COLS]))
    return _usable(loading.field_columns(raw).select(*columns, "reason"))


def field_of(spark: SparkSession, base_dir: str, parameter: str, loaded: str | None = None) -> DataFrame:
    """Typed readings of one parameter: the others are dropped before anything is parsed.

    With the output folder of ``load_field_readings`` as ``loaded``, only the files of
    that parameter are read.
    """
    if loaded:
        stored = spark.read.schema(MEASUREMENTS).parquet(f"{loaded}/measurements")
        return stored.filter(F.col("parameter_key") == parameter.strip().lower()).drop("parameter_key")
    raw = read_table(spark, base_dir, "field_readings", ["sheet_id", "row", *loading.FIELD_COLS])
    chosen = raw.filter(F.lower(collapse_ws("parametro")) == parameter.strip().lower())
    typed = loading.field_columns(spread(chosen)).select(*loading.FIELD_OUT, "reason")
    # Filters stay above the generated rows; below, they would parse every value again.
    return typed.select(F.inline(F.array(F.struct("*")))).filter("reason IS NULL").drop("reason")


def lab(spark: SparkSession, base_dir: str, columns=loading.LAB_OUT) -> DataFrame:
    """The typed laboratory results, or only these ``columns`` of them."""
    raw = spread(read_table(spark, base_dir, "lab_results", ["sheet_id", "row", *loading.LAB_COLS]))
    typed = loading.lab_columns(raw).drop("cas").withColumnRenamed("cas_number", "cas")
    return _usable(typed.select(*columns, "reason"))


def levels_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated level records whose date parses; the well may be null."""
    records = records_with_lineage(spark, base_dir, "level_readings", loading.LEVEL_COLS)
    parsed = {"ts": parse_date_text("data"), "well": ident("poco")}
    kept = loading.dedupe_records(records, loading.LEVEL_COLS, parsed).filter("ts IS NOT NULL")
    return kept.select("sheet_id", "row", *loading.LEVEL_COLS, "ts", "well")
