"""Readings across datasets: the ones that stand, their dates, and what they say per well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import month_label, parse_date_text
from wellspark.operators import loading
from wellspark.operators.overview import strict_type

READING = ["dataset", "sheet_id", "row", "ts", "id", "measure", "value"]


def current_sheets(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """``sheet_id`` of the latest version of every file.

    Uploads of exactly the same name are versions of one file; one without sheets (an
    unreadable file) replaces nothing, and files without a name are files of their own.
    """
    readable = uploads.join(sheets.select("upload_id").distinct(), "upload_id", "left_semi")
    unnamed = F.when(F.col("file_name").isNull(), F.col("upload_id"))
    latest = readable.groupBy("file_name", unnamed.alias("_unnamed")).agg(F.max(F.struct("uploaded_at", "upload_id")).alias("last"))
    return sheets.join(latest.select("last.upload_id"), "upload_id", "left_semi").select("sheet_id")


def _readings(typed: DataFrame, dataset: str, owner: str, measures: list[tuple[Column, str]]) -> DataFrame:
    """One row per usable record and measure with a value.

    The values are generated rows: a filter on them isn't moved down, where it would
    parse every text again.
    """
    rows = [F.struct("reason", "ts", F.col(owner).alias("id"), name.alias("measure"), F.col(value).alias("value")) for name, value in measures]
    long = typed.select(F.lit(dataset).alias("dataset"), "sheet_id", "row", F.inline(F.array(*rows)))
    return long.filter("reason IS NULL AND value IS NOT NULL").select(*READING)


def pumped_readings(records: DataFrame) -> DataFrame:
    kept = loading.dedupe_records(records, loading.PUMPED_COLS, {"ts": parse_date_text("data")})
    return _readings(loading.pumped_columns(kept), "pumped", "well", [(F.lit("volume"), "volume")])


def infiltrated_readings(records: DataFrame) -> DataFrame:
    kept = loading.dedupe_records(records, loading.INFILTRATED_COLS, {"ts": parse_date_text("data")})
    typed = loading.infiltrated_columns(kept.join(loading.outlet_by_well(records), "sheet_id", "left"))
    return _readings(typed, "infiltrated", "outlet", [(F.lit("volume"), "volume")])


def level_readings(records: DataFrame) -> DataFrame:
    """The numbers of level records; remarks, which are carried along a well, play no part."""
    kept = loading.dedupe_records(records, loading.LEVEL_COLS, {"ts": parse_date_text("data")})
    typed = loading.split_level_columns(loading.level_keys(kept))
    return _readings(typed, "levels", "well", [(F.lit(m), f"{m}_val") for m in ("na", "no", "fl")])


def field_readings(records: DataFrame) -> DataFrame:
    return _readings(loading.field_columns(records), "insitu", "point", [(F.col("parameter"), "value")])


def lab_readings(records: DataFrame) -> DataFrame:
    return _readings(loading.lab_columns(records), "lab", "sample_id", [(F.col("parameter"), "value")])


def misdated(records: DataFrame, dataset: str) -> DataFrame:
    """Records dated after their upload, with the same day in the latest year that allows it.

    ``records`` has the date text as ``data``, and the ``file_name`` and ``uploaded_at`` of
    its upload.
    """
    late = loading.with_read_date(records).filter(F.col("read_date") > F.col("uploaded_at"))
    ts, uploaded = F.col("read_date"), F.col("uploaded_at")
    time = [F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts)]
    # 29 February can be up to eight years back (1896 to 1904).
    options = [F.try_make_timestamp_ntz(F.year(uploaded) - back, *time) for back in range(9)]
    likely = F.coalesce(*[F.when(option <= uploaded, option) for option in options])
    return late.select(F.lit(dataset).alias("dataset"), "sheet_id", "row", "file_name", ts.alias("ts"), likely.alias("likely_ts"))


def monthly_well_report(readings: DataFrame) -> DataFrame:
    """Per well and month: pumped volume, mean levels and their change, mean pH, lab results."""
    at_well = readings.filter((F.col("dataset") != "infiltrated") & ~strict_type("id").isin("PONTO", "UNK"))
    of = lambda dataset, measure=None: F.when(
        (F.col("dataset") == dataset) & (F.lower("measure") == measure if measure else F.lit(True)), F.col("value"))
    months = at_well.groupBy(month_label("ts").alias("month"), F.col("id").alias("well")).agg(
        F.sum(of("pumped")).alias("pumped"), F.avg(of("levels", "na")).alias("na"), F.avg(of("levels", "fl")).alias("fl"),
        F.avg(of("insitu", "ph")).alias("ph"), F.count(of("lab")).cast("bigint").alias("lab_results"),
    )
    earlier = Window.partitionBy("well").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("na") - F.last("na", ignorenulls=True).over(earlier)
    return months.withColumn("na_change", change).select("month", "well", "pumped", "na", "na_change", "fl", "ph", "lab_results")


def connected_wells(levels: DataFrame, least_days: int = 3) -> DataFrame:
    """How the depths to water of two wells of one site move together.

    ``levels`` has ``sheet_id, ts, well, na``.  Wells in a common sheet are of one site;
    their daily means are compared over all days that both have, from any sheet.  A month of
    a well is one row with a place for each day, so that far fewer rows meet per pair.
    """
    daily = levels.groupBy("well", F.to_date("ts").alias("day")).agg(F.avg("na").alias("level"))
    on_day = [F.max(F.when(F.dayofmonth("day") == d, F.col("level"))) for d in range(1, 32)]
    months = daily.groupBy("well", F.trunc("day", "month").alias("month")).agg(F.array(*on_day).alias("levels"))
    listed = levels.select("sheet_id", "well").distinct()
    a, b = [listed.select("sheet_id", F.col("well").alias(f"well_{side}")) for side in "ab"]
    pairs = a.join(b, "sheet_id").filter("well_a < well_b").select("well_a", "well_b").distinct()
    of = lambda side: months.select(F.col("well").alias(f"well_{side}"), "month", F.col("levels").alias(side))
    met = pairs.join(of("a"), "well_a").join(of("b"), ["well_b", "month"])
    both = met.select("well_a", "well_b", F.inline(F.arrays_zip("a", "b"))).filter("a IS NOT NULL AND b IS NOT NULL")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = both.groupBy("well_a", "well_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )
    return found.filter(F.col("days") >= least_days)
