"""Work that typed loads must not repeat for every record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellspark.functions.dates import parse_date_text
from wellspark.functions.text import trim_ws
from wellspark.operators import loading
from wellspark.operators.volumes import monthly_volumes
from wellspark.plans import chemistry_jobs, inputs, level_jobs, overview_jobs
from wellspark.sources.tables import broadcast_few


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_date_text_is_matched_once(spark):
    texts = ["1/2/2024 9:30", "2024-02-01", "31/02/2024", "01/02/2024 10:00:60", None]
    got = spark.createDataFrame([(t,) for t in texts], "data string").select(parse_date_text("data").alias("ts"))
    assert [r.ts for r in got.collect()] == [dt.datetime(2024, 2, 1, 9, 30), dt.datetime(2024, 2, 1), None, None, None]
    optimized = _plan(got).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("RLIKE") == 1 and "split(" not in optimized


def test_records_are_not_shuffled_by_sheet(spark):
    sheets = spark.range(3).withColumnRenamed("id", "sheet_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.range(100).withColumnRenamed("id", "sheet_id").join(broadcast_few(sheets, sheets), "sheet_id", "left")
        assert "BroadcastHashJoin" in _plan(joined) and joined.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _folder(spark, path, pumped=(), levels=(), field=()) -> str:
    """Upload tables with one sheet that holds these records."""
    at = dt.datetime(2024, 6, 1)
    tables = {
        "uploads": ([(1, "a.xlsx", at, 1)], "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
        "sheets": ([(1, 1, 0, "S", False)],
                   "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
    }
    for name, rows, cols in (("pumping_log", pumped, loading.PUMPED_COLS), ("level_readings", levels, loading.LEVEL_COLS),
                             ("field_readings", field, loading.FIELD_COLS), ("infiltration_log", (), loading.INFILTRATED_COLS),
                             ("lab_results", (), loading.LAB_COLS)):
        records = [(1, i, *r) for i, r in enumerate(rows)]
        tables[name] = (records, "sheet_id long, row int, " + ", ".join(f"{c} string" for c in cols))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_a_date_is_parsed_once_though_records_are_chosen_by_it(spark, tmp_path):
    base = _folder(spark, tmp_path, pumped=[("1/2/2024", "PB-01", None, None, "3"), ("?", "PB-01", None, None, "4")])
    volumes = inputs.pumped(spark, base).select("ts", "well", "volume")
    assert [r.volume for r in volumes.collect()] == [3.0]
    optimized = _plan(volumes).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("$3-$2-$1$4") == 1


def test_level_records_are_typed_once_before_remarks_are_carried(spark, tmp_path):
    levels = [("1/2/2024", "PM-07", "seco", None, None, None, None), ("8/2/2024", "PM-07", None, None, None, None, None)]
    base = _folder(spark, tmp_path, levels=levels)
    for job in (level_jobs.carry_status_forward, level_jobs.level_daily):
        carried = job(spark, base)
        assert [r.na_status for r in carried.collect()] == ["Seco", "Seco"]
        assert "level_readings" not in _plan(carried)


def test_depths_need_no_remarks(spark, tmp_path):
    levels = [("1/2/2024", "PM-07", "3,5", None, None, None, "odor"), ("8/2/2024", "PM-07", "seco", "2,5", None, None, None)]
    depths = inputs.level_depths(spark, _folder(spark, tmp_path, levels=levels))
    assert sorted((r.na_val or 0.0, r.no_val or 0.0) for r in depths.collect()) == [(0.0, 2.5), (3.5, 0.0)]
    assert "Window" not in _plan(depths) and "oleos" not in _plan(depths).split("== Optimized Logical Plan ==")[1]


def test_text_without_white_space_at_its_ends_is_not_trimmed(spark):
    texts = ["PB-01", " PB-01\t", "\u00a0água ", "x\u3000", " ", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "c string").select(trim_ws("c").alias("t"))
    assert [r.t for r in got.collect()] == ["PB-01", "PB-01", "água", "x", "", "", None]
    assert "ELSE btrim(" in _plan(got)


def test_ranking_values_does_not_load_the_records_again(spark, tmp_path):
    base = _folder(spark, tmp_path, pumped=[("1/2/2024", "PB-02", None, None, "3"), ("1/2/2024", "PB-01", None, None, "3")],
                   field=[("1/2/2024", None, "media", "pH", "7")])
    values = overview_jobs.dimension_values(spark, base)
    assert sorted((r.dimension, r.value, r["rank"]) for r in values.collect()) == [
        ("point", "MEDIA", 1), ("well", "PB-01", 1), ("well", "PB-02", 2)]
    assert "pumping_log" not in _plan(values) and "field_readings" not in _plan(values)


def test_overlaying_the_plant_mean_loads_the_series_once(spark, tmp_path):
    base = _folder(spark, tmp_path, pumped=[("1/2/2024", "PB-01", None, None, "3")],
                   field=[("1/2/2024", None, "entrada", "pH", "7"), ("2/2/2024", None, "entrada", "pH", "8")])
    overlay = chemistry_jobs.overlay_insitu_general(spark, base)
    assert sorted((r.well or "", r.pumped or 0.0, r.general_mean) for r in overlay.collect()) == [("", 0.0, 8.0), ("PB-01", 3.0, 7.0)]
    assert "pumping_log" not in _plan(overlay)


def test_a_meter_number_is_read_once(spark):
    rows = [("1/2/2024", "PB-01", "1,5", "nm", "3"), ("1/2/2024", "PB-01", "", "7", None)]
    schema = ", ".join(f"{c} string" for c in loading.PUMPED_COLS)
    typed = loading.pumped_columns(spark.createDataFrame(rows, schema))
    meters = typed.select("meter_am_val", "meter_am_status", "meter_pm_val", "meter_pm_status")
    assert [tuple(r) for r in meters.collect()] == [(1.5, None, None, "nm"), (None, "Não medido", 7.0, None)]
    optimized = _plan(meters).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("RLIKE") == 4  # both shapes of a number, for each meter


def test_the_drilldown_types_probe_readings_once(spark, tmp_path):
    base = _folder(spark, tmp_path, pumped=[("1/2/2024", "PB-01", None, None, "3")], field=[("1/2/2024", None, "PB-01", "pH", "7")])
    view = chemistry_jobs.well_drilldown(spark, base)
    assert [(r.well, r.pumped, r.insitu_mean, r.general_mean) for r in view.collect()] == [("PB-01", 3.0, 7.0, None)]
    assert "leitura" not in _plan(view).split("== Physical Plan ==")[1]


def test_months_are_labelled_after_they_are_summed(spark):
    readings = spark.createDataFrame([("2024-01-31 23:00:00", "A", 1.5), ("2024-01-01 00:00:00", "A", 2.0)],
                                     "ts string, well string, volume double")
    sums = monthly_volumes(readings.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    assert [(r.month, r.volume, r.readings) for r in sums.collect()] == [("2024-01", 3.5, 2)]
    assert "date_format(cast(ts" not in _plan(sums)
