"""Results stay right for very large ids, extreme values and any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspark.functions.text import fold
from wellspark.operators.loading import PUMPED_COLS, load_pumped
from wellspark.operators.series import resample, rolling_mean
from wellspark.streaming.incremental import append_new_uploads, committed_runs


def test_lineage_of_a_record_with_a_large_sheet_id(spark):
    late, early = dt.datetime(2024, 5, 2), dt.datetime(2024, 5, 1, 0, 0, 0, 7)
    record = ("01/02/2024", "PB-01", None, None, "3,5")
    rows = [(5_000_000_000_123, 9, 1, early, "a.xlsx", "V", *record), (7, 2, 2, late, "b.xlsx", "V", *record)]
    schema = "sheet_id long, row int, upload_id long, uploaded_at timestamp_ntz, file_name string, sheet_name string, "
    typed = load_pumped(spark.createDataFrame(rows, schema + ", ".join(f"{c} string" for c in PUMPED_COLS))).typed.collect()
    assert [(r.sheet_id, r.row, r.file_name, r.volume) for r in typed] == [(5_000_000_000_123, 9, "a.xlsx", 3.5)]


def _series(spark, values, hours=1):
    start = dt.datetime(2018, 11, 3, 22, 30)
    rows = [("d", "p", "i", start + dt.timedelta(hours=hours * k), 1, k, v, None) for k, v in enumerate(values)]
    schema = "dataset string, point string, parameter string, ts timestamp_ntz, sheet_id long, row int, value double, status string"
    return spark.createDataFrame(rows, schema)


def test_rolling_mean_of_extreme_values(spark):
    values = [3e-13, None, 1e27, 1e27, None, None, None, -3e-13]
    found = [r.rolling for r in rolling_mean(_series(spark, values, 9), 3, ["point"]).orderBy("row").collect()]
    expected = []
    for k in range(len(values)):
        window = [v for v in values[max(0, k - 2) : k + 1] if v is not None]
        expected.append(sum(window) / len(window) if window else None)
    assert found == [None if e is None else pytest.approx(e) for e in expected]


def test_rolling_mean_over_several_blocks(spark):
    d = spark.range(25_000).select(
        F.lit("p").alias("point"), F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, cast(id AS int), 0)").alias("ts"),
        F.lit(1).alias("sheet_id"), F.col("id").alias("row"), F.col("id").cast("double").alias("value"),
    )
    found = rolling_mean(d, 5, ["point"])
    wrong = found.where(F.abs(F.col("rolling") - F.when(F.col("row") >= 4, F.col("row") - 2).otherwise(F.col("row") / 2)) > 1e-9)
    assert found.count() == 25_000 and wrong.count() == 0


def test_hours_do_not_follow_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # clocks went from 00:00 to 01:00 on 4 November 2018
        found = [r.bucket for r in resample(_series(spark, [1.0, 2.0, 3.0]), "hour", "mean", ["point"]).orderBy("bucket").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.datetime(2018, 11, 3, 22), dt.datetime(2018, 11, 3, 23), dt.datetime(2018, 11, 4, 0)]


def test_accents_of_all_latin_letters(spark):
    assert spark.range(1).select(fold(F.lit("Ẽ ñ Ç m²"))).first()[0] == "e n c m2"


def test_an_upload_with_microseconds_is_loaded_once(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 10, 0, 0, 123_456)
    tables = {
        "uploads": ([(1, "a.xlsx", at, 1)], "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
        "sheets": ([(1, 1, 0, "V", False)], "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
        "pumping_log": ([(1, 1, "01/02/2024", "PB-01", None, None, "3")],
                        "sheet_id long, row int, data string, poco string, hidrometro_manha string, hidrometro_tarde string, volume_bombeado string"),
        "infiltration_log": ([], "sheet_id long, row int, data string, saida string, poco string, volume_infiltrado string"),
        "level_readings": ([], "sheet_id long, row int, data string, poco string, na string, no string, fl string, status string, observacao string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    assert [r.added for r in append_new_uploads(spark, str(tmp_path), out).collect()] == [1]
    assert append_new_uploads(spark, str(tmp_path), out).count() == 0
    (tmp_path / "broken" / "_commits").mkdir(parents=True)
    (tmp_path / "broken" / "_commits" / "part.json.gz").write_bytes(b"not gzip")
    with pytest.raises(Exception):
        committed_runs(spark, str(tmp_path / "broken"))
