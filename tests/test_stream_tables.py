"""Streams over tables held as one file or as a folder of files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from wellspark.plans import stream_jobs, volume_jobs

# Records made up for the test.
TABLES = {
    "uploads": ([(1, "a.xlsx", dt.datetime(2024, 2, 1), 10)], "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
    "sheets": ([(5, 1, 0, "S", False)], "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
    "pumping_log": (
        [(5, 1, "01/01/2024", "PB-01", None, None, "2,5"), (5, 2, "02/01/2024", "PB-02", "1", "nm", "3")],
        "sheet_id long, row int, data string, poco string, hidrometro_manha string, hidrometro_tarde string, volume_bombeado string"),
    "level_readings": (
        [(5, 1, "01/01/2024", "PB-01", "seco", None, None, None, None), (5, 2, "02/01/2024", "PB-01", None, "2", None, None, None)],
        "sheet_id long, row int, data string, poco string, na string, no string, fl string, status string, observacao string"),
}


@pytest.fixture(params=["file", "folder"])
def base(request, spark, tmp_path):
    for name, (rows, schema) in TABLES.items():
        df, path = spark.createDataFrame(rows, schema), tmp_path / f"{name}.parquet"
        if request.param == "folder":
            df.repartition(2).write.parquet(str(path))
        else:
            df.coalesce(1).write.parquet(str(tmp_path / "parts" / name))
            shutil.copy(next((tmp_path / "parts" / name).glob("*.parquet")), path)
    return str(tmp_path)


def test_pumping_stream(spark, base):
    got = stream_jobs.stream_load_pumped(spark, base)
    assert sorted(got.collect()) == sorted(volume_jobs.prepare_pumped(spark, base).select(*got.columns).collect())
    assert got.count() == 2


def test_level_stream(spark, base):
    row = stream_jobs.stream_level_status(spark, base).collect()
    assert [(r.well, r.ts, r.na_status) for r in row] == [("PB-01", dt.datetime(2024, 1, 2), "Seco")]
