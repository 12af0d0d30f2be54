"""Reports from stored tables equal those from the uploads, and read only what they show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellspark.operators.volumes import add_months, monthly_volumes
from wellspark.plans import chemistry_jobs, volume_jobs
from wellspark.streaming import incremental


def _rows(df):
    """Rows with rounded numbers: sums of several runs are added in another order."""
    return sorted(repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r)) for r in df.collect())


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.fixture(scope="module")
def appended(spark, data_root, tmp_path_factory):
    """The uploads of a folder, merged in two runs."""
    base, out = f"{data_root}/odd", str(tmp_path_factory.mktemp("appended"))
    times = [r[0] for r in spark.read.parquet(f"{base}/uploads.parquet").select("uploaded_at").orderBy("uploaded_at").collect()]
    for until in (times[len(times) // 2], None):
        incremental.append_new_uploads(spark, base, out, until)
    return base, out


@pytest.mark.parametrize("period", ["1m", ("2024-02-10", "2024-04-05"), "all"])
def test_volume_reports(spark, appended, period):
    base, out = appended
    for report in (volume_jobs.pumped_report, volume_jobs.infiltrated_report):
        assert _rows(report(spark, base, period=period, loaded=out)) == _rows(report(spark, base, period=period))


def test_monthly_sums_of_all_runs(spark, appended):
    base, out = appended
    sums = volume_jobs.monthly_volumes(spark, base, loaded=out)
    assert _rows(sums) == _rows(volume_jobs.monthly_volumes(spark, base))
    assert sums.count() > 10


def test_a_period_reads_its_months_only(spark, appended):
    _, out = appended
    rows = incremental.volume_history(spark, out, "pumped").within(("2024-02-10", "2024-04-05"))
    assert any("PartitionFilters: [" in scan and "month" in scan.split("PartitionFilters: [")[1].split("]")[0] for scan in _scans(rows))


def test_a_month_adds_up(spark):
    rows = [("2024-01-31 23:00:00", "A", 1.5), ("2024-01-01 00:00:00", "A", None), ("2024-02-01 00:00:00", "A", 2.0), ("2024-01-05 00:00:00", "B", None)]
    df = spark.createDataFrame(rows, "ts string, well string, volume double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    expected = [("2024-01", "A", 1.5, 2), ("2024-01", "B", 0.0, 1), ("2024-02", "A", 2.0, 1)]
    parts = monthly_volumes(df.limit(1)).unionByName(monthly_volumes(df.subtract(df.limit(1))))
    for sums in (monthly_volumes(df), add_months(parts)):
        assert sorted(tuple(r)[:4] for r in sums.collect()) == expected


def test_one_parameter_is_read_from_its_own_files(spark, data_root, tmp_path):
    base, out = f"{data_root}/odd", str(tmp_path / "loaded")
    chemistry_jobs.load_field_readings(spark, base, out)
    stored = chemistry_jobs.insitu_by_point(spark, base, " PH", loaded=out)
    assert _rows(stored) == _rows(chemistry_jobs.insitu_by_point(spark, base)) != []
    scan = _scans(stored)[0]
    assert "(parameter_key" in scan.split("PartitionFilters: [")[1].split("]")[0]
