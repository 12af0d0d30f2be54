"""Standing readings, wrong dates, monthly wells and connected wells, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from wellspark.operators import ingest, loading
from wellspark.plans import monitoring_jobs

day = lambda *d: dt.datetime(*d)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Made-up uploads: a.xlsx is sent again with a corrected volume, then once more as an unreadable file."""
    text = lambda columns: "sheet_id long, row int, " + ", ".join(f"{c} string" for c in columns)
    levels = [(2, k, f"{k:02}/03/2024", well, str(depth).replace(".", ","), None, None, None, None)
              for k in range(1, 5) for well, depth in (("PB-01", k * k / 10), ("PB-02", 5 - k), ("PB-03", 2.5))]
    tables = {
        "uploads": ([(1, "a.xlsx", day(2024, 4, 1), 1), (2, "a.xlsx", day(2024, 4, 12), 1), (3, "a.xlsx", day(2024, 5, 1), 1),
                     (4, "b.xlsx", day(2024, 3, 1), 1)],
                    "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
        "sheets": ([(s, u, 0, "V", False) for s, u in ((1, 1), (2, 2), (4, 4))],
                   "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
        "pumping_log": ([(1, 1, "05/02/2024", "PB-01", None, None, "10"), (2, 1, "05/02/2024", "PB-01", None, None, "12,5"),
                         (2, 2, "10/03/2042", "PB-01", None, None, "1"), (4, 1, "05/02/2024", "Acumulado", None, None, "99")],
                        text(loading.PUMPED_COLS)),
        "infiltration_log": ([(4, 1, "29/02/2028", "Saída 1", None, "3")], text(loading.INFILTRATED_COLS)),
        "level_readings": ([(2, 100 + i, *row[2:]) for i, row in enumerate(levels)], text(loading.LEVEL_COLS)),
        "field_readings": ([(4, 1, "01/02/2024", "10:00", "PB-01", "PH", "7"), (4, 2, "02/02/2024", None, "PB-01", "pH", "8"),
                            (4, 3, "02/02/2024", None, "PB-01", "OD", "sem leitura")], text(loading.FIELD_COLS)),
        "lab_results": ([(4, 1, "1", "PB-01", "20/12/2042", "Ferro", "0,3", "mg/L", None, None)], text(loading.LAB_COLS)),
    }
    folder = str(tmp_path_factory.mktemp("monitoring"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_latest_version_of_a_file_stands(spark, base, tmp_path):
    found = monitoring_jobs.current_readings(spark, base, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/current_readings").count() == found.count()
    rows = {(r.dataset, r.sheet_id, r.row, r.id, r.measure, r.value) for r in found.filter("dataset != 'levels'").collect()}
    assert rows == {
        ("pumped", 2, 1, "PB-01", "volume", 12.5), ("pumped", 2, 2, "PB-01", "volume", 1.0), ("pumped", 4, 1, "ACUMULADO", "volume", 99.0),
        ("infiltrated", 4, 1, "SAÍDA 1", "volume", 3.0), ("insitu", 4, 1, "PB-01", "PH", 7.0), ("insitu", 4, 2, "PB-01", "pH", 8.0),
        ("lab", 4, 1, "PB-01", "Ferro", 0.3),
    }
    assert found.filter("dataset = 'levels' AND measure = 'na'").count() == 12


def test_dates_after_the_upload(spark, base):
    found = {(r.dataset, r.row): (r.ts, r.likely_ts) for r in monitoring_jobs.misdated_readings(spark, base).collect()}
    assert found == {
        ("pumped", 2): (day(2042, 3, 10), day(2024, 3, 10)),
        ("infiltrated", 1): (day(2028, 2, 29), day(2024, 2, 29)),
        ("lab", 1): (day(2042, 12, 20), day(2023, 12, 20)),
    }


def test_a_row_per_well_and_month(spark, base):
    found = {(r.month, r.well): tuple(r)[2:] for r in monitoring_jobs.monthly_well_report(spark, base).collect()}
    assert found[("2024-02", "PB-01")] == (12.5, None, None, None, 7.5, 0)
    assert found[("2024-03", "PB-01")] == (None, pytest.approx(0.75), None, None, None, 0)
    assert found[("2042-03", "PB-01")] == (1.0, None, None, None, None, 0)
    assert found[("2042-12", "PB-01")] == (None, None, None, None, None, 1)
    assert {well for _, well in found} == {"PB-01", "PB-02", "PB-03"}


def test_wells_whose_levels_move_together(spark, base):
    found = {(r.well_a, r.well_b): (r.days, r.correlation) for r in monitoring_jobs.connected_wells(spark, base).collect()}
    x, y = [k * k / 10 for k in range(1, 5)], [5 - k for k in range(1, 5)]
    mx, my = sum(x) / 4, sum(y) / 4
    expected = sum((a - mx) * (b - my) for a, b in zip(x, y)) / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y))
    assert found == {("PB-01", "PB-02"): (4, pytest.approx(expected)), ("PB-01", "PB-03"): (4, None), ("PB-02", "PB-03"): (4, None)}


def test_datasets_come_from_the_preferred_file(spark):
    lineage = spark.createDataFrame([(1, "a.xlsx"), (2, "b.xlsx"), (3, "b.xlsx")], "sheet_id long, file_name string")
    datasets = spark.createDataFrame([("pumped", 1), ("pumped", 2), ("levels", 3)], "dataset string, sheet_id long")
    got = lambda name: sorted(map(tuple, ingest.prefer_source(datasets, lineage, name).collect()))
    assert got("a.xlsx") == [("levels", 3, False), ("pumped", 1, True)]
    assert got(None) == [("levels", 3, False), ("pumped", 1, False), ("pumped", 2, False)]


def test_equal_records_are_merged_within_their_dataset(spark):
    cells = [(s, r, c, n, t, None, None) for s, r, rest in ((1, 2, "xy"), (1, 3, "xy"), (2, 2, "xy"), (3, 2, "xy"), (2, 3, "xz")) for c, (n, t) in enumerate(zip("AB", rest))]
    pruned = spark.createDataFrame(cells, "sheet_id long, row int, col int, name string, text string, num double, dt timestamp_ntz")
    routes = spark.createDataFrame([(1, "pumped"), (2, "pumped"), (3, "levels")], "sheet_id long, dataset string")
    lineage = spark.createDataFrame([(1, day(2024, 2, 1)), (2, day(2024, 1, 1)), (3, day(2024, 1, 1))], "sheet_id long, uploaded_at timestamp_ntz")
    got = sorted(map(tuple, ingest.merge_datasets(pruned, routes, lineage).collect()))
    assert got == [("levels", 3, 2, 1), ("pumped", 2, 2, 3), ("pumped", 2, 3, 1)]
