"""The pumped report on hand-built records: sums, zero groups, both cumulative sources."""

from __future__ import annotations

import datetime as dt

from wellspark.operators import loading, volumes

LINEAGE = "sheet_id bigint, row int, upload_id bigint, uploaded_at timestamp_ntz, file_name string, sheet_name string"
RAW = "data string, poco string, hidrometro_manha string, hidrometro_tarde string, volume_bombeado string"


def pumped(spark, rows):
    full = [(1, i + 1, 1, dt.datetime(2024, 3, 1), "f.xlsx", "Volume Bombeado", d, w, "1", "2", v)
            for i, (d, w, v) in enumerate(rows)]
    return loading.load_pumped(spark.createDataFrame(full, f"{LINEAGE}, {RAW}")).typed


ROWS = [
    ("01/02/2024", "PB-01", "2,5"), ("01/02/2024", "pb-01", "1,5"), ("01/02/2024", "PB-02", "3"),
    ("02/02/2024", "PB-01", ""), ("03/02/2024", "PB-02", "1.000,5"),
]


def _report(df):
    return {(r.ts.day, r.series): (r.source, r.volume) for r in df.collect()}


def test_report_with_computed_cumulative(spark):
    got = _report(volumes.volume_report(pumped(spark, ROWS), "well", ["PB-01", "PB-02"], "all"))
    assert got == {
        (1, "PB-01"): ("well", 4.0), (1, "PB-02"): ("well", 3.0), (2, "PB-01"): ("well", 0.0),
        (3, "PB-02"): ("well", 1000.5),
        (1, "CUMULATIVE"): ("computed", 7.0), (2, "CUMULATIVE"): ("computed", 7.0),
        (3, "CUMULATIVE"): ("computed", 1007.5),
    }


def test_reported_totals_replace_the_running_sum(spark):
    got = _report(volumes.volume_report(pumped(spark, ROWS + [("02/02/2024", "Acumulado", "50")]), "well",
                                        ["PB-01", "PB-02"], "all"))
    cumulative = {k: v for k, v in got.items() if k[1] == "CUMULATIVE"}
    assert cumulative == {(2, "CUMULATIVE"): ("reported", 50.0)}


def test_period_keeps_readings_late_on_its_last_day(spark):
    rows = [("01/01/2024", "PB-01", "1"), ("01/02/2024", "PB-01", "2"), ("01/02/2024 12:00", "PB-01", "4")]
    got = volumes.volume_report(pumped(spark, rows), "well", ["PB-01"], "1w")
    assert {(r.ts.hour, r.volume) for r in got.filter("series = 'PB-01'").collect()} == {(0, 2.0), (12, 4.0)}


def test_default_selection_skips_the_accumulated_pseudo_well(spark):
    rows = [("01/02/2024", w, "1") for w in ["ACUMULADO", "PB-03", "PB-01", "PB-02"]]
    keys = [r.well for r in volumes.default_selection(pumped(spark, rows), "well", 2).collect()]
    assert keys == ["PB-01", "PB-02"]
