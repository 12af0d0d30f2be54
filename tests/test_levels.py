"""Level semantics on hand-built readings of one well."""

from __future__ import annotations

import datetime as dt


from wellspark.operators import levels as lv
from wellspark.operators import loading

LINEAGE = "sheet_id bigint, row int, upload_id bigint, uploaded_at timestamp_ntz, file_name string, sheet_name string"
RAW = "data string, poco string, na string, no string, fl string, status string, observacao string"


def records(spark, rows, sheet_id=1, uploaded=dt.datetime(2024, 3, 1)):
    full = [(sheet_id, i + 1, 1, uploaded, "f.xlsx", "NA semanal", *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, f"{LINEAGE}, {RAW}")


def test_level_semantics_of_one_well(spark):
    raw = records(spark, [
        ("01/01/2024", "PM-07", "seco 4,2 prof", None, None, None, None),
        ("08/01/2024", "pm-07", "3,10", "2,95", None, None, None),
        ("15/01/2024", "PM-07", None, None, None, None, None),
        ("22/01/2024", "PM-07", "nm", None, "leve odor", None, None),
        ("29/01/2024", " PM-07 ", "3,40", None, None, None, None),
    ])
    typed = loading.load_levels(raw).typed.orderBy("ts").collect()
    assert [r.na_val for r in typed] == [None, 3.1, None, None, 3.4]
    assert [r.na_status for r in typed] == ["Seco", None, "Seco", "Não medido", None]
    assert [r.fl_status for r in typed] == [None, None, None, "Odor", "Odor"]
    assert [r.fl_phase for r in typed] == [None, None, None, "Odor", "Odor"]
    assert [r.dry_depth for r in typed] == [4.2, None, None, None, None]
    assert {r.well for r in typed} == {"PM-07"}


def test_carry_crosses_days_and_ignores_numbers(spark):
    # readings on several days: the remark must carry across day boundaries
    raw = records(spark, [
        ("01/01/2024", "PB-01", "seco", None, None, None, None),
        ("05/01/2024", "PB-01", "2,0", None, None, None, None),
        ("09/01/2024", "PB-01", None, None, None, None, None),
        ("09/01/2024", "PB-02", None, None, None, None, None),
        ("12/02/2024", "PB-01", "", None, None, None, None),
    ])
    typed = loading.load_levels(raw).typed
    got = {(r.well, r.ts.day, r.ts.month): r.na_status for r in typed.collect()}
    assert got == {("PB-01", 1, 1): "Seco", ("PB-01", 5, 1): None, ("PB-01", 9, 1): "Seco",
                   ("PB-02", 9, 1): None, ("PB-01", 12, 2): "Seco"}


def test_duplicates_keep_the_earliest_upload(spark):
    row = ("01/01/2024", "PM-07", "3,1", None, None, None, None)
    early = records(spark, [row], sheet_id=9, uploaded=dt.datetime(2024, 1, 5))
    late = records(spark, [row, row], sheet_id=2, uploaded=dt.datetime(2024, 2, 5))
    typed = loading.load_levels(late.unionByName(early)).typed.collect()
    assert [(r.sheet_id, r.row) for r in typed] == [(9, 1)]


def test_invalid_dates_and_wells_are_quarantined(spark):
    raw = records(spark, [
        ("31/02/2024", "PM-07", "1", None, None, None, None),
        ("01/02/2024", "  ", "1", None, None, None, None),
        ("01/02/2024", "PM-07", "1", None, None, None, None),
    ])
    loaded = loading.load_levels(raw)
    assert loaded.typed.count() == 1
    assert sorted(r.reason for r in loaded.quarantine.collect()) == ["invalid_date", "missing_well"]


def test_daily_profile_and_events(spark):
    raw = records(spark, [
        ("01/01/2024", "PM-07", "seco 4,2 prof", None, None, None, "Seco 4,2 prof"),
        ("08/01/2024", "PM-07", "3,0", "2,5", None, None, None),
        ("15/01/2024", "PM-07", None, None, None, "abaixar bomba", None),
    ])
    daily = lv.level_daily(loading.load_levels(raw).typed)
    profile = {r.ts.day: r for r in lv.well_column_profile(daily).collect()}
    assert profile[1].air == 4.2 and profile[1].na is None
    assert profile[8].thickness == 0.5 and profile[8].product_top == 2.5 and profile[8].air == 2.5
    assert profile[15].lower_pump is True
    # day 15 carries the dry remark; with the pump note both are kept, as no strong status exists
    events = {(r.ts.day, r.kind, r.label, r.depth) for r in lv.well_events(daily).collect()}
    assert events == {
        (1, "dry", "Seco", 4.2),
        (15, "status", "Seco", None),
        (15, "status", "abaixar bomba", None),
        (15, "pump", "Abaixar bomba", None),
        (15, "status", "Não medido", None),
    }


def test_resolved_statuses_drop_weak_ones(spark):
    df = spark.createDataFrame(
        [(1, 1, None, None, None, None, "nd", "Destruído", None, "Seco"),
         (1, 2, None, None, None, None, "abaixar bomba", None, None, None),
         (1, 3, 2.0, None, None, None, "nd", None, None, None)],
        "sheet_id bigint, row int, na_val double, no_val double, fl_val double, fl_phase string, "
        "na_status string, no_status string, fl_status string, obs_status string",
    )
    got = sorted((r.row, r.position, r.status) for r in lv.resolve_statuses(df).collect())
    assert got == [(1, 1, "Destruído")]


def test_latest_status(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1), "PM-07", "Seco"), (1, 2, dt.datetime(2024, 1, 9), "PM-07", None),
         (2, 1, dt.datetime(2024, 1, 5), "PM-07", "odor")],
        "sheet_id bigint, row int, ts timestamp_ntz, well string, obs_status string",
    )
    got = [tuple(r) for r in lv.latest_status(df).collect()]
    assert got == [("PM-07", dt.datetime(2024, 1, 5), "odor")]


def test_well_series_level_line(spark):
    pumped = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "A", 1.0), (dt.datetime(2024, 1, 1), "A", None)],
        "ts timestamp_ntz, well string, volume double",
    )
    daily = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), "A", 3.0, None, None, 3.0), (dt.datetime(2024, 1, 2), "B", None, 2.0, None, 2.0)],
        "ts timestamp_ntz, well string, na double, no double, fl double, base_level double",
    )
    got = {(r.ts.day, r.well): (r.pumped, r.level_line) for r in lv.well_series(pumped, daily, ["A", "B"]).collect()}
    assert got == {(1, "A"): (1.0, None), (2, "A"): (None, 3.0), (2, "B"): (None, 2.0)}
