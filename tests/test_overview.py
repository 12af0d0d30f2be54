"""Overview counts and summary-row exclusion on hand-built rows."""

from __future__ import annotations

import datetime as dt

from wellspark.operators import chemistry, overview

LEVELS = "sheet_id bigint, row int, ts timestamp_ntz, well string, na string, no string, fl string, status string, observacao string"


def test_dry_wells_by_latest_reading(spark):
    rows = [
        (1, 1, dt.datetime(2024, 1, 1), "A", "seco", None, None, None, None),
        (1, 2, dt.datetime(2024, 1, 8), "A", "3,1", None, None, None, None),
        (1, 3, dt.datetime(2024, 1, 8), "B", "3,1", None, None, None, "Seco 2 prof"),
        (1, 4, dt.datetime(2024, 1, 1), "C", "2", None, None, "SECO", None),
    ]
    got = overview.dry_well_counts(spark.createDataFrame(rows, LEVELS)).first()
    assert (got.dry_wells, got.normal_wells) == (2, 1)


def test_campaign_counts_remarks_but_not_blanks(spark):
    rows = [
        (1, 1, dt.datetime(2024, 1, 31), "A", "-", None, None, None, None),
        (1, 2, dt.datetime(2024, 3, 1), None, "  ", None, None, None, None),
        (1, 3, dt.datetime(2024, 3, 2), "A", None, None, "odor", None, None),
    ]
    df = spark.createDataFrame(rows, LEVELS)
    s = overview.campaign_summary(df).first()
    assert (s.months_spanned, s.samples) == (3, 2)
    assert {(r.month, r.samples) for r in overview.samples_by_month(df).collect()} == {("2024-01", 1), ("2024-03", 1)}


def test_summary_rows_match_whole_words(spark):
    ids = ["MINA-01", "Média", "MÁX", "mín", "Entrada ETE", "saída 2", "Acumulado Total", "PM-07", "Maximiliano-1"]
    df = spark.createDataFrame([(i,) for i in ids], "point string")
    kept = sorted(r.point for r in df.filter(~chemistry.is_summary_measurement("point")).collect())
    assert kept == ["MINA-01", "Maximiliano-1", "PM-07"]
