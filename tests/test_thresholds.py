"""Both sides of each threshold of the table rules, on small hand-made sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellspark.operators import ingest, layouts, series

CELLS = "sheet_id bigint, row int, col int, text string, num double, dt timestamp_ntz"
SHEETS = "sheet_id bigint, upload_id bigint, sheet_idx int, sheet_name string, has_charts boolean"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def text(sheet, row, col, value):
    return (sheet, row, col, value, None, None)


def test_numeric_share_of_sixty(spark):
    # sheet 1: 36 of the first 60 cells numeric (60%); sheet 2: 35 (below)
    rows = []
    for sheet, numeric in ((1, 36), (2, 35)):
        rows += [text(sheet, 1, 1, "Valor"), text(sheet, 1, 2, "Outro")]
        for r in range(60):
            rows.append(text(sheet, r + 2, 1, "1,5" if r < numeric else "nd"))
            rows.append(text(sheet, r + 2, 2, "x"))
        rows.append(text(sheet, 62, 1, "nd"))
    pruned = layouts.prune_table(layouts.extract_table(cells(spark, rows)))
    converted = {r.sheet_id for r in layouts.infer_numbers(pruned).filter("col = 1").collect()}
    assert converted == {1}


def test_date_column_scores(spark):
    day = dt.datetime(2024, 1, 1)
    rows = []
    # sheet 1: a date-named column at 0.85 wins over a later, better column
    # sheet 2: best score 0.5 is chosen; sheet 3: best below 0.5, none chosen
    for sheet, named_dates, other_dates, n in ((1, 17, 20, 20), (2, 5, 0, 10), (3, 4, 0, 10)):
        rows += [text(sheet, 1, 1, "Data"), text(sheet, 1, 2, "Quando"), text(sheet, 1, 3, "v")]
        for r in range(n):
            rows.append((sheet, r + 2, 1, None, None, day) if r < named_dates else text(sheet, r + 2, 1, "s/d"))
            rows.append((sheet, r + 2, 2, None, None, day) if r < other_dates else text(sheet, r + 2, 2, "?"))
            rows.append(text(sheet, r + 2, 3, "1"))
    pruned = layouts.prune_table(layouts.extract_table(cells(spark, rows)))
    got = {r.sheet_id: (r.col, round(r.score, 2)) for r in layouts.pick_date_column(pruned).collect()}
    assert got == {1: (1, 0.85), 2: (1, 0.5)}


def test_header_search_depth_and_blank_gap(spark):
    rows = []
    for sheet, header in ((1, 40), (2, 41)):
        rows += [text(sheet, 1, 1, "Título")]
        rows += [text(sheet, header, c, f"h{c}") for c in (1, 2, 3)]
        rows += [text(sheet, header + 1, c, "a") for c in (1, 2)]
    got = {r.sheet_id for r in layouts.extract_table(cells(spark, rows)).collect()}
    assert got == {1}
    gap = [text(3, 1, 1, "a"), text(3, 1, 2, "b"), text(3, 2, 1, "x"), text(3, 2, 2, "y"),
           text(3, 12, 1, "nine blank rows before"), text(3, 12, 2, "z"),
           text(3, 23, 1, "ten blank rows before"), text(3, 23, 2, "w")]
    body = sorted({r.row for r in layouts.extract_table(cells(spark, gap)).collect()})
    assert body == [2, 12]


def test_sparse_chart_sheets(spark):
    sheets = spark.createDataFrame(
        [(1, 1, 0, "Dados", True), (2, 1, 1, "Mapa", True), (3, 1, 2, "Gráfico Volume Bombeado", False),
         (4, 1, 3, "Bombeado", False)], SHEETS)
    rows = [text(1, 1 + i // 5, 1 + i % 5, "v") for i in range(40)]
    rows += [text(2, 1 + i // 5, 1 + i % 5, "v") for i in range(39)]
    rows += [text(3, 1, 1, "a"), text(3, 1, 2, "b"), text(4, 1, 1, "a"), text(4, 1, 2, "b")]
    c = cells(spark, rows)
    profile = ingest.sheet_profile(sheets, c)
    layout = c.select("sheet_id").distinct().withColumn("layout", F.lit("generic"))
    got = {r.sheet_id: r.reason for r in ingest.skip_chart_sheets(sheets, profile, layout).collect()}
    assert got == {2: "sparse_chart", 3: "chart_with_sibling"}


def test_resample_labels_weeks_by_sunday_and_months_by_last_day(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 3, 10), "A", "pH", 7.0, None),
         (1, 2, dt.datetime(2024, 1, 7, 23), "A", "pH", 8.0, "seco"),
         (1, 3, dt.datetime(2024, 1, 22), "A", "pH", None, None)],
        "sheet_id bigint, row int, ts timestamp_ntz, point string, parameter string, value double, status string",
    )
    weeks = {(r.bucket, r.value, r.state) for r in series.resample(df, "week", "sum").collect()}
    assert weeks == {(dt.datetime(2024, 1, 7), 15.0, "seco"), (dt.datetime(2024, 1, 14), 0.0, None),
                     (dt.datetime(2024, 1, 21), 0.0, None), (dt.datetime(2024, 1, 28), 0.0, None)}
    months = {(r.bucket, r.value) for r in series.resample(df, "month", "mean").collect()}
    assert months == {(dt.datetime(2024, 1, 31), 7.5)}
