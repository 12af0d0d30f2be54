"""Typed tables from sheets held as cells, file versions and pumping between depth readings.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from wellspark.operators import layouts, loading, revisions, sheet_records
from wellspark.operators.drawdown import pumping_between_levels

CELLS = "sheet_id long, row int, col int, name string, text string, num double, dt timestamp_ntz"
DAY = dt.datetime(2024, 3, 5)


def table(spark, *rows):
    """Cells of sheet 1 from ``{column name: value}`` rows below a header."""
    cells = []
    for r, row in enumerate(rows, 2):
        for c, (name, v) in enumerate(row.items(), 1):
            if v is not None:
                cells.append((1, r, c, name, v if isinstance(v, str) else None, v if isinstance(v, float) else None,
                              v if isinstance(v, dt.datetime) else None))
    return spark.createDataFrame(cells, CELLS)


def test_clean_table(spark):
    cells = table(spark, {"Data": "05/03/2024", "Mês": "março", "Valor": "1.230", "Nota": "ok"},
                  {"Data": DAY, "Mês": "março", "Valor": 2.5, "Nota": 7.0},
                  {"Data": "s/d", "Mês": "março", "Valor": "3,5", "Nota": DAY})
    found = {(r.row, r.name): (r.text, r.num, r.ts) for r in layouts.clean_table(cells).collect()}
    assert found == {
        (2, "Data"): (None, None, DAY), (3, "Data"): (None, None, DAY),
        (2, "Valor"): (None, 1230.0, None), (3, "Valor"): (None, 2.5, None), (4, "Valor"): (None, 3.5, None),
        (2, "Nota"): ("ok", None, None), (3, "Nota"): (None, 7.0, None), (4, "Nota"): (None, None, DAY),
    }


def test_lab_rows(spark):
    row = {"Data da Coleta": "05/03/2024 10:30", "Parâmetro": " Benzeno ", "Resultado": "< 0,5", "N° Amostra": 500.0,
           "Identificação da Amostra": "pm-01", "Situação do resultado": "9"}
    cells = table(spark, row, row | {"Resultado": 0.25}, row | {"Parâmetro": " "}, row | {"Data da Coleta": "s/d"})
    found = sorted((r.row, r.ts, r.parameter, r.result_text, r.value, r.sample_no, r.sample_id, r.unit)
                   for r in sheet_records.lab_rows(cells).collect())
    at = dt.datetime(2024, 3, 5, 10, 30)
    assert found == [(2, at, "Benzeno", "< 0,5", 0.5, "500", "PM-01", None),
                     (3, at, "Benzeno", None, 0.25, "500", "PM-01", None)]


def test_volumes_in_cells_go_through_the_typed_load(spark):
    cells = table(spark, {"Data": DAY, "Poço": "pb-01", "Volume Bombeado (m³)": 3.125},
                  {"Data": "06/03/2024", "Poço": "PB-01", "Volume Bombeado (m³)": "1.000,5"})
    records = sheet_records.pumped_records(cells, layouts.resolve_columns(layouts.headers_of(cells)))
    lineage = spark.createDataFrame([(1, 4, DAY, "a.xlsx", "V")],
                                    "sheet_id long, upload_id long, uploaded_at timestamp_ntz, file_name string, sheet_name string")
    typed = loading.load_pumped(records.join(lineage, "sheet_id")).typed
    assert sorted((r.ts, r.well, r.volume) for r in typed.collect()) == [
        (DAY, "PB-01", 3.125), (dt.datetime(2024, 3, 6), "PB-01", 1000.5)]


def test_level_matrix_in_cells_becomes_level_records(spark):
    readings = spark.createDataFrame(
        [(1, 3, DAY, "PM-1", None, 3.125, "seco", None, None, None)],
        "sheet_id long, row int, ts timestamp_ntz, well string, na_text string, na_num double, "
        "no_text string, no_num double, fl_text string, fl_num double")
    found = [tuple(r) for r in sheet_records.level_records(readings).collect()]
    assert found == [(1, 3, "2024-03-05 00:00:00", "PM-1", "3,125", "seco", None, None, None)]


def test_pumping_between_levels(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 3, day, hour)

    depths = [(at(2, 8), "A", 5.0), (at(2, 12), "A", 5.5), (at(6), "A", 6.0), (at(7), "A", None), (at(9), "B", 1.0)]
    volumes = [(at(1), "A", 100.0), (at(2, 8), "A", 50.0), (at(2, 9), "A", 1.0), (at(2, 12), "A", 2.0), (at(2, 13), "A", 4.0),
               (at(4), "A", 8.0), (at(4), "A", 16.0), (at(5), "A", None), (at(8), "A", 32.0), (at(9), "C", 64.0)]
    found = pumping_between_levels(spark.createDataFrame(depths, "ts timestamp_ntz, well string, na double"),
                                   spark.createDataFrame(volumes, "ts timestamp_ntz, well string, volume double"))
    assert sorted((r.well, r.ts, r.previous_ts, r.previous_na, r.pumped) for r in found.collect()) == [
        ("A", at(2, 8), None, None, None), ("A", at(2, 12), at(2, 8), 5.0, 3.0),
        ("A", at(6), at(2, 12), 5.5, 28.0), ("B", at(9), None, None, None)]


def test_changed_readings(spark):
    uploads = spark.createDataFrame([(1, "a", DAY), (2, "b", DAY), (3, "a", DAY), (4, "a", DAY), (5, "a", DAY)],
                                    "upload_id long, file_name string, uploaded_at timestamp_ntz")
    sheets = spark.createDataFrame([(1,), (2,), (3,), (5,)], "upload_id long")
    versions = revisions.file_versions(uploads, sheets)
    rows = [(1, "pumped", "PB-1", 2.0), (1, "pumped", "PB-1", 3.0), (3, "pumped", "PB-1", 5.0), (5, "pumped", "PB-1", 6.0),
            (1, "lab", None, 1.0), (1, "lab", None, 3.0), (3, "lab", None, 2.0), (3, "lab", "X", 4.0), (5, "lab", None, 2.0)]
    readings = spark.createDataFrame([(u, d, DAY, i, "m", v) for u, d, i, v in rows],
                                     "upload_id long, dataset string, ts timestamp_ntz, id string, measure string, value double")
    found = revisions.changed_readings(readings, versions).collect()
    assert sorted((r.upload_id, r.previous_upload_id, r.id, r.change, r.old_value, r.new_value) for r in found) == [
        (3, 1, "X", "added", None, 4.0), (5, 3, "PB-1", "changed", 5.0, 6.0), (5, 3, "X", "removed", 4.0, None)]
