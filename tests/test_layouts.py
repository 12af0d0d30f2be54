"""Layout extractors against plain-Python versions of the rules, on real cells
and on small hand-drawn sheets."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests import brute_layouts as brute
from wellspark.operators import layouts

CELLS = "sheet_id bigint, row int, col int, text string, num double, dt timestamp_ntz"


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real_cells(request, spark, data_root):
    df = spark.read.parquet(f"{data_root}/{request.param}/cells.parquet").select(
        "sheet_id", "row", "col", "text", "num", "dt")
    return df, [r.asDict() for r in df.collect()]


def test_extract_table_matches_rules(real_cells):
    df, cells = real_cells
    assert _sorted(layouts.extract_table(df).collect()) == _sorted(brute.table(cells))


def test_level_blocks_match_rules(real_cells):
    df, cells = real_cells
    assert _sorted(layouts.level_blocks(df).collect()) == _sorted(brute.level_blocks(cells))


def test_level_matrix_matches_rules(real_cells):
    df, cells = real_cells
    assert _sorted(layouts.level_matrix(df).collect()) == _sorted(brute.level_matrix(cells))


def test_insitu_blocks_match_rules(real_cells):
    df, cells = real_cells
    assert _sorted(layouts.insitu_blocks(df).collect()) == _sorted(brute.insitu_blocks(cells))


def grid(spark, sheet_id, rows):
    """Cells from a dict of (row, col) -> value; str is text, float is num, datetime is dt."""
    out = []
    for (r, c), v in rows.items():
        out.append((sheet_id, r, c, v if isinstance(v, str) else None,
                    float(v) if isinstance(v, (int, float)) else None, v if isinstance(v, dt.datetime) else None))
    return spark.createDataFrame(out, CELLS)


D1, D2 = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15)


def test_level_block_example(spark):
    cells = grid(spark, 1, {
        (1, 1): "ID do poço", (1, 2): D1, (1, 8): "ID do poço", (1, 9): D2,
        (2, 2): "NA (m)", (2, 3): "NO (m)", (2, 4): "FL", (2, 5): "Status", (2, 6): "Observação",
        (2, 9): "NA (m)", (2, 10): "NO (m)", (2, 11): "FL",
        (3, 1): "PM-07", (3, 2): "3,10", (3, 3): "2,95", (3, 5): "-", (3, 6): "turvo",
        (3, 8): "PM-07", (3, 9): "seco",
    })
    got = {(r.block_col, r.ts, r.na_text, r.no_text, r.status, r.note) for r in layouts.level_blocks(cells).collect()}
    assert got == {(1, D1, "3,10", "2,95", None, "turvo"), (8, D2, "seco", None, None, None)}


def test_level_blocks_stop_after_five_blank_rows(spark):
    # four blank rows before B are allowed, five before C end the sheet
    rows = {(1, 1): "Poço", (1, 2): D1, (3, 1): "A", (8, 1): "B", (14, 1): "C", (20, 1): "D"}
    got = sorted(r.well for r in layouts.level_blocks(grid(spark, 1, rows)).collect())
    assert got == ["A", "B"]


def test_level_matrix_example(spark):
    cells = grid(spark, 1, {
        (1, 1): "Poço", (1, 2): "NA (m)", (1, 3): "NO (m)", (1, 4): "FL (m)", (1, 5): "NA (m)", (1, 6): "NO (m)", (1, 7): "FL (m)",
        (2, 2): D1, (2, 5): D2,
        (3, 1): "PM-07", (3, 2): "3,10", (3, 4): "odor", (3, 5): "nm",
    })
    got = {(r.ts, r.na_text, r.fl_text) for r in layouts.level_matrix(cells).collect()}
    assert got == {(D1, "3,10", "odor"), (D2, "nm", None)}


def test_insitu_block_example(spark):
    cells = grid(spark, 1, {
        (1, 2): "Data", (1, 3): "pm-07", (2, 3): "pH", (2, 4): "Condutividade",
        (3, 2): D1, (3, 3): "6,8", (3, 4): "1,5 mS",
        (4, 3): "Saída", (5, 3): "pH", (5, 4): "Condutividade", (6, 3): "7,1", (6, 4): "840 uS",
    })
    got = {(r.point, r.parameter, r.ts, r.value) for r in layouts.insitu_blocks(cells).collect()}
    assert got == {("PM-07", "pH", D1, 6.8), ("PM-07", "Condutividade", D1, 1500.0),
                   ("SAIDA", "pH", D1, 7.1), ("SAIDA", "Condutividade", D1, 840.0)}


def test_insitu_rows_and_crosstab_examples(spark):
    rows = grid(spark, 1, {
        (1, 1): "Campanha 3", (2, 1): "Poço", (2, 2): "Data", (2, 3): "Hora", (2, 4): "pH", (2, 5): "ORP",
        (3, 1): "PM-07", (3, 2): D1, (3, 3): "09:30", (3, 4): "6,8", (3, 5): "seco",
    })
    got = {(r.well, r.ts, r.parameter, r.value, r.status) for r in layouts.insitu_rows(rows).collect()}
    assert got == {("PM-07", dt.datetime(2024, 1, 8, 9, 30), "pH", 6.8, None),
                   ("PM-07", dt.datetime(2024, 1, 8, 9, 30), "ORP", None, "seco")}
    cross = grid(spark, 2, {
        (1, 1): "Data", (1, 2): D1, (1, 3): D1, (2, 1): "Id do Poço", (2, 2): "pH", (2, 3): "ORP",
        (3, 1): "PM-07", (3, 2): "6,8", (3, 3): "seco",
    })
    got = {(r.well, r.ts, r.parameter, r.value, r.status) for r in layouts.insitu_crosstab(cross).collect()}
    assert got == {("PM-07", D1, "pH", 6.8, None), ("PM-07", D1, "ORP", None, "seco")}


def test_lab_sheet_example(spark):
    cells = grid(spark, 5, {
        (1, 1): "Amostra", (1, 4): "Ensaio", (2, 1): "Nº Amostra", (2, 2): "Identificação da Amostra",
        (2, 3): "Data de Coleta", (2, 4): "Parâmetro", (2, 5): "Resultado", (2, 6): "Unidade",
        (3, 1): "501", (3, 2): "PM-07", (3, 3): D1, (3, 4): "Benzeno", (3, 5): "< 0,5", (3, 6): "ug/L",
    })
    sheets = spark.createDataFrame([(5, 1, 0, "Resultados de Ensaio", False)],
                                   "sheet_id bigint, upload_id bigint, sheet_idx int, sheet_name string, has_charts boolean")
    got = {(r.name, r.text) for r in layouts.lab_table(cells, sheets).collect() if r.text}
    assert ("Resultado", "< 0,5") in got and ("Parâmetro", "Benzeno") in got


def test_generic_table_header_and_gap(spark):
    cells = {(1, 1): "Título"}
    cells.update({(3, c): f"h{c}" for c in (1, 2, 3)})
    cells.update({(3, 5): "h5"})
    cells.update({(4, 1): "a", (4, 2): 1.0, (14, 1): "b", (14, 2): 2.0, (25, 1): "Total geral", (25, 2): 9.0})
    got = _sorted((r.row, r.col, r.name) for r in layouts.extract_table(grid(spark, 1, cells)).collect())
    assert got == _sorted([(4, 1, "h1"), (4, 2, "h2"), (14, 1, "h1"), (14, 2, "h2")])
