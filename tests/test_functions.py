"""Column rules on small hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspark.functions import dates, notes, numbers, text


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_locale_numbers(spark):
    values = ["1.000,5", "2,5", "3", "2.5", "1.250", " -4,25 ", " 12,5 ", "", "-", "nan", "inf", "1d", "2,5 m³", None]
    got = [r[0] for r in one_column(spark, values).select(numbers.locale_number("v")).collect()]
    assert got == [1000.5, 2.5, 3.0, 2.5, 1.25, -4.25, 12.5, None, None, None, None, None, None, None]


def test_grouped_numbers_read_dot_groups_as_thousands(spark):
    values = ["1.230", "11.87", "3,10", "3.10", "1.234,5", "0.005", "01.230", "abc"]
    got = [r[0] for r in one_column(spark, values).select(numbers.grouped_number("v")).collect()]
    assert got == [1230.0, 11.87, 3.1, 3.1, 1234.5, 0.005, 1.23, None]


def test_table_numbers(spark):
    values = ["<0,5", ">12", "1.230", "11.87", "2,5", "x1", "1.2.3"]
    df = one_column(spark, values)
    got = [tuple(r) for r in df.select(numbers.looks_table_numeric("v"), numbers.table_number("v")).collect()]
    assert got == [(True, 0.5), (True, 12.0), (True, 1230.0), (True, 11.87), (True, 2.5), (False, None), (False, None)]


def test_unit_readings(spark):
    values = ["1,5 mS", "840 uS", "<0,1", "6,8", "seco", "", None, "7.78"]
    got = [r[0] for r in one_column(spark, values).select(numbers.unit_reading("v")).collect()]
    assert got == [1500.0, 840.0, 0.1, 6.8, None, None, None, 7.78]


def test_lab_results(spark):
    values = ["< 0,5", "1.234,5", "0,012", "0.005", "0,8 (J)", "ND", "<LQ", "Ausente", "", None]
    got = [r[0] for r in one_column(spark, values).select(numbers.lab_result("v")).collect()]
    assert got == [0.5, 1234.5, 0.012, 0.005, 0.8, None, None, None, None, None]


def test_day_first_dates(spark):
    values = ["09/01/2019", "9/1/2019", "31/02/2024", "13/13/2020", "2019-01-14 17:46:00", "2019-01-14T08:00:00",
              "2019-01-14", "14/01/2019 9:05", "14/01/2019 25:10", "s/d", "43500", " 01/02/2020 "]
    got = [r[0] for r in one_column(spark, values).select(dates.parse_date_text("v")).collect()]
    assert got == [
        dt.datetime(2019, 1, 9), dt.datetime(2019, 1, 9), None, None, dt.datetime(2019, 1, 14, 17, 46),
        dt.datetime(2019, 1, 14, 8), dt.datetime(2019, 1, 14), dt.datetime(2019, 1, 14, 9, 5), None, None, None,
        dt.datetime(2020, 2, 1),
    ]


def test_combine_date_time(spark):
    df = spark.createDataFrame(
        [("14/01/2019 08:00", "09:30"), ("14/01/2019", "9:30:15"), ("14/01/2019", "9h30"), ("14/01/2019", "25:10"),
         ("14/01/2019", None)],
        "d string, h string",
    )
    got = [r[0] for r in df.select(dates.combine_date_time(dates.parse_date_text("d"), "h")).collect()]
    assert got == [dt.datetime(2019, 1, 14, 9, 30), dt.datetime(2019, 1, 14, 9, 30, 15), dt.datetime(2019, 1, 14),
                   dt.datetime(2019, 1, 14), dt.datetime(2019, 1, 14)]


def test_label_forms(spark):
    df = one_column(spark, ["  Saída 03 ", "Poço Nº 2", "PM-07", "", "--"])
    got = [tuple(r) for r in df.select(text.fold("v"), text.key("v"), text.slug("v"), text.column_form("v"), text.ident("v")).collect()]
    assert got == [
        ("saida 03", "saida03", "saida_03", "saida 03", "SAÍDA 03"),
        ("poco no 2", "pocono2", "poco_no_2", "poco no 2", "POÇO Nº 2"),
        ("pm-07", "pm07", "pm_07", "pm 07", "PM-07"),
        ("", "", "status", "", None),
        ("--", "", "status", "", "--"),
    ]


@pytest.mark.parametrize(
    "raw, value, status",
    [("3,10", 3.1, None), ("seco 4,2 prof", None, "Seco"), ("nm", None, "Não medido"), ("N M", None, "Não medido"),
     ("não medido", None, "Não medido"), ("leve odor", None, "Odor"), ("película", None, "Pelicula"),
     ("-", None, None), ("", None, None), ("Destruído", None, "Destruído")],
)
def test_level_readings(spark, raw, value, status):
    r = one_column(spark, [raw]).select(notes.reading_value("v"), notes.reading_status("v")).first()
    assert (r[0], r[1]) == (value, status)


def test_note_terms(spark):
    df = one_column(spark, ["Seco 3,5 prof | odor", "leve odor e película", "turvo E Turvo", "-", None, "saturado"])
    got = [tuple(r) for r in df.select(F.col("v"), notes.note_terms("v").alias("t")).select(
        "t.phases", "t.statuses", "t.depth", "t.phase_text", "t.status_text").collect()]
    assert got == [
        (["Odor"], ["Seco"], 3.5, "Odor", "Seco"),
        (["Odor", "Pelicula"], [], None, "Odor | Pelicula", None),
        ([], ["turvo"], None, None, "turvo"),
        ([], [], None, None, None),
        ([], [], None, None, None),
        ([], ["Saturado"], None, None, "Saturado"),
    ]
