"""Reports over a period: the rows of the whole history, without typing or keeping it."""

from __future__ import annotations

import datetime as dt
import gc
import os
import time

from wellspark.operators import ingest, loading, overview, volumes
from wellspark.operators.history import History
from wellspark.operators.periods import filter_period
from wellspark.plans import chemistry_jobs, inputs, volume_jobs
from wellspark.session import work_dir

LINEAGE = "sheet_id bigint, row int, upload_id bigint, uploaded_at timestamp_ntz, file_name string, sheet_name string"


def _records(spark, columns, rows):
    made = [(sheet, k, sheet, dt.datetime(2024, 6, sheet), f"{sheet}.xlsx", "V", *rest) for k, (sheet, *rest) in enumerate(rows, 1)]
    return spark.createDataFrame(made, f"{LINEAGE}, " + ", ".join(f"{c} string" for c in columns))


def test_a_period_of_raw_records_equals_the_period_of_the_typed_table(spark):
    rows = [
        (1, "10/05/2024", "Saída 1", None, "1"), (2, "10/05/2024", "Saída 1", None, "1"),  # a copy
        (1, "2024-05-03", None, "PB-09", "2"),  # no outlet in the sheet kept, so set aside
        (3, "2024-05-03", None, "PB-09", "2"), (3, "11/05/2024 10:00", None, "PB-07", "3"),
        (1, "31/12/2030", " ", None, "9"), (1, "31/02/2024", "Saída 2", None, "4"), (2, "01/01/2024", "Saída 2", None, "5"),
    ]
    records = _records(spark, loading.INFILTRATED_COLS, rows)
    by_well = loading.outlet_by_well(records)
    history = History(records, loading.outlet_spans(records, by_well), lambda part: loading.load_infiltrated(part, by_well).typed)
    whole = loading.load_infiltrated(records).typed
    for period in ("1w", "1m", "all", ("2024-05-03", None)):
        expected = filter_period(whole, period)
        assert sorted(map(tuple, history.within(period).collect())) == sorted(map(tuple, expected.collect()))
    assert history.spans.agg({"ts": "max"}).first()[0] == dt.datetime(2024, 5, 11, 10)
    keys = lambda df: [r.outlet for r in volumes.default_selection(df, "outlet").collect()]
    assert keys(history.spans) == keys(whole) == ["PB-07", "SAÍDA 1", "SAÍDA 2"]


def test_reports_leave_no_table_behind(spark, data_root):
    def kept():
        return sum(len(files) for _, _, files in os.walk(work_dir(spark).removeprefix("file:")))

    base = f"{data_root}/sf0.001"
    means = chemistry_jobs.insitu_by_point(spark, base)
    assert "LogicalRDD" not in means._jdf.queryExecution().optimizedPlan().toString()  # reads the raw table, keeps nothing
    before = kept()
    report = volume_jobs.pumped_report(spark, base)
    report.collect()
    during = kept()
    del report
    for _ in range(20):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if kept() <= before:
            break
        time.sleep(0.5)
    assert kept() <= before < during


def test_one_parameter_equals_the_whole_table_filtered(spark, data_root):
    base = f"{data_root}/odd"
    whole = inputs.field(spark, base).filter("lower(parameter) = 'orp (mv)'")
    assert sorted(map(repr, inputs.field_of(spark, base, " ORP (mV)").collect())) == sorted(map(repr, whole.collect()))


def test_blank_ids_are_no_wells(spark):
    wells = spark.createDataFrame([(w,) for w in ["PB-01", " pb-01 ", "PM-2", "", " ", None]], "poco string")
    assert sorted(map(tuple, overview.well_type_counts(wells).collect())) == [("PB", 1), ("PM", 1)]


def test_only_the_column_hora_itself_is_not_melted(spark):
    names = ["Data", "Poço", "Hora", "Vazão horária", "Obs. geral"]
    rows = [(1, 2, c, n, "01/02/2024" if n == "Data" else "PB-01" if n == "Poço" else "3", None, None) for c, n in enumerate(names, 1)]
    pruned = spark.createDataFrame(rows, "sheet_id bigint, row int, col int, name string, text string, num double, dt timestamp_ntz")
    roles = spark.createDataFrame([(1, "date", 1, "Data"), (1, "well", 2, "Poço")], "sheet_id bigint, role string, col int, name string")
    got = ingest.unpivot_measurements(pruned, roles, spark.createDataFrame([(1,)], "sheet_id bigint")).collect()
    assert [(r.point, r.parameter, r.value) for r in got] == [("PB-01", "Vazão horária", 3.0)]
