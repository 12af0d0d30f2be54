"""Incremental upload merge: any split into runs gives the batch loads' tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wellspark.operators import loading
from wellspark.sources.tables import records_with_lineage
from wellspark.streaming import incremental


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def test_split_runs_match_batch_loads(spark, data_root):
    base = f"{data_root}/odd"
    uploads = spark.read.parquet(f"{base}/uploads.parquet").orderBy("uploaded_at").collect()
    middle = uploads[len(uploads) // 2]["uploaded_at"]
    split_dir = tempfile.mkdtemp(prefix="wellspark-append-test-")
    incremental.append_new_uploads(spark, base, split_dir, until=middle)
    # an abandoned run: data written, never committed, so never read
    spark.range(1).write.parquet(os.path.join(split_dir, "pumped", "run=abandoned"))
    incremental.append_new_uploads(spark, base, split_dir)
    assert incremental.append_new_uploads(spark, base, split_dir).count() == 0

    whole_dir = tempfile.mkdtemp(prefix="wellspark-append-test-")
    incremental.append_new_uploads(spark, base, whole_dir)
    assert _rows(incremental.run_stats(spark, split_dir)) == _rows(incremental.run_stats(spark, whole_dir))

    stats = incremental.run_stats(spark, split_dir)
    bad = stats.filter(F.col("read") != F.col("added") + F.col("duplicates") + F.col("quarantined"))
    assert bad.count() == 0

    pumped = loading.load_pumped(records_with_lineage(spark, base, "pumping_log", loading.PUMPED_COLS)).typed
    got = incremental.read_typed(spark, split_dir, "pumped")
    assert _rows(got) == _rows(pumped.select(*got.columns))
    levels = loading.load_levels(records_with_lineage(spark, base, "level_readings", loading.LEVEL_COLS)).typed
    got = incremental.read_typed(spark, split_dir, "levels")
    assert _rows(got) == _rows(levels.select(*got.columns))
    infiltrated = loading.load_infiltrated(records_with_lineage(spark, base, "infiltration_log", loading.INFILTRATED_COLS)).typed
    got = incremental.read_typed(spark, split_dir, "infiltrated")
    assert _rows(got) == _rows(infiltrated.select(*got.columns))


def test_the_first_copy_decides_what_becomes_of_a_record(spark, tmp_path):
    """A record without an outlet in its first file stays set aside when a later file repeats it.

    The rows are made up: only the second file's sheet has no outlets at all, so only there
    the well takes the outlet's place.
    """
    may, june = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    text = {"data": "01/02/2024", "saida": None, "poco": "PB-01", "volume_infiltrado": "3"}
    records = [(1, 1, *text.values()), (1, 2, "02/02/2024", "Saída 1", None, "4"),
               (2, 1, *text.values()), (2, 2, "03/02/2024", None, "PB-01", "5")]
    tables = {
        "uploads": ([(1, "a.xlsx", may, 1), (2, "b.xlsx", june, 1)],
                    "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
        "sheets": ([(1, 1, 0, "V", False), (2, 2, 0, "V", False)],
                   "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
        "pumping_log": ([], "sheet_id long, row int, " + ", ".join(f"{c} string" for c in loading.PUMPED_COLS)),
        "infiltration_log": (records, "sheet_id long, row int, " + ", ".join(f"{c} string" for c in loading.INFILTRATED_COLS)),
        "level_readings": ([], "sheet_id long, row int, " + ", ".join(f"{c} string" for c in loading.LEVEL_COLS)),
    }
    base = str(tmp_path / "tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    whole = loading.load_infiltrated(records_with_lineage(spark, base, "infiltration_log", loading.INFILTRATED_COLS)).typed
    expected = [("PB-01", 5.0), ("SAÍDA 1", 4.0)]
    assert sorted((r.outlet, r.volume) for r in whole.collect()) == expected
    for runs in ([None], [may, None]):
        out = str(tmp_path / f"out-{len(runs)}")
        for until in runs:
            incremental.append_new_uploads(spark, base, out, until)
        typed = incremental.read_typed(spark, out, "infiltrated")
        assert sorted((r.outlet, r.volume) for r in typed.collect()) == expected
        counts = {r.upload_id: (r.read, r.added, r.duplicates, r.quarantined) for r in incremental.run_stats(spark, out).collect()}
        assert counts == {1: (2, 1, 0, 1), 2: (2, 1, 1, 0)}


def test_copies_of_a_record_are_merged_before_they_move(spark):
    may, june = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    record = ("01/02/2024", "PB-01", "1", "2", "3")
    copies = [(9, 4, 1, june, *record), (7, 2, 2, may, *record), (5, 3, 3, may, *record)]
    columns = ", ".join(f"{c} string" for c in loading.PUMPED_COLS)
    raw = spark.createDataFrame(copies, f"sheet_id long, row int, upload_id long, uploaded_at timestamp_ntz, {columns}")
    [content] = incremental._contents(raw, loading.PUMPED_COLS, []).collect()
    assert (content.ts, content._first.sheet_id, content._kept.sheet_id) == (dt.datetime(2024, 2, 1), 7, 5)


def test_of_copies_with_equal_upload_times_the_smallest_sheet_stays(spark, tmp_path):
    may = dt.datetime(2024, 5, 1)
    record = ("01/02/2024", "PB-01", "1", "2", "3")
    empty = {"infiltration_log": loading.INFILTRATED_COLS, "level_readings": loading.LEVEL_COLS}
    tables = {
        "uploads": ([(1, "a.xlsx", may, 1), (2, "b.xlsx", may, 1)],
                    "upload_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long"),
        "sheets": ([(9, 1, 0, "V", False), (5, 2, 0, "V", False)],
                   "sheet_id long, upload_id long, sheet_idx int, sheet_name string, has_charts boolean"),
        "pumping_log": ([(9, 1, *record), (5, 1, *record)],
                        "sheet_id long, row int, " + ", ".join(f"{c} string" for c in loading.PUMPED_COLS)),
    } | {name: ([], "sheet_id long, row int, " + ", ".join(f"{c} string" for c in cols)) for name, cols in empty.items()}
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    incremental.append_new_uploads(spark, base, out)
    assert [r.sheet_id for r in incremental.read_typed(spark, out, "pumped").collect()] == [5]
    counts = {r.upload_id: (r.added, r.duplicates) for r in incremental.run_stats(spark, out).filter("dataset = 'pumped'").collect()}
    assert counts == {1: (1, 0), 2: (0, 1)}
