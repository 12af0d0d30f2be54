"""Streaming loads against the batch loads, across batches, restarts and late records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wellspark.operators import loading
from wellspark.sources.tables import records_with_lineage, sheet_lineage
from wellspark.streaming import levels as level_stream
from wellspark.streaming import pumped as pumped_stream


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def _write_parts(spark, df, folder, first, last, parts):
    """Write parts ``first..last-1`` of a random split of ``df`` as separate files."""
    split = df.withColumn("_part", F.pmod(F.xxhash64("sheet_id", "row", F.lit(7)), F.lit(parts)))
    for p in range(first, last):
        piece = split.filter(F.col("_part") == p).drop("_part").toPandas()
        piece.to_parquet(os.path.join(folder, f"part-{p:02d}.parquet"), index=False)


def _lineage(spark, base):
    return sheet_lineage(spark, base).select("sheet_id", "upload_id", "uploaded_at", "file_name", "sheet_name")


def test_pumped_stream_survives_restarts_and_late_copies(spark, data_root):
    base = f"{data_root}/odd"
    raw = spark.read.parquet(f"{base}/pumping_log.parquet")
    work = tempfile.mkdtemp(prefix="wellspark-stream-test-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    os.makedirs(source)
    for first, last in ((0, 3), (3, 6)):
        _write_parts(spark, raw, source, first, last, 6)
        query = pumped_stream.start(spark, source, _lineage(spark, base), out, os.path.join(out, "_checkpoint"),
                                    glob="*.parquet", files_per_batch=1)
        query.awaitTermination()
    expected = loading.load_pumped(records_with_lineage(spark, base, "pumping_log", loading.PUMPED_COLS))
    got = pumped_stream.read_table(spark, out)
    assert _rows(got) == _rows(expected.typed.select(*got.columns))
    quarantine = pumped_stream.read_quarantine(spark, out)
    assert quarantine.count() == expected.quarantine.count()


def test_level_status_stream_corrects_carried_remarks(spark, data_root):
    base = f"{data_root}/odd"
    raw = spark.read.parquet(f"{base}/level_readings.parquet")
    work = tempfile.mkdtemp(prefix="wellspark-stream-test-")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    os.makedirs(source)
    for first, last in ((0, 2), (2, 5)):
        _write_parts(spark, raw, source, first, last, 5)
        query = level_stream.start(spark, source, _lineage(spark, base), out, os.path.join(out, "_checkpoint"),
                                   glob="*.parquet", files_per_batch=2)
        query.awaitTermination()
    typed = loading.load_levels(records_with_lineage(spark, base, "level_readings", loading.LEVEL_COLS)).typed
    expected = level_stream.latest_per_well(typed)
    got = level_stream.read_status(spark, out)
    assert _rows(got) == _rows(expected.select(*got.columns))
