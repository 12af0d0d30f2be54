"""Streaming jobs run to completion over the record files present now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.session import fresh_dir
from wellspark.sources.tables import sheet_lineage, stream_path
from wellspark.streaming import incremental
from wellspark.streaming import levels as level_stream
from wellspark.streaming import pumped as pumped_stream


def _lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheet_lineage(spark, base_dir).select("sheet_id", "upload_id", "uploaded_at", "file_name", "sheet_name")


def stream_load_pumped(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load pumping records as a stream; return the typed table it maintains.

    ``out_dir`` holds the update log, the quarantine log and the stream's
    checkpoint; running again with the same folder resumes where it stopped.
    """
    out_dir = out_dir or fresh_dir(spark, "stream-pumped")
    query = pumped_stream.start(spark, stream_path(base_dir, "pumping_log"), _lineage(spark, base_dir), out_dir,
                                f"{out_dir}/_checkpoint", glob="*")
    query.awaitTermination()
    return pumped_stream.read_table(spark, out_dir)


def stream_level_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream level readings; return each well's latest reading with carried remarks."""
    out_dir = out_dir or fresh_dir(spark, "stream-levels")
    query = level_stream.start(spark, stream_path(base_dir, "level_readings"), _lineage(spark, base_dir), out_dir,
                               f"{out_dir}/_checkpoint", glob="*")
    query.awaitTermination()
    return level_stream.read_status(spark, out_dir)


def append_new_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the uploads not yet loaded into the typed tables; counts per upload and dataset.

    With a fresh ``out_dir`` every upload is new; with a folder used before,
    only uploads after its last committed run are read.
    """
    out_dir = out_dir or fresh_dir(spark, "appended")
    incremental.append_new_uploads(spark, base_dir, out_dir)
    return incremental.run_stats(spark, out_dir)
