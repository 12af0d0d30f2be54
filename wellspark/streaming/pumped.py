"""Continuous load of pumping records.

Records arrive as Parquet files in any order and batch size.  Each micro-batch
types its distinct records and writes them into its own folder of an append-only
log (``updates/batch_id=N``), overwriting that folder if the batch is replayed, so
every batch lands exactly once.  Invalid records go to a quarantine log the same
way.

The typed table is the preferred copy (earliest upload, then smallest ``sheet_id``,
then ``row``) of each record in the log, chosen when the table is read: a preferred
copy may arrive long after another.  So the stream keeps no state between batches,
and its memory doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.operators import loading


def raw_schema(spark: SparkSession, source_dir: str, glob: str):
    """The record table's schema, fixed when the stream starts."""
    return spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema


def write_batch(out_dir: str):
    """The foreachBatch writer: one idempotent folder per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = loading.pumped_columns(loading.dedupe_records(batch, loading.PUMPED_COLS)).persist()
        valid = typed.filter(F.col("reason").isNull()).drop("reason")
        invalid = typed.filter(F.col("reason").isNotNull())
        valid.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        invalid.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        typed.unpersist()

    return write


def start(spark: SparkSession, source_dir: str, lineage: DataFrame, out_dir: str, checkpoint: str,
          glob: str = "*.parquet", available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; ``lineage`` is the static sheet-to-upload table."""
    reader = spark.readStream.schema(raw_schema(spark, source_dir, glob)).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(source_dir).select("sheet_id", "row", *loading.PUMPED_COLS)
    writer = (
        records.join(lineage, "sheet_id", "left")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _preferred(log: DataFrame) -> DataFrame:
    """The preferred copy of each record."""
    order = ["uploaded_at", "sheet_id", "row"]
    other = [c for c in log.columns if c not in [*loading.PUMPED_COLS, "batch_id", *order]]
    copies = log.groupBy(*loading.PUMPED_COLS).agg(F.min(F.struct(*order, *other)).alias("r"))
    return copies.select(*loading.PUMPED_COLS, "r.*")


def read_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed pumped table as of the last completed batch."""
    return _preferred(spark.read.parquet(f"{out_dir}/updates")).select(*loading.PUMPED_OUT)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each quarantined record once, with its reason."""
    return _preferred(spark.read.parquet(f"{out_dir}/quarantine")).select("sheet_id", "row", "reason", *loading.PUMPED_COLS)
