"""Each well's latest level reading, kept current as readings stream in.

Remarks carry forward per well in time order, so a late reading (older than
ones already seen) can change the carried remarks of every later reading of
its well.  Each micro-batch therefore:

1. appends its raw records to a log partitioned by a hash bucket of the well
   (one idempotent folder per batch id);
2. re-reads the full history of only the wells it touched, through partition
   pruning on their buckets, and runs the normal typed level load on it;
3. writes those wells' latest rows to a status log for the batch.

The current status is the newest status-log row per well.  A well's history is
bounded by its readings, and untouched wells cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.functions.text import ident
from wellspark.operators import loading

BUCKETS = 64
STATUS_OUT = ["well", "ts", "na_val", "na_status", "no_status", "fl_status", "obs_status"]


def bucket_of(well) -> F.Column:
    return F.pmod(F.xxhash64(well), F.lit(BUCKETS)).cast("int")


def latest_per_well(typed: DataFrame) -> DataFrame:
    """The row with the greatest (ts, sheet_id, row) of each well."""
    order = F.struct("ts", "sheet_id", "row")
    newest = typed.groupBy("well").agg(F.max_by(F.struct(*STATUS_OUT[1:]), order).alias("r"))
    return newest.select("well", "r.*")


def write_batch(spark: SparkSession, out_dir: str, lineage: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_well", ident("poco")).withColumn("bucket", bucket_of(F.col("_well")))
        tagged.drop("_well").write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/raw/batch_id={batch_id}")
        touched = tagged.filter(F.col("_well").isNotNull()).select(F.col("_well").alias("well"), "bucket").distinct().persist()
        buckets = sorted({r[0] for r in touched.select("bucket").distinct().collect()})
        if not buckets:
            touched.unpersist()
            return
        history = spark.read.parquet(f"{out_dir}/raw").filter(
            (F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)
        ).drop("batch_id", "bucket")
        history = history.join(touched.select(F.col("well").alias("_w")), ident("poco") == F.col("_w"), "left_semi")
        typed = loading.load_levels(history.join(lineage, "sheet_id", "left")).typed
        latest_per_well(typed).write.mode("overwrite").parquet(f"{out_dir}/status/batch_id={batch_id}")
        touched.unpersist()

    return write


def start(spark: SparkSession, source_dir: str, lineage: DataFrame, out_dir: str, checkpoint: str,
          glob: str = "*.parquet", available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over level record files; ``lineage`` is the static sheet-to-upload table."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(source_dir).select("sheet_id", "row", *loading.LEVEL_COLS)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch(spark, out_dir, lineage))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each well's current latest reading with its carried remarks."""
    log = spark.read.parquet(f"{out_dir}/status")
    newest = log.groupBy("well").agg(F.max_by(F.struct(*STATUS_OUT[1:]), F.col("batch_id")).alias("r"))
    return newest.select("well", "r.*")
