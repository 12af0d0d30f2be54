"""Merge newly arrived uploads into the typed pumped, infiltrated and level tables.

Each run takes the uploads after the last committed one, in
``(uploaded_at, upload_id)`` order, and for every dataset:

* types each raw record by the load rules and tags it with a content key (a
  SHA-256 of its raw text, nulls included);
* counts as duplicates the valid records whose content came before, in a committed
  run or in an earlier copy of the same run.  A copy that was set aside counts
  too: as in the load jobs, the first copy decides what becomes of a record;
* writes the typed rows of new records to ``<dataset>/run=<id>``, the invalid
  records to ``<dataset>_quarantine/run=<id>``, and the counts per upload to
  ``_stats/run=<id>``;
* for the volume datasets, writes each well's or outlet's sums per month to
  ``<dataset>_months/run=<id>``.  No record is stored twice, so the sums of all runs add up.

Records are partitioned by the month of their reading.  Copies have the same date, so
a run looks for earlier copies only in the months it brings, and a report over a
period reads only the months it covers.

Only after all writes succeed does the run write its commit marker
``_commits/run=<id>`` holding the new watermark.  Readers see committed runs
only, so a failed run leaves nothing visible and a rerun starts from the last
commit.  Any split of the uploads into runs gives the load jobs' tables.

Level remarks are carried along a well when the table is read: a late reading
changes the remarks of the well's later ones, whichever run brought them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import epoch_micros, month_label, parse_date_text
from wellspark.operators import loading, volumes
from wellspark.operators.history import StoredHistory
from wellspark.sources.tables import broadcast_few, read_table, sheet_lineage

DATASETS = {
    "pumped": ("pumping_log", loading.PUMPED_COLS),
    "infiltrated": ("infiltration_log", loading.INFILTRATED_COLS),
    "levels": ("level_readings", loading.LEVEL_COLS),
}
# The watermark is kept in microseconds since 1970: text formats cut times to milliseconds.
MARKER = "run_id string, last_uploaded_micros bigint, last_upload_id bigint"
# What a row of a volume dataset belongs to.
VOLUME_KEYS = {"pumped": "well", "infiltrated": "outlet"}
_KINDS = {"sheet_id": "bigint", "row": "int", "upload_id": "bigint", "ts": "timestamp_ntz", "volume": "double", "dry_depth": "double"}
STATS = ["upload_id", "dataset", "read", "added", "duplicates", "quarantined"]


def content_key(cols: list[str]) -> F.Column:
    """A key equal for records equal in every raw column (nulls equal)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def committed_runs(spark: SparkSession, out_dir: str) -> list[dict]:
    """The commit markers of finished runs (a handful of rows, one per run).

    Only a missing folder means that nothing was loaded yet; other errors are raised.
    """
    try:
        marks = spark.read.schema(MARKER).json(f"{out_dir}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in marks.collect()]


def _paths(out_dir: str, folder: str, runs: list[dict]) -> list[str]:
    return [f"{out_dir}/{folder}/run={r['run_id']}" for r in runs]


def _columns(folder: str) -> list[str]:
    """The stored columns of a dataset or its quarantine."""
    dataset = folder.removesuffix("_quarantine")
    if folder != dataset:
        return ["sheet_id", "row", "upload_id", "reason", *DATASETS[dataset][1], "record_key", "month"]
    out = {"pumped": loading.PUMPED_OUT, "infiltrated": loading.INFILTRATED_OUT, "levels": loading.LEVEL_RECORD}[dataset]
    return [*out, "record_key", "month"]


def _kind(column: str) -> str:
    return "double" if column.endswith("_val") else _KINDS.get(column, "string")


def _write_run(by_month: DataFrame, out_dir: str, folder: str, run_id: str) -> None:
    """One folder per month, each with as few files as its size allows (see ``_by_month``)."""
    rows = by_month.select(*[F.col(c).cast(_kind(c)).alias(c) for c in _columns(folder)])
    rows.write.partitionBy("month").parquet(f"{out_dir}/{folder}/run={run_id}")


def _by_month(dated: DataFrame) -> DataFrame:
    """Records dealt by the month of their reading.

    They move as raw text: typed columns and content keys take more room and are added after.
    """
    return dated.withColumn("month", month_label("ts")).hint("rebalance", F.col("month"))


def _read_runs(spark: SparkSession, out_dir: str, folder: str, runs: list[dict]) -> DataFrame:
    """The rows of some runs; the schema is given, as a run without rows has no file."""
    schema = ", ".join(f"{c} {_kind(c)}" for c in _columns(folder))
    rows = spark.read.schema(schema).option("basePath", f"{out_dir}/{folder}").parquet(*_paths(out_dir, folder, runs))
    return rows.select(*_columns(folder))


def _tagged(dataset: str, records: DataFrame) -> DataFrame:
    """Records with the load rules' quarantine ``reason`` and what it is judged by."""
    rules = {"pumped": loading.pumped_columns, "infiltrated": loading.infiltrated_columns, "levels": loading.level_keys}
    return rules[dataset](records)


def _typed(dataset: str, records: DataFrame) -> DataFrame:
    """Valid tagged records with the columns to store."""
    return loading.level_columns(records) if dataset == "levels" else records


def _contents(records: DataFrame, cols: list[str], of_sheet: list[str]) -> DataFrame:
    """One row per distinct content with its parsed ``ts``, its ``_first`` and its ``_kept`` copy.

    Uploads are counted in their own order; of copies with equal upload times, the load
    jobs keep the one of the smallest sheet.  ``of_sheet`` names further columns of a copy.
    """
    contents = records.groupBy(*cols).agg(
        F.min(F.struct("uploaded_at", "upload_id", "sheet_id", "row", *of_sheet)).alias("_first"),
        F.min(F.struct("uploaded_at", "sheet_id", "row", "upload_id", *of_sheet)).alias("_kept"),
        F.count(F.lit(1)).alias("copies"),
    )
    # Tied to ``copies``, the date is parsed once per content, after the shuffle.
    return contents.withColumn("ts", F.when(F.col("copies") > 0, parse_date_text("data"))).drop("copies")


def _count(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias(name))


def _stored_keys(spark: SparkSession, out_dir: str, dataset: str, runs: list[dict], raw: DataFrame) -> DataFrame:
    """Content keys of earlier runs that ``raw`` records can repeat: those of their months."""
    dates = loading.with_read_date(raw.select("data").distinct())
    months = [r.month for r in dates.select(month_label("read_date").alias("month")).distinct().collect()]  # bounded by the calendar
    same_month = F.col("month").isNull() | F.col("month").isin([m for m in months if m])
    typed, aside = [_read_runs(spark, out_dir, folder, runs) for folder in (dataset, f"{dataset}_quarantine")]
    return typed.filter(same_month).select("record_key").unionByName(aside.filter(same_month).select("record_key"))


def _new_uploads(spark: SparkSession, base_dir: str, runs: list[dict], until=None) -> DataFrame:
    uploads = read_table(spark, base_dir, "uploads", ["upload_id", "uploaded_at"])
    if runs:
        last = max((r["last_uploaded_micros"], r["last_upload_id"]) for r in runs)
        after = F.struct(epoch_micros("uploaded_at"), "upload_id") > F.struct(*[F.lit(x).cast("bigint") for x in last])
        uploads = uploads.filter(after)
    if until is not None:
        uploads = uploads.filter(F.col("uploaded_at") <= F.lit(until).cast("timestamp_ntz"))
    return uploads


def append_new_uploads(spark: SparkSession, base_dir: str, out_dir: str, until=None) -> DataFrame:
    """Run once: merge the uploads after the last commit (up to ``until``); return this run's counts."""
    runs = committed_runs(spark, out_dir)
    new = _new_uploads(spark, base_dir, runs, until).persist()
    bound = new.agg(F.max(F.struct(epoch_micros("uploaded_at").alias("micros"), "upload_id")).alias("m")).first()["m"]
    if bound is None:
        new.unpersist()
        return spark.createDataFrame([], "upload_id bigint, dataset string, read bigint, added bigint, duplicates bigint, quarantined bigint")
    run_id = uuid.uuid4().hex
    lineage = sheet_lineage(spark, base_dir).join(new.select("upload_id"), "upload_id", "left_semi")
    lineage = broadcast_few(lineage, lineage)
    for dataset, (table, cols) in DATASETS.items():
        raw = read_table(spark, base_dir, table, ["sheet_id", "row", *cols])
        of_sheet = ["_by_well"] if dataset == "infiltrated" else []
        copies = lineage
        if of_sheet:
            copies = broadcast_few(lineage.join(loading.outlet_by_well(raw), "sheet_id", "left"), lineage)
        records = raw.join(copies, "sheet_id")
        # Only one row per content is shuffled and kept, not every copy.
        contents = _contents(records, cols, of_sheet)
        if runs:
            stored = _stored_keys(spark, out_dir, dataset, runs, raw.join(lineage, "sheet_id", "left_semi"))
            contents = contents.withColumn("record_key", content_key(cols)).join(stored, "record_key", "left_anti").drop("record_key")
        contents = contents.persist()
        kept = contents.select("_kept.*", *cols, "ts").join(lineage.select("sheet_id", "file_name", "sheet_name"), "sheet_id")
        typed = _typed(dataset, _tagged(dataset, _by_month(kept)).filter("reason IS NULL"))
        _write_run(typed.withColumn("record_key", content_key(cols)), out_dir, dataset, run_id)
        added = _count(_tagged(dataset, contents.select("_first.*", *cols, "ts")).filter("reason IS NULL"), "added")
        aside = _by_month(_tagged(dataset, records).filter("reason IS NOT NULL"))
        _write_run(aside.withColumn("record_key", content_key(cols)), out_dir, f"{dataset}_quarantine", run_id)
        written = [{"run_id": run_id}]
        if dataset in VOLUME_KEYS:
            sums = volumes.monthly_volumes(_read_runs(spark, out_dir, dataset, written), VOLUME_KEYS[dataset])
            sums.write.parquet(f"{out_dir}/{dataset}_months/run={run_id}")
        quarantined = _count(_read_runs(spark, out_dir, f"{dataset}_quarantine", written), "quarantined")
        stats = _count(records, "read").join(added, "upload_id", "left").join(quarantined, "upload_id", "left")
        stats = stats.fillna(0, ["added", "quarantined"]).withColumn("duplicates", F.expr("read - added - quarantined"))
        stats.write.mode("overwrite").parquet(f"{out_dir}/_stats/run={run_id}/dataset={dataset}")
        contents.unpersist()
    marker = spark.createDataFrame([(run_id, bound["micros"], bound["upload_id"])], MARKER)
    marker.coalesce(1).write.mode("overwrite").json(f"{out_dir}/_commits/run={run_id}")
    new.unpersist()
    return spark.read.parquet(f"{out_dir}/_stats/run={run_id}").select(*STATS)


def run_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per upload and dataset over every committed run."""
    runs = committed_runs(spark, out_dir)
    paths = _paths(out_dir, "_stats", runs)
    return spark.read.option("basePath", f"{out_dir}/_stats").parquet(*paths).select(*STATS)


def read_typed(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """The typed table of a dataset as of the last committed run."""
    typed = _read_runs(spark, out_dir, dataset, committed_runs(spark, out_dir)).drop("record_key", "month")
    return loading.carried_levels(typed).select(*loading.LEVELS_OUT) if dataset == "levels" else typed


def read_months(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """Volumes per month and well or outlet as of the last committed run."""
    runs = spark.read.parquet(*_paths(out_dir, f"{dataset}_months", committed_runs(spark, out_dir)))
    return volumes.add_months(runs, VOLUME_KEYS[dataset])


def volume_history(spark: SparkSession, out_dir: str, dataset: str) -> StoredHistory:
    """A volume dataset for reports over a period: they read the months they cover."""
    rows = _read_runs(spark, out_dir, dataset, committed_runs(spark, out_dir)).drop("record_key")
    key = VOLUME_KEYS[dataset]
    ends = read_months(spark, out_dir, dataset).select(key, F.explode(F.array("first_ts", "last_ts")).alias("ts"))
    return StoredHistory(rows, ends)
