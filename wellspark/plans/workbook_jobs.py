"""Jobs that turn uploaded workbooks into typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators import ingest, layouts, loading, revisions, sheet_records
from wellspark.plans import inputs
from wellspark.plans.layout_jobs import RECORD_TABLES, Workbooks
from wellspark.plans.writing import write_loaded, write_table
from wellspark.session import fresh_dir
from wellspark.sources.tables import read_table, records_with_lineage, spread


def clean_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generic table of every data sheet with typed dates and numbers."""
    wb = Workbooks(spark, base_dir)
    return layouts.clean_table(wb.pruned).join(wb.readable("generic"), "sheet_id", "left_semi")


def ingest_lab_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the laboratory sheet of every workbook and write the results table."""
    wb = Workbooks(spark, base_dir)
    return write_table(spark, sheet_records.lab_rows(layouts.lab_table(wb.cells, wb.sheets)), "lab_workbooks", out_dir)


def resent_file_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that each re-sent file adds, removes or corrects."""
    wb = Workbooks(spark, base_dir)
    of_upload = wb.sheets.select("sheet_id", "upload_id")
    tables = {name: spread(read_table(spark, base_dir, table)).join(of_upload, "sheet_id") for name, table in RECORD_TABLES}
    versions = revisions.file_versions(wb.uploads, wb.sheets)
    return revisions.changed_readings(revisions.version_readings(tables, versions), versions)


def _measurements(wb: Workbooks) -> DataFrame:
    """In-situ readings of sheets held as cells, with the columns of the typed readings."""
    plain = wb.readable("generic").join(wb.routed(["insitu"]), "sheet_id", "left_semi")
    wide = ingest.prepare_insitu(wb.pruned, wb.roles, plain).filter(
        F.col("ts").isNotNull() & F.col("point").isNotNull() & F.col("value").isNotNull())
    stacked = wb.named_stacked.join(wb.readable("insitu_blocks"), "sheet_id", "left_semi")
    no_remark = F.lit(None).cast("string").alias("status")
    columns = ["sheet_id", "row", "ts", "point", "parameter", "value"]
    detailed = wb.measurements.withColumnRenamed("well", "point")
    return (
        detailed.select(*loading.FIELD_OUT)
        .unionByName(stacked.select(*columns, no_remark))
        .unionByName(wide.select(*columns, no_remark))
    )


def ingest_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn every readable upload into the typed tables that the reports read.

    Writes ``pumped``, ``infiltrated``, ``levels``, ``measurements`` and ``lab`` under
    ``out_dir`` (default: a new folder of the session), the first three with their
    quarantine.  Sheets held as cells join the records of their dataset before typing,
    so a record that arrived in both forms is kept once.

    Returns the ingestion report per file and sheet, with the sheet's ``dataset`` and
    ``typed_rows``: how many rows of the written tables came from it.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    wb = Workbooks(spark, base_dir)
    wb.stage("table", "roles", "named_blocks", "named_matrix")

    def records(table: str, columns: list[str], from_cells: DataFrame) -> DataFrame:
        held = records_with_lineage(spark, base_dir, table, columns)
        return held.unionByName(from_cells.join(wb.lineage, "sheet_id"))

    def of(dataset: str) -> DataFrame:
        routed = wb.readable("generic").join(wb.routed([dataset]), "sheet_id", "left_semi")
        return wb.pruned.join(routed, "sheet_id", "left_semi")

    blocks = wb.named_blocks.join(wb.readable("level_blocks"), "sheet_id", "left_semi")
    matrix = wb.named_matrix.join(wb.readable("level_matrix", "level_content"), "sheet_id", "left_semi")
    depths = sheet_records.level_records(blocks).unionByName(sheet_records.level_records(matrix))
    pumped = records("pumping_log", loading.PUMPED_COLS, sheet_records.pumped_records(of("pumped"), wb.roles))
    infiltrated = records("infiltration_log", loading.INFILTRATED_COLS,
                          sheet_records.infiltrated_records(of("infiltrated"), wb.roles))
    levels = loading.load_levels(records("level_readings", loading.LEVEL_COLS, depths), keep=True)
    lab_cells = layouts.lab_table(wb.cells, wb.sheets)

    written = {
        "pumped": write_loaded(spark, loading.load_pumped(pumped, keep=True), "pumped", out_dir),
        "infiltrated": write_loaded(spark, loading.load_infiltrated(infiltrated, keep=True), "infiltrated", out_dir),
        "levels": write_loaded(spark, replace(levels, typed=levels.typed.select(*loading.LEVELS_OUT)), "levels", out_dir),
        "insitu": write_table(
            spark, inputs.field(spark, base_dir).unionByName(_measurements(wb)), "measurements", out_dir),
        "lab": write_table(
            spark, inputs.lab(spark, base_dir).unionByName(sheet_records.lab_rows(lab_cells)), "lab", out_dir),
    }
    typed = ingest.record_sheets(written).withColumnsRenamed({"rows": "typed_rows", "dataset": "typed_as"})
    held = wb.recorded.select("sheet_id", F.col("dataset").alias("held_as"))
    return (
        wb.report.join(wb.routes, "sheet_id", "left").join(held, "sheet_id", "left").join(typed, "sheet_id", "left")
        .withColumn("dataset", F.coalesce("held_as", "typed_as", "dataset"))
        .withColumn("typed_rows", F.when(F.col("sheet_id").isNotNull(), F.coalesce("typed_rows", F.lit(0))).cast("bigint"))
        .drop("held_as", "typed_as")
    )
