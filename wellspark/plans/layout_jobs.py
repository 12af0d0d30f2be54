"""Jobs that recover tables from sheet cells and report on the ingestion.

``Workbooks`` holds the intermediate tables of one folder of uploads (cells,
generic tables, layouts, routes).  What a job reads several times is computed once and
kept as a checkpoint, which Spark deletes when the result is no longer used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.text import fold
from wellspark.operators import ingest, layouts
from wellspark.operators.chemistry import is_summary_measurement
from wellspark.operators.periods import filter_period
from wellspark.plans import inputs
from wellspark.sources.tables import cells as raw_cells
from wellspark.sources.tables import read_table, sheet_lineage, sheets, uploads

RECORD_TABLES = (("pumped", "pumping_log"), ("infiltrated", "infiltration_log"), ("levels", "level_readings"),
                 ("insitu", "field_readings"), ("lab", "lab_results"))


class Workbooks:
    """The sheet-level tables of one folder of uploads, each built once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def stage(self, *names: str) -> None:
        """Compute these tables now: later steps read them many times, with short plans."""
        for name in names:
            setattr(self, name, inputs.once(getattr(self, name)))

    @cached_property
    def cells(self) -> DataFrame:
        return raw_cells(self.spark, self.base_dir)

    @cached_property
    def sheets(self) -> DataFrame:
        return sheets(self.spark, self.base_dir)

    @cached_property
    def uploads(self) -> DataFrame:
        return uploads(self.spark, self.base_dir)

    @cached_property
    def lineage(self) -> DataFrame:
        return sheet_lineage(self.spark, self.base_dir)

    @cached_property
    def table(self) -> DataFrame:
        return layouts.extract_table(self.cells)

    @cached_property
    def pruned(self) -> DataFrame:
        """For jobs that read it several times; ``pruned_once`` for the others."""
        return inputs.once(self.pruned_once)

    @property
    def pruned_once(self) -> DataFrame:
        return layouts.prune_table(self.table)

    @cached_property
    def headers(self) -> DataFrame:
        return layouts.headers_of(self.pruned)

    @cached_property
    def roles(self) -> DataFrame:
        return layouts.resolve_columns(self.headers)

    @cached_property
    def routes(self) -> DataFrame:
        return ingest.route_sheets(self.sheets)

    @cached_property
    def blocks(self) -> DataFrame:
        return layouts.level_blocks(self.cells)

    @cached_property
    def matrix(self) -> DataFrame:
        return layouts.level_matrix(self.cells)

    @cached_property
    def stacked(self) -> DataFrame:
        return layouts.insitu_blocks(self.cells)

    @cached_property
    def visit_rows(self) -> DataFrame:
        return layouts.insitu_rows(self.cells)

    @cached_property
    def crosstab(self) -> DataFrame:
        return layouts.insitu_crosstab(self.cells)

    @cached_property
    def profile(self) -> DataFrame:
        return ingest.sheet_profile(self.sheets, self.cells)

    def cells_named(self, name: str) -> DataFrame:
        """The cells of sheets with this folded name."""
        named = self.sheets.filter(fold("sheet_name") == name)
        return self.cells.join(named.select("sheet_id"), "sheet_id", "left_semi")

    @cached_property
    def named_blocks(self) -> DataFrame:
        """Level blocks of the sheets that are named as level sheets."""
        return layouts.level_blocks(self.cells_named(ingest.LEVEL_SHEET))

    @cached_property
    def matrix_cells(self) -> DataFrame:
        """The cells of the sheets that are named as level sheets or start like a matrix."""
        by_content = self.cells.join(ingest.level_content_sheets(self.cells), "sheet_id", "left_semi")
        other = self.sheets.filter(fold("sheet_name") != ingest.LEVEL_SHEET).select("sheet_id")
        return self.cells_named(ingest.LEVEL_SHEET).unionByName(by_content.join(other, "sheet_id", "left_semi"))

    @cached_property
    def named_matrix(self) -> DataFrame:
        return layouts.level_matrix(self.matrix_cells)

    @cached_property
    def named_stacked(self) -> DataFrame:
        """Stacked blocks of the sheets that are named as in-situ sheets."""
        return inputs.once(layouts.insitu_blocks(self.cells_named(ingest.INSITU_SHEET)))

    @cached_property
    def layout(self) -> DataFrame:
        level_cells = self.cells_named(ingest.LEVEL_SHEET)
        return inputs.once(ingest.detect_layout(
            self.sheets, self.cells, layouts.level_block_sheets(level_cells), layouts.level_matrix_sheets(level_cells),
            self.named_stacked))

    @cached_property
    def data_sheets(self) -> DataFrame:
        """The layout of the sheets that are no charts."""
        return inputs.once(self.layout.join(self.skipped.select("sheet_id"), "sheet_id", "left_anti"))

    def readable(self, *names: str) -> DataFrame:
        """``sheet_id`` of the data sheets with one of these layouts."""
        return self.data_sheets.filter(F.col("layout").isin(*names)).select("sheet_id")

    @cached_property
    def skipped(self) -> DataFrame:
        return ingest.skip_chart_sheets(self.sheets, self.profile, self.layout)

    @cached_property
    def recorded(self) -> DataFrame:
        tables = {name: read_table(self.spark, self.base_dir, table, ["sheet_id"]) for name, table in RECORD_TABLES}
        return ingest.record_sheets(tables)

    def routed(self, datasets: list[str]) -> DataFrame:
        return self.routes.filter(F.col("dataset").isin(datasets)).select("sheet_id")

    @cached_property
    def extracted(self) -> DataFrame:
        """Records read from each sheet by its layout."""

        def per(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("layout", F.lit(name))

        counts = (
            per(self.named_blocks, "level_blocks")
            .unionByName(per(self.named_matrix, "level_matrix"))
            .unionByName(per(self.named_stacked, "insitu_blocks"))
            .unionByName(per(self.table.select("sheet_id", "row").distinct(), "generic"))
        )
        # Sheets that only start like a level matrix are read as one.
        chosen = self.layout.replace("level_content", "level_matrix", "layout")
        return chosen.join(counts, ["sheet_id", "layout"]).select("sheet_id", "rows")

    @cached_property
    def measurement_flags(self) -> DataFrame:
        unrouted = self.routes.filter(~F.col("dataset").isin(ingest.ROUTED)).select("sheet_id")
        headers = self.headers.join(unrouted, "sheet_id", "left_semi")
        return layouts.detect_measurement_tables(headers, layouts.resolve_columns(headers))

    @cached_property
    def measurements(self) -> DataFrame:
        with_cells = self.routed(["measurements"]).join(self.cells.select("sheet_id").distinct(), "sheet_id", "left_semi")
        return ingest.union_measurements(self.visit_rows, self.crosstab, with_cells)

    @cached_property
    def report(self) -> DataFrame:
        return ingest.ingest_report(self.uploads, self.sheets, self.profile, self.recorded, self.layout,
                                    self.skipped, self.extracted)


def extract_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generic table of every sheet as named body cells."""
    return Workbooks(spark, base_dir).table


def prune_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generic tables without blank cells, Unnamed or empty columns."""
    return Workbooks(spark, base_dir).pruned_once


def infer_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of date-named columns parsed day first."""
    return layouts.infer_dates(Workbooks(spark, base_dir).pruned_once)


def infer_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of mostly numeric columns as doubles."""
    return layouts.infer_numbers(Workbooks(spark, base_dir).pruned)


def pick_date_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, the column that best holds dates."""
    return layouts.pick_date_column(Workbooks(spark, base_dir).pruned)


def drop_calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month and year columns made redundant by a date column."""
    pruned = Workbooks(spark, base_dir).pruned
    return layouts.drop_calendar_columns(pruned, layouts.pick_date_column(pruned))


def resolve_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role columns of every generic table."""
    return layouts.resolve_columns(layouts.headers_of(Workbooks(spark, base_dir).pruned_once))


def detect_measurement_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrouted tables that look like detailed in-situ measurement tables."""
    return Workbooks(spark, base_dir).measurement_flags


def extract_level_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-by-side weekly level campaigns as raw records."""
    return Workbooks(spark, base_dir).blocks


def extract_level_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level matrices as raw records per well and date."""
    return Workbooks(spark, base_dir).matrix


def extract_insitu_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked in-situ blocks as readings."""
    return Workbooks(spark, base_dir).stacked


def extract_insitu_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row-per-visit in-situ sheets as readings."""
    return Workbooks(spark, base_dir).visit_rows


def extract_insitu_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-situ crosstabs as readings."""
    return Workbooks(spark, base_dir).crosstab


def extract_lab_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload, the lab results sheet with its header flattened."""
    wb = Workbooks(spark, base_dir)
    return layouts.lab_table(wb.cells, wb.sheets)


def route_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dataset each sheet's name routes it to."""
    return Workbooks(spark, base_dir).routes


def sheet_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled non-blank cells and chart flag per sheet."""
    return Workbooks(spark, base_dir).profile


def detect_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extractor chosen for each sheet held in cells."""
    return Workbooks(spark, base_dir).layout


def skip_chart_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart sheets to skip, with the reason."""
    return Workbooks(spark, base_dir).skipped


def ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and sheet: loaded, skipped or failed, with reason and rows."""
    return Workbooks(spark, base_dir).report


def merge_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records of each routed dataset across sheets and files."""
    wb = Workbooks(spark, base_dir)
    return ingest.merge_datasets(wb.pruned_once, wb.routes, wb.lineage)


def main_file(spark: SparkSession, base_dir: str, recorded: DataFrame) -> str | None:
    """The default preferred file: the earliest upload with volumes or levels."""
    held = recorded.filter(F.col("dataset").isin("pumped", "infiltrated", "levels")).select("sheet_id")
    with_data = sheets(spark, base_dir).join(held, "sheet_id", "left_semi").select("upload_id")
    found = uploads(spark, base_dir).join(with_data, "upload_id", "left_semi").orderBy("uploaded_at", "upload_id")
    row = found.select("file_name").first()
    return row[0] if row else None


def prefer_source(spark: SparkSession, base_dir: str, preferred_file: str | None = None) -> DataFrame:
    """Each dataset from the preferred file when it has one, else from all files."""
    wb = Workbooks(spark, base_dir)
    preferred_file = preferred_file if preferred_file is not None else main_file(spark, base_dir, wb.recorded)
    return ingest.prefer_source(wb.recorded.select("dataset", "sheet_id"), wb.lineage, preferred_file)


def union_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed in-situ readings of every measurement sheet."""
    return Workbooks(spark, base_dir).measurements


def prepare_insitu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide in-situ tables as typed long readings."""
    wb = Workbooks(spark, base_dir)
    return ingest.prepare_insitu(wb.pruned, wb.roles, wb.routed(["insitu"]))


def unpivot_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed in-situ tables as long readings of their mostly numeric columns."""
    wb = Workbooks(spark, base_dir)
    flagged = wb.measurement_flags.filter("is_measurement").select("sheet_id")
    chosen = wb.routed(["measurements"]).unionByName(flagged).distinct()
    return ingest.unpivot_measurements(wb.pruned, wb.roles, chosen)


def detailed_insitu_analysis(spark: SparkSession, base_dir: str, wells=None, parameters=None,
                             period="12m") -> DataFrame:
    """The detailed in-situ view over the measurement sheets held in cells.

    Readings of every measurement sheet (row layout, else crosstab) without
    summary rows, for the chosen wells and parameters (default all) inside the
    period: per reading time, well and parameter, the mean of the numeric
    values, how many readings there were, and how many carried a remark.
    """
    measured = Workbooks(spark, base_dir).measurements.filter(~is_summary_measurement("well"))
    readings = measured
    if wells:
        readings = readings.filter(F.col("well").isin(list(wells)))
    if parameters:
        readings = readings.filter(F.lower(F.col("parameter")).isin([p.lower() for p in parameters]))
    readings = filter_period(readings, period, source=measured)
    return readings.groupBy("ts", "well", "parameter").agg(
        F.avg("value").alias("mean"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.count("status").cast("bigint").alias("remarks"),
    )
