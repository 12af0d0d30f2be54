"""Sheet routing, layout choice, chart skipping, merging and the ingestion report.

All decisions are per-sheet aggregates over ``sheets`` and ``cells`` joined back
by key, so thousands of differently shaped sheets go through one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import fold, trim_ws
from wellspark.operators import layouts

SAMPLE_ROWS = 120
SAMPLE_COLS = 40
SPARSE_CHART_CELLS = 40
LEVEL_SHEET = "na semanal"
INSITU_SHEET = "in situ"
# Words that do not tell a chart sheet's subject.
CHART_NOISE_WORDS = ["grafico", "chart", "dashboard", "resumo", "capa", "volume"]
ROUTED = ["levels", "measurements", "insitu", "pumped", "infiltrated"]


def dataset_of(name: Column) -> Column:
    """The dataset a sheet name routes to, else the trimmed name."""
    f = fold(name)
    return (
        F.when(f.contains("na semanal"), F.lit("levels"))
        .when((f.contains("in situ") & f.contains("aprofund")) | f.contains("analise in situ"), F.lit("measurements"))
        .when(f.contains("in situ") | f.contains("insitu"), F.lit("insitu"))
        .when(f.contains("bombeado"), F.lit("pumped"))
        .when(f.contains("infiltrado"), F.lit("infiltrated"))
        .otherwise(trim_ws(name))
    )


def route_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", dataset_of(F.col("sheet_name")).alias("dataset"))


def sheet_profile(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sheet: non-blank cells in the top-left sample area, and the chart flag."""
    sampled = cells.filter((F.col("row") <= SAMPLE_ROWS) & (F.col("col") <= SAMPLE_COLS)).groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("sampled_cells")
    )
    return sheets.select("sheet_id", "has_charts").join(sampled, "sheet_id", "left").select(
        "sheet_id", F.coalesce("sampled_cells", F.lit(0)).cast("bigint").alias("sampled_cells"), "has_charts"
    )


def level_content_sheets(cells: DataFrame) -> DataFrame:
    """Sheets whose first rows look like a level matrix: a well label in A1,
    NA, NO and FL labels in B1:J1 and a date in B2:J2."""
    head = cells.filter((F.col("row") <= 2) & (F.col("col") <= 10))
    f = fold("text")
    top = F.col("row") == 1
    within = (F.col("col") >= 2) & (F.col("col") <= 10)
    flags = head.groupBy("sheet_id").agg(
        F.max((top & (F.col("col") == 1) & (f.contains("poco") | f.contains("ponto"))).cast("int")).alias("a1"),
        F.max((top & within & f.startswith("na")).cast("int")).alias("na"),
        F.max((top & within & f.startswith("no")).cast("int")).alias("no"),
        F.max((top & within & f.startswith("fl")).cast("int")).alias("fl"),
        F.max(((F.col("row") == 2) & within & F.col("dt").isNotNull()).cast("int")).alias("d"),
    )
    ok = (F.col("a1") == 1) & (F.col("na") == 1) & (F.col("no") == 1) & (F.col("fl") == 1) & (F.col("d") == 1)
    return flags.filter(F.coalesce(ok, F.lit(False))).select("sheet_id")


def has(df: DataFrame, flag: str) -> DataFrame:
    """``sheet_id`` of the sheets present in ``df``, flagged true."""
    return df.select("sheet_id").distinct().withColumn(flag, F.lit(True))


def detect_layout(sheets: DataFrame, cells: DataFrame, blocks: DataFrame, matrix: DataFrame, insitu: DataFrame) -> DataFrame:
    """Per sheet with cells, the extractor that reads it."""
    with_cells = sheets.join(cells.select("sheet_id").distinct(), "sheet_id", "left_semi")
    content = level_content_sheets(cells).withColumn("content", F.lit(True))
    df = (
        with_cells.select("sheet_id", fold("sheet_name").alias("f"))
        .join(has(blocks, "b"), "sheet_id", "left")
        .join(has(matrix, "m"), "sheet_id", "left")
        .join(has(insitu, "i"), "sheet_id", "left")
        .join(content, "sheet_id", "left")
    )
    layout = (
        F.when(F.col("f") == LEVEL_SHEET,
               F.when(F.col("b"), F.lit("level_blocks")).when(F.col("m"), F.lit("level_matrix")))
        .when(F.col("f") == INSITU_SHEET, F.when(F.col("i"), F.lit("insitu_blocks")).otherwise(F.lit("generic")))
        .when(F.coalesce(F.col("content"), F.lit(False)), F.lit("level_content"))
        .otherwise(F.lit("generic"))
    )
    return df.select("sheet_id", layout.alias("layout"))


def chart_subject(name: Column) -> Column:
    f = F.regexp_replace(fold(name), r"[^a-z0-9\s]", " ")
    words = "|".join(CHART_NOISE_WORDS)
    f = F.regexp_replace(f, rf"\b({words})\b", " ")
    return trim_ws(F.regexp_replace(f, r"\s+", " "))


def is_chart_named(name: Column) -> Column:
    f = fold(name)
    return f.contains("grafico") | f.contains("chart")


def skip_chart_sheets(sheets: DataFrame, profile: DataFrame, layout: DataFrame) -> DataFrame:
    """Sheets to skip as charts, with the reason."""
    named = sheets.select(
        "sheet_id", "upload_id", fold("sheet_name").alias("f"),
        is_chart_named(F.col("sheet_name")).alias("chart_named"), chart_subject(F.col("sheet_name")).alias("subject"),
    )
    data_subjects = named.filter(~F.col("chart_named") & (F.col("subject") != "")).select(
        "upload_id", "subject"
    ).distinct().withColumn("sibling", F.lit(True))
    candidates = (
        named.join(layout, "sheet_id")
        .join(profile, "sheet_id")
        .filter(~F.col("f").isin(LEVEL_SHEET, INSITU_SHEET) & (F.col("layout") != "level_content"))
        .join(data_subjects, ["upload_id", "subject"], "left")
    )
    reason = (
        F.when(F.col("chart_named") & F.coalesce(F.col("sibling"), F.lit(False)) & (F.col("subject") != ""), F.lit("chart_with_sibling"))
        .when(F.col("has_charts") & (F.col("sampled_cells") < SPARSE_CHART_CELLS), F.lit("sparse_chart"))
    )
    return candidates.select("sheet_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def record_sheets(tables: dict[str, DataFrame]) -> DataFrame:
    """``dataset, sheet_id, rows`` of the sheets held in the record tables."""
    parts = [df.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_report(uploads: DataFrame, sheets: DataFrame, profile: DataFrame, recorded: DataFrame,
                  layout: DataFrame, skipped: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per file and sheet: loaded, skipped or failed, with reason and rows.

    ``recorded`` has ``sheet_id, rows`` of record-table sheets; ``layout`` has a
    row for every sheet with cells; ``extracted`` has ``sheet_id, rows`` read
    from cells by the sheet's layout.
    """
    base = (
        sheets.join(uploads.select("upload_id", "file_name"), "upload_id", "left")
        .join(profile.drop("has_charts"), "sheet_id", "left")
        .join(recorded.groupBy("sheet_id").agg(F.sum("rows").alias("rec_rows")), "sheet_id", "left")
        .join(layout.withColumn("in_cells", F.lit(True)), "sheet_id", "left")
        .join(skipped.withColumnRenamed("reason", "skip_reason"), "sheet_id", "left")
        .join(extracted.withColumnRenamed("rows", "ext_rows"), "sheet_id", "left")
    )
    f = fold("sheet_name")
    in_cells = F.coalesce(F.col("in_cells"), F.lit(False))
    nothing = F.coalesce(F.col("ext_rows"), F.lit(0)) == 0
    reason = (
        F.when(F.col("rec_rows").isNotNull(), F.lit(None))
        .when(~in_cells, F.lit("no_table"))
        .when(F.col("skip_reason").isNotNull(), F.col("skip_reason"))
        .when((f == LEVEL_SHEET) & F.col("layout").isNull(), F.lit("bad_level_layout"))
        .when((f == INSITU_SHEET) & nothing, F.lit("bad_insitu_layout"))
        .when(nothing, F.lit("no_table"))
    )
    rows = F.when(F.col("rec_rows").isNotNull(), F.col("rec_rows")).when(reason.isNull(), F.col("ext_rows")).otherwise(F.lit(0))
    per_sheet = base.select(
        "upload_id", "sheet_id", "file_name", "sheet_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("skipped")).alias("outcome"),
        reason.alias("reason"), "has_charts",
        F.coalesce("sampled_cells", F.lit(0)).cast("bigint").alias("sampled_cells"),
        rows.cast("bigint").alias("rows"),
    )

    def file_error(df: DataFrame, why: str) -> DataFrame:
        return df.select(
            "upload_id", F.lit(None).cast("bigint").alias("sheet_id"), "file_name",
            F.lit(None).cast("string").alias("sheet_name"), F.lit("error").alias("outcome"), F.lit(why).alias("reason"),
            F.lit(None).cast("boolean").alias("has_charts"), F.lit(None).cast("bigint").alias("sampled_cells"),
            F.lit(None).cast("bigint").alias("rows"),
        )

    unreadable = uploads.join(sheets.select("upload_id"), "upload_id", "left_anti")
    empty = per_sheet.groupBy("upload_id", "file_name").agg(
        F.max((F.col("outcome") == "loaded").cast("int")).alias("any_loaded")
    ).filter(F.col("any_loaded") == 0)
    return per_sheet.unionByName(file_error(unreadable, "unreadable_file")).unionByName(file_error(empty, "no_table"))


def record_signature(pruned: DataFrame) -> DataFrame:
    """Per body row: the sorted (name, text, num, dt) pairs that define its content."""
    return pruned.groupBy("sheet_id", "row").agg(
        F.array_sort(F.collect_list(F.struct("name", "text", "num", "dt"))).alias("signature")
    )


def merge_datasets(pruned: DataFrame, routes: DataFrame, lineage: DataFrame) -> DataFrame:
    """One row per distinct record of each dataset: its preferred copy and copy count.

    A record's content is the sorted list of its (column name, value) pairs,
    collected per body row (a row is bounded by the sheet's columns).  Copies
    are then grouped by (dataset, content) with partial aggregation.
    """
    sig = record_signature(pruned).join(routes, "sheet_id").join(lineage.select("sheet_id", "uploaded_at"), "sheet_id", "left")
    merged = sig.groupBy("dataset", "signature").agg(
        F.min(F.struct("uploaded_at", "sheet_id", "row")).alias("keep"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    return merged.select("dataset", "keep.sheet_id", "keep.row", "copies")


def prefer_source(datasets: DataFrame, lineage: DataFrame, preferred_file: str | None) -> DataFrame:
    """Per dataset, the sheets of the preferred file when it has any, else all sheets."""
    tagged = datasets.join(lineage.select("sheet_id", "file_name"), "sheet_id", "left").withColumn(
        "is_preferred", F.coalesce(F.col("file_name") == F.lit(preferred_file), F.lit(False))
    )
    has = tagged.groupBy("dataset").agg(F.max(F.col("is_preferred").cast("int")).alias("has_preferred"))
    out = tagged.join(has, "dataset").filter((F.col("has_preferred") == 0) | F.col("is_preferred"))
    return out.select("dataset", "sheet_id", (F.col("has_preferred") == 1).alias("from_preferred")).distinct()


def union_measurements(rows_layout: DataFrame, crosstab: DataFrame, measurement_sheets: DataFrame) -> DataFrame:
    """Detailed in-situ readings of measurement sheets: row layout, else crosstab."""
    r = rows_layout.join(measurement_sheets, "sheet_id", "left_semi").withColumn("layout", F.lit("rows"))
    c = crosstab.join(measurement_sheets, "sheet_id", "left_semi").join(
        r.select("sheet_id").distinct(), "sheet_id", "left_anti"
    ).withColumn("layout", F.lit("crosstab"))
    cols = ["sheet_id", "row", "ts", "well", "parameter", "value", "status", "layout"]
    out = r.select(*cols).unionByName(c.select(*cols))
    return out.filter(F.col("well").isNotNull() & F.col("ts").isNotNull()).withColumn("well", F.upper(trim_ws("well")))


def rows_by_column(pruned: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per sheet row: ``at`` maps its columns to their cells; ``date`` and ``well``
    are the cells of these roles.

    A row is bounded by its sheet's columns, so any cell of it is looked up without a join.
    """
    at_role = lambda role: F.min(F.when(F.col("role") == role, F.col("col"))).alias(f"{role}_col")
    role_columns = roles.groupBy("sheet_id").agg(at_role("date"), at_role("well"))
    cell = F.struct("col", F.struct(*layouts.CELL).alias("cell"))
    rows = pruned.groupBy("sheet_id", "row").agg(F.map_from_entries(F.collect_list(cell)).alias("at"))
    at = F.col("at")
    return rows.join(role_columns, "sheet_id", "left").withColumns({"date": at[F.col("date_col")], "well": at[F.col("well_col")]})


def columns_to_melt(pruned: DataFrame, roles: DataFrame) -> DataFrame:
    """``sheet_id, col, name`` of the columns without a date or well role."""
    taken = roles.filter(F.col("role").isin("date", "well")).select("sheet_id", "col")
    return layouts.headers_of(pruned).join(taken, ["sheet_id", "col"], "left_anti")


def _melted(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``rows`` once for each of their sheet's ``columns``, as ``melt``, with its cell."""
    per_sheet = columns.groupBy("sheet_id").agg(F.collect_list(F.struct("col", "name")).alias("melts"))
    each = rows.join(per_sheet, "sheet_id").withColumn("melt", F.explode("melts"))
    return each.withColumn("cell", F.col("at")[F.col("melt.col")])


def prepare_insitu(pruned: DataFrame, roles: DataFrame, insitu_sheets: DataFrame) -> DataFrame:
    """Wide in-situ tables as long readings: every non-role column forced to a number."""
    p = pruned.join(insitu_sheets, "sheet_id", "left_semi")
    columns = columns_to_melt(p, roles).filter(~layouts.name_key(F.col("name")).contains("hora"))
    rows = rows_by_column(p, roles).select(
        "sheet_id", "row", "at",
        layouts.cell_date(F.col("date.text"), F.col("date.dt")).alias("ts"),
        F.when(F.col("well_col").isNotNull(), F.upper(trim_ws(layouts.cell_text("well.")))).otherwise(F.lit("GERAL")).alias("point"),
    )
    return _melted(rows, columns).select(
        "sheet_id", "row", "ts", "point", F.col("melt.name").alias("parameter"),
        layouts.cell_number(F.col("cell.text"), F.col("cell.num")).alias("value"),
    )


LONG_VALUE_KEYS = ["valor", "value", "resultado", "medicao", "medida", "dados"]


def unpivot_measurements(pruned: DataFrame, roles: DataFrame, sheets: DataFrame, threshold: float = 0.4,
                         sample: int = 30) -> DataFrame:
    """Detailed in-situ tables as long readings, melting only mostly numeric columns.

    A table that names its parameters in one column and their values in another is long
    already: its value column is the only one to melt.
    """
    p = pruned.join(sheets, "sheet_id", "left_semi")
    key = layouts.name_key(F.col("name"))
    long = layouts.headers_of(p).groupBy("sheet_id").agg(
        F.min(F.when(key.contains("param"), F.col("col"))).alias("param_col"),
        F.min(F.when(key.isin(*LONG_VALUE_KEYS), F.col("col"))).alias("value_col"),
    ).filter("param_col != value_col")

    wide = p.join(long.select("sheet_id"), "sheet_id", "left_anti").filter((key != "hora") & ~fold("name").startswith("obs"))
    columns = columns_to_melt(wide, roles)
    numeric = layouts.numeric_share(wide, sample).filter(F.col("share") >= threshold)
    columns = columns.join(numeric, ["sheet_id", "col"], "left_semi").select("sheet_id", "col", "name")
    columns = columns.unionByName(long.select("sheet_id", F.col("value_col").alias("col"), F.lit(None).cast("string").alias("name")))

    rows = rows_by_column(p, roles).select(
        "sheet_id", "row", "at",
        layouts.cell_date(F.col("date.text"), F.col("date.dt")).alias("ts"),
        F.upper(trim_ws(layouts.cell_text("well."))).alias("point"),
    ).filter(F.col("ts").isNotNull())
    named = rows.join(long, "sheet_id", "left").withColumn("named", F.col("at")[F.col("param_col")])
    parameter = F.when(F.col("param_col").isNotNull(), trim_ws(layouts.cell_text("named."))).otherwise(F.col("melt.name"))
    return _melted(named, columns).select(
        "sheet_id", "row", "ts", "point", parameter.alias("parameter"),
        layouts.cell_number(F.col("cell.text"), F.col("cell.num")).alias("value"),
    )
