"""Table recovery from sheet cells.

Input is the ``cells`` table: one row per non-blank cell with ``sheet_id, row,
col`` and exactly one of ``text``, ``num``, ``dt``.  Every extractor works on all
sheets at once with joins, aggregates and windows keyed by ``sheet_id``.

Row windows are only used over one row per sheet row (never per cell); an xlsx
sheet holds at most 1,048,576 rows, so such a group is bounded by the file
format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import cell_date, combine_date_time
from wellspark.functions.numbers import locale_number, looks_table_numeric, table_number, unit_reading
from wellspark.functions.text import fold, trim_ws

CELL = ["text", "num", "dt"]
HEADER_SEARCH_ROWS = 40
TABLE_GAP_ROWS = 10
LEVEL_GAP_ROWS = 5


def cell_text(prefix: str = "") -> Column:
    """A cell as text: its text, a whole number without decimals, a date as ISO."""
    num = F.col(f"{prefix}num")
    as_num = F.when(num == F.floor(num), F.format_string("%d", num.cast("long"))).otherwise(num.cast("string"))
    return F.coalesce(F.col(f"{prefix}text"), as_num, F.date_format(f"{prefix}dt", "yyyy-MM-dd HH:mm:ss"))


def is_blank_cell() -> Column:
    """A cell that is text, empty after trimming white space."""
    return F.col("text").isNotNull() & (trim_ws("text") == "") & F.col("num").isNull() & F.col("dt").isNull()


def stop_rows(cells: DataFrame, start: DataFrame, gap: int) -> DataFrame:
    """Per sheet, the first row after ``start.first`` preceded by ``gap`` or more
    blank rows since the previous non-blank row, counting ``start.base`` as
    non-blank.  ``start`` has ``sheet_id, base, first``; sheets without such a
    row are absent.
    """
    rows = cells.select("sheet_id", "row").distinct().join(start, "sheet_id")
    rows = rows.filter(F.col("row") >= F.col("base"))
    before = F.coalesce(F.lag("row").over(Window.partitionBy("sheet_id").orderBy("row")), F.col("base"))
    after_gap = rows.withColumn("before", before).filter((F.col("row") >= F.col("first")) & (F.col("row") - F.col("before") > gap))
    return after_gap.groupBy("sheet_id").agg(F.min("row").alias("stop"))


def _with_a_row(found: DataFrame, stops: DataFrame) -> DataFrame:
    """``sheet_id`` of the sheets that have one of the ``found`` rows before their stop."""
    first = found.groupBy("sheet_id").agg(F.min("row").alias("row")).join(stops, "sheet_id", "left")
    return first.filter(F.col("stop").isNull() | (F.col("row") < F.col("stop"))).select("sheet_id")


def _suffix_repeats(names: DataFrame, by: list[str]) -> DataFrame:
    """Repeated names within ``by`` get ``_1``, ``_2``... left to right."""
    w = Window.partitionBy(*by, "name").orderBy("col")
    n = F.row_number().over(w) - 1
    return names.withColumn("name", F.when(n == 0, F.col("name")).otherwise(F.concat("name", F.lit("_"), n.cast("string"))))


def extract_table(cells: DataFrame) -> DataFrame:
    """The generic table of each sheet, as named body cells.

    The header is the row of rows 1-40 with the most cells (at least 2), the
    earliest on a tie.  The body stops before the first row preceded by 10 or
    more blank rows, and a table needs 2 columns holding a body value.
    """
    counts = cells.filter(F.col("row") <= HEADER_SEARCH_ROWS).groupBy("sheet_id", "row").agg(F.count(F.lit(1)).alias("n"))
    header = (
        counts.filter(F.col("n") >= 2)
        .groupBy("sheet_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("row").alias("row"))).alias("h"))
        .select("sheet_id", F.col("h.row").alias("header_row"))
    )
    header_cells = cells.join(header, "sheet_id").filter(F.col("row") == F.col("header_row"))
    width = header_cells.groupBy("sheet_id").agg(F.max("col").alias("last_col"))
    grid = width.select("sheet_id", F.explode(F.sequence(F.lit(1), F.col("last_col"))).alias("col"))
    labels = header_cells.select("sheet_id", "col", trim_ws(cell_text()).alias("label"))
    names = grid.join(labels, ["sheet_id", "col"], "left").select(
        "sheet_id", "col", F.when(F.coalesce(F.col("label"), F.lit("")) == "", F.lit("col")).otherwise(F.col("label")).alias("name")
    )
    names = _suffix_repeats(names, ["sheet_id"])

    start = header.select("sheet_id", F.col("header_row").alias("base"), (F.col("header_row") + 1).alias("first"))
    stops = stop_rows(cells, start, TABLE_GAP_ROWS)
    body = (
        cells.join(header, "sheet_id")
        .join(width, "sheet_id")
        .join(stops, "sheet_id", "left")
        .filter(
            (F.col("row") > F.col("header_row"))
            & (F.col("col") <= F.col("last_col"))
            & (F.col("stop").isNull() | (F.col("row") < F.col("stop")))
        )
        .select("sheet_id", "row", "col", *CELL)
    )
    wide_enough = body.groupBy("sheet_id").agg(F.countDistinct("col").alias("ncols")).filter(F.col("ncols") >= 2)
    return (
        body.join(wide_enough.select("sheet_id"), "sheet_id", "left_semi")
        .join(names, ["sheet_id", "col"])
        .select("sheet_id", "row", "col", "name", *CELL)
    )


def prune_table(table: DataFrame) -> DataFrame:
    """Drop blank cells, ``Unnamed:`` columns and empty columns; tidy names."""
    cleaned = table.withColumn("name", trim_ws(F.regexp_replace("name", r"(?U)\s+", " ")))
    kept = cleaned.filter(~is_blank_cell() & ~F.col("name").startswith("Unnamed:"))
    return kept.select("sheet_id", "row", "col", "name", *CELL)


def is_date_name(name: Column) -> Column:
    f = fold(name)
    return f.contains("data") | f.contains("date") | f.contains("timestamp")


def infer_dates(pruned: DataFrame) -> DataFrame:
    """Cells of date-named columns as timestamps (numbers are never dates)."""
    return pruned.filter(is_date_name(F.col("name"))).select(
        "sheet_id", "row", "col", "name", cell_date(F.col("text"), F.col("dt")).alias("ts")
    )


def cell_number(text: Column, num: Column) -> Column:
    """A cell under the table number rule: numbers as they are, numeric text read."""
    return F.coalesce(num, table_number(text))


def looks_numeric(text: Column, num: Column) -> Column:
    return num.isNotNull() | F.coalesce(looks_table_numeric(text), F.lit(False))


def numeric_share(pruned: DataFrame, sample: int) -> DataFrame:
    """Per (sheet, col): the share of numeric-looking cells among its first ``sample`` by row.

    ``row_number() <= sample`` is planned as a window group limit, which keeps
    only the first cells of each column before the shuffle.
    """
    w = Window.partitionBy("sheet_id", "col").orderBy("row")
    first = pruned.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample)
    return first.groupBy("sheet_id", "col").agg(
        F.avg(looks_numeric(F.col("text"), F.col("num")).cast("double")).alias("share")
    )


def numeric_columns(pruned: DataFrame, threshold: float = 0.6, sample: int = 60) -> DataFrame:
    """``sheet_id, col`` of the mostly numeric columns, date columns excepted."""
    candidates = pruned.filter(~is_date_name(F.col("name")))
    return numeric_share(candidates, sample).filter(F.col("share") >= threshold).select("sheet_id", "col")


def infer_numbers(pruned: DataFrame, threshold: float = 0.6, sample: int = 60) -> DataFrame:
    """Cells of mostly numeric columns (date columns excepted) as doubles."""
    values = pruned.join(numeric_columns(pruned, threshold, sample), ["sheet_id", "col"], "left_semi").select(
        "sheet_id", "row", "col", "name", cell_number(F.col("text"), F.col("num")).alias("value")
    )
    has_value = values.groupBy("sheet_id", "col").agg(F.count("value").alias("n")).filter(F.col("n") > 0)
    kept = values.join(has_value.select("sheet_id", "col"), ["sheet_id", "col"], "left_semi")
    return kept.select("sheet_id", "row", "col", "name", "value")


def pick_date_column(pruned: DataFrame, choose: float = 0.5, enough: float = 0.85) -> DataFrame:
    """Per sheet, the column that best holds dates, preferring date-named columns.

    Date-named columns are visited first: the first of them scoring at least
    ``enough`` wins.  Otherwise the best score in visiting order wins, when it
    reaches ``choose``.
    """
    rows = pruned.groupBy("sheet_id").agg(F.countDistinct("row").alias("body_rows"))
    parsed = cell_date(F.col("text"), F.col("dt")).isNotNull()
    scores = (
        pruned.groupBy("sheet_id", "col", "name")
        .agg(F.count_if(parsed).alias("dated"))
        .join(rows, "sheet_id")
        .withColumn("score", F.col("dated") / F.col("body_rows"))
        .withColumn("named", is_date_name(F.col("name")))
    )
    visit = F.struct(F.when(F.col("named"), 0).otherwise(1).alias("group"), F.col("col").alias("col"))
    best = scores.groupBy("sheet_id").agg(
        F.min(F.when(F.col("named") & (F.col("score") >= enough), F.struct(F.col("col"), F.col("name"), F.col("score")))).alias("early"),
        F.max(F.struct(F.col("score"), (-visit["group"]).alias("g"), (-F.col("col")).alias("c"), F.col("col"), F.col("name"))).alias("top"),
    )
    chosen = F.coalesce(
        F.col("early"),
        F.when(F.col("top.score") >= choose, F.struct(F.col("top.col").alias("col"), F.col("top.name").alias("name"), F.col("top.score").alias("score"))),
    )
    return best.select("sheet_id", chosen.alias("c")).filter(F.col("c").isNotNull()).select(
        "sheet_id", "c.col", "c.name", "c.score"
    )


CALENDAR_WORDS = ["mes", "month", "ano", "year"]


def drop_calendar_columns(pruned: DataFrame, chosen: DataFrame) -> DataFrame:
    """Month and year columns of sheets with a chosen date column."""
    names = pruned.select("sheet_id", "col", "name").distinct()
    words = F.split(fold("name"), "[ _/.\\-]+")
    calendar = names.filter(F.arrays_overlap(words, F.array(*[F.lit(w) for w in CALENDAR_WORDS])))
    return calendar.join(chosen.select("sheet_id", F.col("col").alias("date_col")), "sheet_id").filter(
        F.col("col") != F.col("date_col")
    ).select("sheet_id", "col", "name")


def without_calendar_columns(pruned: DataFrame, calendar: DataFrame) -> DataFrame:
    return pruned.join(calendar.select("sheet_id", "col"), ["sheet_id", "col"], "left_anti")


def clean_table(pruned: DataFrame) -> DataFrame:
    """Typed cells of generic tables, without the calendar columns of dated tables.

    Date columns (by name, or chosen by ``pick_date_column``) hold ``ts``, mostly
    numeric columns hold ``num``, and other columns keep what their cells hold.  Cells
    that their column's type can't read are left out.
    """
    chosen = pick_date_column(pruned)
    typed = (
        without_calendar_columns(pruned, drop_calendar_columns(pruned, chosen))
        .join(chosen.select("sheet_id", F.col("col").alias("date_col")), "sheet_id", "left")
        .join(numeric_columns(pruned).withColumn("numeric", F.lit(True)), ["sheet_id", "col"], "left")
    )
    is_date = is_date_name(F.col("name")) | F.coalesce(F.col("col") == F.col("date_col"), F.lit(False))
    kind = F.when(is_date, F.lit("date")).when(F.col("numeric"), F.lit("number")).otherwise(F.lit("as is"))
    typed = typed.withColumn("kind", kind)
    kept = F.col("kind") == "as is"
    return typed.select(
        "sheet_id", "row", "col", "name",
        F.when(kept, F.col("text")).alias("text"),
        F.when(kept, F.col("num")).when(F.col("kind") == "number", cell_number(F.col("text"), F.col("num"))).alias("num"),
        F.when(kept, F.col("dt")).when(F.col("kind") == "date", cell_date(F.col("text"), F.col("dt"))).alias("ts"),
    ).filter(F.coalesce(F.col("text").isNotNull() | F.col("num").isNotNull() | F.col("ts").isNotNull(), F.lit(False)))


# Column roles: each role tries its token lists in order; a list matches a
# column whose key (folded, letters and digits only) contains all its tokens.
ROLE_RULES = [
    ("date", [["data"]]),
    ("well", [["poco"], ["ponto"]]),
    ("outlet", [["saida"], ["poco"], ["ponto"]]),
    ("pumped", [["volume", "bombeado"]]),
    ("infiltrated", [["volume", "infiltrado"]]),
    ("meter_am", [["hidrometro", "manha"]]),
    ("meter_pm", [["hidrometro", "tarde"]]),
    ("parameter", [["param"]]),
    ("result", [["result"]]),
    ("collected", [["data", "coleta"]]),
]


def name_key(c) -> Column:
    return F.regexp_replace(fold(c), "[^a-z0-9]", "")


def resolve_columns(headers: DataFrame, rules=ROLE_RULES) -> DataFrame:
    """Per sheet and role, the leftmost column matching the role's first matching token list.

    ``headers`` has ``sheet_id, col, name``.  Matches are found with one array
    of candidate (role, priority) structs per header, so no join to a rule
    table is needed.
    """
    k = name_key(F.col("name"))
    options = []
    for role, token_lists in rules:
        for priority, tokens in enumerate(token_lists):
            hit = F.lit(True)
            for t in tokens:
                hit = hit & k.contains(t)
            options.append(F.when(hit, F.struct(F.lit(role).alias("role"), F.lit(priority).alias("priority"))))
    matched = headers.select(
        "sheet_id", "col", "name", F.explode(F.filter(F.array(*options), lambda x: x.isNotNull())).alias("m")
    )
    best = matched.groupBy("sheet_id", F.col("m.role").alias("role")).agg(
        F.min(F.struct(F.col("m.priority").alias("p"), F.col("col").alias("col"), F.col("name").alias("name"))).alias("b")
    )
    return best.select("sheet_id", "role", "b.col", "b.name")


def headers_of(pruned: DataFrame) -> DataFrame:
    return pruned.select("sheet_id", "col", "name").distinct()


MEASUREMENT_HINTS = ["na", "ph", "orp", "od", "cond", "temp"]


def detect_measurement_tables(headers: DataFrame, roles: DataFrame) -> DataFrame:
    """Per sheet: a well role, a date role and 2 measurement-like column names."""
    k = name_key(F.col("name"))
    hint = F.lit(False)
    for h in MEASUREMENT_HINTS:
        hint = hint | k.contains(h)
    hints = headers.groupBy("sheet_id").agg(F.count_if(hint).alias("hints"))
    has = roles.groupBy("sheet_id").agg(
        F.max((F.col("role") == "well").cast("int")).alias("w"), F.max((F.col("role") == "date").cast("int")).alias("d")
    )
    return hints.join(has, "sheet_id", "left").select(
        "sheet_id",
        ((F.coalesce("w", F.lit(0)) == 1) & (F.coalesce("d", F.lit(0)) == 1) & (F.col("hints") >= 2)).alias("is_measurement"),
    )


def _at(cells: DataFrame, row: int | None = None, col: int | None = None) -> DataFrame:
    out = cells
    if row is not None:
        out = out.filter(F.col("row") == row)
    if col is not None:
        out = out.filter(F.col("col") == col)
    return out


def _level_blocks(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dated blocks of each sheet, and where its rows stop."""
    starts = _at(cells, row=1).filter(fold("text").isin("id do poco", "poco")).select("sheet_id", F.col("col").alias("block_col"))
    dates = _at(cells, row=1).filter(F.col("dt").isNotNull()).select("sheet_id", (F.col("col") - 1).alias("block_col"), F.col("dt").alias("ts"))
    blocks = starts.join(dates, ["sheet_id", "block_col"])
    sheets = blocks.select("sheet_id").distinct()
    start = sheets.select("sheet_id", F.lit(2).alias("base"), F.lit(3).alias("first"))
    return blocks, stop_rows(cells.join(sheets, "sheet_id", "left_semi"), start, LEVEL_GAP_ROWS)


def level_block_sheets(cells: DataFrame) -> DataFrame:
    """``sheet_id`` of the sheets in which ``level_blocks`` finds a record: a well
    suffices, so no record is put together."""
    blocks, stops = _level_blocks(cells)
    columns = blocks.select("sheet_id", F.col("block_col").alias("col"))
    wells = cells.filter((F.col("row") >= 3) & (trim_ws(cell_text()) != "")).join(columns, ["sheet_id", "col"], "left_semi")
    return _with_a_row(wells, stops)


def level_blocks(cells: DataFrame) -> DataFrame:
    """Side-by-side weekly campaigns: one record per (sheet, block column, row)."""
    blocks, stops = _level_blocks(cells)
    offsets = blocks.select("sheet_id", "block_col", "ts", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("k")).withColumn(
        "col", F.col("block_col") + F.col("k")
    )
    data = (
        cells.filter(F.col("row") >= 3)
        .join(offsets, ["sheet_id", "col"])
        .join(stops, "sheet_id", "left")
        .filter(F.col("stop").isNull() | (F.col("row") < F.col("stop")))
    )

    def part(k: int, field: str) -> Column:
        return F.max(F.when(F.col("k") == k, F.col(field)))

    def remark(k: int) -> Column:
        t = trim_ws(cell_text())
        return F.max(F.when((F.col("k") == k) & ~t.isin("", "-"), t))

    grouped = data.groupBy("sheet_id", "block_col", "row", "ts").agg(
        F.max(F.when(F.col("k") == 0, trim_ws(cell_text()))).alias("well"),
        part(1, "text").alias("na_text"), part(1, "num").alias("na_num"),
        part(2, "text").alias("no_text"), part(2, "num").alias("no_num"),
        part(3, "text").alias("fl_text"), part(3, "num").alias("fl_num"),
        remark(4).alias("status"), remark(5).alias("note"),
    )
    return grouped.filter(F.col("well").isNotNull() & (F.col("well") != "")).select(
        "sheet_id", "block_col", "row", "ts", "well", "na_text", "na_num", "no_text", "no_num",
        "fl_text", "fl_num", "status", "note",
    )


def _measure_of(text: Column) -> Column:
    f = F.regexp_replace(fold(text), r"\s*\(m\)$", "")
    return F.when(f.isin("na", "no", "fl"), f)


def _level_matrix(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dated measure columns of each matrix, and where its rows stop."""
    measures = _at(cells, row=1).select("sheet_id", "col", _measure_of(F.col("text")).alias("measure")).filter(
        F.col("measure").isNotNull()
    )
    dates = _at(cells, row=2).filter(F.col("dt").isNotNull()).select("sheet_id", "col", F.col("dt").alias("date"))
    header = measures.join(dates, ["sheet_id", "col"], "full")
    w = Window.partitionBy("sheet_id").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    header = header.withColumn("ts", F.last("date", ignorenulls=True).over(w)).filter(
        F.col("measure").isNotNull() & F.col("ts").isNotNull()
    ).select("sheet_id", "col", "measure", "ts")
    sheets = header.select("sheet_id").distinct()
    start = sheets.select("sheet_id", F.lit(2).alias("base"), F.lit(3).alias("first"))
    return header, stop_rows(cells.join(sheets, "sheet_id", "left_semi"), start, LEVEL_GAP_ROWS)


def level_matrix_sheets(cells: DataFrame) -> DataFrame:
    """``sheet_id`` of the sheets in which ``level_matrix`` finds a record."""
    header, stops = _level_matrix(cells)
    wells = _at(cells, col=1).filter((F.col("row") >= 3) & (trim_ws(cell_text()) != ""))
    return _with_a_row(wells.join(header, "sheet_id", "left_semi"), stops)


def level_matrix(cells: DataFrame) -> DataFrame:
    """Level matrices: one record per well row and campaign date, blank readings kept."""
    header, stops = _level_matrix(cells)
    sheets = header.select("sheet_id").distinct()
    wells = (
        _at(cells, col=1).filter(F.col("row") >= 3)
        .join(sheets, "sheet_id", "left_semi")
        .join(stops, "sheet_id", "left")
        .filter(F.col("stop").isNull() | (F.col("row") < F.col("stop")))
        .select("sheet_id", "row", trim_ws(cell_text()).alias("well"))
        .filter(F.col("well") != "")
    )
    records = wells.join(header.select("sheet_id", "ts").distinct(), "sheet_id")
    readings = cells.filter(F.col("row") >= 3).join(header, ["sheet_id", "col"]).select(
        "sheet_id", "row", "ts", "measure", "col", "text", "num"
    )
    latest = readings.groupBy("sheet_id", "row", "ts").agg(
        *[
            F.max_by(F.struct("text", "num"), F.when(F.col("measure") == m, F.col("col"))).alias(m)
            for m in ("na", "no", "fl")
        ]
    )
    out = records.join(latest, ["sheet_id", "row", "ts"], "left")
    return out.select(
        "sheet_id", "row", "ts", "well",
        F.col("na.text").alias("na_text"), F.col("na.num").alias("na_num"),
        F.col("no.text").alias("no_text"), F.col("no.num").alias("no_num"),
        F.col("fl.text").alias("fl_text"), F.col("fl.num").alias("fl_num"),
    )


def insitu_blocks(cells: DataFrame) -> DataFrame:
    """Stacked in-situ blocks: one reading per point, date and named column."""
    c2 = _at(cells, col=2).select("sheet_id", "row", F.col("text").alias("b_text"), F.col("dt").alias("b_dt"))
    c3 = _at(cells, col=3).select("sheet_id", "row", F.col("text").alias("c_text"))
    rows = cells.select("sheet_id", "row").distinct().join(c2, ["sheet_id", "row"], "left").join(c3, ["sheet_id", "row"], "left")
    fb, fc = fold("b_text"), fold("c_text")
    opens_point = F.coalesce((fb == "data") & (trim_ws("c_text") != ""), F.lit(False))
    names_row = F.coalesce(fc == "ph", F.lit(False))
    saida = F.coalesce(fc.contains("saida"), F.lit(False))
    kind = (
        F.when(opens_point, F.lit("point"))
        .when(names_row, F.lit("names"))
        .when(saida, F.lit("saida"))
        .otherwise(F.lit("other"))
    )
    rows = rows.withColumn("kind", kind).withColumn(
        "point_here",
        F.when(F.col("kind") == "point", F.upper(trim_ws("c_text"))).when(F.col("kind") == "saida", F.lit("SAIDA")),
    )
    upto = Window.partitionBy("sheet_id").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        rows.withColumn("block", F.sum(F.col("point_here").isNotNull().cast("int")).over(upto))
        .withColumn("point", F.last("point_here", ignorenulls=True).over(upto))
        .withColumn("date", F.last("b_dt", ignorenulls=True).over(upto))
    )
    in_block = Window.partitionBy("sheet_id", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("names_row", F.last(F.when(F.col("kind") == "names", F.col("row")), ignorenulls=True).over(in_block))
    names = cells.filter((F.col("col") >= 3) & F.col("text").isNotNull()).select(
        "sheet_id", F.col("row").alias("names_row"), "col", trim_ws("text").alias("parameter")
    ).filter(F.col("parameter") != "")
    readers = rows.filter(
        (F.col("kind") == "other") & F.col("date").isNotNull() & F.col("point").isNotNull() & F.col("names_row").isNotNull()
    ).select("sheet_id", "row", "names_row", F.col("date").alias("ts"), "point")
    values = cells.join(readers, ["sheet_id", "row"]).join(names, ["sheet_id", "names_row", "col"]).select(
        "sheet_id", "row", "col", "ts", "point", "parameter", F.coalesce(F.col("num"), unit_reading(F.col("text"))).alias("value")
    )
    return values.filter(F.col("value").isNotNull())


def _probe(text: Column, num: Column) -> tuple[Column, Column]:
    t = trim_ws(text)
    value = F.coalesce(num, locale_number(text))
    status = F.when(value.isNotNull() | t.isNull() | (t == ""), F.lit(None)).otherwise(t)
    return value, status


def insitu_rows(cells: DataFrame) -> DataFrame:
    """One-row-per-visit sheets: one reading per well, visit time and parameter column."""
    top = cells.filter((F.col("row") <= 6) & F.col("text").isNotNull()).select("sheet_id", "row", "col", "text")
    f = fold("text")
    header = (
        top.groupBy("sheet_id", "row")
        .agg(F.max(f.contains("po").cast("int")).alias("p"), F.max(f.contains("data").cast("int")).alias("d"))
        .filter((F.col("p") == 1) & (F.col("d") == 1))
        .groupBy("sheet_id")
        .agg(F.min("row").alias("header_row"))
    )
    hcells = top.join(header, "sheet_id").filter(F.col("row") == F.col("header_row")).select(
        "sheet_id", "header_row", "col", "text"
    )
    roles = hcells.groupBy("sheet_id", "header_row").agg(
        F.min(F.when(fold("text").contains("po"), F.col("col"))).alias("well_col"),
        F.min(F.when(fold("text").contains("data"), F.col("col"))).alias("date_col"),
        F.min(F.when(fold("text").contains("hora"), F.col("col"))).alias("time_col"),
    )
    params = hcells.join(roles, ["sheet_id", "header_row"]).filter(
        (F.col("col") != F.col("well_col")) & (F.col("col") != F.col("date_col"))
        & (F.col("time_col").isNull() | (F.col("col") != F.col("time_col")))
    ).select("sheet_id", "col", trim_ws("text").alias("parameter"))
    body = cells.join(roles, "sheet_id").filter(F.col("row") > F.col("header_row"))
    visits = body.groupBy("sheet_id", "row").agg(
        F.max(F.when(F.col("col") == F.col("well_col"), F.upper(trim_ws(cell_text())))).alias("well"),
        F.max(F.when(F.col("col") == F.col("date_col"), cell_date(F.col("text"), F.col("dt")))).alias("date"),
        F.max(F.when(F.col("col") == F.col("time_col"), cell_text())).alias("time"),
    )
    visits = visits.select(
        "sheet_id", "row", F.when(F.col("well") != "", F.col("well")).alias("well"),
        combine_date_time(F.col("date"), F.col("time")).alias("ts"),
    ).filter(F.col("well").isNotNull() & F.col("ts").isNotNull())
    grid = visits.join(params, "sheet_id")
    readings = grid.join(cells.select("sheet_id", "row", "col", "text", "num"), ["sheet_id", "row", "col"], "left")
    value, status = _probe(F.col("text"), F.col("num"))
    return readings.select("sheet_id", "row", "ts", "well", "parameter", value.alias("value"), status.alias("status"))


def insitu_crosstab(cells: DataFrame) -> DataFrame:
    """Crosstabs: dates on row 1, parameters on row 2, wells down column A."""
    a1 = _at(cells, 1, 1).filter(fold("text").contains("data")).select("sheet_id")
    a2 = _at(cells, 2, 1).filter(fold("text").contains("po") | fold("text").contains("id")).select("sheet_id")
    big = cells.filter((F.col("row") >= 3) & (F.col("col") >= 3)).select("sheet_id").distinct()
    sheets = a1.join(a2, "sheet_id").join(big, "sheet_id")
    dates = _at(cells, row=1).filter(F.col("col") >= 2).select("sheet_id", "col", cell_date(F.col("text"), F.col("dt")).alias("ts"))
    params = _at(cells, row=2).filter((F.col("col") >= 2) & F.col("text").isNotNull()).select(
        "sheet_id", "col", trim_ws("text").alias("parameter")
    ).filter(F.col("parameter") != "")
    columns = dates.filter(F.col("ts").isNotNull()).join(params, ["sheet_id", "col"]).join(sheets, "sheet_id", "left_semi")
    wells = _at(cells, col=1).filter(F.col("row") >= 3).join(sheets, "sheet_id", "left_semi").select(
        "sheet_id", "row", F.upper(trim_ws(cell_text())).alias("well")
    ).filter(F.col("well") != "")
    grid = wells.join(columns, "sheet_id")
    readings = grid.join(cells.select("sheet_id", "row", "col", "text", "num"), ["sheet_id", "row", "col"], "left")
    value, status = _probe(F.col("text"), F.col("num"))
    return readings.select("sheet_id", "row", "col", "ts", "well", "parameter", value.alias("value"), status.alias("status"))


def lab_table(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per upload, the laboratory results sheet with its two-row header flattened."""
    with_cells = sheets.join(cells.select("sheet_id").distinct(), "sheet_id", "left_semi")
    f = fold("sheet_name")
    ranked = with_cells.select(
        "upload_id", "sheet_id",
        F.struct(
            F.when(f.contains("resultado") & f.contains("ensaio"), 0).when(~f.contains("sumario"), 1).alias("p"),
            F.col("sheet_idx").alias("i"), F.col("sheet_id").alias("sheet_id"),
        ).alias("rank"),
    ).filter(F.col("rank.p").isNotNull())
    chosen = ranked.groupBy("upload_id").agg(F.min("rank").alias("r")).select("upload_id", F.col("r.sheet_id").alias("sheet_id"))
    head = cells.filter(F.col("row") <= 2).join(chosen, "sheet_id").select("sheet_id", "row", "col", trim_ws(cell_text()).alias("t"))
    names = head.groupBy("sheet_id", "col").agg(
        F.max(F.when((F.col("row") == 2) & (F.col("t") != ""), F.col("t"))).alias("r2"),
        F.max(F.when((F.col("row") == 1) & (F.col("t") != ""), F.col("t"))).alias("r1"),
    ).select("sheet_id", "col", F.coalesce("r2", "r1").alias("name")).filter(F.col("name").isNotNull())
    names = _suffix_repeats(names, ["sheet_id"])
    body = cells.filter(F.col("row") > 2).join(chosen, "sheet_id").join(names, ["sheet_id", "col"])
    return body.select("upload_id", "sheet_id", "row", "col", "name", *CELL)
