"""Records of sheets that are held as cells.

Each function turns one layout into rows with the columns of its record table, so
volumes and levels from workbooks go through the same typed loads, with the same
de-duplication, as sheets that arrive as records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import cell_date
from wellspark.functions.numbers import lab_result
from wellspark.functions.text import blank_to_null
from wellspark.operators import layouts
from wellspark.operators.loading import INFILTRATED_COLS, LAB_OUT, LEVEL_COLS, PUMPED_COLS

# Keys of laboratory columns that hold no result data.
LAB_IGNORED = ["processocomercial", "situacao", "parecerdaamostra", "parecerdeamostra",
               "datadapublicacao", "datadepublicacao"]
LAB_ROLES = [
    ("ts", [["data", "coleta"]]),
    ("parameter", [["param"]]),
    ("result", [["result"]]),
    ("sample_no", [["n", "amostra"]]),
    ("sample_id", [["identificacao", "amostra"], ["amostra"]]),
    ("method", [["metodo"]]),
    ("unit", [["unidad"]]),
    ("cas", [["cas"]]),
]
LAB_NEEDED = ["ts", "parameter", "result"]


def by_role(cells: DataFrame, roles: DataFrame, values: dict[str, tuple[str, Column]]) -> DataFrame:
    """One row per sheet row; ``values`` maps each output column to its role and cell expression."""
    held = cells.join(roles.select("sheet_id", "role", "col"), ["sheet_id", "col"])
    return held.groupBy("sheet_id", "row").agg(
        *[F.max(F.when(F.col("role") == role, value)).alias(name) for name, (role, value) in values.items()]
    )


def having_roles(roles: DataFrame, needed: list[str]) -> DataFrame:
    """``roles`` of the sheets that have a column for every needed role."""
    complete = roles.filter(F.col("role").isin(needed)).groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n"))
    return roles.join(complete.filter(F.col("n") == len(needed)), "sheet_id", "left_semi")


def lab_rows(cells: DataFrame) -> DataFrame:
    """Typed results of laboratory sheets (``layouts.lab_table`` cells); repeated rows stay."""
    headers = layouts.headers_of(cells).filter(~layouts.name_key(F.col("name")).rlike("|".join(LAB_IGNORED)))
    roles = having_roles(layouts.resolve_columns(headers, LAB_ROLES), LAB_NEEDED)
    text = blank_to_null(layouts.cell_text())
    rows = by_role(cells, roles, {
        "ts": ("ts", cell_date("text", "dt")),
        "parameter": ("parameter", text),
        "result_text": ("result", blank_to_null("text")),
        "value": ("result", F.coalesce(F.col("num"), lab_result("text"))),
        "sample_no": ("sample_no", text),
        "sample_id": ("sample_id", F.upper(text)),
        "method": ("method", text),
        "unit": ("unit", text),
        "cas": ("cas", text),
    })
    return rows.filter(F.col("ts").isNotNull() & F.col("parameter").isNotNull()).select(*LAB_OUT)


def number_text(num) -> Column:
    """A number as the sheets write it: no grouping, decimal comma."""
    number = F.col(num)
    decimal = F.regexp_replace(F.format_string("%.15f", number), "0+$", "")
    whole = F.format_string("%d", number.cast("long"))
    return F.when(number == F.floor(number), whole).when(number.isNotNull(), F.translate(decimal, ".", ","))


def sheet_text() -> Column:
    """A cell as record text: text unchanged, numbers with a decimal comma, dates as ISO."""
    return F.coalesce(F.col("text"), number_text("num"), F.date_format("dt", "yyyy-MM-dd HH:mm:ss"))


def pumped_records(pruned: DataFrame, roles: DataFrame) -> DataFrame:
    """Generic tables with a pumped-volume column as pumping records."""
    text = sheet_text()
    return by_role(pruned, having_roles(roles, ["date", "pumped"]), {
        "data": ("date", text), "poco": ("well", text), "hidrometro_manha": ("meter_am", text),
        "hidrometro_tarde": ("meter_pm", text), "volume_bombeado": ("pumped", text),
    }).select("sheet_id", "row", *PUMPED_COLS)


def infiltrated_records(pruned: DataFrame, roles: DataFrame) -> DataFrame:
    """Generic tables with an infiltrated-volume column as infiltration records."""
    text = sheet_text()
    return by_role(pruned, having_roles(roles, ["date", "infiltrated"]), {
        "data": ("date", text), "saida": ("outlet", text), "poco": ("well", text),
        "volume_infiltrado": ("infiltrated", text),
    }).select("sheet_id", "row", *INFILTRATED_COLS)


def level_records(readings: DataFrame) -> DataFrame:
    """Level blocks or matrices as level records, one per well row and campaign."""
    notes = ("status", "note")
    extra = {c: F.col(c) if c in readings.columns else F.lit(None).cast("string") for c in notes}
    return readings.select(
        "sheet_id", "row", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("data"), F.col("well").alias("poco"),
        *[F.coalesce(F.col(f"{m}_text"), number_text(f"{m}_num")).alias(m) for m in ("na", "no", "fl")],
        extra["status"].alias("status"), extra["note"].alias("observacao"),
    ).select("sheet_id", "row", *LEVEL_COLS)
