"""Typed loads of the five record tables.

Each loader takes the raw record table joined to its sheet and upload lineage
(``sources.tables.records_with_lineage``) and returns a ``Loaded`` pair: the typed
table and the quarantine of records set aside, with a reason.

Volume and level sheets are often re-sent, so their records are de-duplicated
on the raw text of every data column (nulls equal): one record survives per
distinct content, the copy from the earliest upload, then smallest ``sheet_id``,
then ``row``.  The choice is one ``min`` over a struct, which Spark aggregates
map-side before the shuffle, so a record repeated across thousands of files
costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import combine_date_time, parse_date_text
from wellspark.functions.notes import NOT_MEASURED, note_terms, phase_of, reading_status_of, reading_value_of
from wellspark.functions.numbers import lab_result, locale_number, unit_reading
from wellspark.functions.text import blank_to_null, collapse_ws, fold, ident, trim_ws
from wellspark.operators.carry import carry_remarks

PUMPED_COLS = ["data", "poco", "hidrometro_manha", "hidrometro_tarde", "volume_bombeado"]
INFILTRATED_COLS = ["data", "saida", "poco", "volume_infiltrado"]
LEVEL_COLS = ["data", "poco", "na", "no", "fl", "status", "observacao"]
FIELD_COLS = ["data", "hora", "ponto", "parametro", "leitura"]
LAB_COLS = ["n_amostra", "amostra_id", "data_coleta", "parametro", "resultado", "unidade", "metodo", "cas"]

LINEAGE = ["upload_id", "uploaded_at", "file_name", "sheet_name"]


@dataclass
class Loaded:
    """A typed table and the records set aside while loading it."""

    typed: DataFrame
    quarantine: DataFrame
    kept: DataFrame | None = None

    def release(self) -> None:
        """Free the rows kept for both tables, once they are written."""
        if self.kept is not None:
            self.kept.unpersist()


def dedupe_records(records: DataFrame, data_cols: list[str], parsed: dict | None = None, lineage=LINEAGE) -> DataFrame:
    """One row per distinct raw record, keeping its preferred copy's lineage.

    The preferred copy (earliest upload, then smallest ``sheet_id``, then ``row``)
    is one ``min`` over a struct that carries the copy's ``lineage``, aggregated
    map-side.  Adds ``copies``: how many raw records the kept one stands for.

    ``parsed`` maps output names to expressions of the data columns (such as the
    parsed date).  They are evaluated after the shuffle, once per distinct record:
    filters on them stay above the generated columns, and would parse every text
    again below them.
    """
    order = ["uploaded_at", "sheet_id", "row", *[c for c in lineage if c != "uploaded_at"]]
    kept = records.groupBy(*data_cols).agg(F.min(F.struct(*order)).alias("_keep"), F.count(F.lit(1)).alias("copies"))
    if parsed:
        kept = kept.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in parsed.items()]))))
    return kept.select(*[F.col(f"_keep.{c}") for c in ["sheet_id", "row", *lineage]], *data_cols, *(parsed or {}), "copies")


def _split(df: DataFrame, reason: F.Column, typed_cols: list, raw_cols: list[str], keep: bool = False) -> Loaded:
    """Split typed rows from the quarantine.

    With ``keep`` the tagged table is persisted (memory and disk): both outputs
    share one parse, and the validity filter cannot be pushed below the
    parsing into the scan, where it would parse every value a second time.
    """
    tagged = df.withColumn("_reason", reason)
    if keep:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    typed = tagged.filter(F.col("_reason").isNull()).select(*typed_cols)
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(
        "sheet_id", "row", F.col("_reason").alias("reason"), *raw_cols
    )
    return Loaded(typed, quarantine, tagged if keep else None)


def meter_status(c, value=None) -> F.Column:
    """Remark of a flow-meter reading: null for a number, not measured when blank.

    ``value`` is the column of its number, if that was read before.
    """
    t = trim_ws(c)
    return (
        F.when((locale_number(c) if value is None else F.col(value)).isNotNull(), F.lit(None))
        .when(t.isNull() | (t == ""), F.lit(NOT_MEASURED))
        .otherwise(t)
    )


def probe_status(c) -> F.Column:
    """Remark of a probe reading: null for a number or a blank."""
    t = trim_ws(c)
    return F.when(locale_number(c).isNotNull() | t.isNull() | (t == ""), F.lit(None)).otherwise(t)


PUMPED_OUT = ["sheet_id", "row", "file_name", "sheet_name", "ts", "well", "volume",
              "meter_am_val", "meter_am_status", "meter_pm_val", "meter_pm_status"]


def _dated(records: DataFrame, date_text: str) -> DataFrame:
    """Records with their date as ``ts``, unless they have it already."""
    return records if "ts" in records.columns else records.select("*", parse_date_text(date_text).alias("ts"))


def _reason(id_column: str, missing: str) -> F.Column:
    """Why a record is set aside, or null."""
    return F.when(F.col("ts").isNull(), F.lit("invalid_date")).when(F.col(id_column).isNull(), F.lit(missing))


def pumped_columns(records: DataFrame) -> DataFrame:
    """Raw records with their typed pumped columns and the quarantine ``reason``."""
    return _dated(records, "data").select(
        "*",
        ident("poco").alias("well"),
        locale_number("volume_bombeado").alias("volume"),
        locale_number("hidrometro_manha").alias("meter_am_val"),
        locale_number("hidrometro_tarde").alias("meter_pm_val"),
    ).withColumns({
        "meter_am_status": meter_status("hidrometro_manha", "meter_am_val"),
        "meter_pm_status": meter_status("hidrometro_tarde", "meter_pm_val"),
        "reason": _reason("well", "missing_well"),
    })


def load_pumped(records: DataFrame, keep: bool = False) -> Loaded:
    """Pumped volumes: ts, well, volume and the two flow-meter readings.

    ``keep`` persists the tagged rows, for callers that use both outputs.
    """
    typed = pumped_columns(dedupe_records(records, PUMPED_COLS, {"ts": parse_date_text("data")}))
    return _split(typed, F.col("reason"), PUMPED_OUT, PUMPED_COLS, keep)


def outlet_by_well(records: DataFrame) -> DataFrame:
    """``sheet_id, _by_well``: sheets whose ``saida`` is blank in every record."""
    return records.groupBy("sheet_id").agg(F.bool_and(ident("saida").isNull()).alias("_by_well"))


def infiltrated_columns(records: DataFrame) -> DataFrame:
    """Raw records with their outlet, volume and quarantine ``reason``.

    ``records`` has the ``_by_well`` flag of ``outlet_by_well``.
    """
    return _dated(records, "data").select(
        "*",
        F.when(F.col("_by_well"), ident("poco")).otherwise(ident("saida")).alias("outlet"),
        locale_number("volume_infiltrado").alias("volume"),
    ).withColumn("reason", _reason("outlet", "missing_outlet"))


def with_read_date(records: DataFrame) -> DataFrame:
    """Raw records with their parsed ``data`` as ``read_date``, for filters and bounds.

    A filter on a parsed column moves below it, and a sum takes it apart; both then
    parse each text once for every use.  An exploded column is left where it is.
    """
    return records.withColumn("_parsed", parse_date_text("data")).select("*", F.explode(F.array("_parsed")).alias("read_date")).drop("_parsed")


def id_spans(records: DataFrame, id_text: str, name: str) -> DataFrame:
    """Each id's first and last reading as rows of (``name``, ``ts``), from raw records.

    De-duplication changes neither, so none is needed.
    """
    dated = with_read_date(records.select(id_text, "data"))
    ends = dated.groupBy(id_text).agg(F.min("read_date").alias("first"), F.max("read_date").alias("last"))
    ends = ends.filter("first IS NOT NULL").select(ident(id_text).alias(name), F.explode(F.array("first", "last")).alias("ts"))
    return ends.filter(F.col(name).isNotNull())


def outlet_spans(records: DataFrame, well_sheets: DataFrame) -> DataFrame:
    """``id_spans`` of outlets.

    What a record without ``saida`` means depends on the sheet of its preferred copy, so
    those records, usually few, are loaded.
    """
    named = ident("saida").isNotNull()
    rest = load_infiltrated(records.filter(~named), well_sheets).typed
    return id_spans(records.filter(named), "saida", "outlet").unionByName(rest.select("outlet", "ts"))


def load_infiltrated(records: DataFrame, well_sheets: DataFrame | None = None, keep: bool = False) -> Loaded:
    """Infiltrated volumes keyed by outlet.

    The outlet is ``saida``; only in a sheet whose ``saida`` is blank in every
    record does the injection well (``poco``) take its place.  ``well_sheets``
    (default: computed from ``records``) gives that flag per sheet.
    """
    well_sheets = well_sheets if well_sheets is not None else outlet_by_well(records)
    kept = dedupe_records(records, INFILTRATED_COLS, {"ts": parse_date_text("data")}).join(well_sheets, "sheet_id", "left")
    return _split(infiltrated_columns(kept), F.col("reason"), INFILTRATED_OUT, INFILTRATED_COLS, keep)


def split_level_columns(df: DataFrame) -> DataFrame:
    """Add ``{na,no,fl}_val`` and ``{na,no,fl}_remark`` from the raw readings.

    Each reading is trimmed once into its own column, and folded into another unless it
    is a number; the value and remark are read from those columns.
    """
    measures = ("na", "no", "fl")
    staged = df.select("*", *[trim_ws(m).alias(f"_t_{m}") for m in measures])
    staged = staged.select("*", *[reading_value_of(F.col(f"_t_{m}")).alias(f"{m}_val") for m in measures])
    staged = staged.select("*", *[F.when(F.col(f"{m}_val").isNull(), fold(m)).alias(f"_f_{m}") for m in measures])
    staged = staged.select(
        "*", *[reading_status_of(F.col(f"_t_{m}"), F.col(f"_f_{m}"), F.col(f"{m}_val")).alias(f"{m}_remark") for m in measures]
    )
    return staged.drop(*[f"_t_{m}" for m in measures], *[f"_f_{m}" for m in measures])


def note_columns(df: DataFrame) -> DataFrame:
    """Add ``obs_phase``, ``obs_status`` and ``obs_depth`` from the note, each
    falling back separately to the same term of the ``status`` column."""
    df = df.withColumn("_note", note_terms("observacao")).withColumn("_st", note_terms("status"))
    return (
        df.withColumn("obs_phase", F.coalesce("_note.phase_text", "_st.phase_text"))
        .withColumn("obs_status", F.coalesce("_note.status_text", "_st.status_text"))
        .withColumn("obs_depth", F.coalesce("_note.depth", "_st.depth"))
        .drop("_note", "_st")
    )


def free_phase(df: DataFrame) -> DataFrame:
    """``fl_phase``: the phase of the carried FL remark, else of the notes, unless
    a numeric oil depth or thickness exists."""
    phase = F.coalesce(phase_of("fl_status"), F.col("obs_phase"))
    return df.withColumn("fl_phase", F.when(F.col("no_val").isNull() & F.col("fl_val").isNull(), phase))


def dry_depth(df: DataFrame) -> DataFrame:
    """``dry_depth``: the note's depth (or null) when its whole status is dry, else the
    depth written in a dry water-depth cell."""
    # Only a cell that mentions a dry well can list the dry status, and no number does.
    mentions_dry = F.when(F.col("na_val").isNull(), fold("na").contains("seco"))
    df = df.withColumn("_na", F.when(mentions_dry, note_terms("na")))
    from_na = F.when(F.array_contains("_na.statuses", "Seco"), F.col("_na.depth"))
    dry = F.when(fold("obs_status") == "seco", F.col("obs_depth")).otherwise(from_na)
    return df.withColumn("dry_depth", dry).drop("_na")


def level_keys(records: DataFrame) -> DataFrame:
    """Raw level records with their time, well and quarantine ``reason``."""
    keyed = _dated(records, "data").select("*", ident("poco").alias("well"))
    return keyed.withColumn("reason", _reason("well", "missing_well"))


def level_columns(records: DataFrame) -> DataFrame:
    """What a level record says by itself: values, remarks, note terms and dry depth."""
    return dry_depth(note_columns(split_level_columns(records)))


def carried_remarks(records: DataFrame) -> DataFrame:
    """Level records with the remarks carried along their well."""
    return carry_remarks(
        records, "well",
        ["na_remark", "no_remark", "fl_remark"],
        ["na_status", "no_status", "fl_status"],
        ["na_val", "no_val", "fl_val"],
    )


def carried_levels(records: DataFrame) -> DataFrame:
    """Level records with the remarks carried along their well, and the phase these give."""
    return free_phase(carried_remarks(records))


def level_records(records: DataFrame) -> DataFrame:
    """One row per distinct level record with what it says by itself and its ``reason``.

    Carrying remarks reads these rows twice: store them first if there are many.
    """
    kept = dedupe_records(records, LEVEL_COLS, {"ts": parse_date_text("data")}, lineage=[]).drop("copies")
    return level_columns(level_keys(kept))


def load_levels(records: DataFrame, keep: bool = False) -> Loaded:
    """Weekly levels: values, carried remarks, phase, note status and dry depth."""
    tagged = level_records(records)
    if keep:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    typed = carried_levels(tagged.filter(F.col("reason").isNull()).drop("reason"))
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("sheet_id", "row", "reason", *LEVEL_COLS)
    return Loaded(typed, quarantine, tagged if keep else None)


# A level record before remarks are carried along its well.
LEVEL_RECORD = ["sheet_id", "row", "ts", "well", "na_val", "na_remark", "no_val", "no_remark", "fl_val", "fl_remark",
                "obs_phase", "obs_status", "dry_depth"]
INFILTRATED_OUT = ["sheet_id", "row", "file_name", "sheet_name", "ts", "outlet", "volume"]
LEVELS_OUT = ["sheet_id", "row", "ts", "well", "na_val", "na_status", "no_val", "no_status",
              "fl_val", "fl_status", "fl_phase", "obs_status", "dry_depth"]
FIELD_OUT = ["sheet_id", "row", "ts", "point", "parameter", "value", "status"]
LAB_OUT = ["sheet_id", "row", "ts", "parameter", "result_text", "value", "sample_no", "sample_id", "method", "unit", "cas"]


def field_columns(records: DataFrame) -> DataFrame:
    """Raw probe records with their typed columns and the quarantine ``reason``.

    The date is parsed into its own column first, so combining it with the
    time of day reads that column instead of parsing again.
    """
    return (
        records.withColumn("_date", parse_date_text("data"))
        .select(
            "*",
            combine_date_time(F.col("_date"), "hora").alias("ts"),
            ident("ponto").alias("point"),
            collapse_ws("parametro").alias("parameter"),
            unit_reading("leitura").alias("value"),
        )
        .drop("_date")
        .withColumn("status", F.when(F.col("value").isNull(), blank_to_null("leitura")))
        .withColumn("reason", _reason("point", "missing_point"))
    )


def load_field_readings(records: DataFrame, keep: bool = False) -> Loaded:
    """Probe readings as long measurements; repeated records are all kept."""
    return _split(field_columns(records), F.col("reason"), FIELD_OUT, FIELD_COLS, keep)


def lab_columns(records: DataFrame) -> DataFrame:
    """Raw laboratory records with their typed columns and the quarantine ``reason``."""
    return records.select(
        "*",
        parse_date_text("data_coleta").alias("ts"),
        trim_ws("parametro").alias("parameter"),
        blank_to_null("resultado").alias("result_text"),
        lab_result("resultado").alias("value"),
        trim_ws("n_amostra").alias("sample_no"),
        F.upper(trim_ws("amostra_id")).alias("sample_id"),
        blank_to_null("metodo").alias("method"),
        blank_to_null("unidade").alias("unit"),
        blank_to_null("cas").alias("cas_number"),
    ).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("invalid_date"))
        .when(F.col("parameter").isNull() | (F.col("parameter") == ""), F.lit("missing_parameter")),
    )


def load_lab_results(records: DataFrame, keep: bool = False) -> Loaded:
    """Laboratory results with the numeric value beside the raw text."""
    out = [F.col("cas_number").alias("cas") if c == "cas" else c for c in LAB_OUT]
    return _split(lab_columns(records), F.col("reason"), out, LAB_COLS, keep)
