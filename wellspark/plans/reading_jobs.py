"""Cell-rule jobs: each applies one reading rule to a whole raw column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import combine_date_time as combine, parse_date_text
from wellspark.functions.notes import note_terms, reading_status, reading_value
from wellspark.functions.numbers import lab_result, locale_number, unit_reading
from wellspark.functions.text import blank_to_null
from wellspark.operators.loading import meter_status, probe_status
from wellspark.operators.overview import normalize_labels as labels
from wellspark.sources.tables import read_table as read_raw, spread


def read_table(spark: SparkSession, base_dir: str, name: str, columns) -> DataFrame:
    return spread(read_raw(spark, base_dir, name, columns))


def split_level_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw NA, NO and FL reading as a numeric depth or a normalised remark."""
    raw = read_table(spark, base_dir, "level_readings", ["sheet_id", "row", "na", "no", "fl"])
    long = raw.select(
        "sheet_id", "row",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("text")) for m in ("na", "no", "fl")])).alias("m"),
    ).select("sheet_id", "row", "m.measure", "m.text")
    return long.select("sheet_id", "row", "measure", reading_value("text").alias("value"), reading_status("text").alias("status"))


def split_instrument_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow-meter and probe readings as a number and a remark."""
    meters = read_table(spark, base_dir, "pumping_log", ["sheet_id", "row", "hidrometro_manha", "hidrometro_tarde"])
    am = meters.select("sheet_id", "row", F.lit("am").alias("reading"),
                       locale_number("hidrometro_manha").alias("value"), meter_status("hidrometro_manha").alias("status"))
    pm = meters.select("sheet_id", "row", F.lit("pm").alias("reading"),
                       locale_number("hidrometro_tarde").alias("value"), meter_status("hidrometro_tarde").alias("status"))
    probes = read_table(spark, base_dir, "field_readings", ["sheet_id", "row", "leitura"])
    pr = probes.select("sheet_id", "row", F.lit("probe").alias("reading"),
                       locale_number("leitura").alias("value"), probe_status("leitura").alias("status"))
    return am.unionByName(pm).unionByName(pr)


def convert_unit_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe readings with units read as numbers, mS converted to µS."""
    raw = read_table(spark, base_dir, "field_readings", ["sheet_id", "row", "leitura"])
    return raw.select("sheet_id", "row", unit_reading("leitura").alias("value"))


def parse_lab_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric part of every lab result beside its trimmed text."""
    raw = read_table(spark, base_dir, "lab_results", ["sheet_id", "row", "resultado"])
    return raw.select("sheet_id", "row", blank_to_null("resultado").alias("result_text"), lab_result("resultado").alias("value"))


def extract_note_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phases, statuses and dry depth of every field note."""
    raw = read_table(spark, base_dir, "level_readings", ["sheet_id", "row", "observacao"])
    return raw.select("sheet_id", "row", note_terms("observacao").alias("t")).select(
        "sheet_id", "row", "t.phases", "t.statuses", "t.depth", "t.phase_text", "t.status_text"
    )


def combine_date_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading date plus the optional time of day, per probe record with a valid date."""
    raw = read_table(spark, base_dir, "field_readings", ["sheet_id", "row", "data", "hora"])
    dated = raw.select("sheet_id", "row", parse_date_text("data").alias("d"), "hora").filter(F.col("d").isNotNull())
    return dated.select("sheet_id", "row", combine(F.col("d"), "hora").alias("ts"))


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching forms of every distinct raw well label of the pumping records."""
    return labels(read_table(spark, base_dir, "pumping_log", ["poco"]))
