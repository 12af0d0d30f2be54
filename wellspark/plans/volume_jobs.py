"""Volume jobs: typed loads, periods and the pumped and infiltrated reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import month_label
from wellspark.functions.numbers import locale_number
from wellspark.operators.chemistry import is_summary_volume
from wellspark.operators import loading, volumes
from wellspark.operators.history import History, StoredHistory
from wellspark.plans import inputs
from wellspark.plans.writing import write_loaded
from wellspark.sources.tables import read_table, records_with_lineage
from wellspark.streaming import incremental


def load_pumped(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and de-duplicate pumping records; write the table and its quarantine."""
    return write_loaded(spark, inputs.pumped_loaded(spark, base_dir, keep=True), "pumped", out_dir)


def load_infiltrated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and de-duplicate infiltration records keyed by outlet; write both outputs."""
    return write_loaded(spark, inputs.infiltrated_loaded(spark, base_dir, keep=True), "infiltrated", out_dir)


def parse_locale_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pumped-volume text read by the locale number rule."""
    raw = read_table(spark, base_dir, "pumping_log", ["sheet_id", "row", "volume_bombeado"])
    return raw.select("sheet_id", "row", locale_number("volume_bombeado").alias("value"))


def filter_period_job(spark: SparkSession, base_dir: str, period="1m") -> DataFrame:
    """Pumped rows inside a period counted back from the latest reading."""
    return inputs.pumped_history(spark, base_dir).within(period).select("sheet_id", "row", "ts", "well", "volume")


def volume_by_point(spark: SparkSession, base_dir: str, wells=None) -> DataFrame:
    """Pumped volume per reading time and well, all real wells by default."""
    return volumes.volume_by_point(inputs.pumped(spark, base_dir), "well", wells)


def cumulative_volume(spark: SparkSession, base_dir: str, period="1m", wells=None) -> DataFrame:
    """The cumulative pumped line of a period, reported or computed."""
    rows = inputs.pumped_history(spark, base_dir).within(period).select("ts", "well", "volume")
    return volumes.cumulative_volume(inputs.once(rows), "well", wells)


def _report(history: History | StoredHistory, key: str, keys, period) -> DataFrame:
    """A volume report that types only the rows of its period."""
    rows = inputs.once(history.within(period).select("ts", key, "volume"))
    return volumes.volume_report(rows, key, keys, "all", whole=history.spans)


def pumped_report(spark: SparkSession, base_dir: str, wells=None, period="1m", loaded: str | None = None) -> DataFrame:
    """Flagship: pumped volume per time and selected well, beside the cumulative line.

    With the folder of ``append_new_uploads`` as ``loaded``, only its monthly sums and the
    typed rows of the period are read.
    """
    return _report(inputs.pumped_history(spark, base_dir, loaded), "well", wells, period)


def infiltrated_report(spark: SparkSession, base_dir: str, outlets=None, period="1m", loaded: str | None = None) -> DataFrame:
    """Infiltrated volume per time and selected outlet, beside the cumulative line.

    ``loaded`` as for ``pumped_report``.
    """
    return _report(inputs.infiltrated_history(spark, base_dir, loaded), "outlet", outlets, period)


def monthly_volumes(spark: SparkSession, base_dir: str, loaded: str | None = None) -> DataFrame:
    """Pumped and infiltrated volume per month and well or outlet, with its number of readings.

    The month-end table of a remediation system.  ``loaded`` as for ``pumped_report``: the
    sums are then kept up to date by every run and only added up here.
    """
    if loaded:
        sides = [incremental.read_months(spark, loaded, name) for name in ("pumped", "infiltrated")]
    else:
        sides = [volumes.monthly_volumes(inputs.pumped(spark, base_dir), "well"),
                 volumes.monthly_volumes(inputs.infiltrated(spark, base_dir), "outlet")]
    named = [side.select(F.lit(name).alias("dataset"), "month", F.col(key).alias("id"), "volume", "readings", "first_ts", "last_ts")
             for side, (name, key) in zip(sides, incremental.VOLUME_KEYS.items())]
    return named[0].unionByName(named[1])


def cumulative_balance(spark: SparkSession, base_dir: str, period="1m", loaded: str | None = None) -> DataFrame:
    """Cumulative pumped beside cumulative infiltrated volume over a shared period."""
    pumped, infiltrated = [side(spark, base_dir, loaded) for side in (inputs.pumped_history, inputs.infiltrated_history)]
    times = pumped.spans.select("ts").unionByName(infiltrated.spans.select("ts"))
    sides = [(pumped, "well"), (infiltrated, "outlet")]
    rows = [inputs.once(side.within(period, times).select("ts", key, "volume")) for side, key in sides]
    return volumes.cumulative_balance(*rows, "all")


def level_vs_infiltration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean depth to water beside total infiltrated volume per reading time."""
    return volumes.level_vs_infiltration(inputs.level_depths(spark, base_dir), inputs.infiltrated(spark, base_dir))


def pumped_report_wide(spark: SparkSession, base_dir: str, wells: list[str] | None = None, period="1m") -> DataFrame:
    """The report as one column per well, in selection order, plus the cumulative column.

    The default selection is that of ``pumped_report``: the first 12 wells by name.
    """
    history = inputs.pumped_history(spark, base_dir)
    if wells is None:
        wells = [r.well for r in volumes.default_selection(history.spans, "well").collect()]
    long = _report(history, "well", wells, period)
    return volumes.pivot_wide(long, "ts", "series", "volume", list(wells) + [volumes.CUMULATIVE]).select(
        "ts", *[F.col(f"`{w}`") for w in list(wells) + [volumes.CUMULATIVE]]
    )


def approx_active_wells_by_month(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct wells reporting a volume each month.

    Each month keeps a mergeable HLL sketch of well ids (about 0.8% error at
    ``lg_k=14``; counts in the hundreds are exact), so the estimate is built from
    partial sketches and never gathers a month's wells in one place.
    """
    rows = inputs.pumped(spark, base_dir).filter(F.col("volume").isNotNull() & ~is_summary_volume("well"))
    return rows.groupBy(month_label("ts").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("well", lg_k)).cast("bigint").alias("wells")
    )


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records that the five typed loads can't use, per upload, dataset and reason.

    Tells a data team which files carry unusable dates or missing ids before the
    reports are read.  A record repeated in a later file counts for that file too.
    """

    def raw(table: str, columns: list[str]) -> DataFrame:
        return records_with_lineage(spark, base_dir, table, columns)

    infiltration = raw("infiltration_log", loading.INFILTRATED_COLS)
    tagged = {
        "pumped": loading.pumped_columns(raw("pumping_log", loading.PUMPED_COLS)),
        "infiltrated": loading.infiltrated_columns(
            infiltration.join(loading.outlet_by_well(infiltration), "sheet_id", "left")),
        "levels": loading.level_keys(raw("level_readings", loading.LEVEL_COLS)),
        "measurements": loading.field_columns(raw("field_readings", loading.FIELD_COLS)),
        "lab": loading.lab_columns(raw("lab_results", loading.LAB_COLS)),
    }
    counts = [
        records.filter(F.col("reason").isNotNull())
        .groupBy("upload_id", "file_name", F.lit(name).alias("dataset"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
        for name, records in tagged.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def prepare_pumped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed pumped table (date, well, volume, meters) without writing it."""
    return inputs.pumped(spark, base_dir)


def prepare_infiltrated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed infiltrated table keyed by outlet, without writing it."""
    return inputs.infiltrated(spark, base_dir)
