"""What a re-sent file changes against its previous version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.operators import loading

SAME = 1e-9  # relative difference that counts as no change
READING = ["dataset", "ts", "id", "measure"]
ADDED_UP = ["pumped", "infiltrated"]


def file_versions(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """``upload_id, previous_upload_id, next_upload_id`` of files sent more than once.

    Versions are the uploads with sheets under one file name, by arrival.
    """
    in_order = Window.partitionBy("file_name").orderBy("uploaded_at", "upload_id")
    readable = uploads.join(sheets.select("upload_id"), "upload_id", "left_semi").filter(F.col("file_name").isNotNull())
    return readable.select(
        "upload_id",
        F.lag("upload_id").over(in_order).alias("previous_upload_id"),
        F.lead("upload_id").over(in_order).alias("next_upload_id"),
    ).filter(F.col("previous_upload_id").isNotNull() | F.col("next_upload_id").isNotNull())


def _distinct_records(records: DataFrame, versions: DataFrame) -> DataFrame:
    """The different records of each version, wherever in the file they are."""
    content = records.drop("sheet_id", "row")
    return content.join(versions.select("upload_id"), "upload_id", "left_semi").distinct()


def version_readings(tables: dict[str, DataFrame], versions: DataFrame) -> DataFrame:
    """Non-null readings of every version as ``upload_id``, ``READING`` and ``value``.

    ``tables`` maps ``pumped``, ``infiltrated``, ``levels``, ``insitu`` and ``lab`` to
    their raw records with ``sheet_id``, ``row`` and ``upload_id``.
    """
    infiltration = tables["infiltrated"]
    flagged = infiltration.join(loading.outlet_by_well(infiltration), "sheet_id", "left")
    levels = loading.level_keys(_distinct_records(tables["levels"], versions)).filter(F.col("reason").isNull())
    depths = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_val").alias("value")) for m in ("na", "no", "fl")
    ])).alias("depth")
    typed = {
        "pumped": (loading.pumped_columns(_distinct_records(tables["pumped"], versions)), "well", F.lit("volume")),
        "infiltrated": (loading.infiltrated_columns(_distinct_records(flagged, versions)), "outlet", F.lit("volume")),
        "levels": (
            loading.split_level_columns(levels).select("upload_id", "ts", "well", "reason", depths)
            .select("*", "depth.measure", "depth.value").withColumnRenamed("value", "volume"),
            "well", F.col("measure"),
        ),
        "insitu": (
            loading.field_columns(_distinct_records(tables["insitu"], versions)).withColumnRenamed("value", "volume"),
            "point", F.col("parameter"),
        ),
        "lab": (
            loading.lab_columns(_distinct_records(tables["lab"], versions)).withColumnRenamed("value", "volume"),
            "sample_id", F.col("parameter"),
        ),
    }
    parts = [
        records.filter(F.col("reason").isNull() & F.col("volume").isNotNull()).select(
            "upload_id", F.lit(name).alias("dataset"), "ts", F.col(id_column).alias("id"), measure.alias("measure"),
            F.col("volume").alias("value"))
        for name, (records, id_column, measure) in typed.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def changed_readings(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings that a version adds, removes or changes against the one before it.

    Every version's values are summed or averaged once, then handed to the comparison
    with its previous and with its next version, so no reading is joined to another.
    """
    value = F.when(F.col("dataset").isin(ADDED_UP), F.sum("value")).otherwise(F.avg("value"))
    values = readings.groupBy("upload_id", *READING).agg(value.alias("value")).join(versions, "upload_id")
    nothing = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("upload_id").alias("newer"), F.col("previous_upload_id").alias("older"),
                 nothing.alias("old_value"), F.col("value").alias("new_value")),
        F.struct(F.col("next_upload_id").alias("newer"), F.col("upload_id").alias("older"),
                 F.col("value").alias("old_value"), nothing.alias("new_value")),
    )
    compared = (
        values.select(*READING, F.explode(sides).alias("side"))
        .filter(F.col("side.newer").isNotNull() & F.col("side.older").isNotNull())
        .groupBy(F.col("side.newer").alias("upload_id"), F.col("side.older").alias("previous_upload_id"), *READING)
        .agg(F.max("side.old_value").alias("old_value"), F.max("side.new_value").alias("new_value"))
    )
    old, new = F.col("old_value"), F.col("new_value")
    change = (
        F.when(old.isNull(), F.lit("added"))
        .when(new.isNull(), F.lit("removed"))
        .when(F.abs(new - old) > SAME * F.greatest(F.abs(old), F.abs(new)), F.lit("changed"))
    )
    return compared.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "upload_id", "previous_upload_id", *READING, "change", "old_value", "new_value"
    )
