"""Water depth beside the volume pumped since the well's previous depth reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.operators.carry import neighbours


def until_next_reading(readings: DataFrame, volumes: DataFrame) -> DataFrame:
    """``well, ts, pumped``: the volume pumped up to each reading since the one before.

    ``volumes`` has ``well, ts, volume``.  Each volume belongs to the well's first
    reading at or after it.  That reading is looked up among the same day's, else in a
    table of each day's first reading, so a busy well is spread over its days.
    """
    events = volumes.select("well", "ts", "volume", F.lit(None).cast("timestamp_ntz").alias("reading")).unionByName(
        readings.select("well", "ts", F.lit(None).cast("double").alias("volume"), F.col("ts").alias("reading"))
    ).withColumn("day", F.to_date("ts"))
    # from the end of the day back to a row, rows of the same time included
    rest_of_day = Window.partitionBy("well", "day").orderBy(F.col("ts").desc())
    later_days = Window.partitionBy("well").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("well", "day").agg(F.min("reading").alias("first")).select(
        "well", "day", F.min("first").over(later_days).alias("later")
    )
    return (
        events.withColumn("same_day", F.min("reading").over(rest_of_day))
        .filter(F.col("volume").isNotNull())
        .join(days, ["well", "day"])
        .groupBy("well", F.coalesce("same_day", "later").alias("ts"))
        .agg(F.sum("volume").alias("pumped"))
    )


def pumping_between_levels(daily: DataFrame, pumped: DataFrame) -> DataFrame:
    """Per well and depth reading: the previous reading and the volume pumped in between.

    ``pumped`` is null for a well's first reading and 0 where nothing was pumped.
    """
    readings = daily.filter(F.col("na").isNotNull()).select("ts", "well", "na")
    volumes = pumped.filter(F.col("volume").isNotNull()).groupBy("well", "ts").agg(F.sum("volume").alias("volume"))
    in_order = neighbours(readings, ["well"], ["ts"], ["ts", "na"])
    return in_order.join(until_next_reading(readings, volumes), ["well", "ts"], "left").select(
        "ts", "well", "na", F.col("prev_ts").alias("previous_ts"), F.col("prev_na").alias("previous_na"),
        F.when(F.col("prev_ts").isNotNull(), F.coalesce("pumped", F.lit(0.0))).alias("pumped"),
    )
