"""Water and oil levels per well: daily values, statuses, profiles and events.

Input is the typed levels table (``loading.load_levels``).  Everything here is
grouped by (ts, well) or by well, with partial aggregation before each shuffle.
"First non-null" is always taken in ``(sheet_id, row)`` order with ``min_by``,
so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.notes import NOT_MEASURED, DRY, note_terms
from wellspark.functions.text import fold, trim_ws
from wellspark.operators.volumes import select_keys

# Weak statuses, dropped when a stronger one exists (folded forms).
WEAK_STATUSES = ["nd", "n d", "nao medido", "seco", "abaixar bomba", "abaixar a bomba"]
# Pump instructions (folded forms).
PUMP_STATUSES = ["abaixar bomba", "abaixar a bomba"]
LOWER_PUMP = "Abaixar bomba"


def _first_non_null(c: str, order: Column) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def level_daily(levels: DataFrame) -> DataFrame:
    """Per (ts, well): mean depths, first non-null remarks, phase, dry depth, base level.

    Of ``levels`` without remarks (``ts``, ``well`` and the depths alone), the depths.
    """
    depths = [F.avg(f"{m}_val").alias(m) for m in ("na", "no", "fl")]
    if "na_status" not in levels.columns:
        return levels.groupBy("ts", "well").agg(*depths).withColumn("base_level", F.coalesce("no", "na"))
    order = F.struct("sheet_id", "row")
    daily = levels.groupBy("ts", "well").agg(
        *depths,
        *[_first_non_null(c, order) for c in ("na_status", "no_status", "fl_status", "fl_phase", "obs_status", "dry_depth")],
    )
    return daily.withColumn(
        "fl_phase", F.when(F.col("no").isNull() & F.col("fl").isNull(), F.col("fl_phase"))
    ).withColumn("base_level", F.coalesce("no", "na"))


def resolved_statuses(df: DataFrame, na="na_val", no="no_val", fl="fl_val") -> Column:
    """The cleaned status list of a reading that has no number and no phase."""
    raw = F.array(*[trim_ws(c) for c in ("na_status", "no_status", "fl_status", "obs_status")])
    present = F.array_distinct(F.filter(raw, lambda x: x.isNotNull()))
    strong = F.filter(present, lambda x: ~fold(x).isin(*WEAK_STATUSES))
    several = F.when(F.size(strong) > 0, strong).otherwise(present)
    single = F.filter(present, lambda x: ~fold(x).isin(*PUMP_STATUSES))
    kept = F.when(F.size(present) > 1, several).otherwise(single)
    expanded = F.flatten(F.transform(kept, lambda x: note_terms(x)["statuses"]))
    explained = F.col(na).isNotNull() | F.col(no).isNotNull() | F.col(fl).isNotNull() | F.col("fl_phase").isNotNull()
    return F.when(explained, F.array().cast("array<string>")).otherwise(expanded)


def resolve_statuses(levels: DataFrame) -> DataFrame:
    """One row per record and resolved status, with its 1-based position."""
    return levels.select(
        "sheet_id", "row", F.posexplode(resolved_statuses(levels)).alias("pos", "status")
    ).select("sheet_id", "row", (F.col("pos") + 1).cast("int").alias("position"), "status")


def well_column_profile(daily: DataFrame) -> DataFrame:
    """Depths that draw a well column: air, water, product thickness and top."""
    dry = F.col("dry_depth").isNotNull()
    na = F.when(~dry, F.col("na"))
    no = F.when(~dry, F.col("no"))
    thickness = F.coalesce(F.col("fl"), na - no)
    thickness = F.when(na.isNotNull() & (thickness > 0), thickness)
    return daily.select(
        "ts", "well",
        F.coalesce(F.col("dry_depth"), no, na).alias("air"),
        na.alias("na"),
        thickness.alias("thickness"),
        F.coalesce(no, na - thickness).alias("product_top"),
        F.coalesce(fold("obs_status").contains("abaix"), F.lit(False)).alias("lower_pump"),
    )


def well_events(daily: DataFrame) -> DataFrame:
    """Field events per (ts, well): phase, dry depth, statuses, pump instructions."""
    statuses = resolved_statuses(daily, "na", "no", "fl")
    pump = F.coalesce(fold("obs_status").contains("abaix"), F.lit(False))
    dry = F.col("dry_depth").isNotNull()
    status_events = F.transform(
        F.filter(statuses, lambda s: ~(dry & (s == DRY))),
        lambda s: F.struct(F.lit("status").alias("kind"), s.alias("label"), F.lit(None).cast("double").alias("depth")),
    )
    has_nm = F.exists(statuses, lambda s: s == NOT_MEASURED)
    events = F.concat(
        F.when(F.col("fl_phase").isNotNull(), F.array(F.struct(F.lit("phase").alias("kind"), F.col("fl_phase").alias("label"), F.lit(None).cast("double").alias("depth")))).otherwise(F.array()),
        F.when(dry, F.array(F.struct(F.lit("dry").alias("kind"), F.lit(DRY).alias("label"), F.col("dry_depth").alias("depth")))).otherwise(F.array()),
        status_events,
        F.when(pump, F.array(F.struct(F.lit("pump").alias("kind"), F.lit(LOWER_PUMP).alias("label"), F.lit(None).cast("double").alias("depth")))).otherwise(F.array()),
        F.when(pump & F.col("na").isNull() & ~has_nm, F.array(F.struct(F.lit("status").alias("kind"), F.lit(NOT_MEASURED).alias("label"), F.lit(None).cast("double").alias("depth")))).otherwise(F.array()),
    )
    return (
        daily.select("ts", "well", F.explode(events).alias("e"))
        .select("ts", "well", "e.kind", "e.label", "e.depth")
        .dropDuplicates(["ts", "well", "kind", "label"])
    )


def latest_status(levels: DataFrame) -> DataFrame:
    """Each well's most recent non-null note status."""
    order = F.struct("ts", "sheet_id", "row")
    return (
        levels.filter(F.col("obs_status").isNotNull())
        .groupBy("well")
        .agg(F.max_by(F.struct("ts", "obs_status"), order).alias("m"))
        .select("well", "m.ts", F.col("m.obs_status").alias("status"))
    )


def well_series(pumped: DataFrame, daily: DataFrame, wells=None) -> DataFrame:
    """Pumped volume beside base level, NA, NO and FL per (ts, well) of the chosen
    wells, by default of every real one."""
    p = (
        select_keys(pumped, "well", wells)
        .groupBy("ts", "well")
        .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("pumped"))
    )
    lv = select_keys(daily, "well", wells).select("ts", "well", "base_level", "na", "no", "fl")
    has_na = lv.groupBy("well").agg(F.max(F.col("na").isNotNull().cast("int")).alias("_has_na"))
    lv = lv.join(has_na, "well", "left").withColumn(
        "level_line", F.when(F.col("_has_na") == 1, F.col("na")).otherwise(F.col("base_level"))
    ).drop("_has_na")
    return p.join(lv, ["ts", "well"], "full").select(
        "ts", "well", "pumped", "base_level", "na", "no", "fl", "level_line"
    )
