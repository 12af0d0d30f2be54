"""Generic time-series shaping and insights over a long table.

A series table has one row per reading: ``sheet_id, row, ts`` plus the series
key columns (by default ``point, parameter``), a numeric ``value`` and a text
``status``.  Rows are ordered by ``(ts, sheet_id, row)`` wherever order matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import epoch_micros
from wellspark.operators.carry import neighbours
from wellspark.operators.ranks import add_rank

SERIES = ["point", "parameter"]
ORDER = ["ts", "sheet_id", "row"]
RULES = ("hour", "day", "week", "month")
AGGS = ("mean", "sum", "median", "min", "max", "count")


def filter_series(df: DataFrame, predicate: str | None = None, allow: dict | None = None,
                  start=None, end=None) -> DataFrame:
    """Rows with a non-null ts that satisfy a SQL predicate, allow-lists and an inclusive range."""
    rows = df.filter(F.col("ts").isNotNull())
    if predicate:
        rows = rows.filter(F.expr(predicate))
    for column, values in (allow or {}).items():
        if values:
            rows = rows.filter(F.col(column).isin(list(values)))
    if start is not None:
        rows = rows.filter(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.filter(F.col("ts") <= F.lit(end).cast("timestamp_ntz"))
    return rows


def latest_points(df: DataFrame, n: int = 200_000) -> DataFrame:
    """Rows at the ``n`` latest distinct reading times (all rows if there are fewer).

    The cut-off is the ``n``-th greatest distinct ts, found by a top-``n`` over
    the distinct times and applied as a scalar bound.
    """
    times = df.select("ts").filter(F.col("ts").isNotNull()).distinct()
    cutoff = times.orderBy(F.col("ts").desc()).limit(n).agg(F.min("ts")).scalar()
    return df.filter(F.col("ts") >= cutoff)


def _quantile_bounds(df: DataFrame, probs: list[float], series=SERIES) -> DataFrame:
    """Exact, linearly interpolated quantiles per series, from a value histogram.

    Values are counted per (series, value) with map-side partial aggregation.  The
    running count then walks the distinct values of one band of a series at a time, and
    the counts of the bands give what lies below it, so a long series isn't one task.
    """
    hist = df.filter(F.col("value").isNotNull()).groupBy(*series, "value").agg(F.count(F.lit(1)).alias("c"))
    # Logarithmic bands: each spans about 1.5% of a value's size, whatever its unit.
    hist = hist.withColumn("_band", F.floor(F.signum("value") * F.log1p(F.abs("value")) * 64))
    whole = Window.partitionBy(*series)
    below = whole.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = hist.groupBy(*series, "_band").agg(F.sum("c").alias("_c")).select(
        *series, "_band", F.coalesce(F.sum("_c").over(below), F.lit(0)).alias("_below"), F.sum("_c").over(whole).alias("n"))
    inside = Window.partitionBy(*series, "_band").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_inside", F.sum("c").over(inside)).join(bands, [*series, "_band"])
    hist = hist.withColumn("cum", F.col("_below") + F.col("_inside"))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos)
        hist = hist.withColumn(f"_k{i}", k).withColumn(f"_f{i}", pos - k)
        aggs += [
            F.max(F.when(_holds_rank(F.col(f"_k{i}")), F.col("value"))).alias(f"_v{i}"),
            F.max(F.when(_holds_rank(F.least(F.col(f"_k{i}") + 1, F.col("n") - 1)), F.col("value"))).alias(f"_w{i}"),
            F.max(f"_f{i}").alias(f"_fr{i}"),
        ]
    q = hist.groupBy(*series).agg(*aggs)
    return q.select(
        *series, *[(F.col(f"_v{i}") + F.col(f"_fr{i}") * (F.col(f"_w{i}") - F.col(f"_v{i}"))).alias(f"q{i}")
                   for i in range(len(probs))]
    )


def _holds_rank(r: Column) -> Column:
    """Whether the histogram row's value occupies 0-based rank ``r``."""
    return (F.col("cum") - F.col("c") <= r) & (r < F.col("cum"))


def _clip(value: Column, lo: Column, hi: Column) -> Column:
    return F.when(value.isNotNull(), F.least(F.greatest(value, lo), hi))


def clip_quantiles(df: DataFrame, lo: float = 0.05, hi: float = 0.95, series=SERIES) -> DataFrame:
    """``value_clipped``: each value clamped between its series' exact quantiles."""
    bounds = _quantile_bounds(df, [lo, hi], series)
    return df.join(bounds, list(series), "left").withColumn(
        "value_clipped", _clip(F.col("value"), F.col("q0"), F.col("q1"))
    ).drop("q0", "q1")


def approx_clip_quantiles(df: DataFrame, lo: float = 0.05, hi: float = 0.95, series=SERIES,
                          accuracy: int = 10_000) -> DataFrame:
    """As ``clip_quantiles``, each bound being the value nearest to its rank.

    Ranks come from mergeable quantile sketches (rank error 1/accuracy).  A sketch
    answers only for fixed shares of a series, and which share the nearest rank is
    depends on the series' length; so it is asked for a grid of shares.
    """
    steps = 1000
    grid = F.percentile_approx("value", [i / steps for i in range(steps + 1)], accuracy)
    bounds = df.groupBy(*series).agg(grid.alias("_q"), F.count("value").alias("_n"))

    def nearest(share: float) -> Column:
        rank = F.round(F.lit(share) * (F.col("_n") - 1))
        return F.get("_q", F.round((rank + 0.5) / F.col("_n") * steps).cast("int"))

    bounds = bounds.filter("_n > 0").select(*series, nearest(lo).alias("_lo"), nearest(hi).alias("_hi"))
    return df.join(bounds, list(series), "left").withColumn(
        "value_clipped", _clip(F.col("value"), F.col("_lo"), F.col("_hi"))
    ).drop("_lo", "_hi")


def bucket_of(ts: Column, rule: str) -> Column:
    """Bucket label: hour and day by their start, weeks by the closing Sunday,
    months by their last day, all at 00:00 for days and above."""
    d = F.to_date(ts)
    if rule == "hour":
        # Counted from midnight of the zone-less time: a session zone's clock changes play no part.
        hours = F.floor(F.timestamp_diff("SECOND", d.cast("timestamp_ntz"), ts.cast("timestamp_ntz")) / 3600)
        return F.timestamp_add("HOUR", hours, d.cast("timestamp_ntz"))
    if rule == "day":
        return d.cast("timestamp_ntz")
    if rule == "week":
        return F.next_day(F.date_sub(d, 1), "Sun").cast("timestamp_ntz")
    if rule == "month":
        return F.last_day(d).cast("timestamp_ntz")
    raise ValueError(f"unknown rule {rule!r}")


def _months(first: Column, last: Column) -> Column:
    """The first days of all months from one time to another."""
    return F.sequence(F.trunc(F.to_date(first), "month"), F.trunc(F.to_date(last), "month"), F.expr("INTERVAL 1 MONTH"))


def _buckets_of_month(month: Column, first: Column, last: Column, rule: str) -> Column:
    """The labels of a month's buckets, from ``first`` to ``last``."""
    end = F.last_day(month)
    if rule == "month":
        return F.array(end.cast("timestamp_ntz"))
    start = F.next_day(F.date_sub(month, 1), "Sun") if rule == "week" else month
    stop = F.timestamp_add("HOUR", F.lit(23 if rule == "hour" else 0), end.cast("timestamp_ntz"))
    step = {"hour": "1 HOUR", "day": "1 DAY", "week": "7 DAYS"}[rule]
    return F.sequence(F.greatest(first, start.cast("timestamp_ntz")), F.least(last, stop), F.expr(f"INTERVAL {step}"))


def _aggregate(agg: str) -> Column:
    v = F.col("value")
    return {
        "mean": F.avg(v),
        "sum": F.sum(v),
        "median": F.median(v),
        "min": F.min(v),
        "max": F.max(v),
        "count": F.count(v).cast("double"),
    }[agg]


def resample(df: DataFrame, rule: str = "day", agg: str = "mean", series=SERIES) -> DataFrame:
    """One row per series and bucket from its first to last bucket, empty ones filled."""
    if rule not in RULES or agg not in AGGS:
        raise ValueError(f"rule must be one of {RULES}, agg one of {AGGS}")
    series = list(series)
    b = df.filter(F.col("ts").isNotNull()).withColumn("bucket", bucket_of(F.col("ts"), rule))
    order = F.struct(*ORDER)
    state = (
        F.count("status").cast("string") if agg == "count"
        else F.max_by(F.col("status"), F.when(F.col("status").isNotNull(), order))
    )
    filled = b.groupBy(*series, "bucket").agg(_aggregate(agg).alias("value"), state.alias("state"))
    span = filled.groupBy(*series).agg(F.min("bucket").alias("_first"), F.max("bucket").alias("_last"))
    # Month by month: a year mistyped as 9024 makes many rows, but no array of millions of hours.
    months = span.withColumn("_month", F.explode(_months(F.col("_first"), F.col("_last"))))
    buckets = _buckets_of_month(F.col("_month"), F.col("_first"), F.col("_last"), rule)
    calendar = months.select(*series, F.explode(buckets).alias("bucket"))
    out = calendar.join(filled, [*series, "bucket"], "left")
    if agg in ("sum", "count"):
        out = out.withColumn("value", F.coalesce("value", F.lit(0.0)))
    if agg == "count":
        out = out.withColumn("state", F.coalesce("state", F.lit("0")))
    return out.select(*series, "bucket", "value", "state")


def rolling_mean(df: DataFrame, n: int = 3, series=SERIES, value: str = "value") -> DataFrame:
    """``rolling``: mean of the non-null values among each row and the ``n - 1`` before it.

    A long series is not one task: its rows are numbered day by day, and the mean runs
    over blocks of that numbering.  The last ``n - 1`` rows of a block also go to the
    next one, so every row sees all rows of its window.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    series = list(series)
    day, size = "_day", max(10_000, n)
    d = df.withColumn(day, F.to_date("ts"))
    in_day = F.row_number().over(Window.partitionBy(*series, day).orderBy(*ORDER))
    before = Window.partitionBy(*series).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(*series, day).count().select(*series, day, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    same_day = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*series, day]]
    d = d.withColumn("_in_day", in_day).alias("l").join(offsets.alias("r"), same_day, "left").select("l.*", "r._earlier")
    d = d.withColumn("_index", F.col("_earlier") + F.col("_in_day") - 1)
    d = d.withColumn("_own", F.floor(F.col("_index") / size))
    d = d.withColumn("_block", F.explode(F.array_distinct(F.array("_own", F.floor((F.col("_index") + n - 1) / size)))))
    window = Window.partitionBy(*series, "_block").orderBy("_index").rowsBetween(-(n - 1), 0)
    out = d.withColumn("rolling", F.avg(value).over(window)).where(F.col("_block") == F.col("_own"))
    return out.drop(day, "_in_day", "_earlier", "_index", "_own", "_block")


def encode_states(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``code``: a state's position in ``order``, or its rank of first appearance.

    States are free text, so their number has no bound; they are ranked day by day.
    """
    if order is not None:
        pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("status"))
        return df.withColumn("code", F.when(pos > 0, (pos - 1).cast("int")))
    first = df.filter(F.col("status").isNotNull()).groupBy("status").agg(F.min(F.struct(*ORDER)).alias("_first"))
    first = first.withColumn("_day", F.coalesce(F.to_date("_first.ts"), F.lit("0001-01-01").cast("date")))
    codes = add_rank(first, "code", [], ["_day"], ["_first"]).select("status", F.col("code").cast("int"))
    return df.join(codes, "status", "left")


def numeric_insights(df: DataFrame, series=SERIES) -> DataFrame:
    """First, last, change, percent change, range and daily trend per series."""
    series = list(series)
    window = df.agg(F.min("ts").alias("s"), F.max("ts").alias("e"), F.count(F.lit(1)).alias("n"))
    order = F.struct(*ORDER)
    has = F.col("value").isNotNull()
    days = epoch_micros("ts") / 86_400_000_000.0
    stats = df.groupBy(*series).agg(
        F.min_by(F.col("value"), F.when(has, order)).alias("first"),
        F.max_by(F.col("value"), F.when(has, order)).alias("last"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.regr_slope(F.col("value"), F.when(has, days)).alias("_slope"),
        F.min(F.when(has, F.col("ts"))).alias("_t0"),
        F.max(F.when(has, F.col("ts"))).alias("_t1"),
        F.count("value").alias("_n"),
    )
    change = F.col("last") - F.col("first")
    return stats.select(
        *series,
        window.select("s").scalar().alias("window_start"),
        window.select("e").scalar().alias("window_end"),
        window.select("n").scalar().cast("bigint").alias("rows"),
        "first", "last",
        change.alias("change"),
        F.when(F.col("first") != 0, change / F.col("first") * 100.0).alias("pct_change"),
        "min", "max",
        F.when(F.col("_t1") > F.col("_t0"), F.col("_slope")).alias("slope_per_day"),
        (F.col("_n") == 0).alias("is_empty"),
    )


def _state_rows(df: DataFrame, series) -> DataFrame:
    return df.filter(F.col("status").isNotNull())


def state_insights(df: DataFrame, series=SERIES) -> DataFrame:
    """Per series: the count of each state, the last state and the number of changes.

    The previous state of each reading comes from ``carry.neighbours``, which
    splits a series by day, so a busy series does not land in one task.
    """
    series = list(series)
    s = neighbours(_state_rows(df, series), series, ORDER, ["status"])
    per_series = s.groupBy(*series).agg(
        F.max_by("status", F.struct(*ORDER)).alias("last_state"),
        F.count_if(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))).cast("bigint").alias("changes"),
    )
    counts = s.groupBy(*series, "status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    found = counts.join(per_series, series).select(
        *series, F.col("status").alias("state"), "count", "last_state", "changes", F.lit(False).alias("is_empty")
    )
    empty = df.select(*series).distinct().join(per_series.select(*series), series, "left_anti").select(
        *series, F.lit(None).cast("string").alias("state"), F.lit(0).cast("bigint").alias("count"),
        F.lit(None).cast("string").alias("last_state"), F.lit(0).cast("bigint").alias("changes"),
        F.lit(True).alias("is_empty"),
    )
    return found.unionByName(empty)


def state_durations(df: DataFrame, series=SERIES) -> DataFrame:
    """Seconds in each state, crediting each gap to the earlier reading's state."""
    series = list(series)
    s = neighbours(_state_rows(df, series), series, ORDER, ["ts"])
    gap = (epoch_micros("next_ts") - epoch_micros("ts")) / 1_000_000.0
    return s.filter(F.col("next_ts").isNotNull()).groupBy(*series, F.col("status").alias("state")).agg(
        F.sum(gap).alias("seconds")
    )


def prepare_series(df: DataFrame, predicate=None, allow=None, start=None, end=None, n: int = 200_000,
                   specs: dict | None = None, series=SERIES) -> DataFrame:
    """Filter, keep the latest rows, then clip, resample and roll the named series.

    ``specs`` maps a series key tuple (or ``"*"`` for every series) to a dict with
    optional ``lo``/``hi``, ``rule``/``agg`` and ``window``.  Series without a
    spec pass through unchanged.
    """
    series = list(series)
    rows = latest_points(filter_series(df, predicate, allow, start, end), n)
    out_cols = [*series, "ts", "value"]
    if not specs:
        return rows.select(*out_cols)
    named = [k for k in specs if k != "*"]
    done = None
    rest = rows
    groups = [(k, specs[k]) for k in named] + ([("*", specs["*"])] if "*" in specs else [])
    for k, spec in groups:
        if k == "*":
            part, rest = rest, None
        else:
            cond = F.lit(True)
            for c, v in zip(series, k):
                cond = cond & (F.col(c) == v)
            part = rest.filter(cond)
            rest = rest.filter(~cond)
        shaped = _shape(part, spec, series)
        done = shaped if done is None else done.unionByName(shaped)
    if rest is not None:
        done = done.unionByName(rest.select(*out_cols))
    return done


def _shape(part: DataFrame, spec: dict, series) -> DataFrame:
    if "lo" in spec or "hi" in spec:
        part = clip_quantiles(part, spec.get("lo", 0.0), spec.get("hi", 1.0), series).withColumn(
            "value", F.col("value_clipped")
        ).drop("value_clipped")
    if "rule" in spec:
        part = resample(part, spec["rule"], spec.get("agg", "mean"), series).select(
            *series, F.col("bucket").alias("ts"), "value",
            F.lit(0).cast("bigint").alias("sheet_id"), F.lit(0).alias("row"),
        )
    if "window" in spec:
        part = rolling_mean(part, spec["window"], series).withColumn("value", F.col("rolling"))
    return part.select(*series, "ts", "value")
