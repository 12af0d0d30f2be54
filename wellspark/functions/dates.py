"""Day-first date parsing and date-time combination, as Column expressions.

Field sheets write dates as ``dd/MM/yyyy`` (also ``d/M/yyyy``, with an optional
``H:mm[:ss]``) or ISO ``yyyy-MM-dd[ HH:mm:ss]``.  Each value is matched against
these shapes before it is cast, so impossible dates
(``31/02/2024``, month 13, hour 25) become null instead of rolling over, and a
plain number is never read as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import col_, memoized_by_name, trim_ws

# The accepted shapes: day-first with optional time, and ISO with optional time.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?$"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
TIME_OF_DAY = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


@memoized_by_name
def parse_date_text(c) -> Column:
    """Date text to ``timestamp_ntz`` under the day-first rule, else null.

    Day-first text is put in ISO order, so that one cast reads either shape.
    """
    t = trim_ws(c)
    return F.when(t.rlike(f"{DAY_FIRST}|{ISO}"), F.regexp_replace(t, DAY_FIRST, "$3-$2-$1$4").try_cast("timestamp_ntz"))


def cell_date(text, dt) -> Column:
    """A sheet cell as a date: a date cell as is, text by the day-first rule; numbers never."""
    return F.coalesce(col_(dt), parse_date_text(text))


def combine_date_time(date_ts, time_text) -> Column:
    """The date's day at a valid ``H:mm[:ss]`` time, else the date unchanged."""
    d = col_(date_ts)
    t = trim_ws(time_text)
    parts = F.split(t, ":")
    hour, minute = _int(F.try_element_at(parts, F.lit(1))), _int(F.try_element_at(parts, F.lit(2)))
    second = F.coalesce(_int(F.try_element_at(parts, F.lit(3))), F.lit(0))
    valid = t.rlike(TIME_OF_DAY) & (hour <= 23) & (minute <= 59) & (second <= 59)
    at_time = F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, second)
    return F.when(valid & d.isNotNull(), at_time).otherwise(d)


def month_label(ts) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(col_(ts), "yyyy-MM")


EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 of a zone-less timestamp, whatever the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), col_(ts).cast("timestamp_ntz"))
