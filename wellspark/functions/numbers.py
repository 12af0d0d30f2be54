"""Number rules for Brazilian-format text, as Column expressions.

Three rules exist because the sources disagree on what a lone dot means:

* ``locale_number``: the instrument and volume rule.  With a comma, dots are
  grouping and the comma is decimal; without one, a single dot is decimal.
* ``grouped_number``: the level and lab rule.  A non-zero group of 1-3 digits
  followed by ``.ddd`` groups is thousands (``1.230`` is 1230); otherwise the
  single ``.`` or ``,`` is decimal (``3.10`` is 3.1).
* ``table_number``: the generic-table rule, ``grouped_number`` plus a leading
  ``<`` or ``>`` that is dropped.

Every rule casts only text that matched its pattern, so words such as ``nan``,
``inf`` or ``1d`` never become numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import col_, fold, trim_ws

# Patterns of the three rules.
LOCALE_WITH_COMMA = r"^[+-]?[0-9.]*[0-9][0-9.]*,[0-9]+$"
LOCALE_PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
GROUPED_THOUSANDS = r"^[+-]?[1-9][0-9]{0,2}(\.[0-9]{3})+(,[0-9]+)?$"
GROUPED_SIMPLE = r"^[+-]?[0-9]+([.,][0-9]+)?$"
TABLE_THOUSANDS = r"^[<>]?[+-]?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?$"
TABLE_DOT_DECIMAL = r"^[<>]?[+-]?[0-9]+\.[0-9]+$"

# A numeric token inside longer text: a run of digits, dots and commas with a digit.
TOKEN = r"[0-9.,]*[0-9][0-9.,]*"
SIGNED_TOKEN = r"[+-]?[0-9.,]*[0-9][0-9.,]*"


def _to_double(c: Column) -> Column:
    return c.try_cast("double")


def _decimal_comma(c: Column) -> Column:
    """The double of a text whose dots are grouping and whose comma is decimal."""
    return _to_double(F.translate(c, ",.", "."))


def locale_number(c) -> Column:
    """Volume and meter text to a double, or null."""
    return locale_number_of(trim_ws(c))


def locale_number_of(t: Column) -> Column:
    """``locale_number`` of an already trimmed text."""
    return (
        F.when(t.rlike(LOCALE_PLAIN), _to_double(t))
        .when(t.rlike(LOCALE_WITH_COMMA), _decimal_comma(t))
    )


def grouped_number(c) -> Column:
    """Level and lab text to a double, or null."""
    return grouped_number_of(trim_ws(c))


def grouped_number_of(t: Column) -> Column:
    """``grouped_number`` of an already trimmed text."""
    return (
        F.when(t.rlike(GROUPED_THOUSANDS), _decimal_comma(t))
        .when(t.rlike(GROUPED_SIMPLE), _to_double(F.translate(t, ",", ".")))
    )


def looks_table_numeric(c) -> Column:
    """Whether generic-table text reads as a number under ``table_number``."""
    t = trim_ws(c)
    return t.rlike(TABLE_THOUSANDS) | t.rlike(TABLE_DOT_DECIMAL)


def table_number(c) -> Column:
    """Generic-table text to a double, or null."""
    t = trim_ws(c)
    bare = F.regexp_replace(t, "^[<>]", "")
    return (
        F.when(t.rlike(TABLE_THOUSANDS), _decimal_comma(bare))
        .when(t.rlike(TABLE_DOT_DECIMAL), _to_double(bare))
    )


def first_token(c, signed: bool = False) -> Column:
    """The first numeric token of a text, or null."""
    tok = F.regexp_extract(col_(c), SIGNED_TOKEN if signed else TOKEN, 0)
    return F.when(tok == "", F.lit(None)).otherwise(tok)


def unit_reading(c) -> Column:
    """A probe reading that may carry a unit: its first number, times 1000 for mS."""
    value = locale_number_of(first_token(c, signed=True))
    return F.when(fold(c).contains("ms"), value * 1000.0).otherwise(value)


def lab_result(c) -> Column:
    """A lab result: its first number, so ``< 0,5`` counts as the limit 0.5."""
    return grouped_number_of(first_token(c))
