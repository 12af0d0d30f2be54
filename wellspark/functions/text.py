"""Text matching forms, as Column expressions.

Every comparison of labels (well ids, sheet names, column headers, remarks) goes
through one folding rule: lower case, accents removed, Unicode white space
trimmed and collapsed.  The accent table is built from Unicode decomposition, so
it covers every Latin letter with marks, not a hand-written list.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal and superscript signs that fold to plain characters.
_SPECIAL_FOLDS = {"º": "o", "ª": "a", "²": "2", "³": "3"}


def _accent_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: letters with marks map to the
    base letter; combining marks sit at the end of source with no target, so
    ``translate`` deletes them."""
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower() if ch.islower() else base)
    for ch, base in _SPECIAL_FOLDS.items():
        src.append(ch)
        dst.append(base)
    marks = [chr(c) for c in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


ACCENT_SOURCE, ACCENT_TARGET = _accent_table()

# Every character with the Unicode property White_Space.
WHITE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ends_plain(c: Column) -> Column:
    """Whether a text begins and ends with a visible ASCII character."""
    last = F.substring(c, -1, 1)
    return (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")


def trim_ws(c) -> Column:
    """Trim Unicode white space (tabs, non-breaking spaces) from both ends.

    Trimming a set of characters is slow, so a column's texts that need none are left
    as they are.
    """
    trimmed = F.btrim(col_(c), F.lit(WHITE))
    return F.when(_ends_plain(F.col(c)), F.col(c)).otherwise(trimmed) if isinstance(c, str) else trimmed


def collapse_ws(c) -> Column:
    """Trim and collapse white-space runs to one space."""
    return _single_spaces(F.translate(col_(c), WHITE, " " * len(WHITE)))


def _single_spaces(c: Column) -> Column:
    """Trim and collapse runs of plain spaces."""
    return F.btrim(F.regexp_replace(c, "  +", " "))


def strip_accents(c) -> Column:
    return F.translate(col_(c), ACCENT_SOURCE, ACCENT_TARGET)


# What lower case alone does not fold: other than visible ASCII and single spaces between words.
UNEVEN = "[^ -~]|  |^ | $"


def fold(c) -> Column:
    """Lower case, accents removed, white space trimmed and collapsed."""
    plain = F.translate(F.lower(col_(c)), WHITE + ACCENT_SOURCE, " " * len(WHITE) + ACCENT_TARGET)
    folded = _single_spaces(plain)
    return F.when(F.col(c).rlike(UNEVEN), folded).otherwise(F.lower(F.col(c))) if isinstance(c, str) else folded


def key(c) -> Column:
    """Folded text keeping only a-z and 0-9."""
    return F.regexp_replace(fold(c), "[^a-z0-9]", "")


def slug(c) -> Column:
    """Folded text with runs of other characters as ``_``; ``status`` if empty."""
    s = F.regexp_replace(F.regexp_replace(fold(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(col_(c).isNull(), F.lit(None)).when(s == "", F.lit("status")).otherwise(s)


def column_form(c) -> Column:
    """Folded text with ``/``, ``-`` and ``_`` read as spaces."""
    return collapse_ws(F.regexp_replace(fold(c), "[/_-]", " "))


def ident(c) -> Column:
    """An id: white space trimmed, upper case, null when empty."""
    t = F.upper(trim_ws(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def blank_to_null(c) -> Column:
    """Trimmed text, null when empty."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def words(c) -> Column:
    """Folded text split into alphanumeric words."""
    return F.filter(F.split(fold(c), "[^a-z0-9]+"), lambda w: w != "")


def memoized_by_name(builder):
    """Reuse the Column a builder made for the same column names.

    Column expressions are immutable and name-bound, so one built for
    ``note_terms("observacao")`` serves every DataFrame of the session; long
    rules then cost their Python-to-JVM building calls once per process.
    Calls with Column arguments are built afresh.
    """
    from functools import wraps

    from pyspark import SparkContext

    cache: dict = {}

    @wraps(builder)
    def build(*args):
        if not all(isinstance(a, str) for a in args):
            return builder(*args)
        key = (id(SparkContext._active_spark_context), args)
        if key not in cache:
            cache[key] = builder(*args)
        return cache[key]

    return build
