"""Level readings and field notes, as Column expressions.

A depth cell holds either a number or a remark (dry, not measured, a sheen of
oil).  Field notes combine several remarks, joined by `` e `` or `` | ``, and may
give the depth of a dry well (``Seco 3,5 prof``).  These expressions split such
text into typed parts for whole tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.numbers import grouped_number_of
from wellspark.functions.text import fold, memoized_by_name, trim_ws

NOT_MEASURED = "Não medido"
DRY = "Seco"
SATURATED = "Saturado"

# Free-product stems (folded) and the phase each one names, in checking order.
PHASE_STEMS = [("odor", "Odor"), ("oleos", "Oleoso"), ("pelicul", "Pelicula"), ("iridescen", "Iridescencia")]
# Remarks of a depth cell: the phase stems, then dry.
READING_STEMS = PHASE_STEMS + [("seco", DRY)]
# Note statuses found by stem.
STATUS_STEMS = [("seco", DRY), ("satur", SATURATED)]
# Folded spellings of "not measured".
NOT_MEASURED_FORMS = ["nm", "n m", "nao medido"]
# Note separators: a spaced ``e`` (any case) or a spaced vertical bar.
NOTE_SPLIT = r"(?U)\s+[eE|]\s+"
# A dry-well depth: a number followed by ``prof``.
DEPTH = r"([0-9]+(?:[.,][0-9]+)?)\s*prof"


def _first_stem(folded: Column, stems) -> Column:
    expr = None
    for stem, label in stems:
        expr = F.when(folded.contains(stem), F.lit(label)) if expr is None else expr.when(folded.contains(stem), F.lit(label))
    return expr


def phase_of(c) -> Column:
    """The phase named by a remark's first matching stem, or null."""
    return _first_stem(fold(c), PHASE_STEMS)


def reading_value_of(t: Column) -> Column:
    """The numeric depth of an already trimmed reading, or null."""
    return F.when(t.isin("", "-"), F.lit(None)).otherwise(grouped_number_of(t))


def reading_status_of(t: Column, f: Column, value: Column) -> Column:
    """The remark of a reading from its trimmed text, folded text and value."""
    return (
        F.when(t.isNull() | t.isin("", "-"), F.lit(None))
        .when(f.isin(*NOT_MEASURED_FORMS), F.lit(NOT_MEASURED))
        .when(value.isNotNull(), F.lit(None))
        .otherwise(F.coalesce(_first_stem(f, READING_STEMS), t))
    )


def reading_value(c) -> Column:
    """The numeric depth of a raw reading, or null."""
    return reading_value_of(trim_ws(c))


def reading_status(c) -> Column:
    """The remark of a raw reading: not measured, a phase, dry, or the trimmed text."""
    t = trim_ws(c)
    return reading_status_of(t, fold(c), grouped_number_of(t))


def _first_of_each(terms: Column) -> Column:
    """Keep the first term of each folded form; ``terms`` holds ``struct(label, key)``."""
    keys = F.transform(terms, lambda t: t["key"])
    return F.transform(
        F.filter(terms, lambda t, i: F.array_position(keys, t["key"]) == i + 1), lambda t: t["label"]
    )


def _labels(key: Column, stems) -> Column:
    """The labels of the stems that a folded text contains, in the order of ``stems``."""
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(key.contains(stem), F.array(F.lit(label))).otherwise(none) for stem, label in stems])


def _statuses(text: Column, key: Column) -> Column:
    """The statuses of one remark: those of its stems, or its own text if it has no stem at all."""
    any_stem = None
    for stem, _ in PHASE_STEMS + STATUS_STEMS:
        any_stem = key.contains(stem) if any_stem is None else any_stem | key.contains(stem)
    return F.when(any_stem, _labels(key, STATUS_STEMS)).otherwise(F.array(text))


def _several_remarks(t: Column) -> Column:
    """``struct(phases, statuses)`` of a note that joins remarks; each term is kept once."""
    raw_parts = F.filter(F.split(t, NOTE_SPLIT), lambda p: trim_ws(p) != "")
    parts = F.transform(raw_parts, lambda p: F.struct(trim_ws(p).alias("text"), fold(p).alias("key")))

    def keyed(p):
        return F.transform(_statuses(p["text"], p["key"]), lambda s: F.struct(s.alias("label"), fold(s).alias("key")))

    return F.transform(F.array(parts), lambda ps: F.struct(
        F.array_distinct(F.flatten(F.transform(ps, lambda p: _labels(p["key"], PHASE_STEMS)))).alias("phases"),
        F.transform(F.array(F.flatten(F.transform(ps, keyed))), _first_of_each)[0].alias("statuses"),
    ))[0]


@memoized_by_name
def note_terms(c) -> Column:
    """``struct(phases, statuses, depth, phase_text, status_text)`` of a note.

    A part without any stem keeps its own trimmed text.  Most notes are blank or a single
    remark, which needs no lists of parts.
    """
    t = trim_ws(c)
    empty = t.isNull() | t.isin("", "-")

    def joined(terms: Column) -> Column:
        return F.when(F.size(terms) > 0, F.array_join(terms, " | "))

    def lists(n: Column) -> Column:
        single = F.struct(_labels(n["key"], PHASE_STEMS).alias("phases"), _statuses(n["text"], n["key"]).alias("statuses"))
        return F.struct(
            F.when(n["text"].rlike(NOTE_SPLIT), _several_remarks(n["text"])).otherwise(single).alias("terms"),
            F.when(n["key"].contains("prof"), F.regexp_extract(n["key"], DEPTH, 1)).alias("depth"),
        )

    # Each step is a transform of one element, which keeps its result for all that use it.
    read = F.transform(F.transform(F.array(F.struct(t.alias("text"), fold(c).alias("key"))), lists), lambda n: F.struct(
        n["terms"]["phases"].alias("phases"), n["terms"]["statuses"].alias("statuses"),
        F.when(n["depth"] != "", F.regexp_replace(n["depth"], ",", ".").try_cast("double")).alias("depth"),
        joined(n["terms"]["phases"]).alias("phase_text"), joined(n["terms"]["statuses"]).alias("status_text"),
    ))[0]
    no_list, no_text = F.array().cast("array<string>"), F.lit(None).cast("string")
    blank = F.struct(no_list.alias("phases"), no_list.alias("statuses"), F.lit(None).cast("double").alias("depth"),
                     no_text.alias("phase_text"), no_text.alias("status_text"))
    return F.when(empty, blank).otherwise(read)
