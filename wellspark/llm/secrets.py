"""Secrets in texts: fixed patterns, and weak parts that together make a credential.

A user name, a web address or a short password alone mean little.  Side by side they
open a door.  Weak parts are therefore only reported when a complementary part lies
within reach in the same text: a secret beside an identifier or an endpoint, and these
beside a secret.  The parts of all texts meet in an interval join over cells as wide as
the reach; a cell passes on only its first and last part of each role, so texts full of
parts cost no more.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import SPANS
from wellspark.llm.storage import stored

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
REACH = 300  # code points between the starts of two parts of one credential
ROLE_OF = {"assign": "secret", "access": "identifier", "hex": "secret"}
PARTNERS = {"secret": ["identifier", "endpoint"], "identifier": ["secret"], "endpoint": ["secret"]}

_NAMED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WEAK = {
    "identifier": re.compile(
        r"""\b(?:user(?:[_-]?name)?|login|client[_-]?id|account(?:[_-]?name)?|access[_-]?key(?:[_-]?id)?)["']?\s?[:=]\s?["']?([^\s"',;]{3,})""", re.I
    ),
    "secret": re.compile(
        r"""\b(?:pwd|pass|password|passwd|secret|token|credentials?|auth|(?:private|secret|api)?[_-]?key)["']?\s?[:=]\s?["']?([^\s"',;]{4,})"""
        r"""|(?<![\w+/=-])(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[a-z])(?=[\w+/=-]*[A-Z])([\w+/=-]{20,})""", re.I
    ),
    "endpoint": re.compile(
        r"""\b([a-z][a-z0-9+.-]*://[^\s"'<>]+)|\b(?:host(?:name)?|server|endpoint|url)["']?\s?[:=]\s?["']?([^\s"',;]{4,})""", re.I
    ),
}


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the fixed patterns that is long enough."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in _NAMED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def weak_parts(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Parts that may belong to a credential, outside the known spans."""
    found = []
    named = ":" in text or "=" in text
    known = sorted(known)
    starts, furthest = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))
    for role, pattern in _WEAK.items():
        if not named and not (role == "secret" and known):  # alone, a long word opens nothing
            continue
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex)
            before = bisect_left(starts, end)  # spans that begin before this part's end
            if not before or furthest[before - 1] <= start:
                found.append((start, end, role))
    return found


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id`` with ``base`` (the patterns' spans) and ``added`` (linked weak parts).

    Whole texts are read; null and empty ones have no spans; repeated rows are read each.
    """
    rank = {kind: k for k, kind in enumerate(KINDS)}
    listed = lambda spans: [{"start": a, "rank": rank[k], "end": b, "kind": k} for a, b, k in spans]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            base = [pattern_spans(text.as_py() or "") for text in batch.column(2)]
            weak = [weak_parts(text.as_py() or "", known) for text, known in zip(batch.column(2), base)]
            columns = [pa.array(list(map(listed, spans)), kind) for spans in (base, weak)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["row_id", "doc_id", "base", "weak"])

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = stored(rows.mapInArrow(scan, f"row_id long, doc_id long, base {SPANS}, weak {SPANS}"), "secret-parts")

    weak = rows.select("row_id", F.explode("weak").alias("part")).withColumn("role", F.col("part.kind"))
    known = rows.select("row_id", F.explode("base").alias("part"))
    roles = F.create_map(*[F.lit(x) for pair in ROLE_OF.items() for x in pair])
    parts = weak.unionByName(known.withColumn("role", roles[F.col("part.kind")]))
    cell = F.floor(F.col("part.start") / reach)
    cells = parts.groupBy("row_id", cell.alias("cell"), "role").agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    partners = F.create_map(*[x for role, other in PARTNERS.items() for x in (F.lit(role), F.array(*map(F.lit, other)))])
    wanted = weak.withColumn("partner", F.explode(partners[F.col("role")])).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    # The nearest part of an earlier cell is its last, of a later cell its first.
    start = F.col("part.start")
    near = wanted.join(cells.withColumnRenamed("role", "partner"), ["row_id", "cell", "partner"]).where(
        (F.abs(start - F.col("last")) <= reach) | (F.abs(start - F.col("first")) <= reach)
    )
    linked = near.groupBy("row_id").agg(F.collect_set("part").alias("added"))
    empty = F.array().cast(SPANS)
    return rows.join(linked, "row_id", "left").select("doc_id", "base", F.coalesce("added", empty).alias("added"))
