"""Linking texts whose SimHash fingerprints differ in a few bits, by tries of bits.

1. Each text becomes a fingerprint of 64 bits: a bit is set if it is set in over half
   the hashes of the text's shingles.  Equal fingerprints are one node from here on, so
   copies cost nothing more.
2. Two fingerprints within the error budget agree in at least one of ``budget + 1``
   blocks of bits.  So each fingerprint goes to one group for every block, with the
   other fingerprints that have the same bits there.  A group that is still large is
   dealt again by blocks of its remaining bits, until every group fits a task.
3. In a group, the remaining bits form a binary trie that is joined with itself: pairs
   of nodes are followed down together, each different bit is an error, and a pair is
   dropped as soon as its errors exceed the budget.  A task returns a tree of links for
   each connected part, never all pairs.
4. The trees are joined to components over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import components
from wellspark.llm.storage import stored

BITS = 64
SEED = 42
_WORDS_AT_ONCE = 1 << 18
_FRONTIER = 1 << 20  # pairs of nodes that are followed at once


@dataclass(frozen=True)
class FingerprintRules:
    """``group`` is the most fingerprints that one group of a task may hold."""

    words: int = 3
    budget: int = 3
    group: int = 8_192


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of one text: lower-cased ASCII letters, words between white space.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    Long texts are read piece by piece.
    """
    from xxhash import xxh64_intdigest

    rest, held = (text or "").encode().lower(), []
    counts, total = np.zeros(BITS, np.int64), 0
    while rest:
        found = rest.split(None, _WORDS_AT_ONCE)
        rest = found.pop() if len(found) > _WORDS_AT_ONCE else b""
        held += found
        short = held and len(held) < words and not total
        shingles = [held] if short else zip(*[held[k:] for k in range(words)])
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        held = held[max(0, len(held) - words + 1) :]
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit number) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, bits long")


def near_pairs(bits: np.ndarray, starts: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of fingerprints that differ in at most ``budget`` bits.

    ``bits`` holds groups of different fingerprints, each sorted and beginning at one of
    ``starts``.  A trie node is a range of a group; it splits where its next bit turns 1.
    """
    ends = np.append(starts[1:], len(bits))
    frontiers = [(BITS - 1, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while frontiers:
        bit, *pairs = frontiers.pop()
        if len(pairs[0]) > _FRONTIER:
            half = len(pairs[0]) // 2
            frontiers += [(bit, *[x[:half] for x in pairs]), (bit, *[x[half:] for x in pairs])]
            continue
        a, a_end, b, b_end, errors = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = (i != j) & (np.bitwise_count(bits[i] ^ bits[j]) <= budget)
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, errors = (x[~leaves] for x in pairs)
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(bits >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = (end - (ones[bit][end] - ones[bit][at]) for at, end in ((a, a_end), (b, b_end)))
        other = a != b  # a node joined with itself meets its own two children once
        below = [
            (a, a_mid, b, b_mid, errors),
            (a_mid, a_end, b_mid, b_end, errors),
            (a, a_mid, b_mid, b_end, errors + 1),
            tuple(x[other] for x in (a_mid, a_end, b, b_mid, errors + 1)),
        ]
        below = [np.concatenate(x) for x in zip(*below)]
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        frontiers.append((bit - 1, *[x[kept] for x in below]))


def _lowest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n places, the first place that the pairs connect it to."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            low = np.minimum(root[i], root[j])
            if (root[i] == low).all() and (root[j] == low).all():
                break
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _join_tries(budget: int):
    """Rows sorted by (same, value) -> links between fingerprints of one group."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        keys = [rows.column(k).to_numpy() for k in range(2)]
        bits = rows.column(2).to_numpy().view(np.uint64)
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        group = np.cumsum(np.concatenate([[0], new]))
        order = np.lexsort([bits, group])
        bits = bits[order]
        root = _lowest(len(bits), near_pairs(bits, starts, budget))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (root[linked], linked)], ["a", "b"])

    def last_group(rows: pa.Table) -> int:
        """Where the last group begins; its rest may be in the next batch."""
        same = np.all([(c := rows.column(k).to_numpy()) == c[-1] for k in range(2)], axis=0)
        return int(len(same) - np.argmin(same[::-1])) if not same.all() else 0

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, rows]) if held is not None else rows
                at = last_group(held)
                if at:
                    yield links(held.slice(0, at))
                    held = held.slice(at)
        if held is not None:
            yield links(held)

    return join


def finer(same: int, budget: int) -> list[int]:
    """Masks of the groups that follow a group whose fingerprints agree in ``same``.

    The other bits are cut into ``budget + 1`` blocks; each mask has one of them more.
    """
    free = [k for k in range(BITS) if not same >> k & 1]
    return [same | sum(1 << k for k in free[n :: budget + 1]) for n in range(budget + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _dealt(rows: DataFrame, masks: list[int], budget: int) -> DataFrame:
    """Each row once for every finer mask of its group: ``same``, ``value``, ``bits``.

    ``masks``: all values of ``same`` in ``rows``, as signed numbers like those.
    """
    after = F.create_map(*[x for m in masks for x in (F.lit(m).cast("long"), F.array(*[
        F.lit(_signed(r)).cast("long") for r in finer(m % (1 << BITS), budget)
    ]))])
    dealt = rows.select(F.explode(after[F.col("same")]).alias("same"), "bits")
    return dealt.select("same", F.col("bits").bitwiseAND(F.col("same")).alias("value"), "bits")


def link_fingerprints(nodes: DataFrame, rules: FingerprintRules = FingerprintRules()) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the budget.

    ``nodes`` has different fingerprints as ``bits``.  A group over the size limit is
    dealt again; with 13 free bits or fewer it can't be, so this ends.
    """
    group = ["same", "value"]
    rows = _dealt(nodes.select(F.lit(0).cast("long").alias("same"), "bits"), [0], rules.budget)
    ready = []
    while True:
        large = stored(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rules.group).select(*group), "large-groups")
        masks = [row.same for row in large.select("same").distinct().collect()]  # few, however many groups
        if not masks:
            break
        ready.append(rows.join(large, group, "left_anti"))
        rows = stored(_dealt(rows.join(large, group, "left_semi"), masks, rules.budget), "finer-groups")
    for part in ready:
        rows = rows.unionByName(part)
    tasks = rows.repartition(*group).sortWithinPartitions(*group)
    return tasks.mapInArrow(_join_tries(rules.budget), "a long, b long")


def link_similar(docs: DataFrame, rules: FingerprintRules = FingerprintRules()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``budget`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to (null if all ids there
    are null).  Null and blank texts have fingerprint zero and are linked like any other;
    repeated rows stay, and columns besides ``doc_id`` and ``text`` are ignored.
    """
    signed = stored(fingerprints(docs, rules.words), "fingerprints")
    nodes = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    groups = components(link_fingerprints(nodes, rules)).withColumnRenamed("node", "bits")
    named = nodes.join(groups, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(first, "component").select("bits", "component_id")
    return signed.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
