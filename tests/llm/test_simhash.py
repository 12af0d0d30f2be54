"""Fingerprints and their links against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wellspark.llm import simhash
from wellspark.llm.simhash import FingerprintRules, finer, fingerprint, link_fingerprints, link_similar


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """For each fingerprint, the places of all that links lead to."""
    links = [{j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3} for a in prints]
    found = []
    for i in range(len(prints)):
        group, front = {i}, [i]
        while front:
            front = [k for j in front for k in links[j] if k not in group and not group.add(k)]
        found.append(group)
    return found


TEXTS = [None, "", " \n", "one", "One TWO", "one\x0btwo three", "É é É é", "one two three four", "a b " * 700, "x y z w"]


@pytest.mark.parametrize("at_once", [1 << 18, 5])
def test_fingerprints_count_every_shingle(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", at_once)
    assert [fingerprint(t) for t in TEXTS] == [_plain(t) for t in TEXTS]
    assert fingerprint(" " * 400) == 0


def test_components_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = list(TEXTS)
    for _ in range(10):
        base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    prints = [_plain(t) for t in texts]
    docs = spark.createDataFrame([(k + 5, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, bits string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in link_similar(docs).collect()}
    assert found == {k + 5: (f"{prints[k]:016x}", min(group) + 5) for k, group in enumerate(_groups(prints))}


@pytest.mark.parametrize("limit", [8192, 100])
def test_large_groups_are_dealt_again_without_losing_links(spark, limit):
    rng = np.random.default_rng(1)
    # 600 fingerprints around one centre, which differ in 12 bits only, and some far ones.
    flips = rng.permutation(64)[:12]
    prints = {0x123456789ABCDEF0 ^ sum(1 << int(k) for k in flips[rng.random(12) < 0.35]) for _ in range(600)}
    prints = sorted(prints | {int(x) for x in rng.integers(0, 1 << 63, 200, np.uint64)} | {(1 << 64) - 1, (1 << 64) - 2})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    edges = link_fingerprints(spark.createDataFrame(signed, "bits long"), FingerprintRules(group=limit)).collect()
    place = {s: k for k, (s,) in enumerate(signed)}
    root = list(range(len(prints)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for edge in edges:
        i, j = place[edge.a], place[edge.b]
        root[top(i)] = top(j)
    groups = _groups(prints)
    assert all((top(i) == top(j)) == (j in groups[i]) for i in range(len(prints)) for j in range(i))


def test_finer_groups_share_a_block_of_the_free_bits():
    masks = finer(0xFF, 3)
    assert [m.bit_count() for m in masks] == [22] * 4
    assert np.bitwise_or.reduce([np.uint64(m) for m in masks]) == np.uint64(2**64 - 1)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "far away"), (9, None)], "doc_id long, text string")
    found = link_similar(rows).withColumn("component_id", F.coalesce("component_id", F.lit(-1)))
    assert sorted(((r.doc_id or 0), r.component_id) for r in found.collect()) == [(0, -1), (0, 3), (3, 3), (3, 3), (9, 9)]
