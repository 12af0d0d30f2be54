"""Exact duplicates and the index behind them."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from wellspark.llm.cuckoo import CuckooFilter
from wellspark.llm.exact_dedup import DigestBucket, digests, drop_copies, find_copies, update_index


def test_filter_knows_what_is_in_it():
    keys = [random.Random(k).getrandbits(64) for k in range(5000)]
    found = CuckooFilter(5000)
    for key in keys:
        found.add(key)
    for key in keys[:2500]:
        found.remove(key)
    assert all(key in found for key in keys[2500:])
    assert sum(key in found for key in keys[:2500]) < 10


def test_bucket_grows_and_forgets():
    bucket = DigestBucket(capacity=8)
    names = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000)]
    for i, name in enumerate(names * 2):
        bucket.insert(name, (False, i, i), 1)
    assert bucket.capacity > 1000 and all(bucket.live[n] == [(False, i, i), 2] for i, n in enumerate(names))
    for i, name in enumerate(names[:1000] * 2):
        bucket.delete(name, (False, i, i), 1)
    bucket.delete("0" * 64, (False, 0, 0), 1)
    assert set(bucket.live) == set(names[1000:]) and not bucket.bereft


ODD = [
    (4, None, 1), (3, "", 1), (9, " ", 1), (8, "\n\t", 1), (7, "a  b", 1), (2, "a\u000bb", 1), (2, "a b", 1), (None, "a b", 1),
    (5, "a b", 1), (None, "only", 1), (None, "only", 1), (6, " a b", 1), (1, "x " * 50000, 1), (0, "x\n" * 50000, 1),
]


def test_smallest_id_stays(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, digest int")
    rows = docs.coalesce(1).withColumn("row_id", F.monotonically_increasing_id())
    found = sorted(find_copies(rows).collect(), key=lambda r: r.row_id)
    groups = {}
    for i, (key, text, _) in enumerate(ODD):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append((key is None, key or 0, i))
    for r, (_, text, _) in zip(found, ODD, strict=True):
        normal = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        null, keep, row = min(groups[normal])
        assert (r.keep_id, r.kept, r.copies) == (None if null else keep, r.row_id == row, len(groups[normal]))
        assert r.digest == hashlib.sha256(normal.encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_index_takes_later_batches_and_deletions(spark):
    rows = lambda *r: digests(spark.createDataFrame([(i, i, t) for i, t in r], "row_id long, doc_id long, text string"))
    index = update_index(None, rows((1, "a"), (2, "b"), (3, "b")), 2)
    index = update_index(index, rows((0, "b"), (4, "c")), 2, deleted=rows((1, "a"), (4, "c"), (3, "b")), live=rows((0, "b"), (2, "b")))
    assert [(r.keep_id, r.copies) for r in index.collect()] == [(0, 2)]


def test_no_deleted_document_stays(spark):
    rows = lambda *r: digests(spark.createDataFrame([(k, i, t) for k, i, t in r], "row_id long, doc_id long, text string"))
    docs = [(k, i, t) for k, (i, t) in enumerate([(1, "a"), (2, "a"), (2, "a"), (5, "a"), (3, "b"), (None, "b"), (4, "c"), (6, "c")])]
    gone, left = [docs[0], docs[1], docs[4], docs[7]], [docs[2], docs[3], docs[5], docs[6]]
    index = update_index(update_index(None, rows(*docs), 3), rows((8, 9, "d")), 3, deleted=rows(*gone), live=rows(*left, (8, 9, "d")))
    expected = update_index(None, rows(*left, (8, 9, "d")), 3)
    assert sorted(map(repr, index.collect())) == sorted(map(repr, expected.collect()))
    later = update_index(index, rows((9, 7, "a")), 3).collect()
    assert sorted((r.keep_id is None, r.keep_id or 0, r.copies) for r in later) == [(False, 2, 3), (False, 4, 1), (False, 9, 1), (True, 0, 1)]


def test_no_documents(spark):
    assert drop_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
