"""Hard negatives against every pair scored one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wellspark.llm.negatives import NegativeRules, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def _expected(rows, anchors):
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in usable]
    found = []
    for a, label, v in whole:
        if a in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if i != a)
            for p, i, _ in [s for s in scored if s[2] == label][:5]:
                window = [(n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
                found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(window[:5], 1)]
    return sorted(found)


def _vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 20))
    rows = []
    for k in range(400):
        v = centres[k % 4] + rng.normal(size=20) * 0.8
        rows.append((k, int(rng.integers(4)) if k % 3 == 0 else k % 4, [float(np.float32(x)) for x in v], "x"))
    rows += [(k, k % 2, rows[0][2], None) for k in range(400, 460)]  # ties
    rows += [(500, None, rows[1][2], None), (501, 1, None, None), (502, 1, [None] * 20, None), (503, 1, [math.nan] * 20, None)]
    return [*rows, (504, 1, [math.inf] * 20, None), (505, 2, [0.0] * 20, None), (506, 1, [], None), (507, 0, [9.5, -2.25], None)]


@pytest.mark.parametrize("at_once", [8192, 30])
def test_negatives_equal_all_pairs(spark, at_once):
    rows = _vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = [k for k in range(508) if k % 9 == 0 or k > 498]
    found = mine_negatives(vectors, vectors.where(vectors.vec_id.isin(anchors)), NegativeRules(anchors_at_once=at_once))
    expected = _expected(rows, anchors)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_empty_tables_and_anchors_alone_with_their_label(spark):
    rows = [(1, 1, [1.0]), (2, 2, [0.9]), (3, 3, [0.5]), (3, 3, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert mine_negatives(vectors.limit(0), vectors.limit(0)).collect() == []
    assert mine_negatives(vectors, vectors).collect() == []
    assert mine_negatives(vectors, vectors).columns[2] == "rank"
