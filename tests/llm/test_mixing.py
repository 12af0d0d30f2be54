"""Mixing: budgets against a plain recursion, and documents chosen up to them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wellspark.llm.mixing import MixingRules, choose, mix_documents, split_budget


def _fill(budget, nodes, rules):
    """Shares of one family by raising a common level until the budget is used."""
    full = {}
    while True:
        rest = {k: t for k, t in nodes.items() if k not in full}
        level = (budget - sum(full.values())) / sum(t**rules.temper for t in rest.values()) if rest else 0
        new = {k: t * rules.epochs for k, t in rest.items() if t * rules.epochs <= t**rules.temper * level}
        if not new:
            return full | {k: t**rules.temper * level for k, t in rest.items()}
        full |= new


def test_budgets_equal_a_plain_recursion(spark):
    leaves = {("a", "x", "1"): 10, ("a", "x", "2"): 5000, ("a", "y", "1"): 7, ("b", "x", "1"): 90, ("b", "x", "3"): 40, ("c", "z", "1"): 3}
    rules = MixingRules(budget=1.4, temper=0.3, epochs=2)
    table = spark.createDataFrame([(*k, t) for k, t in leaves.items()], "domain string, lang string, source string, tokens long")
    found = {(r.domain, r.lang, r.source): r.budget for r in split_budget(table, rules).collect()}
    expected = {(): sum(leaves.values()) * rules.budget}
    for depth in range(3):
        families = defaultdict(lambda: defaultdict(int))
        for leaf, tokens in leaves.items():
            families[leaf[:depth]][leaf[: depth + 1]] += tokens
        expected = {k: b for parent, nodes in families.items() for k, b in _fill(expected[parent], nodes, rules).items()}
    assert found == pytest.approx(expected)
    assert sum(found.values()) == pytest.approx(sum(leaves.values()) * 1.4)


@pytest.mark.parametrize("shares", [(("source", "web", 0.3),), (("source", "web", 0.3), ("lang", "de", 0.5))])
def test_wanted_shares_are_reached(spark, shares):
    rows = [(i, "word " * 10, "de" if i % 4 == 0 else "en", "web" if i % 10 < 1 + i % 2 else "books") for i in range(4000)]
    docs = spark.createDataFrame(rows, "row_id long, text string, lang string, source string")
    chosen = choose(docs, MixingRules(budget=0.5, shares=shares)).groupBy("lang", "source").sum("tokens").collect()
    for level, name, share in shares:
        assert sum(r[2] for r in chosen if r[level] == "=" + name) / 20000 == pytest.approx(share, abs=0.01)


def test_documents_are_read_up_to_the_budget(spark):
    rows = [(i, "word " * (1 + i % 9), "en" if i % 10 else None, f"s{i % 3}", i) for i in range(900)]
    rows += [(1000, None, None, None, 0), (1001, " ", "de", "s", 0), (1002, "a b", "de", "s", 0), (1002, "a b", "de", "s", 0)]
    docs = spark.createDataFrame(rows, "row_id long, text string, lang string, source string, epoch int")
    docs = docs.withColumn("row_id", docs.row_id)
    rules = MixingRules(budget=0.9, temper=0.5, epochs=3, parts=16)
    unique = docs.where("row_id < 1002")
    tokens, seen = defaultdict(int), defaultdict(set)
    for r in choose(unique, rules).collect():
        tokens[r.lang] += r.tokens
        assert r.row_id not in seen[r.epoch]
        seen[r.epoch].add(r.row_id)
    assert all(seen[e + 1] <= seen[e] for e in range(2))
    total = sum(len((r[1] or "").split()) for r in rows if r[0] < 1002)
    assert 0.9 * total <= sum(tokens.values()) <= 0.9 * total + 9 * 6
    assert tokens[""] / total > 0.15  # a tenth of the documents, weighted up
    mixed = mix_documents(docs, rules)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_documents(docs.limit(0), rules).count() == 0


def test_the_split_of_the_files_plays_no_part(spark):
    rows = [(i % 700, f"{i % 700} " * (1 + i % 700 % 9), "en", f"s{i % 2}", i) for i in range(1000)]  # some rows come twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, place long").drop("place")
    rules = MixingRules(budget=0.4, parts=8)
    picked = [sorted(map(tuple, mix_documents(part, rules).collect())) for part in (docs.coalesce(1), docs.repartition(7), docs.orderBy("text"))]
    assert picked[0] == picked[1] == picked[2] and 200 < len(picked[0]) < 600
