"""Quality rules: counts against plain loops, and outliers of a source rejected."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wellspark.llm.quality import judge


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_loops(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\n\n x\nx\n x", "é| 🙂🙂 #\x0b<b>\x0c*\r\n$", "w " * 3000, "a b c d a b c e b c d"]
    rows = [(i, t, None, "s", 7) for i, t in enumerate(texts)] + [(3, "a", None, "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    found = judge(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed and not r.kept


def test_outliers_of_a_source_are_rejected(spark):
    prose = lambda i: " ".join(f"w{i:03}x{k}" for k in range(60))
    normal = [(i, prose(i), "en", "web") for i in range(40)]
    tables = [(100 + i, " | ".join(prose(i).split()), "en", "sheets") for i in range(40)]
    odd = [(200, prose(200).replace(" ", "### "), "en", "web")]
    docs = spark.createDataFrame(normal + tables + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in judge(docs).collect() if r.kept}
    assert kept == {r[0] for r in normal + tables}  # bars are normal in one source, marks are not in the other


@pytest.mark.parametrize("size", [30, 499, 500])
def test_tables_in_a_language_of_prose_are_kept_at_every_size(spark, size):
    words = F.expr("transform(sequence(1, 60), k -> concat('w', id, 'x', k))")
    prose = spark.range(3000).select("id", F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    tables = spark.range(5000, 5000 + size).select("id", F.array_join(words, "| "), F.lit("en"), F.lit("sheets"))
    alone = spark.range(9000, 9001).select("id", F.array_join(words, "### "), F.lit("en"), F.lit("one page"))
    rejected = judge(prose.union(tables).union(alone)).where("NOT kept").collect()
    assert [r.id for r in rejected] == [9000]


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
