"""Similar documents against all pairs compared one by one."""

from __future__ import annotations

import random
import re
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wellspark.llm import similar
from wellspark.llm.shingles import text_ngrams
from wellspark.llm.similar import SimilarityRules, band_plan, drop_similar, join_similar


def _grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "one  two", "one two three", "a b c d e", "a b c d e", "é " * 9000]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([1, 2, 6, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append("\n".join([" ".join(words[:20]), " ".join(words[20:])]))
    return texts


def test_n_gram_hashes_equal_only_for_equal_n_grams():
    texts = _texts()
    known = {}
    for text, hashes in zip(texts, text_ngrams(pa.array(texts).slice(0), 5), strict=True):
        grams = _grams(text)
        assert len(set(hashes.tolist())) == len(grams)
        known.setdefault(frozenset(grams), set()).add(frozenset(hashes.tolist()))
    assert all(len(found) == 1 for found in known.values())


def test_bands_reach_the_recall():
    bands, rows = band_plan(SimilarityRules())
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


@pytest.mark.parametrize("block", [400_000, 700])
def test_links_and_classes_equal_all_pairs(spark, block):
    texts = _texts()
    grams = [_grams(t) for t in texts]
    links = {i: {j for j, b in enumerate(grams) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(grams)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.withColumn("row_id", F.col("doc_id") + 1000)
    found = {r.doc_id: r for r in join_similar(rows, SimilarityRules(block_ngrams=block)).collect()}
    assert len(found) == len(texts)
    for i in links:
        group, front = {i}, [i]
        while front:
            front = [k for j in front for k in links[j] if k not in group and not group.add(k)]
        assert (found[i].n_links, found[i].class_id, found[i].stays) == (len(links[i]), min(group), i == min(group))


def test_tasks_of_many_short_texts_are_bounded(spark, tmp_path, monkeypatch):
    compare = similar.linked

    def watched(sets, *rest):
        (tmp_path / f"{len(sets)}-{uuid.uuid4()}").touch()
        return compare(sets, *rest)

    monkeypatch.setattr(similar, "linked", watched)
    # Made-up notices from one template: 40 words, of which the last differs.
    head = " ".join(f"w{k}" for k in range(39))
    docs = spark.range(5000).select(F.col("id").alias("row_id"), F.col("id").alias("doc_id"), F.concat(F.lit(head + " n"), "id").alias("text"))
    found = join_similar(docs).agg(F.min("n_links"), F.max("n_links"), F.max("class_id")).first()
    assert tuple(found) == (4999, 4999, 0)
    sizes = [int(f.name.split("-")[0]) for f in tmp_path.iterdir()]
    assert len(sizes) > 1 and max(sizes) < 4500


def test_one_of_each_class_stays(spark):
    rows = [(2, "a b c", 1), (1, "a b c", 2), (1, "a b c", 3), (None, "a b c", 4), (None, None, 5), (None, None, 6), (7, "d", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, ""), (1, "a b c"), (7, "d")]
    assert drop_similar(docs.limit(0)).count() == 0
