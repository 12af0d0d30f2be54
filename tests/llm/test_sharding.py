"""Sharding: even sizes, gapless slots, linked documents together."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wellspark.llm.sharding import ShardingRules, _propagate, shard_documents, shard_rows


def test_even_shards_with_copies_together(spark):
    texts = [None, "", "", "é"] + [f"copy {i // 3}" for i in range(90)] + [f"text {i}" for i in range(107)] + ["hot"] * 100
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "copy 0", "clash"), (None, "text 1", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = shard_documents(docs, ShardingRules(shards=7, bucket_rows=30)).collect()
    assert len(found) == len(rows)
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    where = defaultdict(set)
    for r in found:
        where[r.text_crc32].add(r.shard)
    split = [k for k, shards in where.items() if len(shards) > 1]
    assert len(split) <= 7  # the hot text, and at most one group per border
    assert {r.size for r in found if r.doc_id == 3} == {18}


def test_two_keys_per_document(spark):
    rows = spark.range(400).select(F.col("id").alias("row_id"))
    links = rows.select("row_id", F.explode(F.array(F.expr("row_id % 40"), F.expr("1000 + row_id % 20"))).alias("link"))
    found = {r.row_id: r.shard for r in shard_rows(rows, links, ShardingRules(shards=4)).collect()}
    groups = defaultdict(set)
    for row, shard in found.items():
        groups[row % 20].add(shard)
    assert all(len(shards) == 1 for shards in groups.values()) and max(Counter(found.values()).values()) == 100


def test_propagation_moves_documents_to_their_neighbours(spark):
    placed = spark.range(400).select(
        F.col("id").alias("row_id"), F.lit(1).alias("links"), F.expr("id div 5").alias("link"), F.lit(0).alias("_part"),
        F.expr("cast(IF(id % 5 = 0, id div 5 + 1, id div 5) % 4 AS int)").alias("shard"),
    )
    links = placed.select("row_id", "link")
    cut = lambda df: df.groupBy("link").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    rules = ShardingRules(shards=4, slack=0.5)
    moved = _propagate(placed, links, 400, rules)
    assert cut(placed) == 80 and cut(moved) == 0
    assert moved.groupBy("shard").count().where("count > 150").count() == 0


def test_no_documents(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
