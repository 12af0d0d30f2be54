"""Intermediate tables are recorded by the block and thread that store them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from wellspark.llm.storage import recorded, remove, stored


def test_only_the_own_tables_are_recorded(spark):
    with recorded() as outer, recorded() as inner, ThreadPoolExecutor(1) as other:
        kept = other.submit(stored, spark.range(3), "other").result()
        stored(spark.range(2), "own")
    assert len(outer) == len(inner) == 1 and "/own-" in outer[0]
    remove(spark, outer)
    assert not outer and kept.count() == 3
