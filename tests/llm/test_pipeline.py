"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from wellspark.session import work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_follow_each_other(spark, tmp_path):
    prose = lambda i: " ".join(f"w{i:04}x{k}" for k in range(120))
    rows = [(i, prose(i), "en", "web", 0) for i in range(30)]
    rows += [(100, prose(0), "en", "web", 0), (101, prose(1) + " end", "en", "web", 0), (102, "short", "en", "web", 0), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    sizes = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / f"stage{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{k}"))
        sizes.append(docs.count())
    assert sizes[:3] == [32, 31, 30]
    corpus_pipeline.run(spark, str(tmp_path))  # removes what the stages above left
    tables = lambda: set(os.listdir(work_dir(spark).removeprefix("file:")))
    before = tables()
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    packed = {r.doc_id for r in pieces.collect()}
    assert packed and packed <= set(range(30))
    assert [name.rsplit("-", 1)[0] for name in tables() - before] == ["packing"]
