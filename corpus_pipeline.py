"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  That has to be
written, and read back as the next stage's documents, before the next stage begins:
then the intermediate tables of the stage before are deleted.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wellspark.llm.exact_dedup import drop_copies
from wellspark.llm.mixing import mix_documents
from wellspark.llm.packing import pack_documents
from wellspark.llm.quality import keep_good
from wellspark.llm.similar import drop_similar
from wellspark.llm.storage import recorded, remove, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# The tables of the last stage begun over each folder.  Every thread has its own, so pipelines
# that run side by side leave each other's tables alone.
_unfinished = threading.local()


def _remove_finished(spark: SparkSession, base_dir: str) -> None:
    remove(spark, vars(_unfinished).pop(base_dir, []))


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def begin(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        _remove_finished(spark, base_dir)
        with recorded() as made:
            result = work(spark, docs, base_dir)
        vars(_unfinished)[base_dir] = made
        return result

    return begin


@_stage
def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that fail the base rules or stand out in their source go."""
    return keep_good(docs)


@_stage
def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, one document stays."""
    return drop_copies(docs)


@_stage
def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of texts that are linked by similar n-grams, one document stays."""
    return drop_similar(docs)


@_stage
def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sources get their target shares; scarce ones are read in several epochs."""
    return mix_documents(docs)


@_stage
def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces.

    Only the table of these pieces is left in the checkpoint folder.
    """
    docs, before = spark.read.parquet(f"{base_dir}/documents.parquet"), []
    for name, stage in STAGES:
        result = stage(spark, docs, base_dir)
        with recorded() as written:
            docs = stored(result, name.replace(" ", "-"))
        remove(spark, before)
        before = written
    _remove_finished(spark, base_dir)
    return docs
