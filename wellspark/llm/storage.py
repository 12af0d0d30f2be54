"""Intermediate tables: written once to the shared folder, then read by every later step."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wellspark.session import fresh_dir

_open = threading.local()  # each thread records its own tables


def _records() -> list[list[str]]:
    return vars(_open).setdefault("records", [])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps neither repeat the work nor depend on the executors that did it, and
    the planner knows the table's size.
    """
    path = fresh_dir(df.sparkSession, name)
    for record in _records():
        record.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded() -> Iterator[list[str]]:
    """The folders of all tables that are stored inside the block."""
    record: list[str] = []
    _records().append(record)
    try:
        yield record
    finally:
        _records().pop()


def remove(spark: SparkSession, record: list[str]) -> None:
    """Deletes recorded tables; no DataFrame that still has to run may read them."""
    while record:
        path = spark._jvm.org.apache.hadoop.fs.Path(record.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
