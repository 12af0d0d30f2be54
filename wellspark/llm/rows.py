"""Documents with a number of their own, for operators that pick some of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored


def text_of(docs: DataFrame) -> Column:
    """The text column; null counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def numbered(docs: DataFrame) -> DataFrame:
    """``row_id``, unique also among repeated rows and null ids, and the row itself as
    ``document``, so that columns of any name pass through.

    The numbers are written down with the rows: a later scan of the same files may be
    split otherwise, and would number them anew.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")), "numbered-documents")


def chosen(rows: DataFrame, row_ids: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` is in ``row_ids``.

    The ids grow with the corpus, so they are never broadcast.
    """
    return rows.join(row_ids.select("row_id").hint("merge"), "row_id", "left_semi").select("document.*")
