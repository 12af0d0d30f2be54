"""Exact duplicates, found with an index of live text digests.

The index is a table of digests in buckets.  Each bucket is updated on its own: a
cuckoo filter says whether a digest may be live already; a hit is verified against the
bucket's stored digests, a miss is new for certain.  When the filter overflows it is
built again at twice the size from the stored digests.  Documents can be deleted: with
its last copy a digest leaves the bucket and the filter.  If the document that stays is
deleted, the first of the live copies takes its place.

Copies are counted per task before they reach a bucket, so a text with a third of all
rows sends a few rows to its bucket.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.cuckoo import CuckooFilter, Full
from wellspark.llm.rows import chosen, numbered, text_of
from wellspark.llm.storage import stored

BLANKS = r"[ \t\n\x0B\f\r]+"
INDEX = "bucket int, digest string, keep_id long, keep_row long, copies long"
BUCKET_DIGESTS = 50_000  # about how many digests one bucket holds
_SPREAD = 16  # parts in which the copies of a text are counted first


class DigestBucket:
    """The live digests of one bucket: which document stays, and how many copies."""

    def __init__(self, capacity: int = 1024):
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.live: dict[str, list] = {}  # digest: [order of the document that stays, copies]
        self.bereft: set[str] = set()  # live digests whose document that stays was deleted

    def _add_key(self, digest: str) -> None:
        keys = [digest]
        while keys:
            try:
                for known in keys:
                    self.filter.add(int(known[:16], 16))
                return
            except Full:
                self.capacity *= 2
                self.filter = CuckooFilter(self.capacity, seed=self.capacity)
                keys = [*self.live, digest]

    def insert(self, digest: str, order: tuple, copies: int) -> None:
        if int(digest[:16], 16) in self.filter and (entry := self.live.get(digest)):
            entry[0] = min(entry[0], order)
            entry[1] += copies
            return
        self._add_key(digest)
        self.live[digest] = [order, copies]

    def delete(self, digest: str, order: tuple, copies: int) -> None:
        """Deletes copies, of which ``order`` is the first.  Deleting what is not live does nothing."""
        if int(digest[:16], 16) not in self.filter or digest not in self.live:
            return
        entry = self.live[digest]
        entry[1] -= copies
        if entry[1] <= 0:
            del self.live[digest]
            self.bereft.discard(digest)
            self.filter.remove(int(digest[:16], 16))
        elif entry[0] == order:
            self.bereft.add(digest)


def _apply_changes(changes: pa.Table) -> pa.Table:
    """Known digests first, then insertions, then deletions (``step`` 0, 1, 2)."""
    bucket = DigestBucket(max(1024, changes.num_rows // 2))
    changes = changes.sort_by("step")
    columns = [changes[c].to_pylist() for c in ("step", "digest", "keep_id", "keep_row", "copies")]
    for step, digest, keep_id, keep_row, copies in zip(*columns):
        change = bucket.insert if step < 2 else bucket.delete
        change(digest, (keep_id is None, keep_id or 0, keep_row), copies)
    live = [
        (digest, None if null else keep, row, copies, digest in bucket.bereft)
        for digest, ((null, keep, row), copies) in bucket.live.items()
    ]
    number = changes["bucket"][0].as_py()
    columns = list(zip(*live)) or [[]] * 5
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    arrays = [pa.array([number] * len(live), pa.int32())] + [pa.array(c, k) for c, k in zip(columns, kinds)]
    return pa.Table.from_arrays(arrays, ["bucket", "digest", "keep_id", "keep_row", "copies", "bereft"])


def digests(docs: DataFrame) -> DataFrame:
    """``docs`` (``row_id``, ``doc_id``, ``text``) with the SHA-256 of each text, in
    which every run of white space counts as one blank."""
    normal = F.regexp_replace(text_of(docs), BLANKS, " ")
    return docs.select("row_id", F.col("doc_id").cast("long"), F.sha2(normal.cast("binary"), 256).alias("digest"))


def _first() -> Column:
    """The document that stays: the smallest ``doc_id``, null last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id"))


def _counted(rows: DataFrame, buckets: int, step: int) -> DataFrame:
    """Copies of each digest, counted in up to 16 parts before they meet in a bucket."""
    part = F.pmod(F.xxhash64("row_id"), F.lit(_SPREAD))
    counted = rows.groupBy("digest", part.alias("part")).agg(_first().alias("keep"), F.count(F.lit(1)).alias("copies"))
    bucket = F.pmod(F.conv(F.substring("digest", 17, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")
    return counted.select(
        bucket.alias("bucket"), "digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row_id").alias("keep_row"), "copies",
        F.lit(step).alias("step"),
    )


def update_index(index: DataFrame | None, added: DataFrame, buckets: int, deleted: DataFrame | None = None,
                 live: DataFrame | None = None) -> DataFrame:
    """The index after adding and then deleting documents (each ``row_id``, ``doc_id``,
    ``digest``).  ``buckets`` must stay the same for the life of an index.

    Deletions need ``live``, all documents that are left then: where the one that stays
    goes, it is asked for the next.
    """
    if (deleted is None) != (live is None):
        raise ValueError("give deleted documents together with those that are left")
    changes = _counted(added, buckets, 1)
    if index is not None:
        changes = changes.unionByName(index.withColumn("step", F.lit(0)))
    if deleted is not None:
        changes = changes.unionByName(_counted(deleted, buckets, 2))
    changed = changes.groupBy("bucket").applyInArrow(_apply_changes, INDEX + ", bereft boolean")
    if live is None:
        return changed.drop("bereft")
    changed = stored(changed, "changed-index")
    heirs = live.join(changed.where("bereft").select("digest"), "digest", "left_semi").groupBy("digest").agg(_first().alias("heir"))
    after = changed.join(heirs, "digest", "left")
    keeps = [F.when(F.col("bereft"), F.col(f"heir.{new}")).otherwise(F.col(old)).alias(old) for old, new in (("keep_id", "doc_id"), ("keep_row", "row_id"))]
    return after.select("bucket", "digest", *keeps, "copies")


def find_copies(rows: DataFrame) -> DataFrame:
    """For each row: ``digest``, ``keep_id``, ``copies`` of its text, and ``kept``.

    ``rows`` has ``row_id``, ``doc_id`` and ``text``.  Of equal texts the smallest
    ``doc_id`` stays (null only if there is no other), of repeated rows the first.
    Null and empty texts are equal.
    """
    hashed = stored(digests(rows), "text-digests")
    buckets = max(1, hashed.count() // BUCKET_DIGESTS)
    index = stored(update_index(None, hashed, buckets), "digest-index")
    found = hashed.join(index.drop("bucket"), "digest")
    return found.withColumn("kept", F.col("row_id") == F.col("keep_row"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates; all columns stay."""
    rows = numbered(docs)
    return chosen(rows, find_copies(rows.select("row_id", "document.doc_id", "document.text")).where("kept"))
