"""Joining documents whose word n-grams overlap (Jaccard similarity), by MinHash bands.

1. Each text becomes its set of n-grams and a MinHash signature, cut into bands.  The
   numbers of bands and rows follow from the wanted recall.  Texts with the same set
   are one class, so that copies cost nothing more.
2. Classes that share a band are candidates.  The bands tie them to connected
   clusters, without any pair being written.
3. The full n-gram sets of a cluster meet in tasks of bounded size: a large cluster is
   cut into blocks, and each pair of blocks is one task.  There, every pair is
   compared by a product of sparse matrices; what leaves a task is the number of links
   of each class and a tree that connects the linked ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import components
from wellspark.llm.rows import chosen, numbered
from wellspark.llm.shingles import text_ngrams
from wellspark.llm.storage import stored


@dataclass(frozen=True)
class SimilarityRules:
    """``recall`` is the chance that a pair at the threshold shares a band;
    ``block_ngrams`` and ``block_classes`` bound the n-grams and the classes of one
    block of a large cluster: a task compares two blocks in dense tables of classes."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    most_false: float = 0.35  # chance that a pair at half the threshold shares a band
    block_ngrams: int = 400_000
    block_classes: int = 2_000


def band_plan(rules: SimilarityRules) -> tuple[int, int]:
    """Bands and rows per band with the fewest hashes that reach the recall."""
    plans = []
    for rows in range(1, 13):
        bands = int(np.ceil(np.log(1 - rules.recall) / np.log(1 - rules.threshold**rows)))
        if 1 - (1 - (rules.threshold / 2) ** rows) ** bands <= rules.most_false:
            plans.append((bands * rows, bands, rows))
    return min(plans)[1:]


def signatures(rows: DataFrame, rules: SimilarityRules) -> DataFrame:
    """``row_id``, the size and a 128-bit key of each text's n-gram set, and its bands."""
    bands, per_band = band_plan(rules)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(20)
        factors = rng.integers(0, 1 << 32, bands * per_band, np.uint32) | np.uint32(1)
        shifts = rng.integers(0, 1 << 32, bands * per_band, np.uint32)
        weights = rng.integers(0, 1 << 63, per_band, np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, keys, signed = [], [], []
            for grams in text_ngrams(batch.column(1), rules.words):
                grams = np.unique(grams)
                sizes.append(len(grams))
                keys.append((int(grams.sum()), int((grams * (grams | np.uint64(1))).sum())) if len(grams) else (0, 0))
                if not len(grams):
                    signed.append(None)
                    continue
                low = np.full(bands * per_band, 0xFFFFFFFF, np.uint32)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(short), 512):
                    part = short[at : at + 512, None]
                    np.minimum(low, ((part * factors) ^ ((part + shifts) >> np.uint32(15))).min(0), out=low)
                signed.append((low.reshape(bands, per_band).astype(np.uint64) * weights).sum(1).view(np.int64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(signed, pa.list_(pa.int64()))],
                ["row_id", "n_grams", "key_a", "key_b", "bands"],
            )

    return rows.select("row_id", F.col("text").cast("string")).mapInArrow(
        sign, "row_id long, n_grams long, key_a long, key_b long, bands array<bigint>"
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    shared = counts > 1  # the others are in no overlap
    number = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], number[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    step = 4096
    edges = np.searchsorted(gram, np.arange(0, shared.sum() + step, step))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], gram[a:b] - k * step] = 1
        common += part @ part.T
    return common


def linked(sets: list[np.ndarray], blocks: np.ndarray, across: bool, threshold: float) -> np.ndarray:
    """Which two sets are similar, as a symmetric table; ``across``: only if the two
    are in different blocks."""
    size = np.array([len(s) for s in sets], np.float64)
    common = _overlaps(sets).astype(np.float64)
    links = common >= threshold * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(links, False)
    if across:
        links &= blocks[:, None] != blocks
    return links


def _trees(links: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row it is connected to."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            front = np.zeros(len(links), bool)
            front[start] = True
            while front.any():
                root[front] = start
                front = links[front].any(0) & (root < 0)
    return root


def _n_gram_sets(rules: SimilarityRules):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(k) for k in range(batch.num_columns - 1)]
            sets = [np.unique(g).tobytes() for g in text_ngrams(batch.column(batch.num_columns - 1), rules.words)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "grams"])

    return build


def _verify(rules: SimilarityRules):
    """Rows sorted by task -> (row_id, root, links) for every class that has links."""

    def compared(rows: list[dict]) -> list[tuple[int, int, int]]:
        sets = [np.frombuffer(r["grams"], np.uint64) for r in rows]
        links = linked(sets, np.array([r["block"] for r in rows]), rows[0]["one"] != rows[0]["two"], rules.threshold)
        near = links @ np.array([r["copies"] for r in rows], np.int64)
        root = _trees(links)
        return [(r["row_id"], rows[root[i]]["row_id"], int(near[i])) for i, r in enumerate(rows) if near[i]]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, len(batch), 64) for row in batch.slice(k, 64).to_pylist())
        for _, task in groupby(rows, key=lambda r: (r["cluster"], r["one"], r["two"])):
            found = list(zip(*compared(list(task))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["row_id", "root", "links"])

    return verify


def join_similar(rows: DataFrame, rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """``row_id``, ``class_id`` and ``n_links`` for every row.

    ``rows`` has a unique ``row_id``, ``doc_id`` and ``text``.  Two documents are
    linked if the Jaccard similarity of their sets of word n-grams is at least the
    threshold; a class is what links connect, named by its smallest ``doc_id``.
    ``stays`` marks one row of each class.  A text of fewer words is one n-gram; a
    text without words is linked to nothing.
    """
    signed = stored(signatures(rows, rules), "signatures")
    same_set = ["n_grams", "key_a", "key_b"]
    classes = signed.where("n_grams > 0").groupBy(*same_set).agg(
        F.min("row_id").alias("lead"), F.count(F.lit(1)).alias("copies"), F.min_by("bands", "row_id").alias("bands")
    )
    classes = stored(classes, "n-gram-classes")
    bands = classes.select("lead", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("lead").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    clusters = components(bands.join(shared, ["band", "value"]).select(F.col("hub").alias("a"), F.col("lead").alias("b")))
    members = clusters.join(classes.select(F.col("lead").alias("node"), "copies", "n_grams"), "node")
    members = stored(members.withColumnRenamed("node", "row_id"), "clusters")

    # Blocks of a large cluster; each class goes to every task that its block is part of.
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_grams") / rules.block_ngrams, F.count(F.lit(1)) / rules.block_classes)).alias("blocks")
    )
    spread = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("row_id"), F.col("blocks")))
    # The members grow with the corpus: they are never broadcast.
    sets = rows.select("row_id", "text").join(spread.hint("merge"), "row_id").select(
        "row_id", "copies", F.col("component").alias("cluster"), "block", "blocks", F.col("text").cast("string").alias("text")
    )
    sets = sets.mapInArrow(_n_gram_sets(rules), "row_id long, copies long, cluster long, block long, blocks long, grams binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = sets.withColumn("other", other).select(
        "row_id", "copies", "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "grams"
    )
    found = tasks.repartition("cluster", "one", "two").sortWithinPartitions("cluster", "one", "two").mapInArrow(
        _verify(rules), "row_id long, root long, links long"
    )
    found = stored(found, "links")

    groups = components(found.select(F.col("root").alias("a"), F.col("row_id").alias("b"))).withColumnRenamed("node", "lead")
    near = found.groupBy(F.col("row_id").alias("lead")).agg(F.sum("links").alias("links"))
    leads = classes.drop("bands").join(groups, "lead", "left").join(near, "lead", "left")
    leads = leads.select(
        *same_set, F.coalesce("component", "lead").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    placed = signed.select("row_id", *same_set).join(leads, same_set, "left").select(
        "row_id", F.coalesce("component", "row_id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    placed = stored(placed.join(rows.select("row_id", F.col("doc_id").cast("long")), "row_id"), "placed")
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")).alias("first"))
    return placed.join(first, "component").select(
        "row_id", "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", (F.col("row_id") == F.col("first.row_id")).alias("stays")
    )


def drop_similar(docs: DataFrame, rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """One document of each class of similar ones; all columns stay."""
    rows = numbered(docs)
    return chosen(rows, join_similar(rows.select("row_id", "document.doc_id", "document.text"), rules).where("stays"))
