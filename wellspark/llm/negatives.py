"""Hard negatives for contrastive training, by a vertical scan of the dimensions.

A hard negative scores nearly as high against its anchor as a true match does, but has
another label.  Scores are inner products of components rounded down to 1/256, as
integers, so they are the same on every machine.

Vectors are read in blocks that hold each dimension as one array.  An anchor reads the
dimensions in descending order of its own magnitudes.  After each few dimensions, the
smallest and largest amount that the rest can add (from each dimension's range in the
block) bounds every candidate's score, and candidates that can't matter are struck out;
only the few left get exact scores.  The first scan finds each anchor's best matches of
its own label, the second one the negatives in the window below each match.

Anchors go through the scans in parts of bounded size, so each task holds one part and
one block.  A part is a stated set of queries against all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.storage import stored

LARGEST = 1 << 28  # of a component's whole number, so that sums of products fit 64 bits
_STEP = 8  # dimensions between two looks at the bounds


@dataclass(frozen=True)
class NegativeRules:
    """A negative scores at least ``least_percent`` of its positive's score and at most
    as much; ``anchors_at_once`` bounds what one scan sends to every task."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    anchors_at_once: int = 8_192


@dataclass(frozen=True)
class Anchors:
    """One part of the anchors: ids, labels, vectors as rows of whole numbers, and for
    the second scan each anchor's positives and their scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: list[list[tuple[int, int]]] | None = None


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that take part.

    Rows with a null id, label or vector, or with a null or non-finite component, don't.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    cast = vectors.select(
        vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"),
        vectors["embedding"].cast("array<double>").alias("embedding"),
    )
    return cast.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)


def whole_numbers(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of components as floor(256 * x); missing dimensions are zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.clip(np.floor(256 * vectors.flatten().to_numpy()), -LARGEST, LARGEST).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, inside = np.repeat(np.arange(len(sizes)), sizes), place < width
    out[row[inside], place[inside]] = values[inside]
    return out


class Block:
    """Vectors of one block, each dimension as an array of its own with its range."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(1), columns.max(1)

    def scores(self, anchor: np.ndarray, candidates: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Places and exact scores of the candidates that are never struck out.

        ``keep`` takes the least and the most that each candidate can still score, and
        tells which of them can matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[: np.count_nonzero(anchor)]
        ranges = np.stack([anchor * self.low, anchor * self.high])
        rest_low, rest_high = ranges.min(0)[order], ranges.max(0)[order]
        rest_low, rest_high = (np.append(np.cumsum(r[::-1])[::-1], 0) for r in (rest_low, rest_high))
        at, score = np.flatnonzero(candidates), np.zeros(np.count_nonzero(candidates), np.int64)
        for n, dimension in enumerate(order):
            if n % _STEP == 0 and len(at):
                kept = keep(score + rest_low[n], score + rest_high[n])
                if not kept.all():
                    at, score = at[kept], score[kept]
            column = self.columns[dimension]
            score = score + anchor[dimension] * (column if len(at) == len(column) else column[at])
        kept = keep(score, score)
        return at[kept], score[kept]


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    return np.lexsort([ids, -scores])[:n]


def _positives(block: Block, anchors: Anchors, rules: NegativeRules, worst: np.ndarray) -> Iterator[tuple[int, ...]]:
    """(anchor, positive, score): each anchor's best matches in the block.

    ``worst`` is what an anchor's last place took in earlier blocks of the same task.
    """
    n = rules.positives
    for k, anchor in enumerate(anchors.vectors):
        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            floor = max(worst[k], np.partition(low, len(low) - n)[len(low) - n]) if len(low) >= n else worst[k]
            return high >= floor

        same = (block.labels == anchors.labels[k]) & (block.ids != anchors.ids[k])
        at, scores = block.scores(anchor, same, keep)
        first = _first(block.ids[at], scores, n)
        if len(first) == n:
            worst[k] = max(worst[k], scores[first[-1]])
        yield from ((int(anchors.ids[k]), int(block.ids[at[i]]), int(scores[i])) for i in first)


def _negatives(block: Block, anchors: Anchors, rules: NegativeRules, _: np.ndarray) -> Iterator[tuple[int, ...]]:
    """(anchor, positive, positive's score, negative, its score): the best of each window."""
    for k, anchor in enumerate(anchors.vectors):
        windows = [(p, s, -(-rules.least_percent * s // 100)) for p, s in anchors.positives[k] if s >= 0]
        if not windows:
            continue  # no score is at once at most a negative number and at least a smaller part of it

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return reduce(np.logical_or, [(high >= least) & (low <= most) for _, most, least in windows])

        at, scores = block.scores(anchor, block.labels != anchors.labels[k], keep)
        for positive, most, least in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_first(block.ids[at[inside]], scores[inside], rules.negatives)]:
                yield int(anchors.ids[k]), positive, most, int(block.ids[at[i]]), int(scores[i])


def _scan(vectors: DataFrame, anchors: Anchors, rules: NegativeRules, search, columns: list[str]) -> DataFrame:
    """``search`` over every block of the vectors, with one part of the anchors."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        worst = np.full(len(part.ids), np.iinfo(np.int64).min)
        for batch in batches:
            if len(batch):
                numbers = np.ascontiguousarray(whole_numbers(batch.column(2), part.vectors.shape[1]).T)
                block = Block(batch.column(0).to_numpy(), batch.column(1).to_numpy(), numbers)
                found = np.array(list(search(block, part, rules, worst)), np.int64).reshape(-1, len(columns))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.ascontiguousarray(found.T)], columns)

    return vectors.select("vec_id", "label", "embedding").mapInArrow(scan, ", ".join(f"{c} long" for c in columns))


def _best(found: DataFrame, group: list[str], name: str, score: str, n: int) -> DataFrame:
    """The first n rows of each group by score, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, rules: NegativeRules = NegativeRules()) -> DataFrame:
    """For each anchor and each of its positives, the first negatives of the window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` holds some of
    its rows.  An anchor's positives are the highest-scoring other rows of its label.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives gives no row.

    Rows that can't be compared take no part (see ``usable``).  Ties go to the smaller
    ``vec_id``.  Of anchors with the same id, the one with the smallest label, then
    vector, counts; repeated vectors are candidates each for itself.  Vectors that are
    shorter than others count as filled with zeros, and whole numbers beyond 2**28 as
    2**28.
    """
    vectors = stored(usable(vectors), "usable-vectors")
    queries = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    queries = stored(queries, "anchors")
    size = queries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    parts = -(-2 * size.rows // rules.anchors_at_once)  # half full on average, so that no part exceeds the bound
    mined = []
    for k in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k).orderBy("vec_id").toArrow()
        if not len(rows):
            continue
        ids, labels = (rows.column(c).to_numpy() for c in (0, 1))
        part = Anchors(ids, labels, whole_numbers(rows.column(2).combine_chunks(), size.width))
        found = _scan(vectors, part, rules, _positives, ["anchor_id", "positive_id", "positive_score"])
        best = _best(found, ["anchor_id"], "positive_id", "positive_score", rules.positives).toPandas()
        positives = {a: list(zip(g.positive_id.tolist(), g.positive_score.tolist())) for a, g in best.groupby("anchor_id")}
        part = Anchors(ids, labels, part.vectors, [positives.get(a, []) for a in ids.tolist()])
        found = _scan(vectors, part, rules, _negatives, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
        mined.append(stored(_best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", rules.negatives), "negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not mined:
        kinds = [f"{c} {'int' if c == 'rank' else 'long'}" for c in columns]
        return vectors.sparkSession.createDataFrame([], ", ".join(kinds))
    return reduce(DataFrame.unionByName, mined).select(*columns)
