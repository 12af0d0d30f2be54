"""Language identification from averaged subword embeddings.

Every run of three or four bytes inside a text is hashed to a bucket with an embedding;
a linear softmax reads the average of a text's embeddings.  Both are trained together by
stochastic gradient descent on a bounded sample of labelled texts.  Part of the sample
is held back to set the temperature of the scores and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(9, 14), *range(33, 65), *range(91, 97), *range(123, 127)]] = 32  # blanks, digits and marks


@dataclass(frozen=True)
class LanguageRules:
    """``sample`` is the number of labelled texts per language to learn from."""

    sample: int = 500
    buckets: int = 1 << 13
    width: int = 16
    passes: int = 30
    rate: float = 40.0
    batch: int = 32
    least_precision: float = 0.99  # of accepted predictions, on the texts held back
    seed: int = 11


def subword_counts(text: str, buckets: int) -> np.ndarray:
    """How often each bucket is hit by the text's runs of three and four bytes."""
    total = np.zeros(buckets, np.int64)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(raw), 1 << 20):  # long texts piece by piece
        part = _LOWER[raw[at : at + (1 << 20) + 3]]
        if len(part) < 3:
            part = np.concatenate([part, np.full(3 - len(part), 32, np.uint32)])
        three = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        four = three[:-1] * np.uint32(0x27D4EB2F) + part[3:] * np.uint32(0x165667B1)
        for hashes in (three, four):
            total += np.bincount((hashes ^ (hashes >> np.uint32(15))) & np.uint32(buckets - 1), minlength=buckets)
    return total


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    names: list[str]
    table: np.ndarray  # the softmax's input from each bucket
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the prediction is accepted."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = subword_counts(text, len(self.table))
        chances = _softmax((counts / counts.sum() @ self.table)[None] * self.temperature)[0]
        best = int(chances.argmax())
        return self.names[best], float(chances[best]), bool(chances[best] >= self.least_score)


@dataclass(frozen=True)
class SubwordShares:
    """The shares of the buckets in each text, of which only those above 0 are held:
    text ``i`` has ``share[k]`` in ``bucket[k]`` for ``k`` from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    bucket: np.ndarray
    share: np.ndarray
    buckets: int

    def rows(self, texts: np.ndarray) -> np.ndarray:
        """Some texts as a table with a column per bucket."""
        table = np.zeros((len(texts), self.buckets), np.float32)
        for row, text in zip(table, texts):
            own = slice(self.start[text], self.start[text + 1])
            row[self.bucket[own]] = self.share[own]
        return table


def train(texts: SubwordShares, labels: list[str], rules: LanguageRules = LanguageRules()) -> LanguageModel:
    """A model from the subwords of texts and their languages."""
    names = sorted(set(labels))
    if not names:
        return LanguageModel([], np.zeros((rules.buckets, 0)))
    rng = np.random.default_rng(rules.seed)
    order = rng.permutation(len(labels))
    y = np.searchsorted(names, labels)
    held, learn = np.split(order, [len(order) // 5])
    embeddings = rng.normal(0, 0.1, (rules.buckets, rules.width)).astype(np.float32)
    weights = np.zeros((rules.width, len(names)), np.float32)
    for number in range(rules.passes):
        rate = rules.rate * (1 - number / rules.passes)
        rng.shuffle(learn)
        for at in range(0, len(learn), rules.batch):
            own = learn[at : at + rules.batch]
            x = texts.rows(own)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights)
            error[np.arange(len(own)), y[own]] -= 1
            error /= len(own)
            step = x.T @ (error @ weights.T)
            weights -= rate * 0.1 * hidden.T @ error
            embeddings -= rate * step
    table = (embeddings @ weights).astype(np.float64)
    if not len(held):
        return LanguageModel(names, table)
    inputs = np.concatenate([texts.rows(held[at : at + 1024]) @ table for at in range(0, len(held), 1024)])
    loss = lambda t: -np.log(_softmax(inputs * t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    chances = _softmax(inputs * temperature)
    best, right = chances.max(1), chances.argmax(1) == y[held]
    down = np.argsort(-best)
    precision = np.cumsum(right[down]) / np.arange(1, len(held) + 1)
    good = np.flatnonzero(precision >= rules.least_precision)
    least = best[down[good[-1]]] if len(good) else 1.0
    return LanguageModel(names, table, temperature, float(least) if len(good) < len(held) else 1 / len(names))


def labelled_sample(labelled: DataFrame, rules: LanguageRules) -> tuple[SubwordShares, list[str]]:
    """The subwords and languages of about ``sample`` random texts per language."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return SubwordShares(np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.float32), rules.buckets), []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rules.sample / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(rules.seed)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [subword_counts(t.as_py(), rules.buckets) for t in batch.column(1)]
            hit = [np.flatnonzero(r) for r in rows]
            columns = [batch.column(0), pa.array(hit, pa.list_(pa.int32())), pa.array([r[h] for r, h in zip(rows, hit)], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "hit", "times"])

    found = drawn.select("lang", "text").mapInArrow(count, "lang string, hit array<int>, times array<int>")
    found = found.limit(2 * rules.sample * len(sizes)).toArrow()
    sizes = pc.list_value_length(found["hit"]).to_numpy()
    times = pc.list_flatten(found["times"]).to_numpy()
    start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    total = np.diff(np.concatenate([[0], np.cumsum(times, dtype=np.int64)])[start])  # 0 for an empty text
    share = (times / np.repeat(total, sizes)).astype(np.float32)
    return SubwordShares(start, pc.list_flatten(found["hit"]).to_numpy(), share, rules.buckets), found["lang"].to_pylist()


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0.  Whole texts are read.
    """
    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "accepted")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(len(others))]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*others, "lang_pred", "score", "accepted"])

    return docs.select(*others, F.col("text").cast("string")).mapInArrow(
        label, (kinds + ", " if kinds else "") + "lang_pred string, score double, accepted boolean"
    )
