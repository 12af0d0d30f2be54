"""Packing documents into training sequences of a fixed window.

The documents of a partition form one stream of token ids, each document closed by
an end id.  Windows are cut out of that stream in order, so nothing is shuffled and a
document's pieces stay in sequence.  Where to cut is chosen by dynamic programming:
among the ends of documents, the ends of sentences and, inside long sentences, evenly
spaced inner points, the cuts with the least padding plus truncation penalties win.
The cost of a window depends on its start only through ``best[start] + start``, so a
monotone queue gives the best start of every window in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.tokens import default_vocabulary, encoder, ends_sentence

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingRules:
    """``sentence_cut`` and ``inner_cut`` are the penalties, in padded tokens, of
    ending a window inside a document at a sentence end or elsewhere.
    ``inner_step`` is the longest run of tokens without a possible cut.
    ``block_tokens`` is how much of the stream is decided at once."""

    window: int = 1024
    end_id: int = 0
    sentence_cut: float = 2.0
    inner_cut: float = 12.0
    inner_step: int = 32
    block_tokens: int = 1 << 19


def cut_candidates(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, rules: PackingRules):
    """Positions where a window may end, ascending, and the penalty of each."""
    n = len(ids)
    penalty = np.full(n + 1, np.inf)
    penalty[1:][sentence_end[ids]] = rules.sentence_cut
    penalty[0] = penalty[n] = 0
    penalty[doc_ends[doc_ends <= n]] = 0
    at = np.flatnonzero(np.isfinite(penalty))
    steps = (np.diff(at) - 1) // rules.inner_step  # inner points of each long stretch
    if steps.any():
        index = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
        inner = np.repeat(at[:-1], steps) + index * rules.inner_step
        penalty[inner] = rules.inner_cut
        at = np.flatnonzero(np.isfinite(penalty))
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, window: int, last: bool) -> list[int]:
    """Cuts (the first is 0) with the least padding plus penalties.

    Unless ``last``, the stream goes on after these positions: the tokens after the
    last cut, less than a window, are left for what follows.
    """
    places, extra = at.tolist(), penalty.tolist()
    best, came = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(places)):
        end = places[j]
        while places[queue[0][1]] < end - window:
            queue.popleft()
        key, i = queue[0]
        best[j] = cost = key + window - end + extra[j]
        came[j] = i
        key = cost + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    j = len(places) - 1
    if not last:
        open_from = int(np.searchsorted(at, places[-1] - window, side="right"))
        j = min(range(min(open_from, j), j + 1), key=lambda k: (best[k], -k))
    cuts = [places[j]]
    while j:
        j = came[j]
        cuts.append(places[j])
    return cuts[::-1]


class _Stream:
    """The token ids that are not in a window yet, and the documents they belong to."""

    def __init__(self, rules: PackingRules, vocabulary: str, first_sequence: int):
        self.rules, self.encode, self.sentence_end = rules, encoder(vocabulary), ends_sentence(vocabulary)
        self.end = np.array([rules.end_id], np.uint32)
        self.ids = np.empty(0, np.uint32)
        self.keys: list = []  # of the documents in or after self.ids
        self.starts = np.empty(0, np.int64)  # where they begin, from self.ids[0] on; negative if partly packed
        self.lengths = np.empty(0, np.int64)
        self.sequence = first_sequence
        self.waiting: list[np.ndarray] = []
        self.waiting_keys: list = []
        self.size = 0

    def add(self, key, text: str | None) -> None:
        ids = np.concatenate([self.encode(text).astype(np.uint32), self.end]) if text else self.end
        self.waiting.append(ids)
        self.waiting_keys.append(key)
        self.size += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        lengths = np.fromiter(map(len, self.waiting), np.int64, len(self.waiting))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        ids = np.concatenate([self.ids, *self.waiting])
        starts, lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        keys = self.keys + self.waiting_keys
        self.waiting, self.waiting_keys, self.size = [], [], 0
        cuts = np.array([0])
        if len(ids):
            at, penalty = cut_candidates(ids, starts + lengths, self.sentence_end, self.rules)
            cuts = np.array(best_cuts(at, penalty, self.rules.window, last))
        done = cuts[-1]
        edges = np.union1d(cuts, starts[(starts > 0) & (starts < done)])
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(starts, begin, side="right") - 1
        window = np.searchsorted(cuts, begin, side="right") - 1
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())]
        columns = [
            pa.array([keys[d] for d in doc], pa.int64()), begin - starts[doc], end - begin, np.array(crc, np.int64),
            lengths[doc], window + self.sequence, begin - cuts[window],
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
        left = int(np.searchsorted(starts + lengths, done, side="right"))
        self.sequence += len(cuts) - 1
        self.ids, self.keys = ids[done:], keys[left:]
        self.starts, self.lengths = starts[left:] - done, lengths[left:]
        return out


def pack_documents(docs: DataFrame, rules: PackingRules = PackingRules(), vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence.

    Every id of every document, including its end id, lies in exactly one piece.  A
    null or empty text is its end id alone; a null ``doc_id`` stays null; repeated
    rows are packed each on its own; a text of any length is cut over several
    windows.  ``sequence_id`` is unique, the high bits being the partition's number.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(rules, vocabulary, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                stream.add(key.as_py(), text.as_py())
                if stream.size >= rules.block_tokens:
                    yield stream.pack(last=False)
        yield stream.pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
