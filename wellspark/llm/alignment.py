"""Aligning two tokenizers' ids over the same texts, window by window.

1. Each whole text is encoded by both vocabularies.  Where a token that begins with a
   space starts at the same byte in both, the ends before it are shared: these places
   cut the text into windows of a word or a few.
2. A window's alignment depends on its ids alone, and the same words come again and
   again, so it is worked out once for each pair of id tuples and remembered.
3. Tokens that end at the same byte are linked.  Links are counted over the corpus, and
   each text's links are then rated by those counts.

Of two linked tokens, one's bytes end with the other's.  So the number of different
linked pairs is at most the number of bytes in both vocabularies, whatever the size of
the corpus, and the table of counts is small enough for every task.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored
from wellspark.llm.tokens import default_vocabulary, plain_encoder, token_bytes

LONGEST_REMEMBERED = 64  # tokens of a window; longer ones hardly come again
MOST_REMEMBERED = 50_000  # windows; then the memory starts anew
_ROWS = 256  # documents whose ids and links a task holds at once

_LINKED = "doc_id long, n_a long, n_b long, groups_sha256 string, links array<bigint>"
_RATED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass(frozen=True)
class Vocabularies:
    """``a``: rank file of a byte-level BPE, which gets the text after one space;
    ``b``: model file of a piece vocabulary, which puts that space there itself."""

    a: str
    b: str

    @classmethod
    def default(cls) -> Vocabularies:
        """The 50k byte-level and the 32k piece vocabulary of the folder TOKENIZER_DIR."""
        return cls(default_vocabulary(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@lru_cache(maxsize=2)
def piece_model(path: str):
    """The model and the bytes that each of its ids stands for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return model, [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in enumerate(pieces)
    ]


class Aligner:
    """Aligns the ids of two vocabularies, given as the bytes of every id."""

    def __init__(self, bytes_a: list[bytes], bytes_b: list[bytes]):
        self.sizes = [[len(token) for token in side] for side in (bytes_a, bytes_b)]
        self.lengths = [np.array(sizes, np.int64) for sizes in self.sizes]
        self.spaced = [np.array([t[:1] == b" " for t in side], bool) for side in (bytes_a, bytes_b)]
        self.known: dict[tuple, tuple[str, tuple[int, ...]]] = {}

    def _window(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
        """The groups of one window, written out, and the links as ``a << 32 | b``."""
        sizes_a, sizes_b = self.sizes
        groups, links = [], []
        i = j = first_a = first_b = 0
        ahead = sizes_a[a[0]] - sizes_b[b[0]]  # bytes by which a's token ends later
        while True:
            if ahead < 0:
                i += 1
                ahead += sizes_a[a[i]]
            elif ahead > 0:
                j += 1
                ahead -= sizes_b[b[j]]
            else:
                of_a = ",".join(map(str, a[first_a : i + 1])) if i > first_a else a[i]
                of_b = ",".join(map(str, b[first_b : j + 1])) if j > first_b else b[j]
                groups.append(f"{of_a}|{of_b}")
                links.append(a[i] << 32 | b[j])
                i, j = first_a, first_b = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), tuple(links)
                ahead = sizes_a[a[i]] - sizes_b[b[j]]

    def align(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """Groups and links of two encodings of the same bytes."""
        places = []
        for side, ids in enumerate((a, b)):
            ids = np.array(ids, np.int64)
            ends = np.cumsum(self.lengths[side][ids])
            first = np.flatnonzero(self.spaced[side][ids])
            places.append((ends[first] - self.lengths[side][ids[first]], first))
        _, in_a, in_b = np.intersect1d(places[0][0], places[1][0], assume_unique=True, return_indices=True)
        cuts_a, cuts_b = places[0][1][in_a].tolist(), places[1][1][in_b].tolist()
        if not cuts_a or cuts_a[0]:
            cuts_a, cuts_b = [0, *cuts_a], [0, *cuts_b]
        a, b, known = tuple(a), tuple(b), self.known
        groups, links = [], []
        for i, j, k, m in zip(cuts_a, [*cuts_a[1:], len(a)], cuts_b, [*cuts_b[1:], len(b)]):
            ids = a[i:j], b[k:m]
            found = known.get(ids)
            if found is None:
                found = self._window(*ids)
                if j - i + m - k <= LONGEST_REMEMBERED:
                    if len(known) >= MOST_REMEMBERED:
                        known.clear()
                    known[ids] = found
            groups.append(found[0])
            links += found[1]
        return ";".join(groups), links


def _link(vocabularies: Vocabularies):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bytes_a = plain_encoder(vocabularies.a), token_bytes(vocabularies.a)
        model, bytes_b = piece_model(vocabularies.b)
        aligner = Aligner(bytes_a, bytes_b)

        def linked(text: str | None) -> tuple[int, int, str, np.ndarray | list]:
            if not text:
                return 0, 0, "", []
            whole = f" {text}"
            a, b = encode(whole), model.encode(text, num_threads=1)
            if any(b"".join(map(table.__getitem__, ids)) != whole.encode() for table, ids in ((bytes_a, a), (bytes_b, b))):
                return 0, 0, "", []
            groups, links = aligner.align(a, b)
            return len(a), len(b), hashlib.sha256(groups.encode()).hexdigest(), np.array(links, np.int64)

        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                gc.disable()  # the many tuples hold no cycles, and looking for some takes a tenth of the time
                try:
                    rows = [linked(text) for text in part.column(1).to_pylist()]
                finally:
                    gc.enable()
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_a", "n_b", "groups_sha256", "links"]
                )

    return link


def link_tokens(docs: DataFrame, vocabularies: Vocabularies | None = None) -> DataFrame:
    """For every document its numbers of ids, the SHA-256 of its groups and its links.

    A group holds the ids between two shared ends: ``a1,a2|b1;a3|b2,b3``.  Each link is
    ``a << 32 | b``.  A text that is null or empty, or that a vocabulary doesn't give
    back byte by byte, has no ids and an empty digest.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(_link(vocabularies or Vocabularies.default()), _LINKED)


def count_pairs(linked: DataFrame) -> DataFrame:
    """``a``, ``b`` and how many ``links`` hold this pair, over all documents."""
    pairs = linked.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links"))
    return pairs.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "links")


def _rate(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _ROWS) for whole in batches for k in range(0, len(whole), _ROWS)):
            links = batch.column(4)
            sizes = pc.list_value_length(links).to_numpy(zero_copy_only=False)
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, counts)]
            of_text = [pa.array(x[ends] - x[ends - sizes], pa.int64()) for x in sums]
            size = pa.array(sizes, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], size, size, *of_text, batch.column(3)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return rate


def align_tokens(docs: DataFrame, vocabularies: Vocabularies | None = None) -> DataFrame:
    """How well the ids of two vocabularies match in every document.

    ``n_best`` counts the links whose pair is the most frequent one of its ``b`` id in
    the corpus (all of them, if several tie), ``count_sum`` adds up the counts of all
    links.  Every row of ``docs`` (``doc_id``, ``text``; other columns are ignored)
    gives one row, repeated and null ids included.
    """
    linked = stored(link_tokens(docs, vocabularies), "token-links")
    # At most one row for each byte of the vocabularies: see the top of this module.
    table = count_pairs(linked).toPandas().sort_values(["a", "b"])
    a, b, counts = (table[c].to_numpy(np.int64) for c in ("a", "b", "links"))
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return linked.mapInArrow(_rate(a << 32 | b, counts, counts == highest[b]), _RATED)
