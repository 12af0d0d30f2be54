"""Packing: every id once, windows full, cuts as good as trying all of them."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest

from wellspark.llm.packing import PackingRules, best_cuts, pack_documents
from wellspark.llm.tokens import default_vocabulary, encoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _brute(at, penalty, window):
    """The least cost over all sets of cuts."""
    costs = []
    for n in range(len(at)):
        for chosen in itertools.combinations(range(1, len(at) - 1), n):
            cuts = [0, *chosen, len(at) - 1]
            sizes = [at[b] - at[a] for a, b in zip(cuts, cuts[1:])]
            if max(sizes) <= window:
                costs.append(sum(window - s for s in sizes) + sum(penalty[c] for c in cuts[1:]))
    return min(costs)


def test_cuts_cost_no_more_than_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(40):
        at = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 9))])
        penalty = np.concatenate([[0], rng.integers(0, 5, 9).astype(float)])
        cuts = best_cuts(at, penalty, 12, last=True)
        cost = sum(12 - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(penalty[np.searchsorted(at, c)] for c in cuts[1:])
        assert cost == _brute(at, penalty, 12)


def test_every_id_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "One. Two!\n\n  Three?", "long word " * 700, "x" * 5000, "é 世界 🙂 <|endoftext|>", "Same.", "Same."]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "No id.", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    small = PackingRules(window=64, block_tokens=200)
    pieces = pack_documents(docs.coalesce(1), small).collect()
    for key, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids)
        at = 0
        for p in own:
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64
    assert sum(ends.values()) > 0.85 * 64 * len(ends)


def test_very_long_runs_of_blanks_are_encoded():
    ids = encoder(default_vocabulary())("a" + " " * 1_500_000 + "b<|endoftext|>")
    assert len(ids) == 1_500_002 and ids[-1] == 50256


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
