"""Token alignment against a plain walk over the bytes of both encodings."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from wellspark.llm import alignment
from wellspark.llm.alignment import Aligner, Vocabularies, align_tokens, piece_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [
    None, "", " ", "a", "The unbelievable  truth\n\n about naïve façades.", "the the the The", "  <s> <|endoftext|> </s>",
    "marked ▁ word", "日本語 と 中文", "\x00\ttab 🙂🙂 é́", "x" * 3000, "y " * 5000, "12 345 67890", "the unbelievable", "the the the The",
]


def _slow_tokens(text):
    """Both encodings as (id, end) by the libraries' own reference calls."""
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    names = Vocabularies.default()
    tokenizer = Tokenizer.from_file(names.a.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    a = tokenizer.encode(f" {text}", add_special_tokens=False)
    visible = {}  # the byte behind each of the vocabulary's visible characters
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for k, byte in enumerate(shown + [x for x in range(256) if x not in shown]):
        visible[chr(byte) if k < len(shown) else chr(256 + k - len(shown))] = byte
    assert ByteLevel().decode(a.tokens) == f" {text}"
    model, pieces = piece_model(names.b)
    b = model.encode(text)
    return [(k, bytes(visible[c] for c in t)) for k, t in zip(a.ids, a.tokens)], [(k, pieces[k]) for k in b]


def _expected():
    rows, counts = [], Counter()
    for text in TEXTS:
        a, b = _slow_tokens(text) if text else ([], [])
        whole = f" {text}".encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append((0, 0, [], ""))
            continue
        ends = []
        for side in (a, b):
            at, of_side = 0, {}
            for n, (k, token) in enumerate(side):
                at += len(token)
                of_side[at] = n
            ends.append(of_side)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(k) for k, _ in a[i:p]) + "|" + ",".join(str(k) for k, _ in b[j:q]))
            links.append((a[p - 1][0], b[q - 1][0]))
            i, j = p, q
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for n_a, n_b, links, digest in rows
    ]


def test_every_document_equals_the_walk(spark, monkeypatch):
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_links int, links string")
    found = align_tokens(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _expected()
    assert found[7].n_a == 0 and found[5].n_best > 0  # a text with the pieces' own space mark is not given back


def test_alignment_without_memory_is_the_same(monkeypatch):
    names = [b" a", b"b", b" ", b"ab", b"b ", b"a"]
    remembering, a, b = Aligner(names, names), [0, 1, 2, 5, 1, 0], [2, 3, 0, 1, 2, 5]
    first, again = remembering.align(a, b), remembering.align(a, b)
    monkeypatch.setattr(alignment, "LONGEST_REMEMBERED", 0)
    plain = Aligner(names, names)
    assert first == again == plain.align(a, b) and not plain.known and remembering.known
    assert first[0] == "0,1|2,3;2,5|0;1|1;0|2,5"


def test_empty_table_and_repeated_or_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty).count() == 0
    rows = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two"), (2, None)], "doc_id int, text string")
    found = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align_tokens(rows).collect())
    assert found == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
