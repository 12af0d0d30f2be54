"""Personal data in texts: fixed patterns, and what a semi-Markov model adds to them.

Addresses, numbers and the like are also written in ways that no fixed pattern lists:
``(555) 010-7788``, ``4111.1111.1111.1111``, ``ann (at) example (dot) org``.  Around digits
and at-signs, a semi-Markov conditional random field scores whole candidate segments of
up to six words by features of the whole segment (its digits, separators, check digits),
of what it touches and of the word before it.  Words also end where a number meets a label
or a separator, as in tables and JSON without blanks.  Dynamic programming picks boundaries and kinds together.
Its weights are learned from examples that this module makes up.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import SPANS

KINDS = ["email", "ip", "card", "phone"]
# An address is found from its @ and a number from its first digit, so that a long run of
# letters or digits is read once and not again from each of its characters.
_BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_FROM_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LONGEST = 6  # words in a segment
_SIGNAL = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
_AT = re.compile(r"\s?[(\[]\s?at\s?[)\]]\s?", re.I)
_DOT = re.compile(r"\s?[(\[]\s?dot\s?[)\]]\s?|\sdot\s", re.I)
# Addresses and numbers with their own marks are one word; other words keep the marks that follow them.
_WORD = re.compile(
    r"[\w.%+-]{1,64}@[\w.-]{0,250}\w|[\w.%+-]{1,64}[\[(]at[\])][\w-]{1,64}(?:(?:\.|[\[(]dot[\])])[\w-]{1,64})*|[\[(](?:at|dot)[\])]|"
    r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}|[+(]{0,2}[0-9](?:[0-9().+/-]*[0-9])?|"
    r"(?:[^\W0-9]+|[^\w\s])(?:(?![+(]{1,2}[0-9]|[\[(](?:at|dot)[\])])[^\w\s])*|\S",
    re.I,
)
_CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write"}, "ip": {"ip", "host", "server", "address", "from"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "pan"},
    "phone": {"phone", "tel", "call", "mobile", "cell", "fax", "telephone", "whatsapp"},
}
Segment = tuple[int, int, str]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "card":
        digits = _digits(text)
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Segment]:
    found, free = [], 0  # where the next address may begin
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(_BEFORE_AT))
        match = _FROM_AT.match(text, at) if size else None
        free = match.end() if match else at + 1
        if match:
            found.append((at - size, free, "email"))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Segment]:
    """Start, end and kind of every match of the fixed patterns that passes its check."""
    found = _emails(text)
    for kind, pattern in PATTERNS.items():
        if kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _edge(neighbour: str) -> str:
    """What a segment touches there."""
    if not neighbour or neighbour.isspace():
        return "blank"
    return "letter" if neighbour.isalpha() else "digit" if neighbour.isdigit() else "joint" if neighbour in "-_./+#@" else "mark"


def _features(segment: str, before: str) -> dict[str, list[str]]:
    """The kinds that a segment may have, each with the features that speak for or against it."""
    digits, possible = _digits(segment), {}
    letters = sum(c.isalpha() for c in segment)
    cue = before.strip(".,:;()=|\"'[]{}").lower()
    if "@" in segment or _AT.search(segment):
        plain = _DOT.sub(".", _AT.sub("@", segment))
        whole = re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}", plain)
        possible["email"] = ["whole" if whole else "broken", "hidden" if plain != segment else "plain"]
    if letters == 0 and len(digits) >= 4:
        groups = re.findall(r"[0-9]+", segment)
        marks = re.sub(r"[0-9]", "", segment)
        if len(groups) == 4 and all(len(g) <= 3 for g in groups):
            small = all(int(g) <= 255 for g in groups)
            hidden = bool(re.fullmatch(r"(\[\.\]|\(\.\)|\.| \. ){3}", marks))
            possible["ip"] = ["small" if small else "large", "dots" if hidden else "other marks"]
        if 12 <= len(digits) <= 19:
            even = len({len(g) for g in groups[:-1]}) <= 1 and (len(groups) == 1 or len(groups[0]) == 4)
            possible["card"] = ["check right" if luhn(digits) else "check wrong", "even" if even else "uneven", f"digits {len(digits)}"]
        if 7 <= len(digits) <= 15 and set(marks) <= set("+() -./") and segment.count("(") == segment.count(")"):
            last = len(groups[-1])
            possible["phone"] = [
                f"digits {len(digits)}", f"groups {min(len(groups), 6)}", f"last {min(last, 6)}", "plus" if "+" in segment else "no plus",
                "area" if "(" in segment else "no area", f"first {min(len(groups[0]), 5)}", "point" if "." in marks else "no point",
                "slash" if "/" in marks else "no slash",
            ]
    for kind, features in possible.items():
        features += ["any", "cue" if cue in _CUES[kind] else "no cue"]
    return possible


def _arcs(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, Segment, list[tuple[str, str]]]]]:
    """For each word, the segments that end with it: first word, span, and features."""
    ends: list[list] = [[] for _ in words]
    for i, (start, _) in enumerate(words):
        before = text[words[i - 1][0] : words[i - 1][1]] if i else ""
        for j in range(i, min(i + LONGEST, len(words))):
            segment = text[start : words[j][1]]
            core = segment.rstrip(".,;:!?\"'").lstrip("\"'")
            if core.endswith(")") and core.count(")") > core.count("("):
                core = core[:-1]
            if core.startswith("(") and core.count("(") > core.count(")"):
                core = core[1:]
            if not core or len(core) > 100:
                break
            begin = start + segment.index(core)
            end = begin + len(core)
            if begin >= words[i][1] or end <= words[j][0]:  # the same without its first or last word
                continue
            if possible := _features(core, before):
                edges = ["left " + _edge(text[begin - 1 : begin] if begin else ""), "right " + _edge(text[end : end + 1].strip(".") or text[end + 1 : end + 2])]
                for kind, features in possible.items():
                    ends[j].append((i, (begin, end, kind), [(kind, f) for f in features + edges]))
    return ends


def _best(ends: list, weights: dict) -> list[Segment]:
    """The segments of the best cut of the words into segments and other text."""
    best, came = [0.0], [None]
    for j, arcs in enumerate(ends):
        top, how = best[j], None
        for i, segment, features in arcs:
            if (score := best[i] + sum(weights.get(f, 0.0) for f in features)) > top:
                top, how = score, (i, segment)
        best.append(top)
        came.append(how)
    found, j = [], len(ends)
    while j:
        if came[j] is None:
            j -= 1
        else:
            j, segment = came[j]
            found.append(segment)
    return found[::-1]


def _learn_from(ends: list, gold: set[Segment], weights: dict, rate: float) -> None:
    """One step up the likelihood of the right cut: its features less the expected ones."""
    n = len(ends)
    scores = [[sum(weights[f] for f in features) for _, _, features in arcs] for arcs in ends]
    add = lambda a: max(a) + math.log(sum(math.exp(x - max(a)) for x in a))
    ahead, back = [0.0], [0.0] * (n + 1)
    for j in range(n):
        ahead.append(add([ahead[j], *(ahead[i] + s for (i, _, _), s in zip(ends[j], scores[j]))]))
    into: dict[int, list] = defaultdict(list)
    for j in range(n):
        for (i, _, _), s in zip(ends[j], scores[j]):
            into[i].append((j, s))
    for i in range(n - 1, -1, -1):
        back[i] = add([back[i + 1], *(back[j + 1] + s for j, s in into[i])])
    for j in range(n):
        for (i, segment, features), s in zip(ends[j], scores[j]):
            step = rate * ((segment in gold) - math.exp(ahead[i] + s + back[j + 1] - back[0]))
            for f in features:
                weights[f] += step


def _example(rng: random.Random) -> tuple[str, set[Segment]]:
    """A made-up line of text with at most one item of personal data, or a harmless number."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9)))
    kind = rng.choice([*KINDS, "none", "none", "none"])
    cue = rng.choice(sorted(_CUES[kind])) if kind != "none" and rng.random() < 0.4 else word()
    if kind == "email":
        at, dot = rng.choice([("@", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" (at) ", " dot ")])
        item = f"{word()}{rng.choice(['', '.' + word(), number(2)])}{at}{word()}{dot}{rng.choice(['com', 'org', 'de', 'net'])}"
    elif kind == "ip":
        item = rng.choice([".", "[.]", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))
    elif kind == "card":
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        item = rng.choice(["", " ", "-", ".", "/"]).join(digits[k : k + 4] for k in range(0, 16, 4))
    elif kind == "phone":
        a, b, c = number(3), number(3), number(4)
        item = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{number(2)} {a} {b} {c}", f"1-{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a}/{b}{c}", f"+1 ({a}) {b}-{c}"])
    else:
        wrong = number(15)
        wrong += next(d for d in "1234567890" if not luhn(wrong + d))
        year = f"{rng.randint(1900, 2040)}"
        item = rng.choice([
            number(rng.randint(1, 11)), f"{year}-{number(2)}-{number(2)}", f"{number(2)}.{number(2)}.{year}", f"{number(2)}/{number(2)}/{year}", wrong,
            f"{number(1)}.{number(1)}.{number(1)}", f"{number(3)} {number(3)}", f"{number(2)}:{number(2)}:{number(2)}", f"{year}-{year}", f"@{word()}",
            f"{number(3)} {number(3)} {number(3)}", f"{number(1)}.{number(6)}", f"{number(5)} {number(5)}", f"{number(3)}.{number(3)}.{number(3)}", f"{number(3)}-{number(1)}-{number(5)}",
            f"{year} {year} {year}", f"{number(1)},{number(3)},{number(3)}", f"{number(4)}-{number(4)}", f"{number(2)} {number(2)} {number(2)} {number(2)}",
        ])
    head, tail = f"{word()} {cue}{rng.choice(['', ':'])} ", f"{rng.choice(['', '.', ','])} {word()} {word()}"
    if rng.random() < 0.4:  # in a table, a record or after a label, without blanks
        head, tail = rng.choice([
            (f"{word()} {cue}:", f" {word()}"), (f"{cue}=", f";{word()}={number(2)}"), (f"{word()},{cue},", f",{word()}"), (f"{word()}|", f"|{word()}"),
            (f'{{"{word()}":"{word()}","{cue}":"', f'","{word()}":{number(3)}}}'), (f"{number(3)},", f",{number(2)}"), (f"{cue}(", f"){word()}"),
        ])
    elif kind == "none" and rng.random() < 0.3:  # parts of longer names and keys
        head, tail = rng.choice([(f"{word()} {word()}", f" {word()}"), (f"{word()} ", f"{word()} {word()}"), (f"{number(3)}{word()}-", f"-{word()}{number(4)}")])
    gold = {(len(head), len(head) + len(item), kind)} if kind != "none" else set()
    return head + item + tail, gold


@lru_cache(maxsize=1)
def train_weights(examples: int = 3000, passes: int = 6, seed: int = 4) -> dict[tuple[str, str], float]:
    """Weights of the segment features, learned from made-up lines."""
    rng = random.Random(seed)
    lines = [_example(rng) for _ in range(examples)]
    lattices = [(_arcs(text, [m.span() for m in _WORD.finditer(text)]), gold) for text, gold in lines]
    weights: dict = defaultdict(float)
    for number in range(passes):
        for ends, gold in lattices:
            _learn_from(ends, gold, weights, 0.3 / (1 + number))
    return dict(weights)


def model_spans(text: str, weights: dict) -> list[Segment]:
    """What the model finds around digits and at-signs."""
    found, done = [], 0
    for signal in _SIGNAL.finditer(text):
        if signal.start() < done:
            continue
        # The words from four before the signal to the first long stretch without any.
        start = signal.start()
        for _ in range(5):
            start = max(done, max(text.rfind(c, done, start) for c in " \n\t"), 0) if start > done else start
        words, quiet = [], 0
        for word in _WORD.finditer(text, start):
            words.append(word.span())
            quiet = 0 if word.end() <= signal.end() or _SIGNAL.search(word[0]) else quiet + 1
            if quiet > LONGEST or len(words) >= 4096 and quiet:
                break
        done = words[-1][1]
        found += _best(_arcs(text, words), weights)
    return found


def find_spans(text: str | None, weights: dict) -> tuple[list[Segment], list[Segment]]:
    """The patterns' spans, and those that the model adds beside them."""
    if not text or not _SIGNAL.search(text):
        return [], []
    base = pattern_spans(text)
    taken, at, reach = sorted(base), 0, 0
    added = []
    for start, end, kind in model_spans(text, weights):  # in order, none overlaps another
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            added.append((start, end, kind))
    return base, added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``base`` (the patterns' spans) and ``added`` (the model's).

    Whole texts are read; null and empty ones have no spans; repeated rows are read each.
    """
    weights = train_weights()
    rank = {kind: k for k, kind in enumerate(KINDS)}
    listed = lambda spans: [{"start": a, "rank": rank[k], "end": b, "kind": k} for a, b, k in spans]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [find_spans(text.as_py(), weights) for text in batch.column(1)]
            columns = [pa.array([listed(f[k]) for f in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "added"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, f"doc_id long, base {SPANS}, added {SPANS}")
