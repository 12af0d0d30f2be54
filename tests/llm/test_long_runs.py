"""Texts of a million characters without a break are scanned in seconds, with the same spans.

The texts, addresses and credentials are made up.
"""

from __future__ import annotations

import random
import re
import time

from wellspark.llm import personal_data, secrets
from wellspark.llm.html_text import main_text

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_are_those_of_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice("ab1.@_-% é") for _ in range(rng.randrange(30)))
        found = personal_data.pattern_spans(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        numbers = "".join(rng.choice("12..3 ") for _ in range(30))
        found = [s[:2] for s in personal_data.pattern_spans(numbers) if s[2] == "ip"]
        small = lambda m: all(int(p) <= 255 for p in m[0].split("."))
        assert found == [m.span() for m in IP.finditer(numbers) if small(m)]


def test_long_runs_take_seconds():
    begun = time.process_time()
    assert not [s for s in personal_data.pattern_spans("7" * 1_000_000) if s[2] == "ip"]
    assert personal_data.pattern_spans("x" * 1_000_000 + " @ a@b.org")[-1][2] == "email"
    lines = "\n".join(f"user: name{k} pass: word{k} {k:040x}" for k in range(40_000))
    known = secrets.pattern_spans(lines)
    assert len(known) == 40_000 and len(secrets.weak_parts(lines, known)) == 80_000
    assert main_text("<p>" + "<" * 400_000).count("<") > 300_000
    main_text("<p>text" + "<a " * 300_000)
    assert time.process_time() - begun < 30
