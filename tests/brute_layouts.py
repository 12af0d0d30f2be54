"""Plain-Python versions of the layout rules, read row by row, for comparison.

Each function takes the cells of all sheets as a list of dicts and returns the
rows the Spark extractor should produce.  They follow the rules literally and
favour clarity over speed; they are only run on small tables.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

SPECIAL = str.maketrans({"º": "o", "ª": "a", "²": "2", "³": "3", "¹": "1"})


def fold(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s.lower().translate(SPECIAL))
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return " ".join(s.split())


def strip(s):
    return None if s is None else s.strip()


def by_sheet(cells):
    sheets = defaultdict(dict)
    for c in cells:
        sheets[c["sheet_id"]][(c["row"], c["col"])] = c
    return sheets


def as_text(c):
    if c is None:
        return None
    if c["text"] is not None:
        return c["text"]
    if c["num"] is not None:
        n = c["num"]
        return str(int(n)) if n == int(n) else repr(n)
    if c["dt"] is not None:
        return c["dt"].strftime("%Y-%m-%d %H:%M:%S")
    return None


def table(cells):
    out = []
    for sid, grid in by_sheet(cells).items():
        counts = defaultdict(int)
        for (r, _c) in grid:
            if r <= 40:
                counts[r] += 1
        best = None
        for r in sorted(counts):
            if counts[r] >= 2 and (best is None or counts[r] > counts[best]):
                best = r
        if best is None:
            continue
        last_col = max(c for (r, c) in grid if r == best)
        names, seen = {}, defaultdict(int)
        for col in range(1, last_col + 1):
            label = strip(as_text(grid.get((best, col)))) or ""
            name = label if label else "col"
            n = seen[name]
            seen[name] += 1
            names[col] = name if n == 0 else f"{name}_{n}"
        rows = sorted({r for (r, _c) in grid if r > best})
        prev, body_rows = best, []
        for r in rows:
            if r - prev - 1 >= 10:
                break
            body_rows.append(r)
            prev = r
        body = [grid[(r, c)] for (r, c) in grid if r in set(body_rows) and c <= last_col]
        if len({c["col"] for c in body}) < 2:
            continue
        out += [(sid, c["row"], c["col"], names[c["col"]], c["text"], c["num"], c["dt"]) for c in body]
    return out


def _stop_rows(grid, base, first, gap):
    rows = sorted({r for (r, _c) in grid if r >= first})
    prev, kept = base, []
    for r in rows:
        if r - prev - 1 >= gap:
            break
        kept.append(r)
        prev = r
    return kept


def level_blocks(cells):
    out = []
    for sid, grid in by_sheet(cells).items():
        starts = []
        for (r, c), cell in grid.items():
            nxt = grid.get((1, c + 1))
            if r == 1 and fold(cell["text"]) in ("id do poco", "poco") and nxt is not None and nxt["dt"] is not None:
                starts.append((c, nxt["dt"]))
        if not starts:
            continue
        for r in _stop_rows(grid, 2, 3, 5):
            for c, ts in starts:
                well = strip(as_text(grid.get((r, c))))
                if not well:
                    continue

                def raw(k):
                    cell = grid.get((r, c + k))
                    return (cell["text"], cell["num"]) if cell else (None, None)

                def remark(k):
                    t = strip(as_text(grid.get((r, c + k))))
                    return None if t in (None, "", "-") else t

                out.append((sid, c, r, ts, well, *raw(1), *raw(2), *raw(3), remark(4), remark(5)))
    return out


def level_matrix(cells):
    out = []
    for sid, grid in by_sheet(cells).items():
        measures = {}
        for (r, c), cell in grid.items():
            if r == 1 and cell["text"] is not None:
                f = re.sub(r"\s*\(m\)$", "", fold(cell["text"]))
                if f in ("na", "no", "fl"):
                    measures[c] = f
        if not measures:
            continue
        date_cols = sorted((c, cell["dt"]) for (r, c), cell in grid.items() if r == 2 and cell["dt"] is not None)
        col_key = {}
        for c, m in measures.items():
            left = [d for dc, d in date_cols if dc <= c]
            if left:
                col_key[c] = (m, left[-1])
        dates = sorted({d for _m, d in col_key.values()})
        if not dates:
            continue
        for r in _stop_rows(grid, 2, 3, 5):
            well = strip(as_text(grid.get((r, 1))))
            if not well:
                continue
            for d in dates:
                vals = {}
                for m in ("na", "no", "fl"):
                    cols = [c for c, (mm, dd) in col_key.items() if mm == m and dd == d and (r, c) in grid]
                    cell = grid[(r, max(cols))] if cols else None
                    vals[m] = (cell["text"], cell["num"]) if cell else (None, None)
                out.append((sid, r, d, well, *vals["na"], *vals["no"], *vals["fl"]))
    return out


def _locale(t):
    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"[+-]?[0-9.]*[0-9][0-9.]*,[0-9]+", t):
        return float(t.replace(".", "").replace(",", "."))
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return float(t)
    return None


def _unit(cell):
    if cell["num"] is not None:
        return cell["num"]
    t = cell["text"]
    if t is None:
        return None
    m = re.search(r"[+-]?[0-9.,]*[0-9][0-9.,]*", t)
    v = _locale(m.group(0)) if m else None
    if v is not None and "ms" in fold(t):
        v *= 1000
    return v


def insitu_blocks(cells):
    out = []
    for sid, grid in by_sheet(cells).items():
        point, names, date = None, None, None
        for r in sorted({r for (r, _c) in grid}):
            b, c = grid.get((r, 2)), grid.get((r, 3))
            bt = b["text"] if b else None
            ct = c["text"] if c else None
            if b is not None and b["dt"] is not None:
                date = b["dt"]
            if fold(bt) == "data" and ct is not None and ct.strip():
                point, names = ct.strip().upper(), None
            elif fold(ct) == "ph":
                names = {col: cell["text"].strip() for (rr, col), cell in grid.items()
                         if rr == r and col >= 3 and cell["text"] is not None and cell["text"].strip()}
            elif ct is not None and "saida" in fold(ct):
                point, names = "SAIDA", None
            elif date is not None and point is not None and names:
                for col, name in names.items():
                    cell = grid.get((r, col))
                    if cell is None:
                        continue
                    v = _unit(cell)
                    if v is not None:
                        out.append((sid, r, col, date, point, name, v))
    return out
