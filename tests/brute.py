"""Small pure-Python versions of the jobs, used only to check the Spark results."""

from __future__ import annotations

import re
import unicodedata

YES = {"si", "s", "true", "1", "x", "y", "yes"}
NO = {"no", "n", "false", "0"}
FLAGS = ["citrica", "tropical", "con_semillas", "se_pela", "dulce"]


def fold(s):
    if s is None:
        return None
    s = s.strip().lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def _parts(cell):
    if cell is None:
        return []
    if fold(cell) in ("", "none", "nan"):
        return []
    return [fold(p) for p in re.split(r"[|,;/]", cell) if fold(p) != ""]


def _count(c):
    if c is None:
        return 0
    t = c.strip()
    return max(int(t), 0) if re.fullmatch(r"[+-]?[0-9]+", t) else 0


def merge_catalog(rows):
    cat = {}
    for r in rows:
        key = fold(r["nombre"])
        if not key:
            continue
        e = cat.setdefault(key, {"color": set(), **{f: set() for f in FLAGS}, "n": 0})
        colours = set(_parts(r["color"]))
        if "marron" in colours:
            colours.add("cafe")
        e["color"] |= colours
        for f in FLAGS:
            for p in _parts(r[f]):
                if p in YES:
                    e[f].add(True)
                elif p in NO:
                    e[f].add(False)
        e["n"] += _count(r.get("apariciones"))
    return cat


def probe(r):
    c = fold(r["color"]) if r["color"] is not None else None
    if c in (None, "", "?"):
        c = None
    return c, {f: r[f] for f in FLAGS}


def matches(e, c, fl):
    if c is not None and c not in e["color"]:
        return False
    return all(fl[f] is None or fl[f] in e[f] for f in FLAGS)


def score(e, c, fl):
    s = (2 if c is not None else 0) + sum(1 for f in FLAGS if fl[f] is not None)
    size = len(e["color"])
    s += 2 if size <= 1 else (1 if size == 2 else 0)
    return s + sum(1 for f in FLAGS if len(e[f]) == 1)


def replay(turns_by_conv, tiers):
    """Sequential dialogue state machine; ``tiers`` maps tier -> [(compiled pattern, intent)]."""
    def first(text, tier):
        for p, intent in tiers.get(tier, []):
            if p.search(text):
                return intent
        return None

    out = {}
    for conv, turns in turns_by_conv.items():
        state = "opening"
        for turn, text in sorted(turns):
            if state == "closed":
                out[(conv, turn)] = ("closed", None, None)
                continue
            order = ["greeting", "rule", "fallback", "exit"] if state == "opening" else ["exit", "greeting", "rule", "fallback"]
            tier, intent = "unknown", "unknown"
            for t in order:
                m = first(text, t)
                if m is not None:
                    tier, intent = t, m
                    break
            out[(conv, turn)] = (state, tier, intent)
            state = "closed" if tier == "exit" else ("opening" if tier == "unknown" else "followup")
    return out
