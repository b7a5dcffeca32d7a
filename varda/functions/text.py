"""Text column functions: Unicode folding and parsing of hand-typed cells.

All of them are plain Spark SQL expressions (``regexp_replace``, ``translate``,
``split``, higher-order array functions), so they run inside whole-stage code
generation and work unchanged on streams.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelled answers accepted as yes / no in catalog cells (after folding).
YES_TOKENS = ["si", "s", "true", "1", "x", "y", "yes"]
NO_TOKENS = ["no", "n", "false", "0"]
# A whole set cell that folds to one of these means "no value".
EMPTY_SET_TOKENS = ["", "none", "nan"]
# Separators between the values of one set cell.
SET_SEPARATORS = r"[|,;/]"

_TRIM = r"(?U)^\s+|\s+$"


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus marks.

    Derived from ``unicodedata`` for the Basic Multilingual Plane; the matching
    replacement string holds the base character.  Decompositions into several base
    characters (Hangul syllables, for instance) are left as they are.
    """
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def unicode_version() -> str:
    return f"{unicodedata.unidata_version} (python {sys.version_info.major}.{sys.version_info.minor})"


def strip_marks(c: Column) -> Column:
    """Decompose accented characters and drop the combining marks (``ñ`` -> ``n``)."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}+", "")


def trim_unicode(c: Column) -> Column:
    """Trim Unicode white space (spaces, tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(c, _TRIM, "")


def fold_text(c: Column, null_as_empty: bool = False) -> Column:
    """Trim, lower-case, decompose and drop combining marks.

    NULL stays NULL unless ``null_as_empty`` (messages read a missing text as '').
    """
    out = strip_marks(F.lower(trim_unicode(c)))
    if null_as_empty:
        out = F.coalesce(out, F.lit(""))
    return out


def parse_flag(c: Column) -> Column:
    """A folded yes/no token as BOOLEAN; anything else is NULL."""
    return F.when(c.isin(*YES_TOKENS), F.lit(True)).when(c.isin(*NO_TOKENS), F.lit(False))


def split_set_cell(c: Column) -> Column:
    """Folded, non-blank parts of a set cell; a whole cell of none/nan/'' or NULL is empty."""
    whole = fold_text(c)
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), SET_SEPARATORS), lambda p: fold_text(p))
    kept = F.filter(parts, lambda p: p != F.lit(""))
    return F.when(c.isNull() | whole.isin(*EMPTY_SET_TOKENS), F.array().cast("array<string>")).otherwise(kept)


def parse_string_set(c: Column) -> Column:
    """Set cell as a sorted, distinct array of folded strings."""
    return F.array_sort(F.array_distinct(split_set_cell(c)))


def parse_flag_set(c: Column) -> Column:
    """Set cell as a sorted, distinct array of booleans; unknown tokens are dropped."""
    flags = F.transform(split_set_cell(c), lambda p: parse_flag(p))
    return F.array_sort(F.array_distinct(F.filter(flags, lambda b: b.isNotNull())))


def expand_synonyms(arr: Column, mapping: dict[str, str]) -> Column:
    """Add the one-way synonym of every value present (``marron`` adds ``cafe``)."""
    out = arr
    for source, extra in mapping.items():
        out = F.when(F.array_contains(arr, source), F.array_union(out, F.array(F.lit(extra)))).otherwise(out)
    return F.array_sort(F.array_distinct(out))


def parse_count(c: Column) -> Column:
    """Trimmed text as a non-negative integer; negative, fractional, blank or junk give 0."""
    text = trim_unicode(c)
    value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.greatest(F.coalesce(value, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def sole_value(arr: Column) -> Column:
    """The element of a one-element array, otherwise NULL."""
    return F.when(F.size(arr) == 1, F.get(arr, 0))
