"""Column functions shared by the operators and jobs."""

from varda.functions.calendar import calendar_parts, cyclic_calendar, cyclic_encode
from varda.functions.numeric import finite_or_null, hash_order, nan_to_null, round_half_away, safe_div
from varda.functions.text import (
    expand_synonyms,
    fold_text,
    parse_count,
    parse_flag,
    parse_flag_set,
    parse_string_set,
    sole_value,
    strip_marks,
    trim_unicode,
)

__all__ = [
    "calendar_parts",
    "cyclic_calendar",
    "cyclic_encode",
    "expand_synonyms",
    "finite_or_null",
    "fold_text",
    "hash_order",
    "nan_to_null",
    "parse_count",
    "parse_flag",
    "parse_flag_set",
    "parse_string_set",
    "round_half_away",
    "safe_div",
    "sole_value",
    "strip_marks",
    "trim_unicode",
]
