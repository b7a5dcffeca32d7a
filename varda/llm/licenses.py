"""Licence notices in texts, found through their rarest words.

Corpus counts give every licence word its inverse document frequency.  Each key phrase is
looked up by its two rarest words: where both point to the same start, the phrase is
verified word by word.  A licence is reported when all its key phrases stand in the text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.sources.tables import read_table


class Licence(NamedTuple):
    """A label and the phrases that must all occur; places of ``notice`` licences are reported."""

    label: str
    phrases: tuple[str, ...]
    notice: bool = False


LICENCES = (
    Licence("gpl", ("gnu general public license",), True),
    Licence("apache", ("apache license",), True),
    Licence("cc-by", ("cc by",), True),
    Licence("mit", ("mit license",), True),
    Licence("mit", ("permission is hereby granted free of charge", "the software is provided as is")),
    Licence("bsd", ("redistribution and use in source and binary forms",)),
    Licence("isc", ("permission to use copy modify and or distribute this software",)),
    Licence("lgpl", ("gnu lesser general public license",)),
    Licence("agpl", ("gnu affero general public license",)),
    Licence("mpl", ("mozilla public license",)),
    Licence("cc-by", ("creative commons attribution",)),
    Licence("cc0", ("cc0 1 0 universal",)),
)


def words_of(text: Column) -> Column:
    """Words between ASCII characters other than digits and letters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def word_weights(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word, over all ``texts`` (words)."""
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    # The empty word stands for the text itself, so one pass counts the texts too.
    counted = texts.select(F.explode(F.concat(F.array(F.lit("")), known)).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def _starts(phrase: list[str], weights: dict[str, float]) -> Column:
    """Where ``phrase`` stands in ``words``, from the places of its two rarest words in ``rare``."""

    def pointed(offset: int) -> Column:
        here = F.filter("rare", lambda h: h["word"] == phrase[offset])
        return F.transform(here, lambda h: h["place"] - offset)

    first, second = _rarest(phrase, weights)
    agreed = F.array_intersect(pointed(first), pointed(second))
    whole = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))


def _rarest(phrase: list[str], weights: dict[str, float]) -> list[int]:
    return sorted(range(len(phrase)), key=lambda i: (-weights[phrase[i]], i))[:2]


def scan_licences(documents: DataFrame, licences: Sequence[Licence] = LICENCES) -> DataFrame:
    """Licences named in ``documents`` (doc_id, text): one row per document.

    Returns doc_id, n_words, n_base (places of notices), first_word and last_word (their
    smallest and largest start, null without any), base_labels, labels (sorted, joined by
    commas, empty without any) and score: the weight of the heaviest licence found, as a
    share of the heaviest there is.  Null and empty texts have no words; repeated rows get
    equal results; an empty table gives no rows.  Other columns are ignored.
    """
    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    phrases = {p: p.split(" ") for licence in licences for p in licence.phrases}
    weights = word_weights(texts, sorted({w for p in phrases.values() for w in p}))
    index = sorted({p[i] for p in phrases.values() for i in _rarest(p, weights)})
    rare = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(index), F.struct(i.alias("place"), w.alias("word")))),
        lambda h: h.isNotNull(),
    )
    found = texts.withColumn("rare", rare).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.struct(*(_starts(words, weights).alias(f"p{i}") for i, words in enumerate(phrases.values()))).alias("starts"),
    )
    starts = {p: F.col(f"starts.p{i}") for i, p in enumerate(phrases)}
    notices = F.flatten(F.array(*(starts[p] for x in licences if x.notice for p in x.phrases)))

    def all_found(licence: Licence) -> Column:
        return sum((F.size(starts[p]) == 0).cast("int") for p in licence.phrases) == 0

    def joined(some: list[Licence]) -> Column:
        labels = F.array(*(F.when(all_found(x), F.lit(x.label)) for x in some))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")

    heavy = [sum(weights[w] for p in x.phrases for w in phrases[p]) for x in licences]
    score = F.greatest(*(F.when(all_found(x), F.lit(h / (max(heavy) or 1))).otherwise(0.0) for x, h in zip(licences, heavy, strict=True)))
    return found.select(
        "doc_id", "n_words", F.size(notices).cast("bigint").alias("n_base"),
        F.array_min(notices).cast("bigint").alias("first_word"), F.array_max(notices).cast("bigint").alias("last_word"),
        joined([x for x in licences if x.notice]).alias("base_labels"), joined(list(licences)).alias("labels"), score.alias("score"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
