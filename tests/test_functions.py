from pyspark.sql import functions as F

from varda.functions.text import fold_text, parse_count, parse_flag, parse_flag_set, parse_string_set, expand_synonyms


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_fold_text_trims_lowercases_and_strips_marks(spark):
    assert _one(spark, ["  PIÑA\t", "Éxito\n", "ça", None], fold_text) == ["pina", "exito", "ca", None]


def test_fold_text_messages_read_null_as_empty(spark):
    assert _one(spark, [None], lambda c: fold_text(c, null_as_empty=True)) == [""]


def test_fold_is_idempotent(spark):
    once = _one(spark, ["  Mañana ÉS  "], fold_text)
    assert _one(spark, once, fold_text) == once


def test_parse_flag_spellings(spark):
    got = _one(spark, ["Sí", "x", "0", "?", "t"], lambda c: parse_flag(fold_text(c)))
    assert got == [True, True, False, None, None]


def test_parse_sets(spark):
    colours = _one(spark, ["Marrón; verde/verde", "NaN", "nan,rojo", None, " | "],
                   lambda c: expand_synonyms(parse_string_set(c), {"marron": "cafe"}))
    assert colours == [["cafe", "marron", "verde"], [], ["nan", "rojo"], [], []]
    flags = _one(spark, ["True|n", "SI, x", "?", "none"], parse_flag_set)
    assert flags == [[False, True], [True], [], []]


def test_parse_count(spark):
    assert _one(spark, [" 7 ", "-2", "3.5", None, "abc", "+4"], parse_count) == [7, 0, 0, 0, 0, 4]
