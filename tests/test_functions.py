"""Column expressions on small hand-made rows, including awkward ones."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from wordtally.functions import (
     normalize_host, scrub_letters, word_tokens, year_prefix,
)
from wordtally.operators.tokens import remove_stop_words, tokenize
from wordtally.sources.stop_lists import StopWords


def tokens_of(spark, text, case_sensitive=False):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(word_tokens("t", case_sensitive).alias("w")).collect()[0]["w"]


def test_tokenizer_cases(spark):
    assert tokens_of(spark, "The U.S. won't sign", True) == ["The", "U", "S", "won", "t", "sign"]
    assert tokens_of(spark, "The U.S. won't sign") == ["the", "u", "s", "won", "t", "sign"]
    assert tokens_of(spark, "anti-war AT&amp;T") == ["anti", "war", "at", "amp", "t"]
    assert tokens_of(spark, "G20 in 2016", True) == ["G", "in"]
    assert tokens_of(spark, "a\tb  c") == ["a", "b", "c"]
    assert tokens_of(spark, "café naïve") == ["caf", "na", "ve"]
    # Dotted capital I (U+0130) folds to i plus a combining dot; the Kelvin
    # sign (U+212A) folds to k.
    assert tokens_of(spark, "\u0130stanbul 5 \u212a", True) == ["stanbul"]
    assert tokens_of(spark, "\u0130stanbul 5 \u212a") == ["i", "stanbul", "k"]
    assert tokens_of(spark, "") == []
    assert tokens_of(spark, "123 !!!") == []
    assert tokens_of(spark, None) is None


def test_scrub_keeps_length(spark):
    df = spark.createDataFrame([("a\tb—c’d é 1",)], "t string")
    out = df.select(scrub_letters("t").alias("s")).collect()[0]["s"]
    assert out == "a b c d   " + " "
    assert len(out) == len("a\tb—c’d é 1")


def test_year_prefix(spark):
    rows = [("2008/01/01 x",), ("2008-01-01,x",), ("2017/01/01 x",), ("Date,News",),
            ("20",), ("",), (" 200 x",), ("\ufffd008 x",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(year_prefix("line")).collect()]
    assert got == [2008, 2008, 2017, None, None, None, None, None]


def test_hosts(spark):
    df = spark.createDataFrame([("WWW.X.EXAMPLE.COM",), ("x.example.com",), ("www.www.a.b",), (None,)], "h string")
    got = [r[0] for r in df.select(normalize_host("h")).collect()]
    assert got == ["x.example.com", "x.example.com", "www.a.b", None]


def test_stop_words_match_whole_tokens_verbatim(spark):
    text = spark.createDataFrame([(1, "a bad end of the war"), (2, "The war"), (3, "the won't")],
                                 "post_id long, headline string")
    stop = spark.createDataFrame([("a",), ("of",), ("The",), ("the ",), ("won't",)], "word string")
    kept = remove_stop_words(tokenize(text, positions=True), StopWords(stop, 5))
    got = sorted(tuple(r) for r in kept.collect())
    assert got == [(1, 2, "bad"), (1, 3, "end"), (1, 5, "the"), (1, 6, "war"),
                   (2, 1, "the"), (2, 2, "war"), (3, 1, "the"), (3, 2, "won"), (3, 3, "t")]
    assert kept.where(F.col("word") == "a").count() == 0


def test_with_year_checks_prefixes(spark):
    import pytest

    from wordtally.operators.years import with_year

    def years(lines, **kw):
        df = spark.createDataFrame([(x,) for x in lines], "line string")
        return [r["year"] for r in with_year(df, **kw).collect()]

    assert years(["2008/01/01 x", "2008-01-01,x", "2017/01/01 x"]) == [2008, 2008, 2017]
    assert years(["2008/01/01 x", "2017/01/01 x", "Date,News", "20", "", " 200 x"],
                 years=(2008, 2016), on_bad_year="drop") == [2008]
    for bad in ["Date,News", "20", "", " 200 x"]:
        with pytest.raises(Exception, match="bad year prefix"):
            years([bad])
    with pytest.raises(Exception, match="bad year prefix"):
        years(["2017/01/01 x"], years=(2008, 2016))


def test_by_frequency_orders_ties_by_word(spark):
    from wordtally.operators.ranking import by_frequency
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, cnt long")
    assert [r["word"] for r in by_frequency(counts).collect()] == ["c", "a", "b", "d"]


def test_export_fields_may_be_very_long():
    from wordtally.sources.csv_exports import parse_export
    text = "word " * 40_000
    assert parse_export(f'Date,News\n2010-01-01,"{text}"\n') == [(1, "2010-01-01", text)]
