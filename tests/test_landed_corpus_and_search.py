"""Building a corpus from landed files, repairing texts, searching them, and reports from text files."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
import re
from collections import Counter

import pytest
from conftest import rows_of, same_rows
from pyspark.sql import functions as F

from wordtally.functions.repair import repair_text
from wordtally.plans.headline_search import search, word_times, write_word_index
from wordtally.plans.landed_corpus import corpus_records
from wordtally.plans.repost_flow import REPOST_FLOW_BETWEEN_HOSTS_SQL, repost_flow_between_hosts
from wordtally.sources.stop_lists import StopWords

LINES = """2008/06/08 The oil war: oil prices rise
2008/12/31 War in the U.S.
2009/01/01 Oil &amp; gas; the anti-war march
2016/07/01 Gas, GAS and gas!
2016/07/01 123
"""


def test_corpus_records(spark):
    # Made-up files; the last gzip file is cut short on purpose.
    text = "2010/02/03 Oil, gas\r\n2010-02-04,a,b\r2010/02/30 no such day\n\n2001/01/01 early\nno date"
    table = 'Date,News\n2010-02-05,"said ""no""\nto talks"\n\n2010-2-5,short\n2010-02-06\n'
    files = spark.createDataFrame([
        ("a/one.txt", b"\xef\xbb\xbf" + text.encode()), ("a/two.txt.gz", gzip.compress(b"2010/02/07 ba\xffd")),
        ("b/three.csv", table.encode()), ("b/cut.txt.gz", gzip.compress(text.encode() * 9)[:-9]),
        ("b/_done.txt", b"x"), ("b/.one.txt", b"x"), ("b/readme.md", b"x"), ("b/empty.txt", b""), ("b/null.txt", None),
    ], "path string, content binary")
    day = lambda n: dt.date(2010, 2, n)
    got = {tuple(r) for r in corpus_records(files).collect()}
    assert got == {
        ("a/one.txt", 1, day(3), "Oil, gas", None), ("a/one.txt", 2, day(4), "a,b", None),
        ("a/one.txt", 3, None, "2010/02/30 no such day", "no_date"), ("a/one.txt", 4, None, "", "no_date"),
        ("a/one.txt", 5, dt.date(2001, 1, 1), "early", "out_of_span"), ("a/one.txt", 6, None, "no date", "no_date"),
        ("a/two.txt.gz", 1, day(7), "ba�d", None), ("b/three.csv", 1, day(5), 'said "no"\nto talks', None),
        ("b/three.csv", 2, None, "short", "no_date"), ("b/three.csv", 3, day(6), None, None),
        ("b/cut.txt.gz", 0, None, None, "damaged")}


def test_repair_text(spark):
    # Made-up damaged texts and what they should read.
    cases = {
        " b'Oil &amp; gas' ": "Oil & gas", 'b"x"': "x", "b'": "b'", "b'x\"": "b'x\"", "b'b'x''": "b'x'",
        "&amp;quot; &LT;&#39;&#x27;&#X27;&#0039;": "&quot; <''''", "&#0; &#xD800; &#x110000; &amp &nbsp;": "&#0; &#xD800; &#x110000; &amp &nbsp;",
        "&#128512;&#xe9;": "\U0001f600é", "a\r\n\tb\n": "a b", "&#32;x&#10;": "x", "": "", None: None, "50% $1 \\n": "50% $1 \\n",
        "a&#65279;b": "a\ufeffb", "b'x'\u2028": "b'x'\u2028"}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want string")
    wrong = rows.withColumn("got", repair_text("text")).where(~F.col("got").eqNullSafe(F.col("want")))
    assert wrong.collect() == []


def test_repost_flow(spark, sf_dir, duck, odd_dir, odd_duck):
    for folder, con in [(sf_dir, duck), (odd_dir, odd_duck)]:
        same_rows(repost_flow_between_hosts(spark, folder), con, REPOST_FLOW_BETWEEN_HOSTS_SQL, approx_cols=(3,))


def test_search_matches_brute_force(spark, scratch_dir):
    texts = {1: "Oil prices rise", 2: "oil oil and the sea", 3: "prices", 4: "the", 5: None, 6: "Sea", 7: "Prices"}
    stop = StopWords(spark.createDataFrame([("the",), ("and",)], "word string"), 2)
    write_word_index(spark.createDataFrame(list(texts.items()), "post_id long, headline string"), stop, scratch_dir + "/index")
    bags = {i: Counter(w for w in re.findall("[a-z]+", (t or "").lower()) if w not in ("the", "and")) for i, t in texts.items()}
    bags = {i: b for i, b in bags.items() if b}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    scores = {}
    for i, bag in bags.items():
        for w in ("oil", "prices"):
            n = sum(w in b for b in bags.values())
            if bag[w]:
                part = math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * 2.2 * bag[w] / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
                scores[i] = scores.get(i, 0) + part
    best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:3]
    got = rows_of(search(spark, scratch_dir + "/index", ["The oil PRICES oil", "unknown"], stop, k=3))
    assert got == [("The oil PRICES oil", rank + 1, i, pytest.approx(scores[i])) for rank, i in enumerate(best)]


def test_repeated_words_are_counted_within_their_post(spark):
    stop = StopWords(spark.createDataFrame([("the",)], "word string"), 1)
    posts = spark.createDataFrame([(1, "Oil, the sea, oil"), (2, "the"), (3, None), (4, "sea")], "post_id long, headline string")
    found = word_times(posts, stop)
    assert rows_of(found) == [(1, "oil", 2, 3), (1, "sea", 1, 3), (4, "sea", 1, 1)]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
