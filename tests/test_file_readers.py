"""Readers of files on disk: stop-list files, text lines and CSV exports."""

from __future__ import annotations

import gzip
import os

import pytest

from wordtally.operators.tokens import remove_stop_words, tokenize
from wordtally.sources.csv_exports import read_headlines_csv
from wordtally.sources.stop_lists import read_stop_word_files


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def kept(spark, text, stop):
    df = spark.createDataFrame([(1, text)], "post_id long, headline string")
    return [r["word"] for r in remove_stop_words(tokenize(df, positions=True), stop).orderBy("position").collect()]


def test_stop_list_files(spark, scratch_dir):
    crlf = write(f"{scratch_dir}/a.txt", b"a\r\nthe\nof")
    assert kept(spark, "a bad end of the war", read_stop_word_files(spark, crlf)) == ["bad", "end", "war"]
    upper = write(f"{scratch_dir}/b.txt", b"The\n")
    assert kept(spark, "The war", read_stop_word_files(spark, upper)) == ["the", "war"]
    verbatim = write(f"{scratch_dir}/c.txt", b"the \nwon't\n")
    assert kept(spark, "the won't", read_stop_word_files(spark, verbatim)) == ["the", "won", "t"]
    one, two = write(f"{scratch_dir}/d1.txt", b"a\n"), write(f"{scratch_dir}/d2.txt", b"a\nthe\n")
    assert kept(spark, "a war the war", read_stop_word_files(spark, [one, two])) == ["war", "war"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_stop_word_files(spark, f"{scratch_dir}/missing.txt")


def test_csv_exports(spark, scratch_dir):
    path = write(f"{scratch_dir}/export.csv",
                 b'Date,News\n2009-01-02,"Oil, gas rise"\r\n2009-01-03,"He said ""no""\nto talks"\n')
    rows = sorted(tuple(r) for r in read_headlines_csv(spark, path).collect())
    assert [(d.isoformat(), h, line) for d, h, line in rows] == [
        ("2009-01-02", "Oil, gas rise", "2009/01/02 Oil, gas rise"),
        ("2009-01-03", 'He said "no"\nto talks', '2009/01/03 He said "no" to talks'),
    ]
