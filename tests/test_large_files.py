"""Files read in many byte ranges give the same lines and records as a whole-file parse."""

from __future__ import annotations

import csv
import io
import os
import random
import re

import pytest

from wordtally.plans.large_files import import_headline_csv, lines_without_year
from wordtally.sources.large_files import large_csv_records, numbered_lines


@pytest.fixture()
def splitting(spark):
    """A session that reads files in ranges of a given size."""
    session = spark.newSession()

    def of(size):
        session.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        session.conf.set("spark.sql.files.openCostInBytes", "1")
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        return session
    return of


def written(folder, text):
    path = os.path.join(folder, "file.txt")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_lines_keep_their_numbers_however_a_file_is_split(splitting, scratch_dir):
    draw = random.Random(3)
    text = "﻿" + "".join(draw.choice(["", "a", "2010/01/02 é word", "x" * 90, "1999 y"]) + draw.choice(["\n", "\r\n", "\r", "\n\n"])
                              for _ in range(90)) + "no end"
    path = written(scratch_dir, text)
    expected = list(enumerate(re.split("\r\n|\r|\n", text[1:]), 1))
    for size in (1 << 20, 97, 61):
        got = numbered_lines(splitting(size), path)
        assert sorted((r.line_no, r.line) for r in got.collect()) == expected
    bad = lines_without_year(splitting(200), path).collect()
    assert {(r.line_no, r.reason) for r in bad} == {
        (n, "out_of_range" if line.startswith("1999") else "no_year") for n, line in expected if not line.startswith("2010")}


def test_quoted_records_across_ranges(splitting, scratch_dir):
    draw = random.Random(4)
    pieces = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "word", "é", "x" * 30]
    rows = [("2010-01-02", "".join(draw.choices(pieces, k=draw.randrange(6)))) for _ in range(70)] + [("", "")]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerows([("Date", "News"), *rows])
    text = out.getvalue()
    path = written(scratch_dir, text)
    starts, at = [], len("Date,News\n")
    for row in rows:
        one = io.StringIO()
        csv.writer(one, lineterminator="\n").writerow(row)
        starts.append(1 + len(re.findall("\r\n|\r|\n", text[:at])))
        at += len(one.getvalue())
    for size in (1 << 20, 150, 83):
        got = sorted(large_csv_records(splitting(size), path).collect(), key=lambda r: r.record_no)
        assert [tuple(r.fields) for r in got] == rows
        assert [(r.record_no, r.line_no) for r in got] == list(enumerate(starts, 1))
    table = import_headline_csv(splitting(300), path, os.path.join(scratch_dir, "table"))
    assert sorted(r.headline for r in table.collect()) == sorted(text for _, text in rows)
    assert table.where("news_date IS NULL").count() == 1
