"""Loops of words against a search from every place with every period."""

import hashlib
import random

import numpy as np

from wordtally.llm.word_loops import SortedCover, collapse_loops, find_loops, loop_report


def brute_force(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted([s, n, q] for (s, n), q in found.items())


def made_up_texts():
    draw = random.Random(2)
    texts = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 500, [b"a", b"b"] * 40 + [b"a"], [b"a", b"a", b"b"] * 30]
    for _ in range(300):
        words = []
        while len(words) < draw.randrange(120):
            part = draw.choices([b"a", b"b", b"c", b"\xc3\xa9"][:draw.randrange(1, 5)], k=draw.randrange(1, 30))
            words += part * draw.choice([1, 1, 2, 4, 5, 9])
        texts.append(words)
    return texts


def test_loops_match_brute_force():
    texts = made_up_texts()
    for group in (texts, texts[::-1], texts[:1], []):
        assert [part.tolist() for part in find_loops(group)] == [brute_force(words) for words in group]


def test_agreement_of_any_two_places():
    draw = np.random.default_rng(1)
    codes = np.concatenate([draw.integers(0, 2, 150), np.tile([1, 0, 0], 40), np.ones(60, dtype=int), [-1]])
    a, b = draw.integers(0, len(codes), (2, 4000))
    a, b = a[a != b], b[a != b]
    expected = [next(i for i in range(len(codes)) if max(x, y) + i >= len(codes) or codes[x + i] != codes[y + i])
                for x, y in zip(a, b)]
    assert SortedCover(codes).agreement(a, b).tolist() == expected


def test_documents_keep_one_period(spark):
    long = " ".join(f"w{i}" for i in range(60000))
    rows = [(1, "so it goes on and on and on and on and on now", "x"), (2, None, None), (2, " \n", "x"), (3, f"{long} {long}", "x"),
            (4, " ".join([long] * 5), "x"), (None, "é\té\n é é é é", "x"), (None, "é\té\n é é é é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, loops string")
    got = collapse_loops(docs).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert [[tuple(x) for x in r.loops] for r in got] == [[(3, 9, 2)], [], [], [], [(0, 300000, 60000)], [(0, 6, 1)], [(0, 6, 1)]]
    assert [r.text for r in got] == ["so it goes on and now", "", "", f"{long} {long}", long, "é", "é"]
    report = loop_report(docs).collect()
    assert tuple(report[0])[:6] == (1, 1, 3, 9, 2, 4500) and tuple(report[1])[:6] == (2, 0, None, None, None, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"3,9,2\n").hexdigest()
    assert report[1].runs_sha256 == report[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert loop_report(docs.limit(0)).count() == 0
