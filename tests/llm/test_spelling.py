"""Spelling variants against a comparison of all pairs of words."""

import random

from wordtally.llm.spelling import LONGEST_GRAM, document_spelling, listed_grams, one_edit_pairs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1:] or (len(a) == len(b) and a[same + 1:] == b[same + 1:])


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = [best if best and counts[best] >= 2 * n else None, None, n, len(near)]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return {w: (*row, counts[row[0]] if row[0] else None) for w, row in found.items()}


def test_variants_match_brute_force(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.choice([5, 5, 6, 7, 8]))) for _ in range(500)}
    words |= {"under" + "".join(draw.choices("stand\U0001d51e", k=draw.randrange(6))) for _ in range(200)} | {"a" * 300, "a" * 301}
    counts = {w: draw.choice([3, 4, 6, 9, 13, 30, 200]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarely",)] * 2 + [("four",)] * 9 + [(None,)] * 4
    got = {r[0]: tuple(r[1:]) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == expected(counts)


def test_index_of_words_is_not_broadcast(spark):
    plan = one_edit_pairs(spark.createDataFrame([("house", 9), ("mouse", 3)], "word string, n long").coalesce(1))
    assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()


def test_pairs_share_a_listed_gram_whatever_is_frequent():
    draw = random.Random(9)
    for _ in range(3000):
        a = "".join(draw.choices("ab", k=draw.randrange(5, 11)))
        at = draw.randrange(len(a) + 1)
        b = draw.choice([a[:at] + "a" + a[at:], a[:at] + "b" + a[at + 1:], a[:at] + a[at + 1:]])
        if b == a or len(b) < 5:
            continue
        grams = ["".join(draw.choices("ab\x02\x03", k=draw.randrange(2, 6))) for _ in range(40)]
        frequent = {g: draw.randrange(1, 5) for g in grams}
        short, long = sorted((a, b), key=len)
        shift = len(long) - len(short)
        one = {(g, p + s) for _, g, p in listed_grams(short, frequent, LONGEST_GRAM) for s in range(shift + 1)}
        assert one & {(g, p) for _, g, p in listed_grams(long, frequent, LONGEST_GRAM)}


def test_words_of_documents(spark):
    # Made-up texts with a misspelt word.
    rows = [(1, "Letter letter LETTER, leter-leter?", "w"), (2, "leter letter Ägypten ägypten", None), (3, None, "w"), (3, "", "w")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = sorted(tuple(r) for r in document_spelling(docs).collect())
    assert got == [("leter", None, "leter", 6, 1, None), ("letter", None, "letter", 8, 1, None)]
    assert document_spelling(docs.limit(0)).count() == 0
