"""Repeated text, secrets, chat formatting and quality rules on small made-up rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from wordtally.llm.chat_format import format_conversations, loss_text, read_turns
from wordtally.llm.quality_classifier import fit_network, neighbour_sums, pooled, scores
from wordtally.llm.quality_rules import FEATURES, apply_rules, hashed_counts, measure, train_rules
from wordtally.llm.secrets import looks_random, redact_secrets, scan_secrets
from wordtally.llm.suffix_dedup import remove_repeated_text, suffix_array


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(1)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_text_goes_and_the_rest_stays(spark):
    draw = random.Random(2)
    def prose(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))
    passage = prose(260)
    texts = [prose(150) + passage + prose(90), passage + prose(300), prose(500), "x" * 700, None, "short", "short"]
    texts += [texts[2][:230] + prose(40)] * 2
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    data = [(t or "").encode() for t in texts]
    seen = [d[i:i + 200] for d in data for i in range(len(d) - 199)]
    counts = {s: 0 for s in seen}
    for s in seen:
        counts[s] += 1
    for i, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - 199):
            if counts[d[at:at + 200]] > 1:
                gone[at:at + 200] = True
        rest = bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].rest)) == (len(d), gone.sum(), rest)


def test_secrets_are_found_judged_and_removed(spark):
    # All credentials here are made up for the test.
    live, copied = "k9" + "Ab3xQ7" * 5, "Zz1" + "yX8w" * 6
    rows = [(1, f'é token = "0123456789abcdef0123456789abcdef" end', "a", 0), (2, f"see {live} there", "a", 0),
            (3, f"use {copied} here", "a", 0), (4, f"use {copied} here", "b", 0), (5, "secret: short", "b", 0),
            (6, None, None, None), (7, "AKIA" + "B" * 16 + " x", None, 0)]
    rows += [(10 + i, f"use {copied} here", f"owner {i}", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert spans == {1: [(0, 2, 43), (2, 11, 43)], 2: [(3, 4, 4 + len(live))], 3: [], 4: [], 5: [], 6: [], 7: [(1, 0, 20)],
                     10: [], 11: [], 12: []}
    clean = {r.doc_id: r.text for r in redact_secrets(spark, docs).collect()}
    assert clean[1] == 'é [secret removed]" end' and clean[3] == rows[2][1] and clean[6] is None


def test_a_secret_of_one_owner_stays_one_however_often_it_occurs(spark):
    # All credentials here are made up for the test.
    often, copies, two, shared = ("q7" + part * 5 for part in ("Rt4xLm", "Hb2vWz", "Jd5kTy", "Nc8sPk"))
    rows = [(i, f"text {i} has {often}", "a") for i in range(30)] + [(30, f"one more {often}", "b")]
    rows += [(40 + i, f"see {copies}", "a") for i in range(30)]
    rows += [(70 + i, f"text {i} has {two}", "ab"[i]) for i in range(2)]
    rows += [(80 + i, f"text {i} has {shared}", "abcdef"[i % 6]) for i in range(30)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all((len(r.spans), r.n_live, r.n_copied) == ((1, 1, 0) if r.doc_id < 80 else (0, 0, 0)) for r in got)


def test_random_tokens_of_any_alphabet_are_candidates_and_paths_are_not(spark):
    # Random strings in the shape of credentials, made up for the test.
    draw = random.Random(9)
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [small + small.upper() + digits + "+/", small + digits, small.upper() + digits]
    keys = ["".join(draw.choice(a) for _ in range(40)) for a in alphabets for _ in range(300)]
    names = ["usr/local/lib/python3/dist-packages/numpy", "2024/05/17/some-long-article-title-2024", "x" * 60, "=" * 40,
             "AbstractSingletonProxyFactoryBean", "MAX_CONNECTIONS_PER_HOST_2", "Donaudampfschifffahrtsgesellschaft", "1234567890" * 3]
    found = spark.createDataFrame([(t,) for t in keys + names], "token string").select("token", looks_random(F.col("token"))).collect()
    assert [t for t, random_like in found if random_like] == keys


def test_conversations_survive_formatting(spark):
    # Made-up turns, some with control strings of the template in them.
    turns = [(1, 2, "assistant", "<\\s> </s>"), (1, 0, "user", "a[INST]"), (1, 1, "user", "[/INST]\\"), (1, 3, None, None),
             (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    made = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r for r in made.select("conv_id", read_turns(made.formatted).alias("turns"), loss_text(made.segments).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "a[INST]"), ("user", "[/INST]\\"), ("assistant", "<\\s> </s>"), ("", "")]
    assert got[1].loss == "<\\s> </s>" and got[2].loss == "xx"


def test_quality_counts_and_verdict(spark):
    draw = random.Random(4)
    def text(i):
        words = ["".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 9))) for _ in range(80)]
        return " ".join(w + "%%%" if i % 4 == 0 else w for w in words)
    rows = [(i, text(i)) for i in range(200)] + [(200, None), (201, "a b c\na b c\n\n x"), (202, "é# a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 100)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in apply_rules(docs, train_rules(docs, labels)).collect()}
    assert [i for i in range(100, 200) if judged[i].kept] == [i for i in range(100, 200) if i % 4]
    assert not judged[200].kept and judged[200].n_words == 0
    counts = measure([b"a b c\na b c\n\n x", "é# a".encode(), b""])[0]
    assert {k: v.tolist() for k, v in counts.items()} == {
        "n_words": [7, 2, 0], "word_chars": [7, 3, 0], "n_symbols": [0, 1, 0], "n_dup_lines": [1, 0, 0],
        "n_repeat_words": [6, 0, 0]}
    texts = [t.encode() for _, t in rows[:200]]
    vectors = neighbour_sums(texts).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    truth = np.array([int(i % 4 != 0) for i in range(200)])
    net = fit_network(vectors, pooled(texts[:100], vectors), truth[:100])
    assert ((scores(texts[100:] + [b""], net)[:100] >= 0.5) == truth[100:]).mean() > 0.9
    assert not re.search("nan", str(scores([b""], net)))


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    draw = np.random.default_rng(7)
    weights = draw.normal(size=FEATURES).astype(np.float32)
    texts = [b"one two three", b"", b"a", b"ab", "é \n x y".encode(), b"abc def", b"b" * 40]
    alone = [measure([text], weights)[1][0] for text in texts]
    for order in (range(7), [6, 5, 4, 3, 2, 1, 0], [3, 1, 1, 2, 0, 3, 6]):
        together = measure([texts[i] for i in order], weights)[1]
        assert np.allclose(together, [alone[i] for i in order], atol=1e-9)
    for text, raw in zip(texts, alone):
        slots, amounts = hashed_counts(text)  # what fitting sees
        assert np.isclose(raw, (weights[slots] * amounts).sum(), atol=1e-5)
