"""SimHash and embedding near-duplicates against brute force over all pairs."""

import random

import numpy as np

from wordtally.llm.embedding_dedup import count_links, near_duplicate_vectors
from wordtally.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from wordtally.operators.graph import connected_components


def groups(linked, names):
    """Smallest reachable name of each row of a boolean link table."""
    labels = np.array(names)
    while True:
        found = np.array([labels[row].min() for row in linked])
        if (found == labels).all():
            return labels.tolist()
        labels = found


def test_fingerprint_links_connect_what_lies_within_two_bits(spark):
    draw = random.Random(5)
    values = {0}
    for _ in range(12):  # some values alone, some in crowds a few bits wide
        base = draw.getrandbits(63)
        values |= {base ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(draw.choice([1, 2, 40]))}
    values = sorted(values)
    for bits in (1, 2):
        links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), bits)
        got = dict(connected_components(links).collect())
        table = np.array([[(a ^ b).bit_count() <= bits for b in values] for a in values])
        assert [got.get(v, v) for v in values] == groups(table, values)


def test_near_duplicates_keep_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, None), (8, " \n"), (7, "one"), (7, "one"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, None), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert fingerprint(b"", 3) == 0
    kept = [r.doc_id for r in drop_near_duplicates(spark, docs).collect()]
    assert len(kept) == 4 and kept.count(7) == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + draw.normal(size=16) * 0.12).tolist()) for i in range(200)]
    rows += [(200, rows[7][1]), (201, [2 * x for x in rows[7][1]])]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16)]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    names = [i for i, _ in rows]
    for i, links, group in zip(names, linked.sum(axis=1) - 1, groups(linked, names)):
        assert got[i] == (links, group, i == group)
    assert all(got[i] == (0, i, True) for i, _ in odd)


def test_close_pairs_are_found_in_a_crowd_of_loosely_similar_vectors(spark):
    draw = np.random.default_rng(8)
    n = 12000
    for shared in (0.0, 1.2):  # evenly spread, and all within a wide cone
        units = draw.normal(size=(n, 48)) + shared * draw.normal(size=48)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        aside = draw.normal(size=(n // 2, 48))
        aside -= (aside * units[::2]).sum(axis=1, keepdims=True) * units[::2]
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        units[1::2] = 0.901 * units[::2] + (1 - 0.901 ** 2) ** 0.5 * aside
        rows = spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<double>")
        got = near_duplicate_vectors(rows).toPandas().sort_values("vec_id")
        expected = (units @ units.T >= 0.9).sum(axis=1) - 1
        assert expected.sum() >= n and (got.n_links.to_numpy() == expected).mean() >= 0.998


def test_tiles_of_a_group_are_spread_over_tasks(spark):
    rows = spark.createDataFrame([(1, 1, [1.0, 0.0], 1)], "v long, group long, vector array<double>, copies long")
    plan = count_links(rows, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
