"""Graph and sketch jobs against brute-force computations in Python."""

from __future__ import annotations

import collections
import itertools
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from wordtally.operators.graph import connected_components, pagerank
from wordtally.plans import approximate as A
from wordtally.plans import headline_words as H


def posts_and_stop(sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "headlines.parquet")).to_pylist()
    posts = {r["post_id"]: r for r in rows}
    stop = {r["entry"] for r in pq.read_table(os.path.join(sf_dir, "stop_entries.parquet")).to_pylist()
            if r["list_name"] == "extended"}
    return posts, stop


def kept_of(text, stop):
    if text is None:
        return []
    folded = text.lower()
    return [t for t in re.findall("[A-Za-z]+", folded) if t not in stop]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).selectExpr("id AS src", "id + 1 AS dst")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_connected_components_small(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y"), ("a", "d")], "src string, dst string")
    got = dict((r["node"], r["component"]) for r in connected_components(edges).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


@pytest.mark.parametrize("undirected", [False, True])
def test_pagerank_matches_linear_solve(spark, undirected):
    # A made-up weighted graph with two components.
    und = [("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 5.0), ("x", "y", 1.0)]
    rows = [(1, s, d, w) for s, d, w in und] + [(1, d, s, w) for s, d, w in und]
    edges = spark.createDataFrame(rows, "g int, src string, dst string, weight double")
    got = {r["node"]: r["score"] for r in pagerank(edges, by=("g",), tolerance=1e-13, undirected=undirected).collect()}
    nodes = sorted({n for s, d, _ in und for n in (s, d)})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in und:
        m[idx[s], idx[d]] += w
        m[idx[d], idx[s]] += w
    p = m / m.sum(axis=0, keepdims=True)
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    for node in nodes:
        assert got[node] == pytest.approx(exact[idx[node]], abs=1e-10)


def test_approximations_within_bounds(spark, sf_dir):
    exact_distinct = {r["year"]: r["n"] for r in
                      H.year_word_counts(spark, sf_dir).groupBy("year").count().withColumnRenamed("count", "n").collect()}
    for r in A.approx_distinct_words_by_year(spark, sf_dir).collect():
        assert abs(r["distinct_words"] - exact_distinct[r["year"]]) <= 0.05 * exact_distinct[r["year"]]
    counts = {r["word"]: r["cnt"] for r in H.word_counts(spark, sf_dir).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    c100 = ranked[min(99, len(ranked) - 1)][1]
    approx = [tuple(r) for r in A.approx_top_words_overall(spark, sf_dir).collect()]
    assert len(approx) == min(100, len(counts))
    for rank, word, cnt in approx:
        assert abs(cnt - counts[word]) <= 0.001 * total
    present = {w for _, w, _ in approx}
    assert all(w in present for w, c in ranked if c >= c100 + 0.002 * total)


def test_length_quantiles_within_bounds(spark, sf_dir):
    from wordtally.plans.year_compare import headline_lengths
    lengths = collections.defaultdict(list)
    for r in headline_lengths(spark, sf_dir).collect():
        lengths[r["year"]].append(r["length"])
    for r in A.approx_headline_length_quantiles(spark, sf_dir).collect():
        values = sorted(lengths[r["year"]])
        n = len(values)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)
