"""Iterative graph algorithms on edge tables: connected components and PageRank.

Each iteration is a join and an aggregation over the edge table; the state
is checkpointed to the shared checkpoint folder every few iterations so the
plan never grows without bound and a lost executor costs at most those
iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.joins import BROADCAST_ROW_LIMIT
from wordtally.session import checkpoint_root, ship_by_value

ship_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node of each node's component.

    ``edges`` holds undirected ``(src, dst)`` pairs of any sortable type; a
    row with a null end is ignored and a self-link only names its node.

    Every round points each node at the neighbour with the smallest hash
    (itself included) and follows that pointer one step further, replaces the
    ends of all edges by where they arrive and drops the edges that became self-links.  Hash order breaks up sorted
    chains, so the graph shrinks by a constant share per round and a chain of
    n nodes needs about log n rounds.  The rounds stop when no edge is left.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    live = (known.unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct().checkpoint(eager=True))
    nodes = live.select(F.col("src").alias("node")).distinct()
    live = live.where("src != dst")
    steps = []
    while not live.isEmpty():
        def rank(name):
            return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("node"))
        points = (live.groupBy("src").agg(F.min(rank("dst")).alias("_best"))
                  .select(F.col("src").alias("node"), F.least("_best", rank("src"))["node"].alias("to")))
        onward = points.select(F.col("node").alias("to"), F.col("to").alias("_next"))
        points = points.join(onward, "to").select("node", F.col("_next").alias("to")).checkpoint(eager=True)
        steps.append(points)
        live = (live.join(points.select(F.col("node").alias("src"), F.col("to").alias("_a")), "src")
                .join(points.select(F.col("node").alias("dst"), F.col("to").alias("_b")), "dst")
                .where("_a != _b").select(F.col("_a").alias("src"), F.col("_b").alias("dst"))
                .distinct().checkpoint(eager=True))
    roots = None
    for points in reversed(steps):
        if roots is None:
            roots = points.withColumnRenamed("to", "root")
        else:
            later = roots.select(F.col("node").alias("to"), "root")
            roots = (points.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
                     .checkpoint(eager=True))
    if roots is None:
        return nodes.withColumn("component", F.col("node"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    found = roots.join(smallest, "root").select("node", "component")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _pack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs columns ``(source, target, share)`` into one row of three arrays per batch."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns],
                                         ["source", "target", "share"])


def _pagerank_in_arrays(links: DataFrame, nodes: DataFrame, by: list, damping: float, tolerance: float,
                        max_iterations: int, undirected: bool) -> DataFrame:
    """``pagerank`` with one number per node in every task; see there."""
    spark = links.sparkSession
    nodes = nodes.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    known = nodes.select("_row", "_n", F.try_divide("_W", "_T").alias("_share")).toArrow()
    rows, n = (known.column(c).to_numpy() for c in ("_row", "_n"))
    score, base, before = known.column("_share").to_numpy(), (1.0 - damping) / n, np.zeros(len(rows))
    order = np.argsort(rows)
    rows, score, base = rows[order], score[order], base[order]
    ids = F.broadcast(nodes.select(*by, "node", "_row"))
    packed = (links.join(ids.withColumnRenamed("_row", "_source"), [*by, "node"])
              .join(ids.select(*by, F.col("node").alias("dst"), F.col("_row").alias("_target")), [*by, "dst"])
              .select("_source", "_target", "_p").repartition("_target")
              .mapInArrow(_pack_links, "source binary, target binary, share binary").checkpoint(eager=True).rdd)
    mix = 1.0
    for i in range(1, max_iterations + 1):
        if undirected and i > 1:
            mix = 1.0 / (1.0 - damping ** 2 * (0.5 if i == 2 else mix / 4))
        shared = spark.sparkContext.broadcast((rows, score))

        def gather(blocks: Iterator[tuple]) -> Iterator[tuple]:
            rows, score = shared.value
            total, met = np.zeros(len(rows)), np.zeros(len(rows), dtype=bool)
            for source, target, share in blocks:
                at = np.searchsorted(rows, np.frombuffer(target, np.int64))
                np.add.at(total, at, score[np.searchsorted(rows, np.frombuffer(source, np.int64))] * np.frombuffer(share))
                met[at] = True
            yield np.flatnonzero(met), total[met]

        after = mix * base + (1.0 - mix) * before
        for at, gain in packed.mapPartitions(gather).collect():
            after[at] += mix * gain
        shared.destroy()
        before, score = score, after
        if not len(rows) or np.abs(score - before).max() < tolerance:
            found = spark.createDataFrame(pa.table({"_row": rows, "score": score}))
            return nodes.join(F.broadcast(found), "_row").select(*by, "node", "score")
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")


def pagerank(edges: DataFrame, by=(), damping: float = 0.85, tolerance: float = 1e-9,
             max_iterations: int = 300, check_every: int = 10, undirected: bool = False) -> DataFrame:
    """``(by..., node, score)``: weighted PageRank of each graph in ``edges``.

    ``edges`` holds directed ``(by..., src, dst, weight)``; each graph (one
    per ``by`` value) solves s(a) = (1 - d) / N + d * sum over edges b->a of
    s(b) * w(b, a) / W(b), W(b) being the total weight leaving b.  Iterates
    until no score changes by ``tolerance`` or more in an iteration, and
    raises an error if ``max_iterations`` do not suffice.

    With ``undirected`` every edge must be there in both directions with the
    same weight.  Such a graph's eigenvalues are real, so Chebyshev's method
    applies: it mixes each iterate with the one before and needs about a
    third of the iterations.

    While one number per node fits in every task (``BROADCAST_ROW_LIMIT``
    nodes), the nodes are numbered and the links lie packed in arrays by
    target; an iteration is one pass over them without a shuffle.  For larger
    graphs it is a join and an aggregation, and every ``check_every``
    iterations the scores are checkpointed.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    by = list(by)
    out_w = edges.groupBy(*by, "src").agg(F.sum("weight").alias("_W"))
    links = edges.join(out_w, [*by, "src"]).select(
        *by, F.col("src").alias("node"), "dst", (F.col("weight") / F.col("_W") * damping).alias("_p"),
        F.lit(None).cast("double").alias("_base"))
    nodes = (edges.select(*by, F.col("src").alias("node")).unionByName(edges.select(*by, F.col("dst").alias("node")))
             .distinct().join(out_w.withColumnRenamed("src", "node"), [*by, "node"], "left")
             .withColumn("_W", F.coalesce("_W", F.lit(0.0))).checkpoint(eager=True))
    if by:
        totals = nodes.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("_W").alias("_T"))
        nodes = nodes.join(totals, by)
    else:
        nodes = (nodes.withColumn("_n", nodes.agg(F.count(F.lit(1))).scalar())
                 .withColumn("_T", nodes.agg(F.sum("_W")).scalar()))
    own = nodes.select(*by, "node", F.col("node").alias("dst"), F.lit(0.0).alias("_p"),
                       ((1.0 - damping) / F.col("_n")).alias("_base"))
    if nodes.count() <= BROADCAST_ROW_LIMIT:
        return _pagerank_in_arrays(links.drop("_base"), nodes, by, damping, tolerance, max_iterations, undirected)
    links = links.unionByName(own).repartition(*by, "node").checkpoint(eager=True)
    # Start from the weighted degree share: for undirected graphs it is the
    # walk's stationary distribution, close to the answer, so fewer rounds.
    scores = nodes.select(*by, "node", (F.col("_W") / F.col("_T")).alias("score"),
                          F.lit(0.0).alias("_before")).checkpoint(eager=True)
    mix = 1.0
    for i in range(1, max_iterations + 1):
        if undirected and i > 1:
            mix = 1.0 / (1.0 - damping ** 2 * (0.5 if i == 2 else mix / 4))
        is_own = F.col("_base").isNotNull()
        step = F.when(is_own, mix * F.col("_base") + (1.0 - mix) * F.col("_before")).otherwise(
            mix * F.col("_p") * F.col("score"))
        scores = (links.join(scores, [*by, "node"])
                  .select(*by, F.col("dst").alias("node"), step.alias("_in"), F.when(is_own, F.col("score")).alias("_old"))
                  .groupBy(*by, "node").agg(F.sum("_in").alias("score"), F.max("_old").alias("_before")))
        if i % check_every == 0 or i == max_iterations:
            scores = scores.checkpoint(eager=True)
            change = scores.agg(F.max(F.abs(F.col("score") - F.col("_before")))).first()[0]
            if change is None or change < tolerance:
                return scores.select(*by, "node", "score")
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
