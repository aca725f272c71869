"""Near-duplicate embeddings, found in sorted projection passes.

Each pass orders all vectors by a string of random hash bits (the sides of
random planes on which a vector lies) and compares every vector with its next
neighbours of other groups in that order.  Close vectors share long prefixes,
so they meet in some pass.

A vector has met all others that share its first d bits, where d depends on
how crowded its place is.  A pair at the least cosine shares d bits with a
known chance, so the chance that a vector still misses such a partner is known
after every pass.  Vectors above the allowed chance go through further passes,
in which those already grouped together are not compared again.  Once further
passes would cost more than comparing all vectors that are left, that is done instead.

Equal vectors are merged before the passes.  After them, the links of every
vector are counted inside its group: a group whose members all lie within
half the allowed angle of one member is fully linked and needs no comparison,
others are compared tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.graph import connected_components
from wordtally.session import checkpoint_root, materialize, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

RECALL = 0.999
WINDOW = 32
TILE = 1000


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.array(vectors, dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny or huge values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_strings(vectors: np.ndarray, first: int, passes: int) -> np.ndarray:
    """A 64-bit string of plane sides for every vector and each pass from number ``first`` on."""
    strings = np.zeros((len(vectors), passes), dtype=np.int64)
    for turn in range(passes):
        planes = np.random.default_rng([vectors.shape[1], first + turn]).normal(size=(vectors.shape[1], 64))
        strings[:, turn] = np.packbits(vectors @ planes > 0, axis=1).view(">i8")[:, 0]
    return strings


def shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of 64-bit strings."""
    differ = (left ^ right).view(np.uint64)
    # Without its second bit a number cannot round up to the next power of two.
    return 64 - np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]


def linked_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each of 0..n-1's group under the pairs ``(left, right)``."""
    roots = np.arange(n)
    while True:
        least = np.minimum(roots[left], roots[right])
        found = roots.copy()
        np.minimum.at(found, left, least)
        np.minimum.at(found, right, least)
        found = found[found]
        if (found == roots).all():
            return roots
        roots = found


def compare_ahead(units: np.ndarray, groups: np.ndarray, strings: np.ndarray, least_cosine: float, window: int,
                  more: bool, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each row with the next ``window`` rows of other groups.

    Returns the close pairs, the first row that each row did not get to, and
    the length of the shortest prefix that no such row shares.  ``more`` tells
    that unseen rows may follow.  ``reach`` is the second result of the same
    rows in reverse order; pairs it covers are not computed again.
    """
    n = len(groups)
    bounds = np.append(np.flatnonzero(np.diff(groups)) + 1, n)
    run_end = np.repeat(bounds, np.diff(bounds, prepend=0))
    at = run_end.copy()
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for _ in range(window):
        here = np.flatnonzero(at < n)
        there = at[here]
        fresh = slice(None) if reach is None else reach[n - 1 - there] <= n - 1 - here
        left, right = here[fresh], there[fresh]
        close = np.einsum("ij,ij->i", units[left], units[right]) >= least_cosine
        pairs.append(np.stack([left[close], right[close]]))
        there = there + 1
        own = np.flatnonzero(there < n)
        own = own[groups[there[own]] == groups[here[own]]]
        there[own] = run_end[there[own]]
        at[here] = there
    depth = shared_bits(strings, strings[np.minimum(at, n - 1)]) + 1
    return np.concatenate(pairs, axis=1), at, depth if more else np.where(at < n, depth, 0)


def sorted_passes(vectors: DataFrame, least_cosine: float, first: int, passes: int, window: int) -> DataFrame:
    """``(src, dst, miss)``: links found in passes ``first`` to ``first + passes - 1``.

    ``vectors`` has ``v``, ``vector`` and ``group``.  There is a row for every
    vector ``dst`` and pass, with itself as ``src`` if it needs no link; ``miss`` is the
    logarithm of the chance that the pass misses a partner at the least cosine.
    """
    agree = 1 - math.acos(least_cosine) / math.pi

    def segments(kinds: np.ndarray) -> Iterator[tuple[int, int]]:
        ends = np.flatnonzero((np.diff(kinds, axis=0) != 0).any(axis=1)) + 1
        return zip([0, *ends], [*ends, len(kinds)])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            strings = np.zeros((len(vectors), passes), dtype=np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                strings[at] = hash_strings(unit_rows([vectors[i] for i in at]), first, passes)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("v", "vector", "group")), pa.array(list(strings), pa.list_(pa.int64()))],
                ["v", "vector", "group", "strings"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn, names, groups, strings = (batch.column(c).to_numpy() for c in ("turn", "v", "group", "string"))
            starts = batch.column("vector").offsets.to_numpy()
            values = batch.column("vector").values.to_numpy(zero_copy_only=False)
            for low, high in segments(np.stack([turn, np.diff(starts)], axis=1)):
                n, own = high - low, slice(low, high)
                units = unit_rows(values[starts[low]:starts[high]].reshape(n, -1))
                ahead, reach, below = compare_ahead(
                    units, groups[own], strings[own], least_cosine, window, high == len(turn))
                back, _, above = compare_ahead(
                    units[::-1], groups[own][::-1], strings[own][::-1], least_cosine, window, low == 0, reach)
                roots = linked_roots(*np.concatenate([ahead, n - 1 - back], axis=1), n)
                depth = np.maximum(below, above[::-1])
                miss = np.where(depth > 64, 0, np.log(np.maximum(1 - agree ** depth, 1e-9)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[own][roots]), pa.array(names[own]), pa.array(miss)], ["src", "dst", "miss"])

    keyed = materialize(vectors.select("v", "vector", "group").mapInArrow(
        hashed, "v long, vector array<double>, group long, strings array<long>"), "hashed-vectors")
    rows = keyed.select("v", "vector", "group", F.posexplode("strings").alias("turn", "string"))
    return (rows.repartitionByRange("turn", F.size("vector"), "string", "v")
            .sortWithinPartitions("turn", F.size("vector"), "string", "v")
            .mapInArrow(compare, "src long, dst long, miss double"))


def all_links(vectors: DataFrame, count: int, least_cosine: float) -> DataFrame:
    """``(src, dst)``: links that connect all close pairs of ``vectors``, compared tile by tile."""
    tiles = -(-count // TILE)
    rows = (vectors.select("v", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("v"), F.lit(tiles)).alias("own"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
            .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        units, names = unit_rows(tile.vector.tolist()), tile.v.to_numpy()
        left, right = np.nonzero(np.triu(units @ units.T >= least_cosine, 1))
        return pd.DataFrame({"src": names[linked_roots(left, right, len(names))], "dst": names})

    return rows.groupBy("size", "a", "b").applyInPandas(link, "src long, dst long").where("src != dst")


def passes_for(count: int, least_cosine: float, recall: float, window: int) -> int:
    """Passes that find a pair at the least cosine with chance ``recall`` among ``count`` evenly spread vectors.

    A fifth is added, because even such vectors do not all have equally many neighbours.
    """
    bits = max(math.log2(max(count, 1) / window), 1)
    return math.ceil(1.2 * math.log(1 - recall) / math.log(1 - (1 - math.acos(least_cosine) / math.pi) ** bits))


def linked_groups(distinct: DataFrame, least_cosine: float, recall: float, window: int) -> DataFrame:
    """``(node, component)``: the group of every linked vector; ``distinct`` has ``v`` and ``vector``."""
    allowed = math.log(1 - recall)
    left = distinct.select("v", "vector", F.col("v").alias("group"), F.lit(0.0).alias("missed"))
    count = left.count()
    passes, first, links = passes_for(count, least_cosine, recall, window), 0, None
    while count > (max(TILE, 2 * window * passes) if first else 1):
        found = materialize(sorted_passes(left, least_cosine, first, passes, window), "pass-links")
        fresh = found.where("src != dst").select("src", "dst")
        links = connected_components(fresh if links is None else fresh.unionByName(links)).select(
            F.col("component").alias("src"), F.col("node").alias("dst")).checkpoint(eager=True)
        chances = found.groupBy(F.col("dst").alias("v")).agg(F.sum("miss").alias("gain"))
        left = materialize(
            left.drop("group", "gain").join(chances, "v").withColumn("missed", F.col("missed") + F.col("gain"))
            .where(F.col("missed") > allowed).join(links.select(F.col("dst").alias("v"), F.col("src").alias("group")), "v", "left")
            .withColumn("group", F.coalesce("group", "v")), "crowded-vectors")
        first += passes
        wanted = (F.col("missed") - allowed) / F.greatest(-F.col("gain"), F.lit(1e-9)) * passes
        count, most = left.agg(F.count("*"), F.percentile_approx(wanted, 0.9)).first()
        passes = min(2 * passes, math.ceil(most or 1))
    rest = all_links(left, max(count, 1), least_cosine)
    return connected_components(rest if links is None else rest.unionByName(links))


def _cosine(a: str, b: str) -> Column:
    """Cosine of two array columns."""
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def count_links(grouped: DataFrame, least_cosine: float) -> DataFrame:
    """``(v, links)``: how many vectors of its group each is linked with, itself left out.

    ``grouped`` has ``v``, ``group`` (the ``v`` of one member), ``vector`` and
    ``copies``, the number of equal vectors that ``v`` stands for.
    """
    half = math.cos(math.acos(least_cosine) / 2) + 1e-9
    centres = grouped.where("v = group").select("group", F.col("vector").alias("centre"))
    judged = grouped.join(centres, "group").withColumn("core", _cosine("vector", "centre") >= half)
    groups = judged.groupBy("group").agg(F.sum("copies").alias("members"), F.count("*").alias("size"), F.every("core").alias("full"))
    rows = grouped.join(groups, "group")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    mixed = (rows.where("NOT full").withColumn("own", F.pmod(F.xxhash64("v"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        units, copies, own = unit_rows(tile.vector.tolist()), tile.copies.to_numpy(), tile.own.to_numpy()
        linked = (units @ units.T >= least_cosine)
        np.fill_diagonal(linked, True)
        if tile.a.iloc[0] != tile.b.iloc[0]:
            linked &= own[:, None] != own[None, :]
        return pd.DataFrame({"v": tile.v, "links": linked @ copies})

    # Rows arrive placed by group; without the repartition all tiles of a large group would stay in one task.
    counted = (mixed.select("v", "group", "vector", "copies", "own", "a", "b").repartition("group", "a", "b")
               .groupBy("group", "a", "b").applyInPandas(count, "v long, links long")
               .groupBy("v").agg((F.sum("links") - 1).alias("links")))
    return rows.where("full").select("v", (F.col("members") - 1).alias("links")).unionByName(counted)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.9, recall: float = RECALL, window: int = WINDOW) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows of its group with a cosine of at least
    ``least_cosine``, ``component_id`` is the smallest id reachable by links,
    and ``kept`` is true for the row of that id.  Vectors that are null,
    empty or zero or hold a null or non-finite component link with nothing,
    nor do vectors of different length.  Repeated rows are linked rows.  A pair
    at exactly ``least_cosine`` is found with about the chance ``recall``, closer ones more surely.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    distinct = materialize(rows.where("vector IS NOT NULL").groupBy("vector")
                           .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                           .withColumn("v", F.monotonically_increasing_id()), "distinct-vectors")
    found = linked_groups(distinct, least_cosine, recall, window)
    grouped = distinct.join(found.select(F.col("node").alias("v"), F.col("component").alias("group")), "v").checkpoint(eager=True)
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    judged = grouped.select("v", "group").join(smallest, "group").join(count_links(grouped, least_cosine), "v")
    named = distinct.join(judged, "v", "left").select(
        "vector", F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("links", F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
