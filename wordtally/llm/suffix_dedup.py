"""Remove text that occurs elsewhere: every byte inside a repeated 200-byte string.

Equal strings of that length share their anchor: the run of 64 bytes in them
with the smallest hash.  So the corpus is cut into contexts, each holding all
strings with one anchor, and only contexts with equal anchors can hold equal
strings.  Spark counts anchors, merges equal contexts, and gathers what is
left by anchor.  The strings of such a gathering are sorted with a suffix
array, where equal ones stand side by side.

The suffix array is built in linear time by Lyndon grouping.  Suffixes start
in groups by first symbol.  Groups are taken in descending order; pointers to
the previous smaller suffix tell which suffixes continue with the group's
Lyndon word, and those move up into new groups.  Each final group holds the
suffixes with one longest Lyndon prefix, and a single pass from the smallest
suffix on emits the order inside every group, without any renaming.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.byte_text import blocks, running_hash, span_hash
from wordtally.session import checkpoint_root, materialize, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

LENGTH = 200
ANCHOR = 64
MOST_SORTED_TOGETHER = 2000


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """``(group, parent, ascending)`` of a text whose last symbol is its unique smallest.

    ``group[i]`` names the group of suffix i by longest Lyndon prefix,
    ``parent[i]`` is the previous smaller suffix (-1 if none), and
    ``ascending`` lists the groups in order.
    """
    symbols = sorted(set(text))
    number = {s: i for i, s in enumerate(symbols)}
    group = [number[s] for s in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    above = [*range(1, len(symbols)), -1]
    below = [*range(-1, len(symbols) - 1)]
    parent, done = [-1] * len(text), [False] * len(text)
    current, descending = len(symbols) - 1, []
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        if own:
            own.sort()
            descending.append(current)
            repeats: dict[int, int] = {}
            for i in own:
                p = i - 1
                while p >= 0 and done[p]:
                    p = parent[p]
                parent[i] = p
                done[i] = True
                if p >= 0:
                    repeats[p] = repeats.get(p, 0) + 1
            moves: dict[tuple[int, int], list[int]] = {}
            for p, times in repeats.items():
                moves.setdefault((group[p], -times), []).append(p)
            for origin, times in sorted(moves):  # most repeats first, so they end up highest
                new = len(members)
                members.append(moves[origin, times])
                for p in members[new]:
                    group[p] = new
                above.append(above[origin])
                below.append(origin)
                if above[origin] >= 0:
                    below[above[origin]] = new
                above[origin] = new
        current = below[current]
    return group, parent, descending[::-1]


def suffix_array(text: list[int]) -> list[int]:
    """Suffixes of ``text`` in order; its last symbol must be its unique smallest.

    A suffix is its longest Lyndon prefix followed by the next smaller
    suffix, so a group is ordered by when those followers are emitted.
    """
    group, parent, ascending = lyndon_groups(text)
    sizes = dict.fromkeys(ascending, 0)
    for g in group:
        sizes[g] += 1
    free, at = {}, 0
    for g in ascending:
        free[g] = at
        at += sizes[g]
    order = [len(text) - 1] * len(text)
    free[group[-1]] += 1
    for place in range(len(text)):
        follower = order[place]
        i, stop = follower - 1, parent[follower]
        while i != stop:
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = parent[i]
    return order


def repeated_starts(contexts: list[bytes], anchors: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each context, which of its strings of ``length`` bytes another one has too.

    All contexts hold the same ``ANCHOR`` bytes at their place in ``anchors``.
    What they all share around it counts as a single symbol while sorting.
    """
    lefts = [c[:a][::-1] for c, a in zip(contexts, anchors)]
    rights = [c[a + ANCHOR:] for c, a in zip(contexts, anchors)]
    left, right = len(commonprefix(lefts)), len(commonprefix(rights))
    shared = left + ANCHOR + right
    found = [np.zeros(len(c) - length + 1, dtype=bool) for c in contexts]
    text, origin = [], []
    top = len(contexts)
    for number, (before, after) in enumerate(zip(lefts, rights)):
        own = before[left:][::-1]
        text += [top + b for b in own] + [top + 256] + [top + b for b in after[right:]] + [top - 1 - number]
        origin += [(number, at) for at in range(len(own) + 1)] + [None] * (len(after) - right + 1)
    order = [origin[i] for i in suffix_array(text) if origin[i]]
    for (a, at), (b, other) in zip(order, order[1:]):
        own_a, own_b = len(contexts[a]) - len(rights[a]) - ANCHOR - left, len(contexts[b]) - len(rights[b]) - ANCHOR - left
        if at < own_a and other < own_b:
            if contexts[a][at:at + length] == contexts[b][other:other + length]:
                found[a][at:at + 1] = found[b][other:other + 1] = True
        elif at == own_a and other == own_b:
            # Both start with the shared part, so all strings that start in it are judged at once.
            same = shared + len(commonprefix([rights[a][right:], rights[b][right:]]))
            starts = max(0, min(same - length, left) + 1)
            found[a][at:at + starts] = found[b][other:other + starts] = True
    return found


def contexts_of(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """``(text, low, high, anchor, key, own)`` of all contexts in a block of joined texts.

    Strings starting at ``low`` to ``high`` (exclusive) of a text have their
    anchor at ``anchor``; ``key`` is the anchor's hash, ``own`` that of the context.
    """
    sums = running_hash(data)
    for text, (begin, end) in enumerate(zip(starts[:-1], starts[1:] - 1)):
        n = end - begin - length + 1
        if n <= 0:
            continue
        at = np.arange(begin, end - ANCHOR + 1)
        hashes = span_hash(sums, at, at + ANCHOR)
        # Smallest hash of each window, by doubling; ties go to the first place.
        width, step = length - ANCHOR + 1, 1
        best = np.arange(len(hashes))
        while step < width:
            gap = min(step, width - step)
            one, two = best[:-gap], best[gap:]
            best = np.where(hashes[two] < hashes[one], two, one)
            step += gap
        low = np.flatnonzero(np.diff(best, prepend=-1))
        high = np.append(low[1:], n)
        own = span_hash(sums, begin + low, begin + high + length - 1)
        yield np.stack([np.full(len(low), text), low, high, best[low], hashes[best[low]].view(np.int64), own.view(np.int64)])


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(row, low, high)``: starts of repeated strings in the texts of ``(row, text)``.

    ``text`` is binary and ``rows`` a written table.  Anchors that very many
    different contexts share are not sorted in one task; their strings are
    counted by hash instead, which spreads over the cluster.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "low", "high", "anchor", "key", "own"]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last, data, starts in blocks(texts):
                found = list(contexts_of(data, starts, length))
                if found:
                    text, *others = np.concatenate(found, axis=1)
                    yield _batch([batch.column("row").take(pa.array(text + first)), *others], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owns, runs = [], [], []
            for key, members in zip(batch.column("key").to_pylist(), batch.column("members")):
                members = members.as_py()
                flags = repeated_starts([m["context"] for m in members], [m["anchor"] for m in members], length)
                for member, flag in zip(members, flags):
                    if flag.any():
                        keys.append(key)
                        owns.append(member["own"])
                        runs.append([{"from": a, "to": b} for a, b in _runs(flag)])
            yield _batch([pa.array(keys, pa.int64()), pa.array(owns, pa.int64()), pa.array(
                runs, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))], ["key", "own", "runs"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, own, context in zip(*(batch.column(c).to_pylist() for c in ("key", "own", "context"))):
                data = np.frombuffer(context, np.uint8)
                at = np.arange(len(data) - length + 1)
                hashes = span_hash(running_hash(data), at, at + length).view(np.int64)
                yield _batch([np.full(len(at), key), np.full(len(at), own), at, hashes], ["key", "own", "at", "string"])

    contexts = materialize(rows.mapInArrow(
        cut, "row long, low long, high long, anchor long, key long, own long"), "contexts")
    anchors = (contexts.groupBy("key").agg(F.count("*").alias("n"), (F.min("own") != F.max("own")).alias("differ"))
               .where("n > 1").select("key", "differ"))
    seen = materialize(contexts.join(anchors, "key"), "repeated-anchors")
    # A context that occurs twice repeats all its strings; others are compared.
    distinct = (seen.where("differ").groupBy("key", "own").agg(F.count("*").alias("copies"), F.min(
        F.struct("row", "low", "high", "anchor")).alias("one")).checkpoint(eager=True))
    sizes = distinct.groupBy("key").agg(F.count("*").alias("size"))
    wanted = distinct.join(sizes, "key").select("key", "own", "copies", "size", "one.*")
    texts = materialize(wanted.join(rows, "row").select(
        "key", "own", "size", (F.col("anchor") - F.col("low")).alias("anchor"),
        F.expr(f"substring(text, CAST(low + 1 AS int), CAST(high - low + {length - 1} AS int))").alias("context")), "context-texts")
    together = (texts.where(f"size <= {MOST_SORTED_TOGETHER}").groupBy("key")
                .agg(F.collect_list(F.struct("own", "anchor", "context")).alias("members"))
                .mapInArrow(sort, "key long, own long, runs array<struct<from:bigint,to:bigint>>")
                .select("key", "own", F.explode("runs").alias("run")).select("key", "own", "run.*"))
    single = texts.where(f"size > {MOST_SORTED_TOGETHER}").mapInArrow(strings, "key long, own long, at long, string long")
    crowded = (single.join(single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1"), "string")
               .select("key", "own", F.col("at").alias("from"), (F.col("at") + 1).alias("to")))
    whole = distinct.where("copies > 1").select("key", "own", F.lit(0).cast("long").alias("from"), F.lit(None).cast("long").alias("to"))
    runs = together.unionByName(crowded).unionByName(whole)
    compared = seen.where("differ").join(runs, ["key", "own"]).select(
        "row", (F.col("low") + F.col("from")).alias("low"), F.coalesce(F.col("low") + F.col("to"), "high").alias("high"))
    return seen.where("NOT differ").select("row", "low", "high").unionByName(compared)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, rest)`` for every row of ``docs``.

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included, is removed; strings are those
    of the input and never cross texts.  ``rest`` holds the bytes that stay,
    joined; a cut may fall inside a character.  Null texts are empty and
    texts shorter than ``length`` stay whole.  Repeated rows remove each other.
    """
    checkpoint_root(docs.sparkSession)
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                   F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), "texts")
    spans = (repeated_spans(rows.select("row", "text"), length).groupBy("row")
             .agg(F.collect_set(F.struct("low", "high")).alias("spans")))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, rest = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                edges = np.zeros(len(text) + 1, dtype=np.int64)
                if spans:
                    np.add.at(edges, [s["low"] for s in spans], 1)
                    np.add.at(edges, [s["high"] + length - 1 for s in spans], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(len(_runs(gone)))
                rest.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield _batch([batch.column("id"), pa.array([len(t.as_py()) for t in batch.column("text")], pa.int64()),
                          pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(rest, pa.binary())],
                         ["id", "n_bytes", "n_removed", "n_spans", "rest"])

    return (rows.join(spans, "row", "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, rest binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much repeated text every document loses, with a digest of what stays."""
    found = remove_repeated_text(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
