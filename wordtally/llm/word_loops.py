"""Find and collapse loops: stretches in which a text repeats the same words over and over.

A stretch with period q keeps every word equal to the one q words on.  If it
is four periods long, that equality holds over three periods, so for each q
it is enough to test every (3 q)-th word.  These grids have about n log n
points for n words.  From each point that passes, the equality is followed
both ways, which gives the whole stretch.

How far two places of a text agree is answered from a difference cover: of
every seven suffixes only three are sorted, chosen so that any two places meet
sorted suffixes after the same few words.  Those few words are compared one by
one; from there the least common length between the two suffixes in sorted
order, looked up in a sparse table, gives the rest.

All texts of a block are searched at once, held apart by marks that differ
from everything else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.session import ship_by_value

ship_by_value(__name__)

BLOCK_WORDS = 1 << 18
GRID_POINTS = 1 << 20
PERIODS = 4
LEAST_LENGTH = 6
# Any two residues modulo 7 reach members of the cover after the same number of steps.
CYCLE = 7
COVER = [0, 1, 3]
STEPS = np.array([[min(d for d in range(CYCLE) if (a + d) % CYCLE in COVER and (b + d) % CYCLE in COVER)
                   for b in range(CYCLE)] for a in range(CYCLE)])


class WordNumbers(dict):
    """Consecutive numbers for words, in order of first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def agreement(codes: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many codes from ``a`` and ``b`` on agree, counted up to ``CYCLE``."""
    found, alive = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    for ahead in range(0, step * CYCLE, step):
        alive = alive[codes[a[alive] + ahead] == codes[b[alive] + ahead]]
        if not len(alive):
            break
        found[alive] += 1
    return found


class SortedCover:
    """The sorted suffixes of a sequence that begin at places of the difference cover.

    Every suffix must differ from all others before the sequence ends.
    Suffixes are ordered by blocks of ``CYCLE`` codes.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        places = np.flatnonzero(np.isin(np.arange(len(codes)) % CYCLE, COVER))
        self.number = np.full(len(codes) + CYCLE, len(places))
        self.number[places] = np.arange(len(places))
        padded = np.append(codes, np.full(CYCLE, codes.min() - 1))
        columns = [padded[places + i] for i in range(CYCLE)]
        order = np.lexsort(columns)
        changed = np.any([column[order[1:]] != column[order[:-1]] for column in columns], axis=0)
        onward = np.append(self.number[places + CYCLE], len(places))  # the suffix one block later
        ranks, hops = [], []
        while True:
            rank = np.zeros(len(places) + 1, dtype=np.int64)  # the last entry stands for the end
            rank[order] = np.append(1, 1 + np.cumsum(changed))
            ranks.append(rank)
            hops.append(onward)
            if rank.max() == len(places):
                break
            pair = rank[:-1] * (len(places) + 1) + rank[onward[:-1]]
            order = np.argsort(pair, kind="stable")
            changed = pair[order[1:]] != pair[order[:-1]]
            onward = onward[onward]
        self.rank = ranks[-1] - 1
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int32)
        for level in reversed(range(len(ranks))):
            same = (ranks[level][a] == ranks[level][b]) & (a != b)
            common[same] += 1 << level
            a[same], b[same] = hops[level][a[same]], hops[level][b[same]]
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes from the different places ``a`` and ``b`` on agree."""
        found = agreement(self.codes, a, b)
        far = np.flatnonzero(found == CYCLE)
        if len(far):
            steps = STEPS[a[far] % CYCLE, b[far] % CYCLE]
            a, b = a[far] + steps, b[far] + steps
            ends = np.sort([self.rank[self.number[a]], self.rank[self.number[b]]], axis=0)
            level = np.frexp(ends[1] - ends[0])[1] - 1
            blocks = np.zeros(len(far), dtype=np.int64)
            for n in np.unique(level):
                own = level == n
                blocks[own] = np.minimum(self.least[n][ends[0][own]], self.least[n][ends[1][own] - (1 << n)])
            steps += blocks * CYCLE
            found[far] = steps + agreement(self.codes, a + blocks * CYCLE, b + blocks * CYCLE)
        return found


def grid_points(starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` of all grid points whose word equals the one a period on."""
    longest = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    points = (sizes[text] - period - 1) // ((PERIODS - 1) * period) + 1
    ends, low, found = np.cumsum(points), 0, [np.zeros((2, 0), dtype=np.int64)]
    while low < len(text):
        before = ends[low] - points[low]
        high = max(low + 1, int(np.searchsorted(ends, before + GRID_POINTS)))
        grid = np.repeat(np.arange(low, high), points[low:high])
        nth = np.arange(len(grid)) + before - (ends - points)[grid]
        place = starts[text[grid]] + nth * (PERIODS - 1) * period[grid]
        same = codes[place] == codes[place + period[grid]]
        found.append(np.stack([place[same], period[grid[same]]]))
        low = high
    return tuple(np.concatenate(found, axis=1))


def find_loops(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Rows ``(start, length, period)`` of every text's loops, by start, then period.

    A loop is as long as its period allows, at least ``PERIODS`` periods and
    ``LEAST_LENGTH`` words, and its period is its smallest one.
    """
    numbers, codes = WordNumbers(), [-1]
    for i, words in enumerate(texts):
        codes.extend(map(numbers.__getitem__, words))
        codes.append(-2 - i)
    codes, sizes = np.array(codes), np.array([len(words) for words in texts], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    place, period = grid_points(starts, sizes, codes)
    ahead, behind = agreement(codes, place, place + period), agreement(codes, place - 1, place + period - 1, -1)
    far = np.flatnonzero((ahead == CYCLE) | (behind == CYCLE))
    if len(far):
        # Only texts with long agreements are sorted, once forwards and once backwards.
        chosen = np.zeros(len(texts), dtype=bool)
        chosen[np.searchsorted(starts, place[far], side="right") - 1] = True
        held = np.append(True, np.repeat(chosen, sizes + 1))
        moved, part = np.cumsum(held) - 1, codes[held]
        a, b = moved[place[far]], moved[place[far] + period[far]]
        ahead[far] = SortedCover(part).agreement(a, b)
        behind[far] = SortedCover(part[::-1]).agreement(len(part) - a, len(part) - b)
    start, length = place - behind, ahead + behind + period
    fits = length >= np.maximum(LEAST_LENGTH, PERIODS * period)
    rows = np.stack([start[fits], length[fits], period[fits]], axis=1)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A multiple of a loop's period gives the same stretch again.
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    bounds = np.searchsorted(rows[:, 0], starts)
    return [part - [start, 0, 0] for start, part in zip(starts, np.split(rows, bounds[1:]))] if texts else []


def collapse(words: list[bytes], loops: np.ndarray) -> bytes:
    """The text with one period of every loop, joined by single spaces."""
    if len(loops):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, loops[:, 0] + loops[:, 2], 1)
        np.add.at(change, loops[:, 0] + loops[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_loops(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, loops, text)`` for every row of ``docs``.

    ``loops`` lists ``(start, length, period)`` in words, by start, then
    period.  ``text`` has the words outside loops and the first period of each
    loop, joined by single spaces.  Null and blank texts have no loops and an
    empty text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(names, texts):
            loops = find_loops(texts)
            listed = [part.tolist() for part in loops]
            ends = np.cumsum([0, *map(len, listed)])
            columns = np.concatenate(loops).T if loops else np.zeros((3, 0), dtype=np.int64)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            return pa.RecordBatch.from_arrays(
                [names, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                 pa.array([collapse(words, part) for words, part in zip(texts, loops)], pa.binary())], ["id", "loops", "text"])
        for batch in batches:
            first, texts, size = 0, [], 0
            for i, text in enumerate(batch.column("text")):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1]) + 1
                if size >= BLOCK_WORDS or i + 1 == batch.num_rows:
                    yield judged(batch.column("id").slice(first, len(texts)), texts)
                    first, texts, size = i + 1, [], 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"id {kind}, loops array<struct<start: bigint, length: bigint, period: bigint>>, text binary")
    return found.select(F.col("id").alias(id_col), "loops", F.col("text").cast("string").alias(text_col))


def loop_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of loops, the longest one, and digests of all loops and of the collapsed text.

    Of equally long loops the one with the smallest start, then period, is
    reported; without loops its columns are null.
    """
    found = collapse_loops(docs, id_col, text_col)
    lines = F.transform("loops", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_min(F.transform("loops", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return found.withColumn("longest", longest).select(
        id_col, F.size("loops").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("loops") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2(text_col, 256).alias("collapsed_sha256"))
