"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full sequences and one shorter
first piece.  How pieces share sequences depends only on how many pieces of
each length there are, so the search works on those counts, which never
exceed the sequence length in number, and covers the whole corpus at once.

The search is bin completion.  It takes the largest remaining length and
enumerates the fillings of the space beside it that no other filling
dominates, least waste first.  Each is used as often as its lengths last, or
once; then the search goes on with what is left and comes back for the next
filling.  The best-fit packing is the solution to beat.  Searches aim at the
lower bound of sequences first, then at more; a branch ends where its waste
exceeds what the goal allows.  Spark then looks the sequence of every piece up
in the plan.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root, materialize, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# Fillings the search may look at before the best packing so far stands.
SEARCH_STEPS = 20000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE vocabularies split text into words.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_ENCODERS: dict[str, object] = {}


def encoder(tokenizer_json: str):
    """``text -> ids`` for a byte-level BPE vocabulary file's content, one per process.

    tiktoken gives the same ids as the tokenizers library for such a file,
    several times faster.  The file spells bytes as printable characters:
    those that print stand for themselves, the others follow from 256 on.
    """
    if tokenizer_json not in _ENCODERS:
        import tiktoken

        stored = json.loads(tokenizer_json)
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in stored["model"]["vocab"].items() if token not in special}
        known = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            if any(token in text for token in special):
                return known.encode(text, allowed_special="all")
            return known.encode_ordinary(text)
        _ENCODERS.clear()
        _ENCODERS[tokenizer_json] = encode
    return _ENCODERS[tokenizer_json]


def cut(length: int, room: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all are full but perhaps the first."""
    first = length % room or room
    return [(0, first)] + [(start, room) for start in range(first, length, room)]


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                    room: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, task, number[, ids])``: every document as token ids, cut to size.

    ``number`` counts the earlier pieces of the same length in the same task.
    A document is its tokens and an end token, so a null or blank text still
    has one.  Repeated rows are cut like others and an empty table gives no
    rows.  ``ids_crc32`` is the checksum of the ids as unsigned 32-bit
    little-endian numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, task, seen = encoder(shared.value), TaskContext.get().partitionId(), [0] * (room + 1)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows, values = [], []
                for at, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array(encode_text(text or "") + [END_TOKEN], dtype="<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), room)):
                        own = ids[start:start + length]
                        rows.append((at, piece, start, length, zlib.crc32(own.tobytes()), task, seen[length]))
                        seen[length] += 1
                        values.append(own.astype(np.int32))
                at, *numbers = np.array(rows, dtype=np.int64).T
                columns = [part.column("id").take(pa.array(at)), pa.array(numbers[0].astype(np.int32)),
                           *(pa.array(n) for n in numbers[1:])]
                names = ["id", "piece", "start", "length", "ids_crc32", "task", "number"]
                if with_ids:
                    columns, names = [*columns, pa.array(values, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, number long"
                           + (", ids array<int>" if with_ids else ""))


def best_fit(counts: np.ndarray, space: int) -> list[int]:
    """Largest lengths first that still fit into ``space``."""
    chosen, left = [], counts.copy()
    while space and (fits := np.flatnonzero(left[:space + 1])).size:
        length = int(fits[-1])
        chosen.append(length)
        left[length] -= 1
        space -= length
    return chosen


def fewest_sequences(counts: np.ndarray, room: int) -> int:
    """A lower bound for the sequences that pieces with these ``counts`` need.

    For every limit k, pieces longer than half a sequence need one each, and
    what pieces of at least k tokens hold beyond the space beside them needs
    further ones.
    """
    lengths, half = np.arange(room + 1), room // 2
    number, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    limit = np.arange(half + 1)
    middle = number[room - limit + 1] - number[half + 1]
    beside = middle * room - (tokens[room - limit + 1] - tokens[half + 1])
    small = tokens[half + 1] - tokens[limit]
    return int((number[-1] - number[half + 1] + np.maximum(0, -((beside - small) // room))).max())


def dominated(filling: list[int], counts: np.ndarray, waste: int) -> bool:
    """Whether a left-over piece fits better than some pieces of ``filling``.

    It may replace one shorter piece, or several that are together no longer,
    if the sequence still holds it.  ``counts`` are those of left-over pieces.
    """
    one = several = 0
    for length in filling:
        several |= (several | one) << length
        one |= 1 << length
    left = int.from_bytes(np.packbits(counts > 0, bitorder="little").tobytes(), "little")
    return any((several << more | (one << more if more else 0)) & left for more in range(waste + 1))


def fillings(counts: np.ndarray, space: int, most_waste: int, budget: list[int]) -> Iterator[list[int]]:
    """Undominated fillings of ``space``, by waste, then with the largest pieces first.

    Each filling looked at takes one from ``budget``; none follows once it is used up.
    """
    lengths = np.flatnonzero(counts[:space + 1])[::-1].tolist()
    # Bit n of reach[i] says whether pieces from the i-th length on can hold n tokens.
    reach, whole = [1], (1 << space + 1) - 1
    for length in reversed(lengths):
        sums, left, step = reach[-1], min(int(counts[length]), space // length), 1
        while left:
            step = min(step, left)
            sums |= sums << step * length & whole
            left, step = left - step, step * 2
        reach.append(sums)
    reach.reverse()

    def exact(at: int, left: int) -> Iterator[list[int]]:
        if not left:
            yield []
            return
        for i in range(at, len(lengths)):
            if not reach[i] >> left & 1:
                return
            length = lengths[i]
            for n in range(min(int(counts[length]), left // length), 0, -1):
                if reach[i + 1] >> left - n * length & 1:
                    for rest in exact(i + 1, left - n * length):
                        yield [length] * n + rest

    for waste in range(min(most_waste, space) + 1):
        if reach[0] >> space - waste & 1:
            for filling in exact(0, space - waste):
                budget[0] -= 1
                if budget[0] <= 0:
                    return
                left = counts - np.bincount(filling, minlength=len(counts))
                if not dominated(filling, left, waste):
                    yield filling


def best_fit_packing(counts: np.ndarray, room: int) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` of sequences that each take the largest pieces that fit."""
    left, found = counts.copy(), []
    while left.any():
        filling = best_fit(left, room)
        each = np.bincount(filling, minlength=room + 1)
        repeats = int((left[each > 0] // each[each > 0]).min())
        left -= repeats * each
        found.append((filling, repeats))
    return found


def pack_into(counts: np.ndarray, room: int, goal: int, steps: int) -> list[tuple[list[int], int]] | None:
    """``(lengths, repeats)`` of at most ``goal`` sequences, or None if ``steps`` fillings lead to none."""
    budget = [steps]
    seen: dict[bytes, int] = {}

    def branches(left: np.ndarray, used: int) -> Iterator[tuple[list[int], int]]:
        largest = int(np.flatnonzero(left)[-1])
        beside = left.copy()
        beside[largest] -= 1
        most_waste = (goal - used) * room - int((left * np.arange(room + 1)).sum())
        for once in (False, True):
            for filling in fillings(beside, room - largest, most_waste, budget):
                filling = [largest, *filling]
                each = np.bincount(filling, minlength=room + 1)
                repeats = int((left[each > 0] // each[each > 0]).min())
                if not once or repeats > 1:
                    yield filling, 1 if once else repeats

    path, open_branches = [], [(branches(counts, 0), counts, 0)]
    while open_branches and budget[0] > 0:
        choices, left, used = open_branches[-1]
        del path[len(open_branches) - 1:]
        choice = next(choices, None)
        if choice is None:
            open_branches.pop()
            continue
        filling, repeats = choice
        path.append(choice)
        left, used = left - repeats * np.bincount(filling, minlength=room + 1), used + repeats
        if not left.any():
            return path
        state = left.tobytes()
        if used + fewest_sequences(left, room) <= goal and seen.get(state, goal) > used:
            seen[state] = used
            open_branches.append((branches(left, used), left, used))
    return None


def fewest_fillings(counts: np.ndarray, room: int, steps: int = SEARCH_STEPS) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` of as few sequences as the search finds.

    The lower bound is tried first, then larger goals up to the best packing
    so far, which at worst is the best-fit one.  Each goal may take half of
    the ``steps`` that are left; every piece is packed in any case.
    """
    best = best_fit_packing(counts, room)
    fewest, missed, step = sum(repeats for _, repeats in best), fewest_sequences(counts, room) - 1, 1
    while missed + 1 < fewest and steps > 1:
        goal = min(missed + step, fewest - 1)
        steps //= 2
        found = pack_into(counts, room, goal, steps)
        if found is None:
            missed, step = goal, step * 2
        else:
            best, fewest = found, sum(repeats for _, repeats in found)
            step = max(1, (fewest - missed) // 2)
    return best


def plan_sequences(counts: np.ndarray, room: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """``(length, first, repeats, each, sequence, offset)``: where the pieces of every length go.

    The pieces of a length numbered ``first`` to ``first + repeats * each - 1``
    fill ``repeats`` sequences from ``sequence`` on, ``each`` to a sequence,
    one after the other from ``offset``.  ``counts[n]`` is the number of
    pieces of length n.
    """
    used, rows, sequence = np.zeros(room + 1, dtype=np.int64), [], 0
    for filling, repeats in fewest_fillings(counts.astype(np.int64), room):
        lengths, each = np.unique(filling, return_counts=True)
        offset = 0
        for length, n in zip(lengths[::-1].tolist(), each[::-1].tolist()):
            rows.append((length, int(used[length]), repeats, n, sequence, offset))
            used[length] += repeats * n
            offset += length * n
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "repeats", "each", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence exceeds ``room`` tokens.

    ``pieces`` comes from a written table of ``tokenize_pieces``.  Its pieces
    are already numbered within their task and length, so only the counts per
    task and length are added up, and the ids stay where they are.
    """
    cells = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    found = cells.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most one row per length
    counts = np.zeros(room + 1, dtype=np.int64)
    for row in found:
        counts[row.length] = row.n
    plan = {n: rows.drop(columns="length").to_numpy().T for n, rows in plan_sequences(counts, room).groupby("length")}
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that its size is known when it meets the pieces.
    bases = materialize(cells.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base")), "piece-numbers")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), dtype=np.int64), np.zeros(len(length), dtype=np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for n in np.unique(lengths):
            at = lengths == n
            first, _, each, start, where = shared.value[int(n)]
            rule = np.searchsorted(first, numbers[at], side="right") - 1
            turn, within = np.divmod(numbers[at] - first[rule], each[rule])
            sequence[at], offset[at] = start[rule] + turn, where[rule] + within * n
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(bases, ["length", "task"]).withColumn("_at", place("length", F.col("_base") + F.col("number")))
            .select(*[c for c in pieces.columns if c not in ("task", "number")], "_at.sequence_id", "_at.offset"))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the vocabulary file in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str = "") -> DataFrame:
    """All documents as token ids, packed: one row per piece with its sequence and offset."""
    checkpoint_root(spark)
    pieces = materialize(tokenize_pieces(docs, read_tokenizer()), "token-pieces")
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = materialize(tokenize_pieces(docs, read_tokenizer(), with_ids=False), "token-pieces")
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")
