"""Token ids of documents in compact binary files.

Ids are packed into 64-bit words.  The top four bits of a word are a selector
that says how many ids the other sixty bits hold and how wide they are, so a
stretch of small ids takes less room.  The widest form has 15 bits; a larger
id leaves an escape code in its place and stands in a list of its own.

A file is a row of segments, each with whole documents.  A segment is an array
of little-endian 64-bit words: ``HEADER``, the ids and lengths of its
documents, the id and escape numbers at which every 1024th packed word starts,
the packed words, and the escaped ids.  These offsets let a reader decode any
part of a segment, all words of the same form at once.  ``SEGMENT_END``
follows every segment.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.session import materialize, new_work_dir, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 1
HEADER = ["partition", "first", "documents", "ids", "blocks", "words", "escaped"]
SEGMENT_END = "\nTOKENS\n"
SEGMENT_IDS = 1 << 16
SEGMENTS_PER_FILE = 256
BLOCK_WORDS = 1024
NO_ID = 1 << 63
# Ids per word and bits per id, by selector.
FORMS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15)]
COUNTS = np.array([count for count, _ in FORMS])
ESCAPE = (1 << 15) - 1
CACHED_PARTS = 1 << 19
LONGEST_CACHED_PART = 64
# Special tokens begin so; their letters must stay as they are.
SPECIAL_START = "<|"
# Between a word and the comma or full stop after it.
LAST_MARK = re.compile("(?<=[a-z])(?=[,.] )")
# Small letters, then marks but the apostrophe: the vocabulary's clean-up leaves both as they are.
WORD_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, offsets, escaped)`` of unsigned 32-bit ids.

    Every word takes as many of the next ids as fit.  ``offsets`` has the
    number of ids and of escaped ids before each block of words.
    """
    n = len(ids)
    codes = np.minimum(ids, ESCAPE).astype(np.uint64)
    places = np.arange(n)
    form = np.full(n, len(FORMS) - 1)
    for number in reversed(range(len(FORMS) - 1)):
        count, bits = FORMS[number]
        too_wide = np.where(codes >> np.uint64(bits), places, n + count)
        form[np.minimum.accumulate(too_wide[::-1])[::-1] - places >= count] = number
    following, starts, at = (places + COUNTS[form]).tolist(), [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, dtype=np.int64)
    form, codes = form[starts], np.append(codes, np.zeros(COUNTS[0], dtype=np.uint64))
    words = form.astype(np.uint64) << np.uint64(60)
    for number in np.unique(form):
        count, bits = FORMS[number]
        lanes, own = np.arange(count), form == number
        parts = codes[starts[own][:, None] + lanes] << (lanes * bits).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(parts, axis=1)
    large = np.flatnonzero(ids >= ESCAPE)
    blocks = starts[::BLOCK_WORDS]
    return words, np.stack([blocks, np.searchsorted(large, blocks)], axis=1), ids[large]


def unpack_ids(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, low: int, high: int) -> np.ndarray:
    """The ids ``low`` to ``high - 1``; only blocks that hold some of them are decoded."""
    if low >= high:
        return np.zeros(0, dtype=np.uint32)
    first = int(np.searchsorted(offsets[:, 0], low, side="right")) - 1
    last = int(np.searchsorted(offsets[:, 0], high))
    words = words[first * BLOCK_WORDS:last * BLOCK_WORDS]
    form = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[form])
    ids = np.zeros(ends[-1], dtype=np.uint32)
    for number in np.unique(form):
        count, bits = FORMS[number]
        lanes, own = np.arange(count), form == number
        ids[(ends[own] - count)[:, None] + lanes] = (
            words[own][:, None] >> (lanes * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
    start, escapes = offsets[first]
    ids = ids[:high - start]
    large = np.flatnonzero(ids == ESCAPE)
    ids[large] = escaped[escapes:escapes + len(large)]
    return ids[low - start:]


def segment(partition: int, first: int, names: list[int | None], parts: list[np.ndarray]) -> bytes:
    """One segment with the token ids ``parts`` of the documents ``names``."""
    ids = np.concatenate(parts)
    words, offsets, escaped = pack_ids(ids)
    lengths = [len(part) | (NO_ID if name is None else 0) for name, part in zip(names, parts)]
    head = [partition, first, len(names), len(ids), len(offsets), len(words), len(escaped)]
    return b"".join([
        np.array(head, dtype="<u8").tobytes(), np.array([name or 0 for name in names], dtype="<i8").tobytes(),
        np.array(lengths, dtype="<u8").tobytes(), offsets.astype("<u8").tobytes(), words.astype("<u8").tobytes(),
        np.append(escaped, np.zeros(len(escaped) % 2, dtype=np.uint32)).astype("<u4").tobytes()])


def read_segments(content: bytes) -> Iterator[tuple[dict[str, int], list[int | None], np.ndarray, Callable]]:
    """``(header, documents, lengths, ids)`` of every segment of a file; ``ids(low, high)`` decodes a part."""
    data, at = np.frombuffer(content, dtype="<u8"), 0
    while at < len(data):
        head = dict(zip(HEADER, data[at:at + len(HEADER)].tolist()))
        n, blocks = head["documents"], head["blocks"]
        ends = np.cumsum([len(HEADER), n, n, 2 * blocks, head["words"], (head["escaped"] + 1) // 2]) + at
        names, lengths, offsets, words, escaped = (data[a:b] for a, b in zip(ends, ends[1:]))
        offsets = offsets.astype(np.int64).reshape(-1, 2)
        known = (lengths & np.uint64(NO_ID)) == 0
        yield (head, [name if k else None for name, k in zip(names.view("<i8").tolist(), known.tolist())],
               (lengths & np.uint64(NO_ID - 1)).astype(np.int64),
               lambda low, high, packed=(words, offsets, escaped.view("<u4")): unpack_ids(*packed, low, high))
        at = int(ends[-1]) + len(SEGMENT_END) // 8


class PartIds(dict):
    """Token ids, as bytes, of text parts without spaces, each encoded once.

    The vocabulary drops white space and no token spans it, so a text's ids
    are those of its parts in order.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        # How the vocabulary spells the bytes of letters beyond ASCII.
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {code: spelling.pre_tokenize_str(chr(code))[0][0] for code in range(ord("ß"), ord("ÿ") + 1)}

    def __missing__(self, part: str) -> bytes:
        if plain := WORD_AND_MARKS.fullmatch(part):
            word, marks = plain.groups()
            if not word.isascii():
                word = word.translate(self.spelled)
            found = [token.id for run in (word, marks) if run for token in self.merges.tokenize(run)]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(part) <= LONGEST_CACHED_PART:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        text = text.replace("\n", " ")
        if SPECIAL_START not in text:
            # The vocabulary ignores case and keeps words and marks apart, so fewer parts serve all texts.
            text = LAST_MARK.sub(" ", text.encode().lower().decode())
        parts = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), dtype=np.uint32)


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Content of the vocabulary file in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                      end_token: int = END_TOKEN) -> None:
    """Write the token ids of every document, an end token after each, to the new folder ``path``.

    Documents follow each other by ascending id, those without id first;
    repeated rows are all written.  Null and empty texts have the end token
    only.  An empty table gives files without segments.
    """
    # A worker process keeps this dictionary between its tasks, and with it the parts it has encoded.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": tokenizer_json})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, partition, first = shared.value, TaskContext.get().partitionId(), 0
        known = held.get("parts")
        if known is None:
            known = held["parts"] = PartIds(held["vocabulary"])
        names, parts, size = [], [], 0

        def finished():
            return pa.RecordBatch.from_arrays([pa.array([segment(partition, first, names, parts)], pa.binary())], ["value"])
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                parts.append(np.append(known.of(text.as_py() or ""), np.uint32(end_token)))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield finished()
                    names, parts, first, size = [], [], first + size, 0
        if names:
            yield finished()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEGMENT_END).option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32[, ids])`` of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    checksum of the ids as unsigned 32-bit little-endian numbers.
    """
    names = ["partition", "id", "start", "n_tokens", "ids_crc32", "ids"][:6 if with_ids else 5]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for head, documents, lengths, ids in read_segments(content.as_py()):
                    tokens, ends = ids(0, head["ids"]), np.cumsum(lengths)
                    own = np.split(tokens, ends[:-1])
                    columns = [pa.array(np.full(len(own), head["partition"], dtype=np.int64)), pa.array(documents, pa.int64()),
                               pa.array(ends - lengths + head["first"]), pa.array(lengths),
                               pa.array([zlib.crc32(part.astype("<u4").tobytes()) for part in own], pa.int64())]
                    if with_ids:
                        columns.append(pa.array([part.astype(np.int64) for part in own], pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = "partition long, id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    found = materialize(spark.read.format("binaryFile").load(path).select("content").mapInArrow(decode, schema), "token-ids")
    # One row per file partition: how many ids lie before it.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = (found.groupBy("partition").agg(F.sum("n_tokens").alias("held"))
             .select("partition", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    return found.join(bases, "partition").withColumn("start", F.col("base") + F.col("start")).select(*names[1:])


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each begins, its length and checksum."""
    path = new_work_dir(spark, "token-files") + "/ids"
    write_token_files(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path, read_vocabulary())
    return read_token_files(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")
