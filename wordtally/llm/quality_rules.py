"""Quality rules for documents: countable limits and a learned verdict.

The countable part follows fixed limits on length and on repeated words.  The
learned part is a logistic regression on hashed word and character n-grams,
fitted to labelled documents, with its scores turned into probabilities on
labelled documents kept out of the fit.  A fixed threshold on the probability
decides, batch by batch, without a further look at the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.byte_text import BLANK, blocks, mixed, running_hash, span_hash, word_spans
from wordtally.session import ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

FEATURES = 1 << 16
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_AT = 0.3
TRAINING_ROWS = 3000
# Feature counts that one part of a fitting step covers.
FIT_ENTRIES = 1 << 18
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_document(owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, minlength=n).astype(np.int64)


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Words inside three-word windows that occur twice or more in their document."""
    if len(hashes) < 3:
        return np.zeros(n, dtype=np.int64)
    inside = owner[2:] == owner[:-2]
    window = mixed(mixed(mixed(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    window = mixed(window + owner[2:].astype(np.uint64))[inside]
    at = np.flatnonzero(inside)
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(len(window), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        covered[at[repeated] + shift] = True
    return _per_document(owner[covered], n)


def _repeated_lines(data: np.ndarray, starts: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate(([0], ends[:-1] + 1))
    letters = np.concatenate(([0], np.cumsum(~BLANK[data])))
    filled = letters[ends] > letters[begins]
    begins, ends = begins[filled], ends[filled]
    owner = np.searchsorted(starts, begins, side="right") - 1
    lines = mixed(span_hash(sums, begins, ends) + owner.astype(np.uint64))
    _, firsts = np.unique(lines, return_index=True)
    return _per_document(owner, n) - _per_document(owner[firsts], n)


def _block_features(data, hashes, owner, n):
    """``(slots, owner)`` of every hashed n-gram: words, word pairs, and runs of 3 and 4 bytes."""
    text = data.astype(np.uint32)
    three = text[:-2] | (text[1:-1] << 8) | (text[2:] << 16)
    four = three[:-1] ^ (text[3:] * np.uint32(0x85EBCA6B))
    shift = np.uint32(16)
    grams = np.concatenate([
        (hashes >> np.uint64(48)).astype(np.uint32),
        (mixed(hashes[:-1] + np.uint64(7) * hashes[1:]) >> np.uint64(48)).astype(np.uint32),
        (three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0xC2B2AE35)) >> shift])
    return grams, [owner, owner[:-1]]


def measure(texts: list[bytes], weights: np.ndarray | None = None):
    """Counts per text, and the model's raw score if ``weights`` are given."""
    counts = {c: np.zeros(len(texts), dtype=np.int64) for c in COUNTS}
    raw = np.zeros(len(texts))
    for first, last, data, starts in blocks(texts):
        n = last - first
        sums = running_hash(data)
        begins, ends = word_spans(data)
        owner = np.searchsorted(starts, begins, side="right") - 1
        hashes = span_hash(sums, begins, ends)
        counted = counts["n_words"][first:last], counts["word_chars"][first:last], counts["n_symbols"][first:last]
        counted[0][:] = _per_document(owner, n)
        characters = ~BLANK[data] & ((data & 0xC0) != 0x80)
        counted[1][:] = np.add.reduceat(characters, starts[:-1], dtype=np.int64)
        counted[2][:] = np.add.reduceat(SYMBOLS[data], starts[:-1], dtype=np.int64)
        counts["n_dup_lines"][first:last] = _repeated_lines(data, starts, sums, n)
        counts["n_repeat_words"][first:last] = _repeated_words(hashes, owner, n)
        if weights is not None and len(begins):
            grams, _ = _block_features(data, hashes, owner, n)
            values = weights[grams]
            n_words, n_pairs = len(begins), len(begins) - 1
            # Pairs and runs that reach into the next text count for neither.
            values[n_words:n_words + n_pairs][owner[1:] != owner[:-1]] = 0
            raw[first:last] = (np.bincount(owner, weights=values[:n_words], minlength=n)
                               + np.bincount(owner[:-1], weights=values[n_words:n_words + n_pairs], minlength=n))
            for run in (values[n_words + n_pairs:n_words + n_pairs + len(data) - 2], values[n_words + n_pairs + len(data) - 2:]):
                full = np.concatenate((run, np.zeros(len(data) - len(run), dtype=run.dtype)))
                for left in range(1, len(data) - len(run) + 1):
                    full[starts[1:] - left] = 0
                raw[first:last] += np.add.reduceat(full, starts[:-1], dtype=np.float64)
            raw[first:last] /= np.maximum(np.diff(starts), 1)
    return counts, raw


def hashed_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of one text and their counts per byte, as ``measure`` weighs them."""
    data = np.frombuffer(text + b"\n", dtype=np.uint8)
    begins, ends = word_spans(data)
    if not len(begins):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.float32)
    hashes = span_hash(running_hash(data), begins, ends)
    slots, times = np.unique(_block_features(data, hashes, np.zeros(len(begins), dtype=np.int64), 1)[0],
                             return_counts=True)
    return slots, (times / len(data)).astype(np.float32)


def fit_logistic(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150):
    """``(weights, slope, offset)``: balanced logistic regression and its calibration.

    Every fourth row stays out of the fit; on those the raw score is mapped
    to a probability by a logistic curve.  With one class only the result is
    a constant that keeps or rejects everything alike.
    """
    if len(np.unique(labels)) < 2:
        always = 4.0 if not len(labels) or labels[0] == 1 else -4.0
        return np.zeros(FEATURES, dtype=np.float32), 1.0, always
    sizes = np.array([len(slots) for slots, _ in rows])
    # A few rows at a time, so that each step's working arrays stay small.
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // FIT_ENTRIES)) + 1
    parts = [(slice(first, last), np.concatenate([r[0] for r in rows[first:last]]),
              np.concatenate([r[1] for r in rows[first:last]]) * np.float32(10))
             for first, last in zip([0, *cuts], [*cuts, len(rows)])]

    def scores(part: slice, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(part.stop - part.start), sizes[part])
        return np.bincount(owner, weights=weights[slots] * values, minlength=part.stop - part.start) + bias

    fitted = np.arange(len(rows)) % 4 != 0
    if len(np.unique(labels[fitted])) < 2 or len(np.unique(labels[~fitted])) < 2:
        fitted = np.ones(len(rows), dtype=bool)
    share = labels[fitted].mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * fitted / fitted.sum()
    weights, bias = np.zeros(FEATURES, dtype=np.float32), np.float32(0)
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        slope = np.zeros(FEATURES + 1)
        for part, slots, values in parts:
            error = (1 / (1 + np.exp(-scores(part, slots, values))) - labels[part]) * importance[part]
            slope[:-1] += np.bincount(slots, weights=np.repeat(error.astype(np.float32), sizes[part]) * values, minlength=FEATURES)
            slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        weights, bias = (weights * 0.999 - change[:-1]).astype(np.float32), bias - np.float32(change[-1])
    score = np.concatenate([scores(*part) for part in parts])
    held = ~fitted if not fitted.all() else fitted
    a, b = calibrate(score[held], labels[held])
    return (weights * 10 * a).astype(np.float32), 1.0, float(bias * a + b)


def calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt's method)."""
    positive, negative = (labels == 1).sum(), (labels != 1).sum()
    goal = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    spread = max(float(np.std(score)), 1e-9)
    x = np.stack([score / spread, np.ones(len(score))], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * at)
    return float(at[0] / spread), float(at[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``(text, label)`` of at most ``most_rows`` labelled documents, chosen by a hash of their id.

    A document with several labels counts with the smallest one.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
    return (texts.join(F.broadcast(chosen), "_id").groupBy("_id", "label")
            .agg(F.first("text", ignorenulls=True).alias("text")))


def train_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, **columns):
    """Fit the learned part on at most ``training_rows`` labelled documents."""
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_counts(t.as_py() or b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("label").cast(pa.int32()),
                 pa.array([s.astype(np.uint16).tobytes() for s, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], ["id", "label", "slots", "amounts"])

    sample = labelled_sample(docs, labels, training_rows, **columns)
    kind = sample.schema["_id"].dataType.simpleString()
    rows = sample.mapInArrow(featurize, f"id {kind}, label int, slots binary, amounts binary").collect()
    rows.sort(key=lambda r: r.id)
    return fit_logistic([(np.frombuffer(r.slots, np.uint16), np.frombuffer(r.amounts, np.float32))
                         for r in rows], np.array([r.label for r in rows]))


def apply_rules(docs: DataFrame, model, text_col: str = "text", keep_at: float = KEEP_AT) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``quality`` (a probability) and ``kept``.

    A column of the same name is replaced.  Null and blank texts have no
    words and fail.
    """
    weights, _, offset = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    added = [*COUNTS, "base_failed", "quality", "kept"]
    held = docs.drop(*[c for c in docs.columns if c.lower() in added and c != text_col])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("_text_").to_pylist()]
            counts, raw = measure(texts, shared.value)
            quality = 1 / (1 + np.exp(-np.clip(raw + offset, -30, 30)))
            failed = ((counts["n_words"] < LEAST_WORDS)
                      | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_text_"}
            columns |= {c: pa.array(counts[c]) for c in COUNTS}
            columns |= {"base_failed": pa.array(failed), "quality": pa.array(quality),
                        "kept": pa.array(~failed & (quality >= keep_at))}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema]
                       + [f"{c} long" for c in COUNTS] + ["base_failed boolean, quality double, kept boolean"])
    return held.withColumn("_text_", F.col(text_col).cast("binary")).mapInArrow(judge, schema)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules reject; columns stay as they are."""
    model = train_rules(docs, read_table(spark, sf_dir, "labels"))
    plain = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    judged = apply_rules(plain, model, text_col=f"c{docs.columns.index('text')}").where("kept")
    return judged.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = train_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_rules(docs, model).drop("text").select("doc_id", *COUNTS, "base_failed", "kept", "quality")
