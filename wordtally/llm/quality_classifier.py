"""A quality score for documents from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' random vectors, gathered over the whole
corpus in one pass.  Words share a table of fixed size by hash, so the table
never grows with the vocabulary.  A document is the mean of its words'
vectors; a two-layer network scores it, and one temperature, set on labelled
rows kept out of the fit, makes the scores usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.byte_text import blocks, running_hash, span_hash
from wordtally.llm.quality_rules import labelled_sample
from wordtally.session import ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

SLOTS = 4096
DIMENSIONS = 64
WINDOW = 2
SLICES = 16
HIDDEN = 32
TRAINING_ROWS = 6000

# Byte classes: blank 0, letter 1 (all bytes past ASCII too), digit 2, other 3.
KINDS = np.full(256, 3, dtype=np.int8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[65:91] = KINDS[97:123] = KINDS[128:] = 1
KINDS[48:58] = 2


class Network(NamedTuple):
    """Everything that scoring a text needs."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def word_slots(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slot and document number of every token: a run of letters, digits or signs."""
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    begins, ends = edges[:-1], edges[1:]
    real = kinds[begins] > 0
    begins, ends = begins[real], ends[real]
    hashes = span_hash(running_hash(data), begins, ends)
    return (hashes >> np.uint64(52)).astype(np.int64), np.searchsorted(starts, begins, side="right") - 1


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two non-zero entries of each slot's random vector."""
    draw = np.random.default_rng(7)
    return draw.integers(0, DIMENSIONS, (SLOTS, 2)), draw.choice([-1.0, 1.0], (SLOTS, 2))


def neighbour_sums(texts: list[bytes]) -> np.ndarray:
    """Sum of the neighbours' random vectors for every slot, over ``texts``."""
    places, signs = index_vectors()
    total = np.zeros(SLOTS * DIMENSIONS)
    for _, _, data, starts in blocks(texts):
        slots, owner = word_slots(data, starts)
        for gap in range(1, WINDOW + 1):
            near = owner[gap:] == owner[:-gap]
            left, right = slots[:-gap][near], slots[gap:][near]
            for word, other in ((left, right), (right, left)):
                for entry in range(2):
                    total += np.bincount(word * DIMENSIONS + places[other, entry], weights=signs[other, entry],
                                         minlength=len(total))
    return total.reshape(SLOTS, DIMENSIONS)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all slots, learned from every text of ``docs``.

    Each task sums its own texts; the partial tables, of fixed size, are
    added up slice by slice.
    """
    height = SLOTS // SLICES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS))
        for batch in batches:
            total += neighbour_sums([t or b"" for t in batch.column(0).to_pylist()])
        parts = [total[i * height:(i + 1) * height].astype(np.float32).tobytes() for i in range(SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                                         ["slice", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
                totals[number] = totals.get(number, 0) + values
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([v.tobytes() for v in totals.values()], pa.binary())],
                                         ["slice", "sums"])

    table = np.zeros((SLOTS, DIMENSIONS))
    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(gather, "slice int, sums binary")
    for row in parts.repartition(SLICES, "slice").mapInArrow(add_up, "slice int, sums binary").collect():
        table[row.slice * height:(row.slice + 1) * height] = np.frombuffer(row.sums).reshape(height, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of every text; zero for a text without words."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for first, last, data, starts in blocks(texts):
        slots, owner = word_slots(data, starts)
        for low in range(first, last, 256):  # bounds the table of counts
            high = min(low + 256, last)
            a, b = np.searchsorted(owner, [low - first, high - first])
            counts = np.bincount((owner[a:b] - (low - first)) * SLOTS + slots[a:b], minlength=(high - low) * SLOTS)
            counts = counts.reshape(high - low, SLOTS).astype(np.float32)
            out[low:high] = counts @ vectors / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return out


def logits(features: np.ndarray, net: Network) -> np.ndarray:
    hidden = np.tanh((features - net.centre) / net.scale @ net.first + net.first_bias)
    return hidden @ net.second + net.second_bias


def scores(texts: list[bytes], net: Network) -> np.ndarray:
    """Probability that each text is good."""
    raw = logits(pooled(texts, net.vectors).astype(np.float64), net) / net.temperature
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_network(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 600) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest.

    The loss weighs both classes alike.  With one class or no rows, the
    output layer stays a constant for that class.
    """
    draw = np.random.default_rng(11)
    features = features.astype(np.float64)
    centre = features.mean(axis=0) if len(features) else np.zeros(DIMENSIONS)
    scale = np.maximum(features.std(axis=0), 1e-6) if len(features) else np.ones(DIMENSIONS)
    parts = [draw.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if len(np.unique(labels)) < 2:
        constant = 4.0 if not len(labels) or labels[0] == 1 else -4.0
        return Network(vectors, centre, scale, *parts[:3], constant, 1.0)
    parts[2] = draw.normal(0, HIDDEN ** -0.5, HIDDEN)
    fitted = np.arange(len(labels)) % 5 != 0
    if len(np.unique(labels[fitted])) < 2 or len(np.unique(labels[~fitted])) < 2:
        fitted[:] = True
    x, y = (features[fitted] - centre) / scale, labels[fitted]
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ parts[0] + parts[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ parts[2] + parts[3], -30, 30))) - y) * importance
        back = error[:, None] * parts[2] * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * parts[0], back.sum(axis=0), hidden.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            parts[i] = parts[i] - 0.01 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    net = Network(vectors, centre, scale, *parts[:3], float(parts[3][0]), 1.0)
    held = ~fitted if not fitted.all() else fitted
    raw, truth = logits(features[held], net), labels[held]
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean() for t in choices]
    return net._replace(temperature=float(choices[int(np.argmin(loss))]))


def train_classifier(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> Network:
    """Word vectors from all of ``docs``; the network from at most ``training_rows`` labelled rows."""
    vectors = word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled([t or b"" for t in batch.column("text").to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("label").cast(pa.int32()),
                 pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "label", "features"])

    sample = labelled_sample(docs, labels, training_rows, id_col, text_col, label_col)
    kind = sample.schema["_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(pool, f"id {kind}, label int, features binary").collect(), key=lambda r: r.id)
    features = np.array([np.frombuffer(r.features, np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    return fit_network(vectors, features, np.array([r.label for r in rows]))


def score_documents(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row; null and blank texts get the score of an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores([t or b"" for t in batch.column("text").to_pylist()], Network(*shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids, by checksum, never trains the model."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_documents(docs, train_classifier(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
