"""Group spelling variants: every word with the common word it is one edit away from.

Words within one edit are found through an index of variable-length grams.  A
word, with a mark at each end, is decomposed into one gram per place: two
characters, extended while the gram so far is a frequent one, so common
letter strings give long, selective grams.  The dictionary of frequent grams
is pruned by a count that rises with the vocabulary and so stays small.

One edit changes only the grams that cover its place.  The most that cover any
one place is the word's own bound: a word within one edit shares all but that
many grams, so of the rarest grams, one more than the bound, it shares at
least one.  Only those lists are merged, by gram, place and word length, and
each pair found is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root, materialize, ship_by_value

ship_by_value(__name__)

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST, LAST = "\x02", "\x03"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
FREQUENT_AT = 50
MOST_FREQUENT_GRAMS = 250_000


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, with only A-Z lowered; null for null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTER_RUN), F.lit(0))


def decompose(word: str, frequent: dict[str, int], longest: int = LONGEST_GRAM) -> list[tuple[int, str, int]]:
    """``(count, gram, place)`` of every place of a marked word; grams that are not frequent count as 0."""
    marked, found = FIRST + word + LAST, []
    for at in range(len(marked) - 1):
        end = at + SHORTEST_GRAM
        while end < min(at + longest, len(marked)) and marked[at:end] in frequent:
            end += 1
        found.append((frequent.get(marked[at:end], 0), marked[at:end], at))
    return found


def listed_grams(word: str, frequent: dict[str, int], longest: int = LONGEST_GRAM) -> list[tuple[int, str, int]]:
    """The rarest grams of a word, one more than a single edit can change."""
    grams = decompose(word, frequent, longest)
    cover = [0] * (len(word) + 2)
    for _, gram, at in grams:
        for place in range(at, at + len(gram)):
            cover[place] += 1
    return sorted(grams)[:max(cover) + 1]


def frequent_grams(vocabulary: DataFrame, longest: int) -> dict[str, int]:
    """Grams in more words than a limit that keeps them below ``MOST_FREQUENT_GRAMS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for word in batch.column(0).to_pylist():
                marked = FIRST + word + LAST
                for size in range(SHORTEST_GRAM, longest + 1):
                    found.update([marked[at:at + size] for at in range(len(marked) - size + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             ["gram", "n"])

    places = vocabulary.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    limit = max(FREQUENT_AT, (longest - SHORTEST_GRAM + 1) * places // MOST_FREQUENT_GRAMS)
    counts = vocabulary.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, counts.where(F.col("n") > limit).collect()))


def one_edit_pairs(vocabulary: DataFrame, longest: int = LONGEST_GRAM) -> DataFrame:
    """``(a, a_n, b, b_n)``: every two words exactly one insertion, deletion or replacement apart, once.

    ``vocabulary`` has distinct ``word`` values of at least ``longest``
    characters and their count ``n``.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(frequent_grams(vocabulary, longest))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            rows = [(i, gram, at) for i, word in enumerate(batch.column(0).to_pylist())
                    for _, gram, at in listed_grams(word, frequent, longest)]
            owner, grams, places = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(owner, pa.int64())) for c in batch.columns), pa.array(grams, pa.string()),
                 pa.array(places, pa.int32())], ["word", "n", "gram", "place"])

    lists = (vocabulary.select("word", "n").mapInArrow(index, "word string, n long, gram string, place int")
             .withColumn("size", F.length("word")))
    key = F.xxhash64("gram", "place", "size").alias("key")
    # A partner has the same length, or is one longer with the gram in the same place or one later.
    partners = lists.withColumn("step", F.explode(F.expr("array((0, 0), (1, 0), (1, 1))"))).select(
        F.col("word").alias("a"), F.col("n").alias("a_n"), F.xxhash64(
            "gram", F.col("place") + F.col("step.col2"), F.col("size") + F.col("step.col1")).alias("key"))
    # Spark estimates the index as small as the vocabulary, though it has many rows a word; it must not be broadcast.
    entries = lists.select(F.col("word").alias("b"), F.col("n").alias("b_n"), key)
    pairs = partners.join(entries.hint("merge"), "key")
    return (pairs.where("(length(a) < length(b) OR a < b) AND levenshtein(a, b, 1) = 1")
            .select("a", "a_n", "b", "b_n").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``form`` values that starts at each word ends.

    Every round doubles the number of steps taken.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint(eager=True)
        if further.where("moved").isEmpty():
            return reached
        reached = further.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
                      factor: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent enough word.

    ``words`` has one row per occurrence.  ``n_near`` counts the words one
    edit away.  The most frequent of them, the first in code point order if
    several are, is the word's ``form`` if it occurs at least ``factor`` times
    as often; else ``form`` and ``form_n`` are null.  ``root`` follows the
    forms to the last one.  Null words are left out; an empty table gives no
    rows.
    """
    if least_length < SHORTEST_GRAM or factor < 2:
        raise ValueError("words need at least 2 characters and forms at least twice the count")
    checkpoint_root(words.sparkSession)
    vocabulary = materialize(words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
                             .where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    pairs = one_edit_pairs(vocabulary, min(LONGEST_GRAM, least_length)).checkpoint(eager=True)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"),
                                          F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    near = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("form"))).alias("best"))
    judged = vocabulary.join(near, "word", "left").withColumn("best", F.when(
        -F.col("best.order") >= factor * F.col("n"), F.col("best"))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"),
        (-F.col("best.order")).alias("form_n")).checkpoint(eager=True)
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """Spelling variants among the letter runs of all documents; see ``spelling_variants``."""
    return spelling_variants(docs.select(F.explode(letter_runs(F.col(text_col))).alias("word")), **limits)
