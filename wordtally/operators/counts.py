"""Counting: words, words per group, merged partial counts and totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_words(tokens: DataFrame, by=(), word_col: str = "word") -> DataFrame:
    """Occurrences per (by..., word) as ``cnt`` (BIGINT).

    Spark runs a partial aggregation in each map task before the shuffle, the
    role a combiner plays, so skewed words cost one row per task.
    """
    keys = [*by, word_col]
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(*tables: DataFrame, keys=("word",), cnt_col: str = "cnt") -> DataFrame:
    """Sum partial count tables that share ``keys`` (a null key is its own group)."""
    union = reduce(lambda a, b: a.unionByName(b), [t.select(*keys, cnt_col) for t in tables])
    return union.groupBy(*keys).agg(F.sum(cnt_col).cast("long").alias(cnt_col))


def token_total(tokens: DataFrame) -> DataFrame:
    """One row, ``n``: the number of token rows."""
    return tokens.agg(F.count(F.lit(1)).alias("n"))


def keep_frequent(counts: DataFrame, limit: int, cnt_col: str = "cnt") -> DataFrame:
    """At most ``limit`` rows of ``counts``, each lowered by the largest count that has to go.

    Applied each time new counts are merged into kept ones, this bounds the
    table however many words arrive: over all rounds together a count loses at
    most 1 / (``limit`` + 1) of all occurrences, and a word that is missing had
    no more than that (the Misra-Gries bound).  ``counts`` is read twice.
    """
    over = counts.orderBy(F.col(cnt_col).desc()).offset(limit).limit(1).agg(F.max(cnt_col)).first()[0] or 0
    return counts.where(F.col(cnt_col) > over).withColumn(cnt_col, F.col(cnt_col) - over)
