"""One-pass, bounded-memory estimates: distinct words, frequent words, quantiles.

Each uses a mergeable sketch as its aggregation buffer, so every task
summarises its rows in fixed memory and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.plans.year_compare import headline_lengths

# HyperLogLog++ relative standard deviation: 1% keeps estimates well within
# a 5% error bound.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; its count error is below
# 3.5 / (tracked items) of the token total, under 0.05% here.
TRACKED_ITEMS = 8192
# Accuracy of percentile_approx: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words_by_year(spark: SparkSession, data_dir: str,
                                  stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, distinct_words)``: HyperLogLog estimate of distinct kept words per year."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("year",))
    return tokens.groupBy("year").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("distinct_words"))


def approx_top_words_overall(spark: SparkSession, data_dir: str, k: int = 100,
                             stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(rank, word, cnt)``: the k most frequent words from a frequent-items sketch."""
    tokens = headline_tokens(spark, data_dir, stop_list)
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_ITEMS})").alias("_top"))
    items = sketch.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").alias("word"), F.col("_i.count").cast("long").alias("cnt"))
    w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return items.select(F.row_number().over(w).cast("long").alias("rank"), "word", "cnt")


def approx_headline_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, p50, p90, p99)``: approximate headline-length percentiles per year."""
    lengths = headline_lengths(spark, data_dir)
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("year").agg(q.alias("_q")).select(
        "year", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
