"""Reports about stop lists: what each entry removes, and how two lists differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.operators.joins import broadcast_if_bounded
from wordtally.sources.stop_lists import load_stop_words


def stop_list_coverage(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(entry, removed)``: tokens equal to each distinct entry, 0 when none.

    Tokens are first semi-joined with the broadcast entries, so only stop
    tokens reach the aggregation.
    """
    stop = load_stop_words(spark, data_dir, stop_list)
    entries = broadcast_if_bounded(stop.words, stop.max_size)
    tokens = headline_tokens(spark, data_dir, stop_list=None)
    hits = (tokens.join(entries, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("removed")))
    return (stop.words.join(hits, "word", "left")
            .select(F.col("word").alias("entry"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))


def stop_list_compare(spark: SparkSession, data_dir: str, a: str = "basic", b: str = "extended") -> DataFrame:
    """``(entry, only_in)``: distinct entries present in exactly one of the two lists."""
    left = load_stop_words(spark, data_dir, a).words
    right = load_stop_words(spark, data_dir, b).words
    return (left.join(right, "word", "left_anti").select(F.col("word").alias("entry"), F.lit(a).alias("only_in"))
            .unionByName(right.join(left, "word", "left_anti")
                         .select(F.col("word").alias("entry"), F.lit(b).alias("only_in"))))
