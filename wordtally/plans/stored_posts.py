"""Counts from a stored table of posts that holds every post once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words, merge_counts
from wordtally.operators.tokens import remove_stop_words, tokenize
from wordtally.plans.post_hygiene import write_deduplicated
from wordtally.session import new_work_dir
from wordtally.sources.stop_lists import StopWords, load_stop_words


def counts_from_posts(posts: DataFrame, stop: StopWords) -> DataFrame:
    """``(year, word, cnt)`` of every kept word per news year, and over all posts with a null year.

    ``posts`` holds each post once, so nothing is shuffled but partial
    counts.
    """
    tokens = tokenize(posts.withColumn("year", F.year("news_date")), "headline", ("year",))
    counts = count_words(remove_stop_words(tokens, stop), by=("year",)).select("year", "word", "cnt")
    totals = merge_counts(counts, keys=("word",)).select(F.lit(None).cast("int").alias("year"), "word", "cnt")
    return counts.where("year IS NOT NULL").unionByName(totals)


def counts_from_deduplicated_table(spark: SparkSession, data_dir: str, stop_list="extended") -> DataFrame:
    """Store the deduplicated posts, then count from that table without removing copies again."""
    path = new_work_dir(spark, "posts") + "/table"
    write_deduplicated(spark, data_dir, path)
    return counts_from_posts(spark.read.parquet(path), load_stop_words(spark, data_dir, stop_list))
