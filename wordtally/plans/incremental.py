"""Stored per-year word counts maintained one news day (or a batch of days) at a time.

The store is a Parquet table partitioned by year with the word counts of every
merged day.  All rows of a day are in one file, and a file is either there or
not, so after a stop a day is stored whole or not at all.  A day that is there
is never added again; yearly counts are sums over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words
from wordtally.operators.joins import broadcast_if_small
from wordtally.operators.tokens import kept_tokens
from wordtally.plans.corpus import DEFAULT_STOP_LIST
from wordtally.session import new_work_dir
from wordtally.sinks.batches import read_batches
from wordtally.sources.headlines import distinct_posts
from wordtally.sources.stop_lists import load_stop_words
from wordtally.sources.tables import read_table

STORE_SCHEMA = "merged_day date, word string, cnt bigint, year int"


def stored_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(merged_day, word, cnt, year)``; a day also has one row without word."""
    return read_batches(spark, store_dir, STORE_SCHEMA).drop("batch")


def merged_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(year, merged_day)``: the days already in the store."""
    return stored_days(spark, store_dir).where("word IS NULL").select("year", "merged_day")


def merged_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(year, word, cnt)``: the stored totals."""
    stored = stored_days(spark, store_dir).where("word IS NOT NULL")
    return stored.groupBy("year", "word").agg(F.sum("cnt").alias("cnt"))


def merge_days(spark: SparkSession, data_dir: str, store_dir: str, days: DataFrame | None = None,
               stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Add the kept-word counts of the given news days to the store.

    ``days`` holds a ``news_date`` column (all days with posts if None).
    Days already in the store are skipped, so re-running a day, or a batch
    of days, changes nothing.  Stored rows are neither read nor rewritten.
    Returns the newly merged days.

    Days are chosen before copies of posts are removed, so only their posts
    are shuffled, and the span of ``days`` reaches the Parquet reader.
    """
    rows = read_table(spark, data_dir, "headlines", ["post_id", "news_date", "headline"]).where("news_date IS NOT NULL")
    if days is not None:
        first, last = days.agg(F.min("news_date"), F.max("news_date")).first()
        rows = rows.where(F.col("news_date").between(F.lit(first), F.lit(last)))
        rows = rows.join(broadcast_if_small(days.select("news_date").distinct()), "news_date", "left_semi")
    ledger = broadcast_if_small(merged_days(spark, store_dir).select(F.col("merged_day").alias("news_date")))
    rows = rows.join(ledger, "news_date", "left_anti").withColumn("year", F.year("news_date"))
    fresh = distinct_posts(rows)
    new_days = rows.select("year", F.col("news_date").alias("merged_day")).distinct().checkpoint(eager=True)
    if new_days.isEmpty():
        return new_days
    stop = load_stop_words(spark, data_dir, stop_list)
    counts = count_words(kept_tokens(fresh, stop, "headline", keep=("year", "news_date")), by=("year", "news_date"))
    rows = counts.select(F.col("news_date").alias("merged_day"), "word", "cnt", "year").unionByName(
        new_days.select("merged_day", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("cnt"), "year"))
    rows.repartition("merged_day").write.mode("append").partitionBy("year").parquet(store_dir)
    return new_days


def incremental_count_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                            stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Merge every day not yet in the store and return the stored (year, word, cnt).

    Without ``store_dir`` a fresh store is made in the shared work folder.
    """
    path = store_dir or new_work_dir(spark, "day-merge") + "/store"
    merge_days(spark, data_dir, path, stop_list=stop_list)
    return merged_counts(spark, path)
