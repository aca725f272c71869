"""Keyword search over headlines from a stored word index, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.ranking import score_key, top_k
from wordtally.operators.tokens import kept_tokens, kept_word_lists
from wordtally.plans.corpus import DEFAULT_STOP_LIST
from wordtally.session import new_work_dir
from wordtally.sources.headlines import distinct_posts, read_posts
from wordtally.sources.stop_lists import StopWords, load_stop_words
from wordtally.sources.tables import read_table

SEARCHES = ("oil prices", "police protest", "nuclear talks", "climate summit", "Refugees at the border")
# BM25's usual constants: how fast repeats of a word stop counting, and how much long posts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def word_times(posts: DataFrame, stop: StopWords) -> DataFrame:
    """``(post_id, word, times, length)``: each post's kept words with their occurrences, and the post's length in words.

    ``posts`` has one row per post.  Repeats are counted within that row,
    where sorting puts them side by side, so no task groups the words of all
    its posts.
    """
    rows = kept_word_lists(posts, stop).select("post_id", F.array_sort("words").alias("words"))
    places = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    first = F.filter(places, lambda p: ~F.get("words", p["at"] - 1).eqNullSafe(p["word"]))
    last = F.filter(places, lambda p: ~F.get("words", p["at"] + 1).eqNullSafe(p["word"]))
    times = F.zip_with(first, last, lambda a, b: F.struct(a["word"], (b["at"] - a["at"] + 1).cast("long")))
    return rows.select("post_id", F.inline(times).alias("word", "times"), F.size("words").cast("long").alias("length"))


def write_word_index(posts: DataFrame, stop: StopWords, index_dir: str) -> None:
    """Write the index of ``(post_id, headline)`` posts, one row each, to ``index_dir``.

    ``words`` has one row per post and kept word with its occurrences and the
    post's length, sorted by word, so a search reads only the row groups that
    hold its words.  ``totals`` has the number of posts and their mean length.
    """
    (word_times(posts, stop).repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")
     .write.parquet(f"{index_dir}/words"))
    stored = posts.sparkSession.read.parquet(f"{index_dir}/words")
    stored.agg(F.count_distinct("post_id").alias("posts"),
               (F.sum("times") / F.count_distinct("post_id")).alias("mean_length")).write.parquet(f"{index_dir}/totals")


def search(spark: SparkSession, index_dir: str, searches, stop: StopWords, k: int = 20) -> DataFrame:
    """``(query, rank, post_id, score)``: the ``k`` best posts for each of a few searches."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(searches)], "query string")
    wanted = kept_tokens(asked, stop, "query", keep=("query",)).distinct()
    words = sorted({r["word"] for r in wanted.collect()})
    hits = spark.read.parquet(f"{index_dir}/words").where(F.col("word").isin(words))
    holders = hits.groupBy("word").agg(F.count("*").alias("holders"))
    totals = spark.read.parquet(f"{index_dir}/totals")
    rated = (wanted.join(holders, "word").crossJoin(F.broadcast(totals))  # totals is a single row
             .withColumn("rarity", F.log(1 + (F.col("posts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))))
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    part = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)
    scores = (hits.join(F.broadcast(rated), "word").groupBy("query", "post_id").agg(F.sum(part).alias("score"))
              .withColumn("_key", score_key("score")))
    return top_k(scores, k, by=("query",), cnt_col="_key", ties=("post_id",)).select("query", "rank", "post_id", "score")


def headline_search(spark: SparkSession, data_dir: str, searches=SEARCHES, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Index all posts in the work folder, then answer ``searches`` with the posts' headlines."""
    index_dir = new_work_dir(spark, "word-index")
    posts, stop = read_posts(spark, data_dir), load_stop_words(spark, data_dir, stop_list)
    write_word_index(posts, stop, index_dir)
    best = search(spark, index_dir, searches, stop).checkpoint(eager=True)
    # Only the few found posts are fetched, so only their copies have to be removed.
    rows = read_table(spark, data_dir, "headlines", ["post_id", "headline"])
    found = distinct_posts(rows.join(F.broadcast(best.select("post_id").distinct()), "post_id", "left_semi"))
    return found.join(F.broadcast(best), "post_id").select("query", "rank", "post_id", "headline", "score")
