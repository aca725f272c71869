"""How the news years differ: summaries, characteristic, rising and new words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words
from wordtally.operators.ranking import score_key, top_k
from wordtally.operators.tokens import tokenize
from wordtally.plans.corpus import DEFAULT_STOP_LIST, dated_posts
from wordtally.plans.headline_words import top_words_by_year, year_word_counts
from wordtally.operators.joins import broadcast_if_bounded
from wordtally.sources.stop_lists import load_stop_words


def post_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year)`` of every news year with a post (at most one row per calendar year)."""
    return dated_posts(spark, data_dir, ()).select("year").distinct()


def with_previous_year(years: DataFrame) -> DataFrame:
    """Years ``y`` whose year ``y - 1`` also has posts."""
    prev = years.select((F.col("year") + 1).alias("year"))
    return years.join(F.broadcast(prev), "year", "left_semi")


def tfidf_keywords_by_year(spark: SparkSession, data_dir: str, k: int = 20,
                           stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, rank, word, cnt, score)``: cnt × ln(N / df) over years, top k per year."""
    counts = year_word_counts(spark, data_dir, stop_list)
    n_years = counts.agg(F.countDistinct("year")).scalar()
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = counts.withColumn("score", F.col("cnt") * F.log(n_years / df)).where(F.col("score") > 0)
    scored = scored.withColumn("_key", score_key("score"))
    return (top_k(scored, k, by=("year",), cnt_col="_key")
            .select("year", "rank", "word", "cnt", "score"))


def rising_words_by_year(spark: SparkSession, data_dir: str, k: int = 20,
                         stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, rank, word, cnt, prev_cnt, delta)``: largest count gains over the year before."""
    counts = year_word_counts(spark, data_dir, stop_list)
    by_word = Window.partitionBy("word").orderBy("year")
    prev = F.when(F.lag("year").over(by_word) == F.col("year") - 1, F.lag("cnt").over(by_word))
    changes = counts.withColumn("prev_cnt", F.coalesce(prev, F.lit(0)).cast("long"))
    eligible = changes.join(F.broadcast(with_previous_year(post_years(spark, data_dir))), "year", "left_semi")
    gains = eligible.withColumn("delta", F.col("cnt") - F.col("prev_cnt")).where(F.col("delta") > 0)
    return (top_k(gains, k, by=("year",), cnt_col="delta")
            .select("year", "rank", "word", "cnt", "prev_cnt", "delta"))


def new_words_by_year(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, new_words)``: words whose first kept occurrence is in the year."""
    counts = year_word_counts(spark, data_dir, stop_list)
    first = counts.groupBy("word").agg(F.min("year").alias("year"))
    per_year = first.groupBy("year").agg(F.count(F.lit(1)).alias("new_words"))
    years = post_years(spark, data_dir)
    return (years.join(per_year, "year", "left")
            .select("year", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words")))


def year_summary(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, posts, tokens, kept_tokens, distinct_words, hapax)`` per news year.

    All tokens are counted once per (year, word) with a flag for stop
    entries (a broadcast left join), and the year figures are sums over
    that table.
    """
    posts = dated_posts(spark, data_dir)
    post_counts = posts.groupBy("year").agg(F.count(F.lit(1)).alias("posts"))
    counts = count_words(tokenize(posts, "headline", ("year",)), by=("year",))
    stop = load_stop_words(spark, data_dir, stop_list)
    flags = broadcast_if_bounded(stop.words.select("word", F.lit(True).alias("_stop")), stop.max_size)
    flagged = counts.join(flags, "word", "left").withColumn("_kept", F.col("_stop").isNull())
    kept = F.col("_kept")
    per_year = flagged.groupBy("year").agg(
        F.sum("cnt").alias("tokens"),
        F.sum(F.when(kept, F.col("cnt")).otherwise(0)).alias("kept_tokens"),
        F.count(F.when(kept, 1)).alias("distinct_words"),
        F.count(F.when(kept & (F.col("cnt") == 1), 1)).alias("hapax"))
    out = post_counts.join(per_year, "year", "left")
    return out.select("year", "posts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                          ["tokens", "kept_tokens", "distinct_words", "hapax"]])


def vocabulary_overlap_between_years(spark: SparkSession, data_dir: str, k: int = 100,
                                     stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, shared, jaccard)`` of the top-k sets of each year and the year before."""
    top = top_words_by_year(spark, data_dir, k, stop_list).select("year", "word")
    sizes = top.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    prev = top.select((F.col("year") + 1).alias("year"), "word")
    shared = top.join(prev, ["year", "word"]).groupBy("year").agg(F.count(F.lit(1)).alias("shared"))
    prev_sizes = sizes.select((F.col("year") + 1).alias("year"), F.col("_n").alias("_pn"))
    years = with_previous_year(post_years(spark, data_dir))
    out = (years.join(sizes, "year", "left").join(prev_sizes, "year", "left")
           .join(shared, "year", "left")
           .select("year", F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
                   F.coalesce("_n", F.lit(0)).alias("_n"), F.coalesce("_pn", F.lit(0)).alias("_pn")))
    union = F.col("_n") + F.col("_pn") - F.col("shared")
    return out.select("year", "shared",
                      F.when(union > 0, F.col("shared") / union).otherwise(F.lit(0.0)).alias("jaccard"))


def rank_changes_between_years(spark: SparkSession, data_dir: str, k: int = 100,
                               stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, word, rank, prev_rank, change)`` for each word of a year's top k."""
    top = top_words_by_year(spark, data_dir, k, stop_list).select("year", "word", "rank")
    prev = top.select((F.col("year") + 1).alias("year"), "word", F.col("rank").alias("prev_rank"))
    years = with_previous_year(post_years(spark, data_dir))
    cur = top.join(F.broadcast(years), "year", "left_semi")
    return (cur.join(prev, ["year", "word"], "left")
            .select("year", "word", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("change")))


def headline_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, year, length)``: token count of each dated post (0 without letters)."""
    posts = dated_posts(spark, data_dir)
    toks = F.regexp_extract_all(F.lower("headline"), F.lit("[A-Za-z]+"), 0)
    length = F.when(F.col("headline").isNull(), F.lit(0)).otherwise(F.size(toks))
    return posts.select("post_id", "year", length.cast("long").alias("length"))


def headline_length_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, posts, min_tokens, median_tokens, avg_tokens, max_tokens)`` per news year.

    The median is the lower median, the value at position ceil(n / 2); the
    exact percentile aggregate keeps a map of distinct lengths per group,
    which stays small however many posts a year has.
    """
    lengths = headline_lengths(spark, data_dir)
    return lengths.groupBy("year").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("length").alias("min_tokens"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY length)").cast("long").alias("median_tokens"),
        F.avg("length").alias("avg_tokens"),
        F.max("length").alias("max_tokens"))
