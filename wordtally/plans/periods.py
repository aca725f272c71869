"""Word rankings and counts per calendar period, per host and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import normalize_host
from wordtally.operators.counts import count_words
from wordtally.operators.ranking import top_k
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.plans.headline_words import top_words_overall
from wordtally.sources.headlines import read_posts


def week_start(date) -> F.Column:
    """The Monday on or before ``date`` (pure date arithmetic)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def top_words_by_month(spark: SparkSession, data_dir: str, k: int = 10,
                       stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, month, rank, word, cnt)``: top k kept words of each news month."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("year", "month"))
    counts = count_words(tokens, by=("year", "month"))
    return top_k(counts, k, by=("year", "month")).select("year", "month", "rank", "word", "cnt")


def weekly_top_words(spark: SparkSession, data_dir: str, k: int = 10,
                     stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(week_start, rank, word, cnt)``: top k kept words of each Monday-based week."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("news_date",), dated=True)
    counts = count_words(tokens.withColumn("week_start", week_start("news_date")), by=("week_start",))
    return top_k(counts, k, by=("week_start",)).select("week_start", "rank", "word", "cnt")


def top_words_by_source_host(spark: SparkSession, data_dir: str, k: int = 10,
                             stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(host, rank, word, cnt)``: top k kept words per normalised source host.

    The hot host's tokens are pre-aggregated per task before the shuffle on
    (host, word), and the per-host cut keeps k rows per task before the
    shuffle on host, so the host's share of rows never reaches one task.
    """
    tokens = headline_tokens(spark, data_dir, stop_list, by=("source_host",),
                             where=F.col("source_host").isNotNull())
    hosted = tokens.withColumn("host", normalize_host("source_host"))
    counts = count_words(hosted, by=("host",))
    return top_k(counts, k, by=("host",)).select("host", "rank", "word", "cnt")


def top_words_per_host_by_year(spark: SparkSession, data_dir: str, k: int = 10,
                               stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(host, year, rank, word, cnt)``: top k kept words per normalised host and news year.

    Shows how the dominant host shapes each year's list.  Posts without a
    host or a date are left out.
    """
    tokens = headline_tokens(spark, data_dir, stop_list, by=("source_host", "year"),
                             where=F.col("source_host").isNotNull())
    hosted = tokens.withColumn("host", normalize_host("source_host"))
    counts = count_words(hosted, by=("host", "year"))
    return top_k(counts, k, by=("host", "year")).select("host", "year", "rank", "word", "cnt")


def daily_word_counts(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(news_date, word, cnt)`` for every day and kept word of that day."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("news_date",), dated=True)
    return count_words(tokens, by=("news_date",)).select("news_date", "word", "cnt")


def word_burst_days(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST,
                    window_days: int = 28, min_count: int = 10, factor: float = 4.0) -> DataFrame:
    """``(news_date, word, cnt, baseline)`` where a word's day count bursts.

    baseline is the word's total over the ``window_days`` days before the
    day, divided by ``window_days`` (days without the word count 0).  The
    window runs per word over its day counts, at most one row per day.
    """
    daily = daily_word_counts(spark, data_dir, stop_list).withColumn(
        "_day", F.unix_date("news_date"))
    before = Window.partitionBy("word").orderBy("_day").rangeBetween(-window_days, -1)
    with_base = daily.withColumn(
        "baseline", F.coalesce(F.sum("cnt").over(before), F.lit(0)) / F.lit(float(window_days)))
    bursts = with_base.where((F.col("cnt") >= min_count) & (F.col("cnt") >= F.col("baseline") * factor))
    return bursts.select("news_date", "word", "cnt", "baseline")


def word_lookup_by_year(spark: SparkSession, data_dir: str,
                        words=("oil", "war", "police", "election", "vaccine")) -> DataFrame:
    """``(year, word, cnt)`` for each listed word and every year with a post, zeros included.

    Tokens are filtered to the listed words right after tokenising, so only
    they reach the shuffle.  The year-by-word grid comes from exploding the
    list on each year row, not from a join.
    """
    words = list(dict.fromkeys(words))
    posts = read_posts(spark, data_dir, ["news_date"], where=F.col("news_date").isNotNull())
    years = posts.select(F.year("news_date").alias("year")).distinct()
    tokens = headline_tokens(spark, data_dir, stop_list=None, by=("year",))
    counts = count_words(tokens.where(F.col("word").isin(words)), by=("year",))
    grid = years.select("year", F.explode(F.array(*[F.lit(w) for w in words])).alias("word"))
    return (grid.join(counts, ["year", "word"], "left")
            .select("year", "word", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


def word_share_by_year(spark: SparkSession, data_dir: str, k: int = 100,
                       stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, word, cnt, share)`` of the overall top k words in every year.

    share is cnt over the year's kept-token total.  The top k words become
    one bounded array (a scalar subquery) exploded on each year row.
    """
    tokens = headline_tokens(spark, data_dir, stop_list, by=("year",))
    totals = tokens.groupBy("year").agg(F.count(F.lit(1)).alias("_total"))
    top_words = top_words_overall(spark, data_dir, k, stop_list)
    word_list = top_words.agg(F.collect_list("word")).scalar()
    grid = totals.select("year", "_total", F.explode(word_list).alias("word"))
    counts = count_words(tokens.join(F.broadcast(top_words.select("word")), "word", "left_semi"),
                         by=("year",))
    joined = grid.join(counts, ["year", "word"], "left").withColumn(
        "cnt", F.coalesce("cnt", F.lit(0)).cast("long"))
    return joined.select("year", "word", "cnt", (F.col("cnt") / F.col("_total")).alias("share"))
