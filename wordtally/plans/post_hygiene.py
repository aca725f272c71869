"""Checks and clean-up of the crawled headline posts before counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import normalize_host
from wordtally.functions.time import is_early, is_late
from wordtally.operators.ranking import top_k
from wordtally.sources.headlines import HEADLINE_COLUMNS, distinct_posts, read_posts
from wordtally.sources.tables import read_table

NEWS_SPAN = (dt.date(2008, 6, 8), dt.date(2016, 7, 1))
LINE_BREAKS = "\r\n|\r|\n"


def headline_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the posts, one row per post_id; reposts and nulls kept."""
    return distinct_posts(read_table(spark, data_dir, "headlines", HEADLINE_COLUMNS))


def write_deduplicated(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the deduplicated posts as a Parquet table."""
    headline_dedup(spark, data_dir).write.parquet(path)


def quarantine_reasons(posts: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check, or null for a post that passes."""
    blank = F.col("headline").isNull() | F.col("headline").rlike(r"(?U)^\s*$")
    reason = (F.when(F.col("news_date").isNull(), F.lit("no_date"))
              .when(blank, F.lit("no_text"))
              .when(is_early("fetched_at", "news_date"), F.lit("fetched_before_day")))
    return posts.withColumn("reason", reason)


def headline_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, reason)`` for each post that cannot be counted by year."""
    posts = read_posts(spark, data_dir, ["news_date", "headline", "fetched_at"])
    return quarantine_reasons(posts).where(F.col("reason").isNotNull()).select("post_id", "reason")


def write_quarantine_split(spark: SparkSession, data_dir: str, clean_path: str,
                           quarantine_path: str) -> None:
    """Write passing posts to one table and failing posts, with reason, to another.

    The checked posts are checkpointed once so both tables come from the
    same single pass over the input.
    """
    checked = quarantine_reasons(headline_dedup(spark, data_dir)).checkpoint(eager=True)
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)


def duplicate_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, copies)`` for post ids delivered in two or more rows."""
    rows = read_table(spark, data_dir, "headlines", ["post_id"])
    return (rows.groupBy("post_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(headline, posts, first_date, last_date)`` for texts under two or more post ids."""
    texts = read_posts(spark, data_dir, ["headline", "news_date"],
                       where=F.col("headline").isNotNull() & (F.col("headline") != ""))
    return (texts.groupBy("headline")
            .agg(F.count(F.lit(1)).alias("posts"), F.min("news_date").alias("first_date"),
                 F.max("news_date").alias("last_date"))
            .where(F.col("posts") >= 2))


def late_rows_report(spark: SparkSession, data_dir: str, grace_days: int = 3) -> DataFrame:
    """``(news_date, posts, late_posts, early_posts)`` per news day."""
    posts = read_posts(spark, data_dir, ["news_date", "fetched_at"], where=F.col("news_date").isNotNull())
    late = is_late("fetched_at", "news_date", grace_days)
    early = is_early("fetched_at", "news_date")
    return posts.groupBy("news_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(late, 1)).alias("late_posts"),
        F.count(F.when(early, 1)).alias("early_posts"))


def host_share_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(rank, host, posts, share)`` for the k hosts with the most posts.

    The share's denominator, all posts with a host, is a scalar subquery, so
    no step gathers the host table in one task.
    """
    posts = read_posts(spark, data_dir, ["source_host"], where=F.col("source_host").isNotNull())
    hosts = posts.groupBy(normalize_host("source_host").alias("host")).agg(
        F.count(F.lit(1)).alias("posts"))
    total = posts.agg(F.count(F.lit(1))).scalar()
    best = top_k(hosts, k, cnt_col="posts", ties=("host",))
    return best.select("rank", "host", "posts", (F.col("posts") / total).alias("share"))


def day_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    days = (last - first).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("news_date"))


def daily_post_counts(spark: SparkSession, data_dir: str, span=NEWS_SPAN) -> DataFrame:
    """``(news_date, posts)`` for every day of the news span, 0 for days without posts."""
    first, last = span
    posts = read_posts(spark, data_dir, ["news_date"],
                       where=F.col("news_date").between(F.lit(first), F.lit(last)))
    per_day = posts.groupBy("news_date").agg(F.count(F.lit(1)).alias("posts"))
    calendar = day_calendar(spark, first, last)
    return (calendar.join(per_day, "news_date", "left")
            .select("news_date", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def dated_lines(posts: DataFrame) -> DataFrame:
    """``(post_id, year, line)``: 'yyyy/MM/dd headline' with line breaks made spaces."""
    usable = posts.where(F.col("news_date").isNotNull() & F.col("headline").isNotNull())
    line = F.concat(F.date_format("news_date", "yyyy/MM/dd"), F.lit(" "),
                    F.regexp_replace("headline", LINE_BREAKS, " "))
    return usable.select("post_id", F.year("news_date").alias("year"), line.alias("line"))


def dated_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines of every post with a date and a headline."""
    usable = F.col("news_date").isNotNull() & F.col("headline").isNotNull()
    return dated_lines(read_posts(spark, data_dir, ["news_date", "headline"], where=usable))


def write_dated_lines(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the dated lines as text files, one folder ``year=YYYY`` per year."""
    lines = dated_lines_export(spark, data_dir)
    lines.select("year", "line").write.partitionBy("year").text(path)
