"""Word counts at several levels from one pass over the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import normalize_host
from wordtally.operators.counts import count_words
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.session import new_work_dir

LEVELS = ["day", "month", "year", "host"]

WORD_COUNTS_AT_EVERY_LEVEL_SQL = r"""
WITH posts AS (SELECT post_id, any_value(news_date) AS d, any_value(headline) AS h, any_value(source_host) AS s
               FROM headlines GROUP BY post_id),
tokens AS (SELECT d, regexp_replace(translate(s, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', '') AS s,
                  unnest(regexp_extract_all(lower(replace(h, 'İ', 'i̇')), '[a-z]+')) AS word FROM posts),
kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'extended')),
levels AS (SELECT 'day' AS level, d AS period_start, NULL AS host, word FROM kept WHERE d IS NOT NULL
           UNION ALL SELECT 'month', date_trunc('month', d)::DATE, NULL, word FROM kept WHERE d IS NOT NULL
           UNION ALL SELECT 'year', date_trunc('year', d)::DATE, NULL, word FROM kept WHERE d IS NOT NULL
           UNION ALL SELECT 'host', NULL, s, word FROM kept WHERE s IS NOT NULL
           UNION ALL SELECT 'total', NULL, NULL, word FROM kept)
SELECT level, period_start, host, word, count(*) AS cnt FROM levels GROUP BY ALL
"""


def count_at_every_level(tokens: DataFrame) -> DataFrame:
    """``(level, period_start, host, word, cnt)`` from tokens with ``news_date`` and ``source_host``.

    Tokens are counted by day and host first, and only those counts are added
    up for the levels.  Tokens without date or host are missing from the
    levels that need it.
    """
    day = F.col("news_date")
    counts = count_words(tokens.select("word", day.alias("day"), normalize_host("source_host").alias("host")), by=("day", "host"))
    counts = counts.withColumn("month", F.trunc("day", "month")).withColumn("year", F.trunc("day", "year"))
    summed = counts.groupingSets([[level, "word"] for level in LEVELS] + [["word"]], *LEVELS, "word").agg(
        F.sum("cnt").alias("cnt"), *[F.grouping(level).alias(f"no_{level}") for level in LEVELS])
    level, known = F.lit("total"), F.lit(True)
    for name in LEVELS:
        level = F.when(F.col(f"no_{name}") == 0, name).otherwise(level)
        known = known & ((F.col(f"no_{name}") == 1) | F.col(name).isNotNull())
    return summed.where(known).select(level.alias("level"), F.coalesce("day", "month", "year").alias("period_start"), "host", "word", "cnt")


def word_counts_at_every_level(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST,
                               table_dir: str | None = None) -> DataFrame:
    """Kept-word counts by day, month, year, host and in total, stored as one table partitioned by level."""
    path = table_dir or new_work_dir(spark, "word-counts") + "/levels"
    counts = count_at_every_level(headline_tokens(spark, data_dir, stop_list, by=("news_date", "source_host")))
    counts.write.partitionBy("level").parquet(path)
    return spark.read.schema(counts.schema).parquet(path).select(*counts.columns)
