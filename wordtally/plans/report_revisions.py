"""How late posts change the word lists that were published at the end of a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.time import day_start_micros
from wordtally.operators.ranking import top_k
from wordtally.operators.tokens import kept_tokens
from wordtally.plans.corpus import DEFAULT_STOP_LIST, dated_posts
from wordtally.plans.reference_sql import headline_prelude
from wordtally.sources.stop_lists import load_stop_words

YEAR_REPORT_REVISIONS_SQL = headline_prelude() + """,
totals AS (
    SELECT CAST(year(news_date) AS INTEGER) AS year, word, count(*) AS new_cnt,
           count(*) FILTER (epoch_us(fetched_at) < epoch_us(make_timestamp(year(news_date) + 1, 1, 1, 0, 0, 0)))
               AS old_cnt
    FROM kept WHERE news_date IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY old_cnt DESC, word) AS o,
           row_number() OVER (PARTITION BY year ORDER BY new_cnt DESC, word) AS n
    FROM totals)
SELECT year, word, CASE WHEN o <= 100 AND old_cnt > 0 THEN o END AS old_rank,
       CASE WHEN n <= 100 THEN n END AS new_rank, old_cnt, new_cnt
FROM ranked WHERE n <= 100 OR (o <= 100 AND old_cnt > 0)
"""


def year_report_revisions(spark: SparkSession, data_dir: str, k: int = 100,
                          stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, word, old_rank, new_rank, old_cnt, new_cnt)``: each word of a year's old or new top ``k``.

    The old list holds the posts fetched before the year was over (UTC), the
    new one all posts.  A rank is null where the word is not on that list.
    One pass counts both; only the lists themselves are joined.
    """
    posts = dated_posts(spark, data_dir, ["headline", "fetched_at"])
    year_end = day_start_micros(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    posts = posts.withColumn("in_time", F.unix_micros("fetched_at") < year_end)
    tokens = kept_tokens(posts, load_stop_words(spark, data_dir, stop_list), "headline", ("year", "in_time"))
    counts = tokens.groupBy("year", "word").agg(F.count_if("in_time").alias("old_cnt"), F.count("*").alias("new_cnt"))
    old = top_k(counts.where("old_cnt > 0"), k, ("year",), "old_cnt", rank_col="old_rank")
    new = top_k(counts, k, ("year",), "new_cnt", rank_col="new_rank")
    return (old.join(new, ["year", "word", "old_cnt", "new_cnt"], "full")
            .select("year", "word", "old_rank", "new_rank", "old_cnt", "new_cnt"))
