"""The rank every word of a post held when the post was fetched.

A ranking of all words is published at the start of every month (UTC) over the
posts fetched until then.  Looking words up in it shows early uses of words
that rise later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.time import utc_day
from wordtally.operators.counts import count_words
from wordtally.operators.pairs import post_words
from wordtally.operators.ranking import frequency_order, number_rows
from wordtally.operators.tokens import kept_tokens
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_posts
from wordtally.session import materialize
from wordtally.sources.stop_lists import load_stop_words

WORD_RANKS_WHEN_FETCHED_SQL = r"""
WITH posts AS (SELECT post_id, any_value(headline) AS h, date_trunc('month', timezone('UTC', any_value(fetched_at))) AS month
               FROM headlines GROUP BY post_id),
tokens AS (SELECT post_id, month, unnest(regexp_extract_all(lower(replace(h, 'İ', 'i̇')), '[a-z]+')) AS word FROM posts),
uses AS (SELECT post_id, month, word, count(*) AS times FROM tokens
         WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'extended') GROUP BY ALL),
monthly AS (SELECT month, word, sum(times) AS times FROM uses GROUP BY ALL),
months AS (SELECT DISTINCT month FROM posts),
rankings AS (SELECT m.month, word, row_number() OVER (PARTITION BY m.month ORDER BY sum(times) DESC, word) AS rank
             FROM months m JOIN monthly u ON u.month < m.month GROUP BY m.month, word)
SELECT post_id, word, rank FROM uses LEFT JOIN rankings USING (month, word)
"""


def monthly_rankings(counts: DataFrame) -> DataFrame:
    """``(month, word, rank)``: all words used before each month, by their occurrences until then.

    ``counts`` has the occurrences ``cnt`` of each ``word`` in each ``month``
    (any integers in time order).  Only months that occur in it get a ranking.
    A word's total changes only in months that use it, so each total is
    computed once and repeated for the months up to the word's next use.
    Ranks come from one distributed sort; no month is gathered in one task.
    """
    months = sorted(r[0] for r in counts.where("month IS NOT NULL").select("month").distinct().collect())
    by_word = Window.partitionBy("word").orderBy("month")
    totals = counts.where("month IS NOT NULL").select(
        "word", F.sum("cnt").over(by_word).alias("cnt"), F.col("month").alias("used"), F.lead("month").over(by_word).alias("next"))
    valid = F.filter(F.lit(months).cast("array<int>"),
                     lambda m: (m > F.col("used")) & (F.col("next").isNull() | (m <= F.col("next"))))
    dated = totals.select(F.explode(valid).alias("month"), "word", "cnt")
    numbered = number_rows(dated, [F.col("month").asc(), *frequency_order()], "row")
    first = numbered.groupBy("month").agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(first), "month").select("month", "word", (F.col("row") - F.col("first") + 1).alias("rank"))


def word_ranks_when_fetched(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(post_id, word, rank)`` for every word of every post.

    ``rank`` is that of the latest ranking published by the time the post was
    fetched; null if the word was new then.  The latest ranking follows from
    the fetch month, so the look-up is an equality join.
    """
    day, stop = utc_day("fetched_at"), load_stop_words(spark, data_dir, stop_list) if stop_list else None
    posts = headline_posts(spark, data_dir, ("fetched_at",))
    posts = materialize(posts.select("post_id", "headline", (F.year(day) * 12 + F.month(day)).alias("month")), "posts")
    rankings = monthly_rankings(count_words(kept_tokens(posts, stop, keep=("month",)), by=("month",)))
    uses = post_words(posts, stop, by=("month",))
    return uses.join(rankings, ["month", "word"], "left").select("post_id", "word", "rank")
