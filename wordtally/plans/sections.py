"""Top words of news sections, each post counted under its latest label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words
from wordtally.operators.ranking import top_k
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.sources.tables import read_table

TOP_WORDS_BY_SECTION_SQL = r"""
WITH posts AS (SELECT post_id, any_value(headline) AS h FROM headlines GROUP BY post_id),
labels AS (SELECT post_id, section FROM post_sections
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY assigned_at DESC) = 1),
tokens AS (SELECT section, unnest(regexp_extract_all(lower(replace(h, 'İ', 'i̇')), '[a-z]+')) AS word
           FROM posts LEFT JOIN labels USING (post_id)),
counts AS (SELECT section, word, count(*) AS cnt FROM tokens
           WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'extended') GROUP BY ALL)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY cnt DESC, word) AS rank, word, cnt
FROM counts QUALIFY rank <= 100
"""


def latest_sections(labels: DataFrame) -> DataFrame:
    """``(post_id, section)``: every post's latest label, null if it was withdrawn."""
    return labels.groupBy("post_id").agg(F.max_by("section", "assigned_at").alias("section"))


def top_words_by_section(spark: SparkSession, data_dir: str, k: int = 100, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(section, rank, word, cnt)``; posts without a label form a group with section null."""
    labels = read_table(spark, data_dir, "post_sections", ["post_id", "section", "assigned_at"])
    tokens = headline_tokens(spark, data_dir, stop_list)
    labelled = tokens.join(latest_sections(labels), "post_id", "left")
    return top_k(count_words(labelled, by=("section",)), k, by=("section",)).select("section", "rank", "word", "cnt")
