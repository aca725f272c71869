"""Search-box completions: the most frequent words for every prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words
from wordtally.operators.ranking import top_k
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.session import new_work_dir

COMPLETIONS_SCHEMA = "prefix string, rank bigint, word string, cnt bigint"

WORD_COMPLETIONS_SQL = r"""
WITH posts AS (SELECT post_id, any_value(headline) AS h FROM headlines GROUP BY post_id),
tokens AS (SELECT unnest(regexp_extract_all(lower(replace(h, 'İ', 'i̇')), '[a-z]+')) AS word FROM posts),
counts AS (SELECT word, count(*) AS cnt FROM tokens
           WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'extended') GROUP BY word),
prefixes AS (SELECT word[1:unnest(range(1, len(word) + 1))] AS prefix, word, cnt FROM counts)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word) AS rank, word, cnt
FROM prefixes QUALIFY rank <= 10
"""


def completions(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(prefix, rank, word, cnt)``: the ``k`` most frequent words for each of their prefixes.

    Every task passes on at most ``k`` words of a prefix, so short prefixes,
    which a large part of all words share, stay small.
    """
    lengths = F.sequence(F.lit(1), F.length("word"))
    prefixes = counts.where("word != ''").select(
        F.explode(F.transform(lengths, lambda n: F.col("word").substr(F.lit(1), n))).alias("prefix"), "word", "cnt")
    return top_k(prefixes, k, by=("prefix",)).select("prefix", "rank", "word", "cnt")


def write_completions(counts: DataFrame, table_dir: str, k: int = 10) -> None:
    """Store the completions sorted by prefix, so that a look-up reads few row groups."""
    (completions(counts, k).repartitionByRange("prefix", "rank").sortWithinPartitions("prefix", "rank")
     .write.parquet(table_dir))


def complete(spark: SparkSession, table_dir: str, typed: str) -> DataFrame:
    """``(rank, word, cnt)``: the stored completions of what a user has typed, ignoring case."""
    stored = spark.read.schema(COMPLETIONS_SCHEMA).parquet(table_dir)
    return stored.where(F.col("prefix") == typed.lower()).select("rank", "word", "cnt").orderBy("rank")


def word_completions(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Completions over all headline words, stored in the shared work folder."""
    table_dir = new_work_dir(spark, "completions") + "/table"
    write_completions(count_words(headline_tokens(spark, data_dir, stop_list)), table_dir)
    return spark.read.schema(COMPLETIONS_SCHEMA).parquet(table_dir)
