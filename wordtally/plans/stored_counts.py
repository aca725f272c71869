"""Word counts stored in buckets, so that runs can be compared again and again without a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import fold_case
from wordtally.operators.counts import count_words, merge_counts
from wordtally.operators.tokens import remove_stop_words
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.plans.count_shards import read_shards
from wordtally.session import new_work_dir
from wordtally.sources.count_shards import merged_counts
from wordtally.sources.stop_lists import load_stop_words

COMPARE_WITH_EARLIER_RUNS_SQL = r"""
WITH stop AS (SELECT entry FROM stop_entries WHERE list_name = 'extended'),
posts AS (SELECT post_id, any_value(headline) AS h FROM headlines GROUP BY post_id),
tokens AS (SELECT unnest(regexp_extract_all(lower(replace(h, 'İ', 'i̇')), '[a-z]+')) AS word FROM posts),
fresh AS (SELECT word, count(*) AS cnt FROM tokens WHERE word NOT IN (FROM stop) GROUP BY word),
deliveries AS (SELECT DISTINCT shard, year, word, cnt FROM count_shards
               QUALIFY written_at = max(written_at) OVER (PARTITION BY shard)),
earlier AS (SELECT lower(replace(word, 'İ', 'i̇')) AS word, CAST(sum(cnt) AS BIGINT) AS cnt FROM deliveries GROUP BY 1)
SELECT word, coalesce(f.cnt, 0) AS cnt, coalesce(e.cnt, 0) AS earlier_cnt
FROM fresh f FULL JOIN (FROM earlier WHERE word NOT IN (FROM stop)) e USING (word)
"""


def store_counts(counts: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Save ``(word, cnt)`` at ``path`` as the new table ``table``, bucketed and sorted by word.

    Tables with equally many buckets join on ``word`` without moving a row.
    By default there are as many buckets as shuffle partitions.
    """
    buckets = buckets or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (counts.select("word", "cnt").repartition(buckets, "word")
     .write.bucketBy(buckets, "word").sortBy("word").option("path", path).saveAsTable(table))


def compare_counts(spark: SparkSession, table: str, earlier_table: str) -> DataFrame:
    """``(word, cnt, earlier_cnt)`` for every word of either stored table; 0 where it is missing."""
    earlier = spark.table(earlier_table).select("word", F.col("cnt").alias("earlier_cnt"))
    return spark.table(table).join(earlier, "word", "full").select(
        "word", F.coalesce("cnt", F.lit(0)).alias("cnt"), F.coalesce("earlier_cnt", F.lit(0)).alias("earlier_cnt"))


def compare_with_earlier_runs(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Compare the words of all headlines with the merged counts that earlier runs delivered.

    Delivered words are folded to lower case first, since some runs kept case.
    """
    work, run = new_work_dir(spark, "run-counts"), uuid.uuid4().hex[:12]
    delivered = merged_counts(read_shards(spark, data_dir)).select(fold_case("word").alias("word"), "cnt")
    earlier = remove_stop_words(merge_counts(delivered), load_stop_words(spark, data_dir, stop_list))
    store_counts(count_words(headline_tokens(spark, data_dir, stop_list)), f"word_counts_{run}", f"{work}/new")
    store_counts(earlier, f"earlier_word_counts_{run}", f"{work}/earlier")
    return compare_counts(spark, f"word_counts_{run}", f"earlier_word_counts_{run}")
