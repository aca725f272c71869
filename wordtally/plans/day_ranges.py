"""Distinct words of any range of days, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.joins import broadcast_if_small
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.session import new_work_dir

# 2 ** 14 registers: a standard error of 0.8 %, and at most 16 kB a day.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "news_date date, words binary"
DAY_RANGES = [("2008-06-08", "2016-07-01"), ("2008-06-08", "2008-12-31"), ("2011-03-11", "2011-03-11"),
              ("2012-02-27", "2012-03-04"), ("2013-12-25", "2015-01-05"), ("2017-01-01", "2017-01-31")]


def write_daily_summaries(spark: SparkSession, data_dir: str, table_dir: str, stop_list=DEFAULT_STOP_LIST) -> None:
    """Store one HyperLogLog sketch of the kept words of every news day in the new table ``table_dir``."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("news_date",), dated=True)
    sketches = tokens.groupBy("news_date").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words"))
    sketches.write.parquet(table_dir)


def distinct_words_between(spark: SparkSession, table_dir: str, ranges) -> DataFrame:
    """``(from_day, to_day, distinct_words)`` for each range of days, from the stored summaries alone."""
    asked = spark.createDataFrame(list(ranges), "first string, last string").select(
        F.to_date("first").alias("from_day"), F.to_date("last").alias("to_day"))
    days = asked.withColumn("news_date", F.explode(F.sequence("from_day", "to_day")))
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(table_dir)
    found = (stored.join(broadcast_if_small(days), "news_date").groupBy("from_day", "to_day")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("words")).cast("double").alias("distinct_words")))
    return asked.join(found, ["from_day", "to_day"], "left").withColumn("distinct_words", F.coalesce("distinct_words", F.lit(0.0)))


def distinct_words_for_day_ranges(spark: SparkSession, data_dir: str, ranges=tuple(DAY_RANGES)) -> DataFrame:
    """Summarise every day once, then answer all ranges."""
    path = new_work_dir(spark, "daily-words") + "/summaries"
    write_daily_summaries(spark, data_dir, path)
    return distinct_words_between(spark, path, ranges)
