"""Day-by-day merging ends at the per-year counts, whatever the order or reruns."""

from __future__ import annotations

import os

from conftest import rows_of
from pyspark.sql import functions as F

from wordtally.plans import headline_words as H
from wordtally.plans import incremental as I


def test_batches_in_any_order_with_reruns(spark, sf_dir, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    days = (spark.read.parquet(os.path.join(sf_dir, "headlines.parquet"))
            .where(F.col("news_date").isNotNull()).select("news_date").distinct())
    late = days.where(F.col("news_date") >= "2012-01-01")
    early = days.where(F.col("news_date") < "2012-01-01")
    first = sorted(r[0] for r in late.collect())[0]
    one_day = spark.createDataFrame([(first,)], "news_date date")
    assert I.merge_days(spark, sf_dir, store, one_day).count() == 1
    I.merge_days(spark, sf_dir, store, late)
    assert I.merge_days(spark, sf_dir, store, one_day).count() == 0
    I.merge_days(spark, sf_dir, store, early)
    I.merge_days(spark, sf_dir, store, late)
    assert rows_of(I.merged_counts(spark, store)) == rows_of(H.year_word_counts(spark, sf_dir))
    assert I.merged_days(spark, store).count() == days.count()


def test_one_call(spark, sf_dir):
    assert rows_of(I.incremental_count_merge(spark, sf_dir)) == rows_of(H.year_word_counts(spark, sf_dir))
