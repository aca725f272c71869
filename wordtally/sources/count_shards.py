"""Partial word counts written by earlier counting runs.

Each run shard delivers ``(shard, written_at, case_sensitive, stop_list,
year, word, cnt)`` rows.  A delivery can land twice (identical rows) and a
shard can be re-run, in which case its newest delivery replaces the older
one entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DELIVERY_KEY = ["shard", "written_at"]


def latest_deliveries(shards: DataFrame) -> DataFrame:
    """``(shard, written_at)`` of each shard's newest delivery.

    One row per shard; the aggregation is partial per task, so a shard with
    a third of all rows costs one row per task before the shuffle.  Joins
    with it are left to adaptive execution, which broadcasts it at run time
    when its measured size is small and keeps a shuffle join otherwise,
    without an extra pass to count it first.
    """
    return shards.groupBy("shard").agg(F.max("written_at").alias("written_at"))


def effective_rows(shards: DataFrame) -> DataFrame:
    """Rows of each shard's newest delivery, with a doubly landed delivery once.

    Within one delivery a (year, word) pair occurs once, so dropping
    duplicates on (shard, written_at, year, word) keeps exactly one copy.
    """
    newest = shards.join(latest_deliveries(shards), DELIVERY_KEY, "left_semi")
    return newest.dropDuplicates(["shard", "written_at", "year", "word"])


def merged_counts(shards: DataFrame, where=None) -> DataFrame:
    """``(year, word, cnt)``: effective counts summed over shards.

    Words are taken as stored and a null year (all-years counts) is its own
    group.  ``where`` (a Column) keeps only some effective rows; it is
    applied after each shard's newest delivery is chosen over all its rows.
    The rows are hash-partitioned once on (year, word); the copy removal and
    the sum then both run on that partitioning, so the job shuffles the rows
    once.
    """
    newest = shards.join(latest_deliveries(shards), DELIVERY_KEY, "left_semi")
    if where is not None:
        newest = newest.where(where)
    newest = newest.repartition("year", "word")
    single = newest.dropDuplicates(["year", "word", "shard", "written_at"])
    return single.groupBy("year", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
