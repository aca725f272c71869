"""Jobs over partial counts delivered by earlier counting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.ranking import top_k
from wordtally.session import new_work_dir
from wordtally.sources.count_shards import merged_counts
from wordtally.sources.tables import read_table

SHARD_TABLE_SCHEMA = "year int, word string, written_at timestamp, cnt bigint, shard string, delivery bigint"
SHARD_COLUMNS = ["shard", "written_at", "case_sensitive", "stop_list", "year", "word", "cnt"]


def read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_shards", SHARD_COLUMNS)


def merge_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, word, cnt)``: the effective shard counts merged into one table."""
    return merged_counts(read_shards(spark, data_dir))


def top_words_from_count_shards(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per-year top words from the merged counts of case-insensitive runs."""
    usable = ~F.col("case_sensitive") & F.col("year").isNotNull()
    merged = merged_counts(read_shards(spark, data_dir), where=usable)
    return top_k(merged, k, by=("year",)).select("year", "rank", "word", "cnt")


def upsert_shard_deliveries(deliveries: DataFrame, table_path: str) -> None:
    """Merge deliveries into the stored count table at ``table_path``.

    The table is plain Parquet with a folder per shard and delivery.  A
    delivery that comes again replaces itself, so nothing stored has to be
    read; ``read_shard_table`` shows every shard's newest delivery.
    """
    rows = deliveries.select("year", "word", "written_at", "cnt", "shard", F.unix_micros("written_at").alias("delivery"))
    (rows.dropDuplicates(["shard", "delivery", "year", "word"]).hint("rebalance", "shard", "delivery")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard", "delivery").parquet(table_path))


def read_shard_table(spark: SparkSession, table_path: str) -> DataFrame:
    """``(shard, year, word, written_at, cnt)`` of the newest delivery of every shard."""
    stored = spark.read.schema(SHARD_TABLE_SCHEMA).parquet(table_path)
    newest = stored.groupBy("shard").agg(F.max("delivery").alias("delivery"))
    return stored.join(newest, ["shard", "delivery"], "left_semi").select("shard", "year", "word", "written_at", "cnt")


def shard_delivery_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert all shard deliveries into a stored table and return the table.

    Without ``table_path`` a fresh table is made in the shared work folder.
    """
    path = table_path or new_work_dir(spark, "shard-counts") + "/table"
    upsert_shard_deliveries(read_shards(spark, data_dir), path)
    return read_shard_table(spark, path)
