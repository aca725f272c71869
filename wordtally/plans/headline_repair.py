"""Headlines with export damage undone, stored as a table that the counting jobs can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.functions.repair import repair_text
from wordtally.session import new_work_dir
from wordtally.sources.headlines import HEADLINE_COLUMNS, read_posts


def write_repaired_posts(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write every post once, its headline repaired, as the ``headlines`` table of ``output_dir``."""
    posts = read_posts(spark, data_dir, HEADLINE_COLUMNS)
    posts.withColumn("headline", repair_text("headline")).write.parquet(f"{output_dir}/headlines.parquet")


def headline_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, headline)`` of the repaired table, built in the work folder."""
    output_dir = new_work_dir(spark, "repaired-posts")
    write_repaired_posts(spark, data_dir, output_dir)
    return read_posts(spark, output_dir).select("post_id", "headline")
