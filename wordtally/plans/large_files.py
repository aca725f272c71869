"""Jobs over one large file: import a headline CSV, and find lines that would stop a yearly count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources.landed_files import FIRST_NEWS_YEAR, LAST_NEWS_YEAR, checked_lines
from wordtally.sources.large_files import large_csv_records, numbered_lines


def import_headline_csv(spark: SparkSession, path: str, table_dir: str) -> DataFrame:
    """Write the records of a ``Date,News`` CSV file to the new Parquet table ``table_dir`` and return it.

    Columns: ``record_no``, ``line_no``, ``news_date`` (null if empty or not a
    date) and ``headline``, exactly as in the file.
    """
    rows = large_csv_records(spark, path).select(
        "record_no", "line_no", F.to_date(F.try_to_timestamp(F.get("fields", F.lit(0)), F.lit("yyyy-MM-dd"))).alias("news_date"),
        F.coalesce(F.get("fields", F.lit(1)), F.lit("")).alias("headline"))
    rows.write.parquet(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


def lines_without_year(spark: SparkSession, path: str, lo: int = FIRST_NEWS_YEAR, hi: int = LAST_NEWS_YEAR) -> DataFrame:
    """``(line_no, line, reason)`` of every line that does not begin with a year from ``lo`` to ``hi``."""
    return checked_lines(numbered_lines(spark, path), lo, hi).where("status != 'ok'").select(
        "line_no", "line", F.col("status").alias("reason"))
