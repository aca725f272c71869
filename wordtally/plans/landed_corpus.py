"""One checked table of dated headlines from everything in a landing folder.

Plain and gzipped text files hold one headline per line, after a date; CSV
exports hold ``Date,News`` records.  Records without a usable date and files
that cannot be decompressed are kept apart with the reason, so nothing
disappears between landing and counting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import decode_utf8, split_lines
from wordtally.session import new_work_dir
from wordtally.sources.csv_exports import csv_records
from wordtally.sources.landed_files import file_kind, gunzip_where
from wordtally.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2008, 6, 8), dt.date(2016, 7, 1)
SLASHED = r"(?s)^([0-9]{4}/[0-9]{2}/[0-9]{2}) (.*)$"
DASHED = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2}),(.*)$"


def _day(text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text, or null for any other text."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def corpus_records(files: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """``(path, record_no, news_date, headline, reason)`` for every record of ``(path, content)`` files.

    ``reason`` is null for accepted records.  ``no_date`` records have no
    valid date and keep their whole line (or CSV text field) as headline;
    ``out_of_span`` records are dated outside the given days; a ``damaged``
    gzip file gives one row with record number 0.  Files of other kinds,
    markers and checksums are left out; empty files have no records.
    """
    kind = file_kind("path")
    chosen = files.where(kind.isin("text", "gzip", "csv")).select("path", kind.alias("kind"), "content")
    opened = chosen.select("path", "kind", gunzip_where("content", F.col("kind") == "gzip").alias("data"))
    damaged = opened.where("kind = 'gzip' AND data IS NULL").select(
        "path", F.lit(0).cast("long").alias("record_no"), F.lit(None).cast("date").alias("news_date"),
        F.lit(None).cast("string").alias("headline"), F.lit("damaged").alias("reason"))
    texts = opened.where("data IS NOT NULL").select("path", "kind", decode_utf8("data").alias("text"))

    lines = texts.where("kind != 'csv'").select("path", F.posexplode(split_lines("text")).alias("at", "line"))
    slashed = F.col("line").rlike(SLASHED)
    date_text = F.when(slashed, F.translate(F.regexp_extract("line", SLASHED, 1), "/", "-")).otherwise(
        F.regexp_extract("line", DASHED, 1))
    rest = F.when(slashed, F.regexp_extract("line", SLASHED, 2)).otherwise(F.regexp_extract("line", DASHED, 2))
    from_text = lines.withColumn("news_date", _day(date_text)).select(
        "path", (F.col("at") + 1).cast("long").alias("record_no"), "news_date",
        F.when(F.col("news_date").isNull(), F.col("line")).otherwise(rest).alias("headline"))
    from_csv = csv_records(texts.where("kind = 'csv'").select("path", "text")).select(
        "path", F.col("record_no").cast("long").alias("record_no"), _day(F.col("date_field")).alias("news_date"),
        F.col("news_field").alias("headline"))

    reason = F.when(F.col("news_date").isNull(), "no_date").when(
        ~F.col("news_date").between(F.lit(first_day), F.lit(last_day)), "out_of_span")
    return from_text.unionByName(from_csv).withColumn("reason", reason).unionByName(damaged)


def write_corpus(records: DataFrame, corpus_path: str, quarantine_path: str) -> None:
    """Write accepted records as a headline table and the others, with their reason, beside it."""
    records.where("reason IS NULL").drop("reason").write.parquet(corpus_path)
    records.where("reason IS NOT NULL").write.parquet(quarantine_path)


def landed_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both tables from the ``text_files`` table in the work folder and return all their rows."""
    work = new_work_dir(spark, "landed-corpus")
    write_corpus(corpus_records(read_table(spark, data_dir, "text_files", ["path", "content"])),
                 f"{work}/headlines", f"{work}/quarantine")
    accepted = spark.read.parquet(f"{work}/headlines").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(f"{work}/quarantine"))
