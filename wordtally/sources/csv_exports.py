"""Landed CSV headline exports: a ``Date,News`` header, then ``yyyy-MM-dd,headline`` records.

Quoted fields may hold commas, doubled quotes and line breaks, so records
cannot be found by splitting lines.  Each file is parsed whole by Python's
``csv`` module inside the task that holds it (``mapInPandas``); Spark spreads
the files over tasks and does everything after the parse.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import ship_by_value
from wordtally.functions.binary import decode_utf8
from wordtally.sources.landed_files import named_files

ship_by_value(__name__)

RECORD_SCHEMA = "path string, record_no int, date_field string, news_field string"


def parse_export(text: str):
    """``(record_no, date, news)`` of each data record of one export's text.

    Records end at LF, CRLF or CR outside quotes; the first non-empty record
    is the header and is skipped, as are empty records.
    """
    csv.field_size_limit((1 << 31) - 1)
    out = []
    seen_header = False
    for record in csv.reader(io.StringIO(text, newline="")):
        if not record or record == [""]:
            continue
        if not seen_header:
            seen_header = True
            continue
        date = record[0] if record else None
        news = record[1] if len(record) > 1 else None
        out.append((len(out) + 1, date, news))
    return out


def _parse_batches(batches):
    for pdf in batches:
        rows = []
        for path, text in zip(pdf["path"], pdf["text"]):
            for record_no, date, news in parse_export(text or ""):
                rows.append((path, record_no, date, news))
        yield pd.DataFrame(rows, columns=["path", "record_no", "date_field", "news_field"])


def csv_records(texts: DataFrame) -> DataFrame:
    """The data records of each CSV export in ``(path, text)``, fields as text."""
    return texts.mapInPandas(_parse_batches, RECORD_SCHEMA)


def export_records(files: DataFrame, name: str = "export.csv") -> DataFrame:
    """``(path, record_no, news_date, headline, line)`` for each record of each export.

    ``line`` is the dated-line form: news_date as yyyy/MM/dd, a space, then
    the headline with each CRLF, LF or CR made one space.
    """
    chosen = named_files(files, [name]).select(
        "path", decode_utf8("content").alias("text"))
    records = csv_records(chosen)
    news_date = F.to_date(F.try_to_timestamp("date_field", F.lit("yyyy-MM-dd")))
    return records.select(
        "path", "record_no", news_date.alias("news_date"), F.col("news_field").alias("headline"),
    ).withColumn("line", F.concat(F.date_format("news_date", "yyyy/MM/dd"), F.lit(" "),
                                  F.regexp_replace("headline", "\r\n|\r|\n", " ")))


def read_headlines_csv(spark: SparkSession, paths, date_col: str = "Date", text_col: str = "News") -> DataFrame:
    """``(news_date, headline, line)`` from CSV exports on disk, with Spark's CSV source.

    The header names the columns; quoted fields may hold commas, doubled
    quotes and line breaks (``multiLine``), and ``line`` is the dated-line
    form with line breaks made spaces.  A multi-line file is read by one
    task; many files spread over many tasks.
    """
    schema = f"`{date_col}` string, `{text_col}` string"
    records = (spark.read.schema(schema).option("header", True).option("multiLine", True)
               .option("escape", '"').option("encoding", "UTF-8").csv(paths))
    news_date = F.to_date(F.try_to_timestamp(F.col(date_col), F.lit("yyyy-MM-dd")))
    return records.select(news_date.alias("news_date"), F.col(text_col).alias("headline")).withColumn(
        "line", F.concat(F.date_format("news_date", "yyyy/MM/dd"), F.lit(" "),
                         F.regexp_replace("headline", "\r\n|\r|\n", " ")))
