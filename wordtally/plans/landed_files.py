"""Jobs over raw landed files: dated-line text files (plain or gzip) and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words
from wordtally.operators.ranking import top_k
from wordtally.operators.tokens import kept_tokens
from wordtally.plans.corpus import DEFAULT_STOP_LIST
from wordtally.sinks.reports import write_report, write_reports_by
from wordtally.sources.csv_exports import export_records
from wordtally.sources.landed_files import (
    FIRST_NEWS_YEAR, LAST_NEWS_YEAR, checked_lines, inventory, landed_lines,
)
from wordtally.sources.stop_lists import load_stop_words
from wordtally.sources.tables import read_table


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files", ["path", "modified_at", "content"])


def text_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, size, line count and encoding checks of every landed file."""
    return inventory(read_text_files(spark, data_dir))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, line_no, line)``: every line of the landed dated-line files, decoded."""
    return landed_lines(read_text_files(spark, data_dir))


def year_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, line_no, year, status)`` for every line of the dated-line files."""
    lines = checked_lines(landed_lines(read_text_files(spark, data_dir)))
    return lines.select("path", "line_no", "year", "status")


def top_words_from_text_files(spark: SparkSession, data_dir: str, k: int = 100,
                              stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Top words over every line of the dated-line files, dated or not."""
    lines = landed_lines(read_text_files(spark, data_dir))
    stop = load_stop_words(spark, data_dir, stop_list)
    counts = count_words(kept_tokens(lines, stop, "line", keep=()))
    return top_k(counts, k).select("rank", "word", "cnt")


def write_text_file_report(spark: SparkSession, data_dir: str, output_dir: str, k: int = 100,
                           stop_list=DEFAULT_STOP_LIST) -> None:
    """Write the overall top-k report of the dated-line files as one text file."""
    write_report(top_words_from_text_files(spark, data_dir, k, stop_list), output_dir)


def text_line_years(spark: SparkSession, data_dir: str, lo: int = FIRST_NEWS_YEAR,
                    hi: int = LAST_NEWS_YEAR) -> DataFrame:
    """Lines of the dated-line files with their checked year prefix."""
    return checked_lines(landed_lines(read_text_files(spark, data_dir)), lo, hi)


def text_line_quarantine(spark: SparkSession, data_dir: str, lo: int = FIRST_NEWS_YEAR,
                         hi: int = LAST_NEWS_YEAR) -> DataFrame:
    """``(path, line_no, reason, line)``: lines without a usable year ('no_year', 'out_of_range')."""
    lines = text_line_years(spark, data_dir, lo, hi)
    return (lines.where(F.col("status") != "ok")
            .select("path", "line_no", F.col("status").alias("reason"), "line"))


def top_words_by_year_from_text_files(spark: SparkSession, data_dir: str, k: int = 100,
                                      stop_list=DEFAULT_STOP_LIST, lo: int = FIRST_NEWS_YEAR,
                                      hi: int = LAST_NEWS_YEAR) -> DataFrame:
    """Per-year top words of the lines whose year prefix lies within [lo, hi].

    Tokens come from the whole line, date included (its digits give none).
    Lines without a usable year are left to ``text_line_quarantine``.
    """
    lines = text_line_years(spark, data_dir, lo, hi).where(F.col("status") == "ok")
    stop = load_stop_words(spark, data_dir, stop_list)
    counts = count_words(kept_tokens(lines, stop, "line", keep=("year",)), by=("year",))
    return top_k(counts, k, by=("year",)).select("year", "rank", "word", "cnt")


def headline_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, record_no, news_date, headline, line)`` for each CSV export record."""
    return export_records(read_text_files(spark, data_dir))


def top_words_from_csv_exports(spark: SparkSession, data_dir: str, k: int = 100,
                               stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Per-year top words straight from the CSV exports; every record counts."""
    records = export_records(read_text_files(spark, data_dir))
    dated = records.where(F.col("news_date").isNotNull()).withColumn("year", F.year("news_date"))
    stop = load_stop_words(spark, data_dir, stop_list)
    counts = count_words(kept_tokens(dated, stop, "headline", keep=("year",)), by=("year",))
    return top_k(counts, k, by=("year",)).select("year", "rank", "word", "cnt")


def write_text_file_reports(spark: SparkSession, data_dir: str, report_dir: str, quarantine_dir: str,
                            k: int = 100, stop_list=DEFAULT_STOP_LIST) -> None:
    """Write the per-year reports of the dated-line files and set bad lines aside.

    Reports go to ``report_dir/year=YYYY`` (lines ``rank:word,count`` in rank
    order); lines without a usable year go to a Parquet table at
    ``quarantine_dir`` with path, line number and reason.
    """
    write_reports_by(top_words_by_year_from_text_files(spark, data_dir, k, stop_list), report_dir, by="year")
    text_line_quarantine(spark, data_dir).write.parquet(quarantine_dir)


def write_csv_export_outputs(spark: SparkSession, data_dir: str, lines_dir: str, report_dir: str,
                             k: int = 100, stop_list=DEFAULT_STOP_LIST) -> None:
    """Write the parsed CSV records as a table of dated lines, and their per-year reports."""
    headline_csv_ingest(spark, data_dir).write.parquet(lines_dir)
    write_reports_by(top_words_from_csv_exports(spark, data_dir, k, stop_list), report_dir, by="year")
