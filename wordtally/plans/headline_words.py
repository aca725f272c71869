"""Word counts and ranked word lists over headline posts.

These are the two core counting jobs (the most frequent words overall and
per year, ignoring case, punctuation and stop words) and the steps they are
made of, each usable on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import fold_case, scrub_letters
from wordtally.operators.counts import count_words, merge_counts, token_total
from wordtally.operators.ranking import frequency_order, number_rows, top_k, top_k_with_ties
from wordtally.plans.corpus import DEFAULT_STOP_LIST, headline_tokens
from wordtally.sinks.reports import report_lines, write_report, write_reports_by
from wordtally.sources.headlines import read_posts
from wordtally.sources.stop_lists import load_stop_words


# -- text steps ------------------------------------------------------------

def case_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, folded)``: each headline lower-cased with full Unicode rules."""
    posts = read_posts(spark, data_dir, ["headline"], where=F.col("headline").isNotNull())
    return posts.select("post_id", fold_case("headline").alias("folded"))


def scrub_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, scrubbed)``: every code point but A-Z, a-z and space made a space."""
    posts = read_posts(spark, data_dir, ["headline"], where=F.col("headline").isNotNull())
    return posts.select("post_id", scrub_letters("headline").alias("scrubbed"))


def tokenize_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, position, word)`` for every token of every folded headline."""
    return headline_tokens(spark, data_dir, stop_list=None, positions=True)


def stop_word_filter(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Kept tokens with their position among all tokens of the headline."""
    return headline_tokens(spark, data_dir, stop_list, positions=True)


def stop_list_load(spark: SparkSession, data_dir: str, lists=("extended", "custom_news")) -> DataFrame:
    """``(word)``: the set union of the named stop lists, entries verbatim."""
    return load_stop_words(spark, data_dir, list(lists)).words


def year_range_filter(spark: SparkSession, data_dir: str, lo: int = 2010, hi: int = 2014) -> DataFrame:
    """``(post_id, year)`` of posts whose news year is within [lo, hi]."""
    year = F.year("news_date")
    posts = read_posts(spark, data_dir, ["news_date"], where=year.between(lo, hi))
    return posts.select("post_id", year.alias("year"))


# -- counts ----------------------------------------------------------------

def word_counts(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST,
                case_sensitive: bool = False) -> DataFrame:
    """``(word, cnt)``: occurrences of every kept word over all posts."""
    return count_words(headline_tokens(spark, data_dir, stop_list, case_sensitive=case_sensitive))


def word_counts_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` with the counting jobs' defaults: case kept, no stop list."""
    return word_counts(spark, data_dir, stop_list=None, case_sensitive=True)


def year_word_counts(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST,
                     case_sensitive: bool = False) -> DataFrame:
    """``(year, word, cnt)``: occurrences per news year; undated posts are left out."""
    tokens = headline_tokens(spark, data_dir, stop_list, by=("year",), case_sensitive=case_sensitive)
    return count_words(tokens, by=("year",))


def kept_token_total(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(n)``: the number of kept token occurrences over all posts."""
    return token_total(headline_tokens(spark, data_dir, stop_list))


def rollup_years_to_total(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(word, cnt)``: per-year counts summed to all-years totals."""
    return merge_counts(year_word_counts(spark, data_dir, stop_list), keys=("word",))


def words_by_frequency(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(rank, word, cnt)`` for the whole vocabulary, numbered without a cut."""
    counts = word_counts(spark, data_dir, stop_list)
    return number_rows(counts, frequency_order()).select("rank", "word", "cnt")


# -- ranked lists ----------------------------------------------------------

def top_words_overall(spark: SparkSession, data_dir: str, k: int = 100,
                      stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(rank, word, cnt)``: the k most frequent kept words, ties by word."""
    return top_k(word_counts(spark, data_dir, stop_list), k).select("rank", "word", "cnt")


def top_words_by_year(spark: SparkSession, data_dir: str, k: int = 100, stop_list=DEFAULT_STOP_LIST,
                      case_sensitive: bool = False) -> DataFrame:
    """``(year, rank, word, cnt)``: the k most frequent kept words of each news year."""
    return (top_k(year_word_counts(spark, data_dir, stop_list, case_sensitive), k, by=("year",))
            .select("year", "rank", "word", "cnt"))


def top_words_default_settings(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top words with the counting jobs' defaults: case kept, no stop list."""
    counts = word_counts(spark, data_dir, stop_list=None, case_sensitive=True)
    return top_k(counts, k).select("rank", "word", "cnt")


def top_k_words(spark: SparkSession, data_dir: str, k: int = 1000, stop_list="basic") -> DataFrame:
    """Top ``k`` words for a caller's k and stop list."""
    return top_words_overall(spark, data_dir, k, stop_list)


def top_words_with_ties(spark: SparkSession, data_dir: str, k: int = 100,
                        stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """Top k words plus all words tied with the k-th, with competition ranks."""
    return top_k_with_ties(word_counts(spark, data_dir, stop_list), k).select("rank", "word", "cnt")


def top_words_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, forms, cnt)``: lower-case forms spelled in two or more letter cases."""
    counts = word_counts(spark, data_dir, stop_list=None, case_sensitive=True)
    lower = F.lower("word")
    return (counts.groupBy(lower.alias("form"))
            .agg(F.count(F.lit(1)).alias("forms"), F.sum("cnt").cast("long").alias("cnt"))
            .where(F.col("forms") >= 2)
            .select(F.col("form").alias("word"), "forms", "cnt"))


# -- reports ---------------------------------------------------------------

def report_lines_overall(spark: SparkSession, data_dir: str, k: int = 100,
                         stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(rank, value)``: the overall top-k as report lines ``rank:word,count``."""
    return report_lines(top_words_overall(spark, data_dir, k, stop_list))


def report_files_by_year(spark: SparkSession, data_dir: str, k: int = 100,
                         stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(year, rank, value)``: the per-year top-k as report lines without the year."""
    return report_lines(top_words_by_year(spark, data_dir, k, stop_list), by=("year",))


def write_top_words_report(spark: SparkSession, data_dir: str, output_dir: str, k: int = 100,
                           stop_list=DEFAULT_STOP_LIST) -> int:
    """Write the overall top-k report file and return the kept-token total.

    The total is observed on the kept tokens while the report is computed,
    so it costs no second pass over the data.
    """
    obs = Observation("kept_tokens")
    tokens = headline_tokens(spark, data_dir, stop_list).observe(obs, F.count(F.lit(1)).alias("n"))
    write_report(top_k(count_words(tokens), k), output_dir)
    return int(obs.get["n"])


def write_default_settings_report(spark: SparkSession, data_dir: str, output_dir: str, k: int = 100) -> None:
    """Write the default-settings top-k (case kept, no stop list) as one report file."""
    write_report(top_words_default_settings(spark, data_dir, k), output_dir)


def write_top_words_by_year_reports(spark: SparkSession, data_dir: str, output_dir: str,
                                    k: int = 100, stop_list=DEFAULT_STOP_LIST) -> None:
    """Write one report file per news year under ``output_dir/year=YYYY``."""
    write_reports_by(top_words_by_year(spark, data_dir, k, stop_list), output_dir, by="year")
