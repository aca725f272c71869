"""Shared inputs of the headline jobs: posts, tokens and kept tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.tokens import kept_tokens, tokenize
from wordtally.sources.headlines import read_posts
from wordtally.sources.stop_lists import load_stop_words

DEFAULT_STOP_LIST = "extended"


def dated_posts(spark: SparkSession, data_dir: str, columns=("headline",)) -> DataFrame:
    """Distinct posts with a news_date, with ``year`` (of news_date) added."""
    posts = read_posts(spark, data_dir, ["news_date", *columns], where=F.col("news_date").isNotNull())
    return posts.withColumn("year", F.year("news_date"))


def headline_posts(spark: SparkSession, data_dir: str, by=(), dated: bool = False, where=None) -> DataFrame:
    """Distinct posts with their headline and the columns ``by``, as ``headline_tokens`` reads them."""
    derived = {"year": F.year("news_date"), "month": F.month("news_date")}
    needs_date = dated or any(c in derived for c in by)
    base_cols = [c for c in by if c not in derived]
    if needs_date and "news_date" not in base_cols:
        base_cols.append("news_date")
    conditions = [c for c in (where, F.col("news_date").isNotNull() if needs_date else None) if c is not None]
    condition = None
    for c in conditions:
        condition = c if condition is None else condition & c
    posts = read_posts(spark, data_dir, ["headline", *base_cols], where=condition)
    for name, expr in derived.items():
        if name in by:
            posts = posts.withColumn(name, expr)
    return posts


def headline_tokens(spark: SparkSession, data_dir: str, stop_list=DEFAULT_STOP_LIST,
                    by=(), dated: bool = False, positions: bool = False,
                    case_sensitive: bool = False, where=None) -> DataFrame:
    """Kept tokens of all distinct posts, one row per occurrence.

    ``by`` names extra columns to carry (``year`` and ``month`` are derived
    from news_date and imply ``dated``).  ``stop_list=None`` keeps every
    token.  ``where`` filters the post rows before de-duplication.
    """
    posts = headline_posts(spark, data_dir, by, dated, where)
    keep = ["post_id", *by]
    stop = load_stop_words(spark, data_dir, stop_list) if stop_list else None
    if stop is None:
        return tokenize(posts, "headline", keep, case_sensitive, positions)
    return kept_tokens(posts, stop, "headline", keep, case_sensitive, positions)
