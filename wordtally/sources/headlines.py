"""Headline posts: one row per post_id.

The crawler re-delivers some posts; copies share the post_id and every other
value, so one row per post_id is the post.  Reposts of the same text under
another post_id are separate posts and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.sources.tables import read_table

HEADLINE_COLUMNS = ["post_id", "news_date", "headline", "source_host", "fetched_at"]


def distinct_posts(headlines: DataFrame) -> DataFrame:
    """Drop re-delivered copies: one row per post_id.

    Planned as a partial aggregation on post_id in every map task, one
    shuffle on post_id, and a final aggregation.  The partial step matters
    for skew: however many copies of one post arrive, each task sends at
    most one of them, so a hot post never piles up in one reducer.  The
    result stays partitioned by post_id, so per-post steps downstream
    (bigrams, word sets) need no further exchange.  Select only the needed
    columns before calling it so the shuffle stays narrow.
    """
    return headlines.dropDuplicates(["post_id"])


def read_posts(spark: SparkSession, data_dir: str, columns=("post_id", "headline"), where=None) -> DataFrame:
    """Distinct posts of the ``headlines`` table with the given columns.

    ``where`` (a Column) keeps only some rows.  Copies of a post agree in
    every column, so the filter is applied before de-duplication, where the
    Parquet reader can take it and fewer rows are shuffled.
    """
    cols = list(dict.fromkeys(["post_id", *columns]))
    rows = read_table(spark, data_dir, "headlines", cols)
    if where is not None:
        rows = rows.where(where)
    return distinct_posts(rows)
