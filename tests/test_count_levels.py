"""Counts at every level, by section, for ranges of days and without stop phrases."""

from __future__ import annotations

import random

import pytest
from conftest import same_rows
from pyspark.sql import functions as F

from wordtally.plans import day_ranges, levels, sections, stop_phrases
from wordtally.plans.corpus import headline_tokens


@pytest.mark.parametrize("job, sql", [(levels.word_counts_at_every_level, levels.WORD_COUNTS_AT_EVERY_LEVEL_SQL),
                                      (sections.top_words_by_section, sections.TOP_WORDS_BY_SECTION_SQL)])
def test_jobs_match_sql(spark, sf_dir, duck, odd_dir, odd_duck, job, sql):
    for folder, con in ((sf_dir, duck), (odd_dir, odd_duck)):
        con.execute(f"CREATE OR REPLACE VIEW post_sections AS SELECT * FROM '{folder}/post_sections.parquet'")
        got = sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
        assert got == sorted(con.execute(sql).fetchall(), key=str)


def test_posts_are_read_once_for_all_levels(spark, sf_dir):
    counts = levels.count_at_every_level(headline_tokens(spark, sf_dir, None, by=("news_date", "source_host")))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_distinct_words_stay_close_to_the_exact_number(spark, sf_dir):
    tokens = headline_tokens(spark, sf_dir, by=("news_date",), dated=True)
    for r in day_ranges.distinct_words_for_day_ranges(spark, sf_dir).collect():
        exact = tokens.where(F.col("news_date").between(r.from_day, r.to_day)).select("word").distinct().count()
        assert abs(r.distinct_words - exact) <= 0.05 * exact


def test_phrases_match_from_the_left_and_longest(spark):
    draw = random.Random(5)
    phrases = ["a b", "a b c", "b c", "c a", "c a a b", "b b", "aa b"]
    texts = [" ".join(draw.choices(["a", "b", "c", "aa"], k=draw.randrange(14))) for _ in range(400)] + [None, "B, c!"]
    expected = []
    for text in texts:
        words, at = (text or "").replace(",", "").replace("!", "").lower().split(), 0
        while at < len(words):
            size = max((len(p.split()) for p in phrases if words[at:at + len(p.split())] == p.split()), default=0)
            expected += [(w, size > 0) for w in words[at:at + max(size, 1)]]
            at += max(size, 1)
    posts = spark.createDataFrame([(t,) for t in texts], "headline string")
    assert sorted(map(tuple, stop_phrases.without_phrases(posts, phrases).collect())) == sorted(expected)


def test_top_words_without_phrases(spark, sf_dir):
    rows = stop_phrases.top_words_without_stop_phrases(spark, sf_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, 101)) and any(r.removed for r in rows)
