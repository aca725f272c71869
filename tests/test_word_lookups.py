"""Ranks at fetch time, completions and comparisons of stored runs."""

from __future__ import annotations

import datetime as dt

import pytest

from wordtally.operators.counts import count_words
from wordtally.plans import completions, fetch_ranks, stored_counts
from wordtally.plans.corpus import headline_tokens


@pytest.mark.parametrize("job, sql", [
    (fetch_ranks.word_ranks_when_fetched, fetch_ranks.WORD_RANKS_WHEN_FETCHED_SQL),
    (completions.word_completions, completions.WORD_COMPLETIONS_SQL),
    (stored_counts.compare_with_earlier_runs, stored_counts.COMPARE_WITH_EARLIER_RUNS_SQL)])
def test_jobs_match_sql(spark, sf_dir, duck, odd_dir, odd_duck, job, sql):
    for folder, con in ((sf_dir, duck), (odd_dir, odd_duck)):
        got = sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
        assert got == sorted(con.execute(sql).fetchall(), key=str)


def test_rankings_skip_months_without_posts(spark):
    counts = spark.createDataFrame([(3, "oil", 2), (3, "gas", 2), (9, "gas", 5), (9, "war", 1), (20, "oil", 9), (None, "war", 7)],
                                   "month int, word string, cnt bigint")
    assert sorted(map(tuple, fetch_ranks.monthly_rankings(counts).collect())) == [
        (9, "gas", 1), (9, "oil", 2), (20, "gas", 1), (20, "oil", 2), (20, "war", 3)]
    assert fetch_ranks.monthly_rankings(counts.limit(0)).count() == 0


def test_posts_are_stored_whole_and_not_word_by_word(spark, scratch_dir, monkeypatch):
    # Made-up posts: the second one uses a word of the first, a month later.
    posts = [(1, "oil war", dt.datetime(2010, 1, 5)), (2, "Oil, the OIL", dt.datetime(2010, 2, 5))]
    spark.createDataFrame(posts, "post_id long, headline string, fetched_at timestamp").write.parquet(f"{scratch_dir}/headlines.parquet")
    (spark.createDataFrame([("extended", 1, "the")], "list_name string, line_no long, entry string")
     .write.parquet(f"{scratch_dir}/stop_entries.parquet"))
    stored, keep = [], fetch_ranks.materialize
    monkeypatch.setattr(fetch_ranks, "materialize", lambda df, name: stored.append(df.columns) or keep(df, name))
    ranks = fetch_ranks.word_ranks_when_fetched(spark, scratch_dir)
    assert sorted(map(tuple, ranks.collect())) == [(1, "oil", None), (1, "war", None), (2, "oil", 1)]
    assert stored == [["post_id", "headline", "month"]]


def test_look_up_of_a_stored_prefix(spark, sf_dir, scratch_dir):
    counts = count_words(headline_tokens(spark, sf_dir))
    completions.write_completions(counts, f"{scratch_dir}/table")
    expected = sorted((-r.cnt, r.word) for r in counts.collect() if r.word.startswith("po"))[:10]
    got = completions.complete(spark, f"{scratch_dir}/table", "Po").collect()
    assert [(r["rank"], -r.cnt, r.word) for r in got] == [(i + 1, *e) for i, e in enumerate(expected)]


def test_stored_runs_join_without_a_shuffle(spark, scratch_dir):
    for name, rows in (("run_a", [("oil", 3), ("gas", 1)]), ("run_b", [("oil", 2), ("war", 4)])):
        stored_counts.store_counts(spark.createDataFrame(rows, "word string, cnt bigint"), name, f"{scratch_dir}/{name}", 4)
    both = stored_counts.compare_counts(spark, "run_a", "run_b")
    assert sorted(map(tuple, both.collect())) == [("gas", 1, 0), ("oil", 3, 2), ("war", 0, 4)]
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
