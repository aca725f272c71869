"""Counts from stored posts and from list files equal those from the tables."""

from conftest import rows_of

from wordtally.plans.headline_words import top_words_overall, word_counts, year_word_counts
from wordtally.plans.stop_files import stop_list_files_merge
from wordtally.plans.stored_posts import counts_from_deduplicated_table


def test_counts_from_the_stored_table_equal_direct_counts(spark, odd_dir):
    got = counts_from_deduplicated_table(spark, odd_dir)
    assert rows_of(got.where("year IS NOT NULL")) == rows_of(year_word_counts(spark, odd_dir).select("year", "word", "cnt"))
    assert rows_of(got.where("year IS NULL").select("word", "cnt")) == rows_of(word_counts(spark, odd_dir).select("word", "cnt"))


def test_list_files_give_the_same_top_words_as_the_lists(spark, sf_dir):
    lists = ["basic", "extended", "custom_news"]
    assert rows_of(stop_list_files_merge(spark, sf_dir)) == rows_of(top_words_overall(spark, sf_dir, stop_list=lists))
