"""Headline word jobs against their reference SQL and their stated laws."""

from __future__ import annotations

import os

import pytest
from conftest import rows_of, same_rows

from wordtally.plans import headline_words as H
from wordtally.plans import reference_sql as O

CASES = [
    (H.top_words_overall, O.TOP_WORDS_OVERALL_SQL),
    (H.top_words_by_year, O.TOP_WORDS_BY_YEAR_SQL),
    (H.word_counts, O.WORD_COUNTS_SQL),
    (H.tokenize_headlines, O.TOKENIZE_HEADLINES_SQL),
    (H.stop_word_filter, O.STOP_WORD_FILTER_SQL),
    (H.case_fold, O.CASE_FOLD_SQL),
    (H.scrub_letters_job, O.SCRUB_LETTERS_SQL),
    (H.stop_list_load, O.STOP_LIST_LOAD_SQL),
    (H.year_range_filter, O.YEAR_RANGE_FILTER_SQL),
    (H.year_word_counts, O.YEAR_WORD_COUNTS_SQL),
    (H.kept_token_total, O.KEPT_TOKEN_TOTAL_SQL),
    (H.rollup_years_to_total, O.ROLLUP_YEARS_TO_TOTAL_SQL),
    (H.words_by_frequency, O.WORDS_BY_FREQUENCY_SQL),
    (H.top_k_words, O.TOP_K_WORDS_SQL),
    (H.top_words_default_settings, O.TOP_WORDS_DEFAULT_SETTINGS_SQL),
    (H.word_counts_default, O.WORD_COUNTS_DEFAULT_SQL),
    (H.top_words_with_ties, O.TOP_WORDS_WITH_TIES_SQL),
    (H.top_words_case_variants, O.TOP_WORDS_CASE_VARIANTS_SQL),
    (H.report_lines_overall, O.REPORT_LINES_OVERALL_SQL),
    (H.report_files_by_year, O.REPORT_FILES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    same_rows(job(spark, odd_dir), odd_duck, sql)


def test_counts_laws(spark, sf_dir):
    counts = H.word_counts(spark, sf_dir)
    total = H.kept_token_total(spark, sf_dir).collect()[0]["n"]
    assert counts.groupBy().sum("cnt").collect()[0][0] == total
    top = rows_of(H.top_words_overall(spark, sf_dir))
    ranked = rows_of(H.words_by_frequency(spark, sf_dir).where("rank <= 100"))
    assert top == ranked
    cnts = [r[2] for r in sorted(top)]
    assert cnts == sorted(cnts, reverse=True)


def test_result_does_not_depend_on_partitioning(spark, sf_dir):
    before = rows_of(H.top_words_by_year(spark, sf_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(H.top_words_by_year(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_unknown_stop_list_is_an_error(spark, sf_dir):
    with pytest.raises(ValueError):
        H.top_words_overall(spark, sf_dir, stop_list="no_such_list")


def test_reports_written_in_rank_order(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "overall")
    total = H.write_top_words_report(spark, sf_dir, out)
    assert total == H.kept_token_total(spark, sf_dir).collect()[0]["n"]
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    data = open(os.path.join(out, parts[0]), "rb").read()
    expected = "".join(f"{r[0]}:{r[1]},{r[2]}\n" for r in sorted(rows_of(H.top_words_overall(spark, sf_dir))))
    assert data == expected.encode()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        H.write_top_words_report(spark, sf_dir, out)


def test_yearly_reports_one_file_per_year(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "yearly")
    H.write_top_words_by_year_reports(spark, sf_dir, out)
    ranked = rows_of(H.top_words_by_year(spark, sf_dir))
    years = sorted({r[0] for r in ranked})
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == [f"year={y}" for y in years]
    for y in years:
        folder = os.path.join(out, f"year={y}")
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(parts) == 1
        text = open(os.path.join(folder, parts[0])).read()
        assert text == "".join(f"{r[1]}:{r[2]},{r[3]}\n" for r in ranked if r[0] == y)
