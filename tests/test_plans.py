"""Physical plan shape of the core jobs: the properties their speed rests on."""

from __future__ import annotations

from wordtally.plans import headline_words as H


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overall_top_words_plan(spark, sf_dir):
    text = plan(H.top_words_overall(spark, sf_dir))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "partial_count" in text
    assert "EvalPython" not in text
    assert "ReadSchema: struct<post_id:bigint,headline:string>" in text


def test_yearly_top_words_plan(spark, sf_dir):
    text = plan(H.top_words_by_year(spark, sf_dir))
    assert text.count("WindowGroupLimit") >= 2
    assert "EvalPython" not in text
    assert "ReadSchema: struct<post_id:bigint,news_date:date,headline:string>" in text
