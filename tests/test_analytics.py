"""Period, year-comparison, phrase and stop-list jobs against their reference SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from wordtally.plans import reference_sql as O
from wordtally.plans import periods as Pe


def _key(r):
    return tuple((x is None, x if not isinstance(x, float) else round(x, 9)) for x in r)


def compare(got, exp):
    got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9)
            else:
                assert a == b


def views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["headlines", "stop_entries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_word_burst_days_on_made_up_posts(spark, scratch_dir):
    import datetime as dt
    # Made-up posts: "oil" once a day for 28 days, then 12 times on one day
    # (a burst), and 8 times on another (below the minimum count).
    day0 = dt.date(2010, 5, 1)
    rows, pid = [], 0
    for i in range(28):
        pid += 1
        rows.append((pid, day0 + dt.timedelta(days=i), "oil talks", "h.example", dt.datetime(2010, 5, 1)))
    for n, day in [(12, day0 + dt.timedelta(days=28)), (8, day0 + dt.timedelta(days=40))]:
        for _ in range(n):
            pid += 1
            rows.append((pid, day, "Oil price", "h.example", dt.datetime(2010, 6, 1)))
    folder = os.path.join(scratch_dir, "tables")
    schema = "post_id long, news_date date, headline string, source_host string, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "headlines.parquet"))
    stop = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "stop_entries.parquet")
    spark.read.parquet(stop).write.parquet(os.path.join(folder, "stop_entries.parquet"))
    got = sorted(tuple(r) for r in Pe.word_burst_days(spark, folder).collect())
    burst_day = day0 + dt.timedelta(days=28)
    assert got == [(burst_day, "oil", 12, 1.0), (burst_day, "price", 12, 0.0)]
    compare(got, views(folder).execute(O.WORD_BURST_DAYS_SQL).fetchall())
