"""Post hygiene and count-shard jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest
from conftest import rows_of

from wordtally.plans import count_shards as C
from wordtally.plans import reference_sql as O
from wordtally.plans import post_hygiene as P

CASES = [
    (P.headline_dedup, O.HEADLINE_DEDUP_SQL),
    (P.headline_quarantine, O.HEADLINE_QUARANTINE_SQL),
    (P.duplicate_posts_report, O.DUPLICATE_POSTS_REPORT_SQL),
    (P.repost_groups, O.REPOST_GROUPS_SQL),
    (P.late_rows_report, O.LATE_ROWS_REPORT_SQL),
    (P.host_share_report, O.HOST_SHARE_REPORT_SQL),
    (P.daily_post_counts, O.DAILY_POST_COUNTS_SQL),
    (P.dated_lines_export, O.DATED_LINES_EXPORT_SQL),
    (C.merge_count_shards, O.MERGE_COUNT_SHARDS_SQL),
    (C.shard_delivery_upsert, O.SHARD_DELIVERY_UPSERT_SQL),
    (C.top_words_from_count_shards, O.TOP_WORDS_FROM_COUNT_SHARDS_SQL),
]


def _key(r):
    return tuple((x is None, x) for x in r)


def _same(got, exp):
    got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            assert a == pytest.approx(b) if isinstance(a, float) else a == b


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import duckdb
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["headlines", "stop_entries", "count_shards"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    _same([tuple(r) for r in job(spark, d).collect()], con.execute(sql).fetchall())


def test_upsert_is_idempotent_and_order_free(spark, sf_dir, scratch_dir):
    shards = C.read_shards(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    deliveries = sorted(tuple(r) for r in shards.select("shard", "written_at").distinct().collect())
    expected = rows_of(C.read_shard_table(spark, _apply_all(spark, shards, [deliveries], scratch_dir, "all")))
    newest_first = [[d] for d in reversed(deliveries)]
    table = _apply_all(spark, shards, newest_first + newest_first, scratch_dir, "one-by-one")
    assert rows_of(C.read_shard_table(spark, table)) == expected


def _apply_all(spark, shards, batches, scratch_dir, name):
    from pyspark.sql import functions as F
    path = os.path.join(scratch_dir, name)
    for batch in batches:
        keys = spark.createDataFrame(batch, "shard string, written_at timestamp")
        C.upsert_shard_deliveries(shards.join(F.broadcast(keys), ["shard", "written_at"], "left_semi"), path)
    return path


def test_written_tables(spark, sf_dir, scratch_dir):
    clean, quarantined = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    P.write_quarantine_split(spark, sf_dir, clean, quarantined)
    total = P.headline_dedup(spark, sf_dir).count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantined).count() == total
    lines = os.path.join(scratch_dir, "lines")
    P.write_dated_lines(spark, sf_dir, lines)
    assert spark.read.text(lines).count() == P.dated_lines_export(spark, sf_dir).count()


def test_newest_delivery_is_chosen_before_filtering(spark, scratch_dir):
    import datetime as dt
    # Made-up deliveries: shard s1's newer delivery holds only all-years
    # counts, so its older per-year counts must not come back.
    old, new = dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1)
    rows = [("s1", old, False, None, 2009, "oil", 5), ("s1", new, False, None, None, "oil", 7),
            ("s2", old, False, None, 2009, "war", 3), ("s2", old, False, None, 2009, "war", 3)]
    schema = ("shard string, written_at timestamp, case_sensitive boolean, stop_list string, "
              "year int, word string, cnt bigint")
    os.makedirs(scratch_dir, exist_ok=True)
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "count_shards.parquet"))
    assert [tuple(r) for r in C.top_words_from_count_shards(spark, folder).collect()] == [(2009, 1, "war", 3)]
    merged = sorted((tuple(r) for r in C.merge_count_shards(spark, folder).collect()), key=str)
    assert merged == sorted([(None, "oil", 7), (2009, "war", 3)], key=str)
