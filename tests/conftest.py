"""Shared fixtures: one local SparkSession and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from wordtally.session import build_session

TABLES = ["headlines", "stop_entries", "text_files", "count_shards"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wordtally-tests-")
    session = build_session("local[4]", "wordtally-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="wordtally-run-")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def same_rows(df, con, sql, approx_cols=()):
    got = rows_of(df)
    exp = sorted(tuple(r) for r in con.execute(sql).fetchall())
    if approx_cols:
        assert len(got) == len(exp)
        for g, e in zip(got, exp):
            for i, (a, b) in enumerate(zip(g, e)):
                if i in approx_cols:
                    assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
                else:
                    assert a == b
        return
    assert got == exp
