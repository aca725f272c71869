"""Reports from folders of files, and revisions of the yearly lists."""

from __future__ import annotations

import gzip
import os
import re
from collections import Counter

import duckdb
import pytest

from wordtally.plans.report_revisions import YEAR_REPORT_REVISIONS_SQL, year_report_revisions


def lines_of(data: bytes) -> list[str]:
    text = data.decode("utf-8", "replace").removeprefix("﻿")
    parts = re.split("\r\n|\r|\n", text)
    return parts if parts[-1] else parts[:-1]


@pytest.mark.parametrize("data", [("sf_dir", "duck"), ("odd_dir", "odd_duck")])
def test_revisions_match_reference_sql(spark, request, data):
    folder, con = map(request.getfixturevalue, data)
    found = year_report_revisions(spark, folder)
    key = lambda r: (r[0], r[1])
    got = sorted((tuple(r) for r in found.collect()), key=key)
    assert got == sorted(con.execute(YEAR_REPORT_REVISIONS_SQL).fetchall(), key=key) and got
