"""Landed-file jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import collections
import csv
import gzip
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import rows_of

from wordtally.plans import landed_files as L

STOP_LIST = "extended"


def landed(sf_dir):
    return pq.read_table(os.path.join(sf_dir, "text_files.parquet")).to_pylist()


def stop_set(sf_dir):
    t = pq.read_table(os.path.join(sf_dir, "stop_entries.parquet")).to_pylist()
    return {r["entry"] for r in t if r["list_name"] == STOP_LIST}


def decoded(raw: bytes) -> str:
    text = raw.decode("utf-8", "replace")
    return text[1:] if text.startswith("\ufeff") else text


def lines_of(text: str):
    parts = re.split("\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def dated_files(sf_dir):
    for r in landed(sf_dir):
        name = r["path"].rsplit("/", 1)[-1]
        if name == "headlines.txt":
            yield r["path"], r["content"]
        elif name == "headlines.txt.gz":
            yield r["path"], gzip.decompress(r["content"])


def tokens(text: str):
    return re.findall("[A-Za-z]+", text.lower())


def top(counter, k):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_year_key_matches_python(spark, folder):
    sf_dir = folder
    exp = []
    for path, raw in dated_files(sf_dir):
        for i, line in enumerate(lines_of(decoded(raw))):
            p = line[:4]
            year = int(p) if len(p) == 4 and all("0" <= ch <= "9" for ch in p) else None
            status = "no_year" if year is None else ("ok" if 2008 <= year <= 2016 else "out_of_range")
            exp.append((path, i + 1, year, status))
    got = rows_of(L.year_key(spark, sf_dir))
    key = lambda r: (r[0], r[1])
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_scan_lines_matches_python(spark, folder):
    exp = [(path, i + 1, line) for path, raw in dated_files(folder) for i, line in enumerate(lines_of(decoded(raw)))]
    assert rows_of(L.scan_lines(spark, folder)) == sorted(exp)


def test_top_words_from_text_files_matches_python(spark, folder):
    sf_dir = folder
    stop = stop_set(sf_dir)
    overall, yearly = collections.Counter(), collections.defaultdict(collections.Counter)
    for _, raw in dated_files(sf_dir):
        for line in lines_of(decoded(raw)):
            kept = [t for t in tokens(line) if t not in stop]
            overall.update(kept)
            p = line[:4]
            if len(p) == 4 and all("0" <= ch <= "9" for ch in p) and 2008 <= int(p) <= 2016:
                yearly[int(p)].update(kept)
    assert rows_of(L.top_words_from_text_files(spark, sf_dir)) == top(overall, 100)
    exp_yearly = sorted((y, *row) for y, c in yearly.items() for row in top(c, 100))
    assert rows_of(L.top_words_by_year_from_text_files(spark, sf_dir)) == exp_yearly


def test_inventory_matches_python(spark, folder):
    sf_dir = folder
    exp = []
    for r in landed(sf_dir):
        name = r["path"].rsplit("/", 1)[-1]
        kind = ("marker" if name.startswith("_") else "checksum" if name.startswith(".")
                else "gzip" if name.endswith(".txt.gz") else "text" if name.endswith(".txt")
                else "csv" if name.endswith(".csv") else "other")
        lines = bom = valid = None
        if kind in ("text", "gzip", "csv"):
            data = gzip.decompress(r["content"]) if kind == "gzip" else r["content"]
            bom = data.startswith(b"\xef\xbb\xbf")
            try:
                data.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            lines = len(lines_of(data.decode("utf-8", "replace")))
        exp.append((r["path"], kind, len(r["content"]), lines, bom, valid))
    assert rows_of(L.text_file_inventory(spark, sf_dir)) == sorted(exp)


def test_csv_ingest_matches_python(spark, folder):
    sf_dir = folder
    exp = []
    for r in landed(sf_dir):
        if not r["path"].endswith("/export.csv"):
            continue
        records = [rec for rec in csv.reader(io.StringIO(decoded(r["content"]), newline="")) if rec and rec != [""]]
        for i, rec in enumerate(records[1:]):
            exp.append((r["path"], i + 1, rec[0], rec[1]))
    got = [(p, n, d.strftime("%Y-%m-%d") if d else None, h)
           for p, n, d, h, _ in rows_of(L.headline_csv_ingest(spark, sf_dir))]
    assert got == sorted(exp)
    for p, n, d, h, line in rows_of(L.headline_csv_ingest(spark, sf_dir)):
        assert "\n" not in line and "\r" not in line
        assert line.startswith(d.strftime("%Y/%m/%d") + " ")


def test_quarantine_reasons(spark, sf_dir):
    bad = rows_of(L.text_line_quarantine(spark, sf_dir))
    assert {r[2] for r in bad} <= {"no_year", "out_of_range"}
    ok = L.text_line_years(spark, sf_dir).where("status = 'ok'").count()
    assert ok + len(bad) == L.year_key(spark, sf_dir).count()


@pytest.mark.parametrize("name", ["odd"])
def test_odd_tables_run(spark, name):
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert L.year_key(spark, folder).count() > 0
    assert L.headline_csv_ingest(spark, folder).count() >= 0


def test_written_outputs(spark, sf_dir, scratch_dir):
    from wordtally.plans import headline_words as H
    out = os.path.join(scratch_dir, "out")
    L.write_text_file_reports(spark, sf_dir, f"{out}/reports", f"{out}/quarantine")
    ranked = rows_of(L.top_words_by_year_from_text_files(spark, sf_dir))
    got = sorted((int(r["year"]), r["value"]) for r in spark.read.text(f"{out}/reports").collect())
    assert got == sorted((y, f"{r}:{w},{c}") for y, r, w, c in ranked)
    assert spark.read.parquet(f"{out}/quarantine").count() == L.text_line_quarantine(spark, sf_dir).count()
    L.write_csv_export_outputs(spark, sf_dir, f"{out}/csv_lines", f"{out}/csv_reports")
    assert spark.read.parquet(f"{out}/csv_lines").count() == L.headline_csv_ingest(spark, sf_dir).count()
    L.write_text_file_report(spark, sf_dir, f"{out}/overall")
    assert spark.read.text(f"{out}/overall").count() == 100
    H.write_default_settings_report(spark, sf_dir, f"{out}/default")
    lines = [r["value"] for r in spark.read.text(f"{out}/default").collect()]
    assert lines == [f"{r}:{w},{c}" for r, w, c in rows_of(H.top_words_default_settings(spark, sf_dir))]
