"""Top words with stop lists that come as plain-text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import decode_utf8, split_lines
from wordtally.operators.counts import count_words
from wordtally.operators.ranking import top_k
from wordtally.operators.tokens import remove_stop_words, tokenize
from wordtally.sources.headlines import read_posts
from wordtally.sources.stop_lists import StopWords
from wordtally.sources.tables import read_table

log = logging.getLogger(__name__)


def file_entries(files: DataFrame) -> DataFrame:
    """``(list_name, entry)``: one row per line of each ``(path, content)`` list file, verbatim."""
    name = F.regexp_extract("path", r"([^/]+)\.txt$", 1)
    return files.select(name.alias("list_name"), F.explode(split_lines(decode_utf8("content"))).alias("entry"))


def entry_differences(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """``(list_name, entry, only_in)``: entries that only the files or only the table holds."""
    def marked(rows, mark):
        return rows.where("entry IS NOT NULL").select("list_name", "entry", F.lit(mark).alias("side")).distinct()
    both = marked(entries, "file").unionByName(marked(stored, "table"))
    return (both.groupBy("list_name", "entry").agg(F.collect_set("side").alias("sides"))
            .where(F.size("sides") == 1).select("list_name", "entry", F.get("sides", F.lit(0)).alias("only_in")))


def stop_list_files_merge(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, cnt)`` with the entries of all list files as stop words.

    A list of the table without a readable file is an error; entries that
    only one side has are logged.
    """
    files = read_table(spark, data_dir, "stop_files", ["path", "content"])
    stored = read_table(spark, data_dir, "stop_entries", ["list_name", "entry"])
    entries = file_entries(files)
    names = {r[0] for r in stored.select("list_name").distinct().collect()}
    found = {r[0] for r in entries.select("list_name").distinct().collect()}
    if missing := sorted(names - found):
        raise FileNotFoundError(f"no readable list file for: {', '.join(missing)}")
    for row in entry_differences(entries, stored).orderBy("list_name", "entry").toLocalIterator():
        log.warning("stop list %s: entry %r is only in the %s", row.list_name, row.entry, row.only_in)
    stop = StopWords(entries.select(F.col("entry").alias("word")).distinct(), entries.count())
    tokens = remove_stop_words(tokenize(read_posts(spark, data_dir, ["headline"]), "headline"), stop)
    return top_k(count_words(tokens), k).select("rank", "word", "cnt")
