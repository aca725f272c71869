"""Stop lists: named lists in a table, or plain text files of one entry per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources.tables import read_table


# Stop lists up to this many rows are de-duplicated in a single task.
SINGLE_PARTITION_ROWS = 1_000_000


@dataclass(frozen=True)
class StopWords:
    """A set of stop entries with an upper bound on its size.

    ``words`` has one column ``word`` holding each distinct entry verbatim.
    ``max_size`` bounds its row count, so joins can decide to broadcast it
    without another pass.
    """

    words: DataFrame
    max_size: int


def stop_words_from_entries(entries: DataFrame, lists) -> StopWords:
    """Merge the named lists of a ``(list_name, line_no, entry)`` table.

    Entries are kept byte for byte: not trimmed, folded or split, and the
    empty entry stays.  A name with no rows is an error.
    """
    lists = [lists] if isinstance(lists, str) else list(lists)
    if not lists:
        raise ValueError("name at least one stop list")
    chosen = entries.where(F.col("list_name").isin(lists))
    sizes = {r["list_name"]: r["n"] for r in
             chosen.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = [name for name in lists if name not in sizes]
    if missing:
        raise ValueError(f"unknown or empty stop list(s): {', '.join(missing)}")
    bound = int(sum(sizes.values()))
    words = chosen.where(F.col("entry").isNotNull()).select(F.col("entry").alias("word"))
    if bound <= SINGLE_PARTITION_ROWS:
        # A list this small is de-duplicated in one task, without a shuffle.
        words = words.coalesce(1)
    return StopWords(words.distinct(), bound)


def load_stop_words(spark: SparkSession, data_dir: str, lists) -> StopWords:
    """Named lists from the ``stop_entries`` table of ``data_dir``."""
    entries = read_table(spark, data_dir, "stop_entries", ["list_name", "line_no", "entry"])
    return stop_words_from_entries(entries, lists)


def read_stop_word_files(spark: SparkSession, paths) -> StopWords:
    """One entry per line of each text file, merged into one set.

    Lines end at LF, CRLF or CR and are otherwise kept verbatim.  A missing
    file raises.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("word"))
    n = lines.count()
    return StopWords(lines.distinct(), int(n))
