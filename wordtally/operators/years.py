"""Year keys of dated lines, checked once before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import year_prefix


def with_year(lines: DataFrame, line_col: str = "line", years: tuple[int, int] | None = None,
              on_bad_year: str = "error") -> DataFrame:
    """Add ``year``, the four-digit prefix of each line, checked up front.

    A line is bad when its first four characters are not ASCII digits or,
    with ``years=(lo, hi)``, when the year lies outside that range.  With
    ``on_bad_year="error"`` a bad line fails the job, naming the line; with
    ``"drop"`` bad lines are left out.
    """
    if on_bad_year not in ("error", "drop"):
        raise ValueError("on_bad_year must be 'error' or 'drop'")
    year = year_prefix(line_col)
    bad = year.isNull()
    if years is not None:
        lo, hi = years
        bad = bad | ~year.between(lo, hi)
    if on_bad_year == "drop":
        return lines.withColumn("year", year).where(~bad)
    message = F.concat(F.lit("bad year prefix in line: "), F.coalesce(F.col(line_col), F.lit("null")))
    return lines.withColumn("year", F.when(bad, F.raise_error(message)).otherwise(year))
