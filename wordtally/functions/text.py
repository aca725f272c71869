"""Text expressions: case folding, scrubbing, tokenising and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters.  Everything else (digits,
# punctuation, accented letters, apostrophes) separates tokens.
TOKEN_PATTERN = "[A-Za-z]+"
NON_LETTER_PATTERN = "[^A-Za-z ]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text) -> Column:
    """Full Unicode lower-casing of every character.

    Spark's ``lower`` applies the complete Unicode mapping, so the dotted
    capital I becomes ``i`` plus U+0307 and the Kelvin sign becomes ``k``.
    Folding happens before tokenising, which is why those two characters
    contribute ASCII letters.
    """
    return F.lower(_col(text))


def scrub_letters(text) -> Column:
    """Replace each code point other than A-Z, a-z and U+0020 with a space."""
    return F.regexp_replace(_col(text), NON_LETTER_PATTERN, " ")


def word_tokens(text, case_sensitive: bool = False) -> Column:
    """Array of tokens of ``text``: maximal runs of ASCII letters.

    Without ``case_sensitive`` the text is folded first.  Null text gives
    null (no tokens once exploded); text without letters gives [].
    """
    c = _col(text)
    if not case_sensitive:
        c = fold_case(c)
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def year_prefix(line) -> Column:
    """The year held by the first four characters of a line, or null.

    Only four ASCII digits count: a blank, short or header line, a leading
    space or a word first gives null.
    """
    prefix = F.substring(_col(line), 1, 4)
    return F.when(prefix.rlike("^[0-9]{4}$"), prefix.cast("int"))


def year_status(year: Column, lo: int | None, hi: int | None) -> Column:
    """'ok', 'out_of_range' or 'no_year' for a parsed year prefix."""
    in_range = F.lit(True)
    if lo is not None:
        in_range = in_range & (year >= F.lit(lo))
    if hi is not None:
        in_range = in_range & (year <= F.lit(hi))
    return (F.when(year.isNull(), F.lit("no_year"))
            .when(in_range, F.lit("ok"))
            .otherwise(F.lit("out_of_range")))


def normalize_host(host) -> Column:
    """Host name compared without ASCII case and without one leading 'www.'."""
    lowered = F.translate(_col(host), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                          "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lowered, r"^www\.", "")


def report_line(rank="rank", word="word", cnt="cnt") -> Column:
    """A report line ``rank:word,count`` with no spaces or padding."""
    return F.concat(_col(rank).cast("string"), F.lit(":"), _col(word),
                    F.lit(","), _col(cnt).cast("string"))
