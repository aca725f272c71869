"""Undo what careless exports do to texts, so that their traces are not counted as words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\r"
NAMED_ENTITIES = {"amp": "&", "quot": '"', "apos": "'", "lt": "<", "gt": ">"}
ENTITY = r"(?i:&(?:amp|quot|apos|lt|gt|#0*[0-9]{1,7}|#x0*[0-9a-f]{1,6});)"
# A Python bytes literal written as text: b'...' or b"...".
BYTES_LITERAL = r"""(?s)^b(['"])(.*)\1\z"""
# Decoding drops one byte-order mark, so that a character that is one itself stays.
UTF32_MARK = "0000FEFF"


def _character(entity: Column) -> Column:
    """The character that an HTML entity stands for, or the entity itself if there is none."""
    name = F.lower(F.regexp_extract(entity, "^&(.*);$", 1))
    digits = F.regexp_extract(name, "^#x?0*([0-9a-f]+)$", 1)
    code = F.when(name.startswith("#x"), F.conv(digits, 16, 10)).when(name.startswith("#"), digits).cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    found = F.when(valid, F.decode(F.unhex(F.concat(F.lit(UTF32_MARK), F.lpad(F.hex(code), 8, "0"))), "UTF-32"))
    for known, character in NAMED_ENTITIES.items():
        found = F.when(name == known, F.lit(character)).otherwise(found)
    return F.coalesce(found, entity)


def replace_entities(text: Column) -> Column:
    """Replace every HTML entity of ``text`` by its character, once (``&amp;lt;`` gives ``&lt;``)."""
    between = F.split(text, ENTITY, -1)
    characters = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), _character)
    joined = F.zip_with(between, characters, lambda piece, c: F.concat(piece, F.coalesce(c, F.lit(""))))
    return F.when(F.contains(text, F.lit("&")), F.array_join(joined, "")).otherwise(text)


def repair_text(text) -> Column:
    """``text`` without byte-literal wrapper, HTML entities and stray white space.

    Letter case, accents, punctuation and backslashes stay.  Null stays null.
    """
    c = F.col(text) if isinstance(text, str) else text
    c = F.regexp_replace(F.btrim(c, F.lit(BLANKS)), BYTES_LITERAL, "$2")
    return F.btrim(F.regexp_replace(replace_entities(c), "[ \t\n\r]+", " "), F.lit(" "))
