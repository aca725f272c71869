"""SimHash near-duplicate documents, linked by distance of their fingerprints.

Fingerprints are looked up by deletion-variant signatures.  A fingerprint is
cut into so few segments that two fingerprints within the allowed distance
must have one segment that differs by at most one bit.  A segment is indexed
once per bit position with that bit left out, so such a pair meets on an equal
key; an equality join brings the pair together and the distance of the whole
fingerprints decides.  Where two segments share two differing bits, either the
first one differs by at most one bit or the second one is equal, so the second
needs no variants.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.row_ids import free_name, with_row_ids
from wordtally.operators.graph import connected_components
from wordtally.operators.joins import broadcast_if_small
from wordtally.session import checkpoint_root, materialize, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

BITS = 64


def fingerprint(data: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs of non-blank characters with A-Z lowered.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 4096):
        octets = hashes[part:part + 4096].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as BIGINT."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def _segment_keys(max_bits: int) -> Column:
    """Keys of ``fp``: the first segment with each of its bits left out in turn, and the second as it is."""
    if max_bits == 1:
        return F.expr(f"transform(sequence(0, {BITS - 1}), i -> xxhash64(i, fp & ~shiftleft(1L, i)))")
    half = BITS // 2
    return F.expr(f"""
        concat(transform(sequence(0, {half - 1}), i -> xxhash64(i, shiftrightunsigned(fp, {half}) & ~shiftleft(1L, i))),
               array(xxhash64({half}, fp & {(1 << half) - 1}L)))""")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints within ``max_bits``.

    ``fingerprints`` has distinct BIGINT values in ``fp``; ``max_bits`` is 1
    or 2.  Every returned link is a true one.  A key that two fingerprints
    share gives that pair.  A key shared by more could give a number of pairs
    that grows with the square of the group, so its members are linked
    through the values one bit away from them instead: two fingerprints are
    within two bits exactly if such neighbourhoods meet, and each meeting
    point needs only links to its smallest member.  At most 65 different
    fingerprints meet at a point.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    checkpoint_root(fingerprints.sparkSession)
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    # Few short rows become many here, so they are first dealt out to all tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = fingerprints.repartition(tasks, "fp").select("fp", F.explode(_segment_keys(max_bits)).alias("key"))
    shared = (indexed.groupBy("key").agg(F.min("fp").alias("src"), F.max("fp").alias("dst"), F.count("*").alias("n"))
              .where("n > 1").checkpoint(eager=True))
    pairs = shared.where("n = 2").where(distance <= max_bits).select("src", "dst").distinct()
    crowded = (indexed.join(broadcast_if_small(shared.where("n > 2").select("key")), "key", "left_semi")
               .select("fp").distinct().checkpoint(eager=True))
    if max_bits == 2:
        near = F.expr(f"concat(array(fp), transform(sequence(0, {BITS - 1}), i -> fp ^ shiftleft(1L, i)))")
    else:
        near = _segment_keys(1)
    meeting = crowded.repartition(tasks, "fp").select("fp", F.explode(near).alias("point"))
    stars = (meeting.withColumn("src", F.min("fp").over(Window.partitionBy("point"))).where("fp != src")
             .select("src", F.col("fp").alias("dst")).distinct())
    if max_bits == 1:
        stars = stars.where(distance <= 1)
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest id
    that the row reaches over links of at most ``max_bits`` differing bits,
    its own included.  Null and blank texts have fingerprint zero and link
    like any other; a repeated id gives one row each; a null id never names a
    component unless all ids of the component are null.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), text_fingerprint(F.col(text_col), shingle_words).alias("fp"))
    rows = rows.checkpoint(eager=True)
    own = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    linked = connected_components(fingerprint_links(own.select("fp"), max_bits))
    named = own.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")).checkpoint(eager=True)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str = "") -> DataFrame:
    """Keep one document of each near-duplicate group; columns stay as they are."""
    row = free_name(docs, "_row_number_")
    numbered = with_row_ids(docs, row)
    groups = near_duplicates(numbered, id_col=row)
    # Written first, so that its size is known when it meets the texts and a short list moves to them.
    dropped = materialize(groups.where(F.col(row) != F.col("component_id")).select(row), "near-duplicates")
    return numbered.join(dropped, row, "left_anti").drop(row)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint, component_id."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
