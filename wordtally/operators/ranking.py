"""Ordering by frequency, top-k lists and rank numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root


# Significant digits a floating score keeps when it is used to order rows.
# Scores that are mathematically equal (2 ln 3 and ln 9, say) can differ in
# their last bits; rounding makes them tie, so the tie columns decide.
SCORE_DIGITS = 10


def score_key(score) -> F.Column:
    """A floating score rounded for ordering, relative to its size (see SCORE_DIGITS)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.when(c.isNotNull(), F.format_string(f"%.{SCORE_DIGITS - 1}e", c.cast("double")).cast("double"))


def frequency_order(cnt_col: str = "cnt", ties=("word",)):
    """Count descending, then the tie columns ascending (by code point)."""
    return [F.col(cnt_col).desc()] + [F.col(t).asc() for t in ties]


def by_frequency(counts: DataFrame, cnt_col: str = "cnt", ties=("word",)) -> DataFrame:
    """All rows ordered by count descending, then ``ties`` (a range-partitioned sort)."""
    return counts.orderBy(*frequency_order(cnt_col, ties))


def top_k(counts: DataFrame, k: int = 100, by=(), cnt_col: str = "cnt",
          ties=("word",), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``cnt_col`` descending then ``ties``, numbered 1..k.

    Equal counts get distinct ranks (a row number, not SQL RANK); rows past
    the k-th are cut even when tied.  Without ``by`` Spark plans a
    TakeOrderedAndProject: each task keeps its own k best rows and only
    those meet in one place.  With ``by`` the row number restarts per group
    and Spark inserts a WindowGroupLimit before the group shuffle, so at most
    k rows per group leave each task however skewed the groups are.
    """
    order = frequency_order(cnt_col, ties)
    if not by:
        best = counts.orderBy(*order).limit(k)
        numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return numbered.withColumn(rank_col, F.col(rank_col).cast("long"))
    w = Window.partitionBy(*by).orderBy(*order)
    numbered = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return numbered.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")


def number_rows(df: DataFrame, order, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one task.

    ``order`` must be a total order.  Rows are range-partitioned and sorted
    within partitions; each row's number is the size of all earlier
    partitions plus its place in its own.  Only one row per partition (the
    partition sizes) is combined centrally.  The sorted partitions are
    checkpointed to the shared checkpoint folder so that both passes over
    them (sizes, then numbers) see exactly the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = sorted_parts.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def top_k_with_ties(counts: DataFrame, k: int = 100, cnt_col: str = "cnt",
                    ties=("word",), rank_col: str = "rank") -> DataFrame:
    """Every row whose count reaches the k-th row's count, with competition rank.

    The rank is 1 plus the number of rows with a strictly larger count.  It
    is computed from the histogram of the kept counts, which has at most k
    distinct values, so no step gathers the rows themselves in one task.
    """
    best = counts.orderBy(*frequency_order(cnt_col, ties)).limit(k)
    cutoff = best.agg(F.min(cnt_col)).scalar()
    kept = counts.where(F.col(cnt_col) >= cutoff)
    hist = kept.groupBy(cnt_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(cnt_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(cnt_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                        .cast("long").alias(rank_col))
    return kept.join(F.broadcast(ranks), cnt_col)
