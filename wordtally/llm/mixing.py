"""Mix the sources of a corpus to target weights, block by block.

The words of every source are laid end to end and cut into blocks of fixed
length.  The mix is a row of slots, grouped into output shards.  Each shard
draws its source counts from a multinomial distribution; slots a source drew
beyond its quota go to sources that drew too few, so every source ends at its
target.  The n-th slot of a source takes the block that a pseudorandom
permutation of that source's block numbers puts at place n, with a fresh
permutation for each further pass over the source.  Blocks and the documents
in them are then joined by block number, and the drawn words are cut from the
documents' texts.

Everything is a DataFrame expression.  No step needs all rows of a source in
one task: positions come from sums over hash buckets, and joins run on
(source, block).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.row_ids import free_name, with_row_ids
from wordtally.session import checkpoint_root
from wordtally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# A word with the blanks after it; the first one also has those before it.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
SLOTS_PER_TASK = 1 << 20
PERMUTATION_ROUNDS = 24


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lay_out(sizes: DataFrame) -> DataFrame:
    """Give each row of ``(id, source, size)`` its first word's place in its source.

    Equal rows are counted before they are placed, so a row that repeats very
    often stays one row until the end, and reruns place equal rows alike.
    There are as many hash buckets as rows in each, so neither the sums over
    buckets nor those inside one sort more than the root of all rows together.
    """
    rows = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("copies"))
    buckets = math.isqrt(rows.count()) + 1
    order = F.xxhash64("id", "size")
    rows = rows.withColumn("bucket", F.pmod(order, F.lit(buckets))).checkpoint(eager=True)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
              .withColumn("bucket_start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words"))
    inside = (Window.partitionBy("source", "bucket").orderBy(order, "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("inside", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(inside), F.lit(0)))
    placed = rows.alias("r").join(
        starts.alias("s"), F.expr("r.source <=> s.source AND r.bucket = s.bucket")).select(
        "r.id", "r.source", "r.size", (F.col("bucket_start") + F.col("inside")).alias("first"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    return placed.select("id", "source", "size", (F.col("first") + F.col("copy") * F.col("size")).alias("start"))


def source_targets(placed: DataFrame, weight_cycle: tuple[float, ...], most_passes: int) -> DataFrame:
    """``(source, source_size, target)``: words each source gives to a mix as large as the input.

    Sources in code point order, null last, take the weights in turn.  No
    target exceeds ``most_passes`` times its source; what that leaves over is
    shared out again by weight.  The common level ``target / weight`` of the
    sources below their limit is found from sums over the sources ordered by
    the level at which they reach it.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in weight_cycle))
    sources = (placed.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(weights, (number % len(weight_cycle) + 1).cast("int")))
               .withColumn("limit", F.lit(float(most_passes)) * F.col("source_size"))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    sources = (sources.withColumn("place", F.row_number().over(by_level))
               .withColumn("level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                           / (F.sum("weight").over(everything)
                              - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))))
    first_open = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)
    return sources.select("source", "source_size",
                          F.least("limit", first_open["level"] * F.col("weight")).alias("target"))


def _permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a keyed pseudorandom permutation of 0..size-1 sends ``index``.

    A swap-or-not shuffle: every round pairs the numbers up by a random sum
    and a hash of each pair decides whether its two members trade places.
    """
    def trade(place, turn):
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - place, size)
        return F.when(F.xxhash64(turn, F.greatest(place, partner), *key) % 2 == 0, partner).otherwise(place)
    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, trade)


def draw_slots(sources: DataFrame, seed: int) -> DataFrame:
    """``(shard, source_no, slot)``: as many slots per source as its ``quota``.

    ``sources`` has ``source_no`` from 0 without gaps and ``quota``.
    """
    spark = sources.sparkSession
    slots, n_sources = sources.agg(F.sum("quota"), F.count("*")).first()
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    # A source owns the numbers [low, low + quota) of 0..slots-1; cells of
    # equal width bring a drawn number to the few sources that may own it.
    width = -(-slots // n_sources)
    owners = (sources.where("quota > 0").withColumn("low", F.coalesce(F.sum("quota").over(before), F.lit(0)))
              .withColumn("cell", F.explode(F.expr(f"sequence(low div {width}, (low + quota - 1) div {width})"))))
    drawn = (spark.range(slots).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"),
                                       F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(slots)).alias("number"))
             .withColumn("cell", F.expr(f"number div {width}"))
             .join(owners, "cell").where("number >= low AND number < low + quota")
             .groupBy("shard", "source_no").agg(F.count("*").alias("drawn")))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("first", F.coalesce(F.sum("drawn").over(earlier), F.lit(0))).checkpoint(eager=True)
    totals = (sources.join(drawn.groupBy("source_no").agg(F.sum("drawn").alias("total")), "source_no", "left")
              .withColumn("total", F.coalesce("total", F.lit(0)))
              .withColumn("over_before", F.coalesce(F.sum(F.greatest(F.col("total") - F.col("quota"), F.lit(0))).over(before), F.lit(0)))
              .withColumn("short_before", F.coalesce(F.sum(F.greatest(F.col("quota") - F.col("total"), F.lit(0))).over(before), F.lit(0)))
              .select("source_no", "quota", "total", "over_before", "short_before"))
    # Few short rows become many slots here, so they are dealt out by the number of slots.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), slots // SLOTS_PER_TASK)
    taken = (drawn.repartition(tasks, "shard", "source_no").join(totals, "source_no")
             .withColumn("slot", F.explode(F.expr("sequence(first, first + drawn - 1)"))))
    free = taken.where("slot >= quota").select("shard", F.expr("over_before + slot - quota").alias("spare"))
    missing = (totals.where("total < quota").withColumn("slot", F.explode(F.expr("sequence(total, quota - 1)")))
               .select("source_no", "slot", F.expr("short_before + slot - total").alias("spare")))
    return (taken.where("slot < quota").select("shard", "source_no", "slot")
            .unionByName(free.join(missing, "spare").select("shard", "source_no", "slot")))


def draw_blocks(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight_cycle: tuple[float, ...],
                most_passes: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Placed documents, their drawn words, and the sources of a mix.

    The first has a row ``(id, size, start, source_no, source_size, target)``
    for every row of ``docs``.  The second has a row for every document in
    every slot: ``id``, ``start``, ``source_no``, ``shard``, ``slot``,
    ``turn`` (the pass over the source) and the words ``low`` to ``high - 1``
    of the document.  The third has ``source`` and ``source_no``.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    placed = lay_out(sizes).checkpoint(eager=True)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    length = F.lit(BLOCK_WORDS)
    sources = (source_targets(placed, weight_cycle, most_passes)
               .withColumn("source_no", number.cast("long")).withColumn("words", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(F.col("source_size") / length))
               .withColumn("quota", F.when(F.col("source_size") > 0, F.expr("words div source_size") * F.col("blocks")
                           + F.ceil(F.col("words") % F.col("source_size") / length)).otherwise(F.lit(0)))
               .checkpoint(eager=True))
    rows = placed.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source")).select(
        "p.id", "p.size", "p.start", "s.source_no", "s.source_size", "s.target")
    if not sources.agg(F.sum("quota")).first()[0]:
        nothing = rows.where("false").select("id", "start", "source_no", *(
            F.lit(0).cast("long").alias(c) for c in ("shard", "slot", "turn", "low", "high")))
        return rows, nothing, sources
    # The last block of a source may be short; it ends every pass, so the
    # words before a slot are known and the last slot stops at the target.
    whole = F.expr(f"source_size div {BLOCK_WORDS}")
    slots = (draw_slots(sources.select("source_no", "quota"), seed).join(
        sources.select("source_no", "source_size", "words", "blocks"), "source_no")
        .withColumn("turn", F.expr("slot div blocks")).withColumn("place", F.expr("slot % blocks"))
        .withColumn("block", F.when(F.col("place") < whole, _permuted(
            F.col("place"), F.greatest(whole, F.lit(1)), F.col("source_no"), F.col("turn"), F.lit(seed)))
            .otherwise(F.col("place")))
        .withColumn("left", F.expr(f"words - turn * source_size - place * {BLOCK_WORDS}"))
        .select("source_no", "shard", "slot", "turn", "block", (F.col("block") * length).alias("from"),
                (F.col("block") * length + F.least("left", length)).alias("to")))
    pieces = rows.where("size > 0").select("id", "size", "start", "source_no", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block"))
    drawn = pieces.join(slots, ["source_no", "block"]).select(
        "id", "start", "source_no", "shard", "slot", "turn",
        (F.greatest("start", "from") - F.col("start")).alias("low"),
        (F.least(F.expr("start + size"), "to") - F.col("start")).alias("high")).where("high > low")
    return rows, drawn, sources


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight_cycle: tuple[float, ...] = (1, 2, 3), most_passes: int = 3, seed: int = 0) -> DataFrame:
    """``(id, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts words, ``target`` is the number of words the row's source
    gives to the mix and ``taken`` how many of this row's words the mix
    holds, repeats counted: at most ``most_passes`` times its size.  Null and
    blank texts have size 0 and take no part; a null source is a source of
    its own; repeated rows are mixed like others.  The same input and seed
    give the same mix.
    """
    rows, drawn, _ = draw_blocks(docs, id_col, text_col, source_col, weight_cycle, most_passes, seed)
    # Rows without words share their start with others, but have nothing drawn.
    taken = drawn.groupBy("id", "start", "source_no").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    mixed = rows.where("size > 0").join(taken, ["id", "start", "source_no"], "left").unionByName(
        rows.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def cut_words(text: Column, ranges: Column) -> Column:
    """The words ``low`` to ``high - 1`` of ``text`` for each of ``ranges``, with the blanks after them."""
    words = F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
    # The outer transform has one element, so that the text is split once for all ranges.
    return F.transform(F.array(words), lambda found: F.transform(ranges, lambda r: F.array_join(
        F.slice(found, (r["low"] + 1).cast("int"), (r["high"] - r["low"]).cast("int")), "")))[0]


def mixed_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weight_cycle: tuple[float, ...] = (1, 2, 3), most_passes: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: ``(shard, source, slot, n_words, text)`` for every drawn block.

    ``slot`` numbers the blocks of a source.  The parts of different documents
    in a block are separated by an empty line.  Sources and targets are those
    of ``mix_sources``.
    """
    # Rows with the same digest are equal, so either's text serves both.
    named = docs.select(F.md5(F.to_json(F.struct(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text")))).alias("id"),
        F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    _, drawn, sources = draw_blocks(named, "id", "text", "source", weight_cycle, most_passes, seed)
    ranges = drawn.groupBy("id", "start", "source_no").agg(
        F.collect_list(F.struct("shard", "slot", "low", "high")).alias("ranges"))
    texts = named.groupBy("id").agg(F.first("text").alias("text"))
    parts = (ranges.join(texts, "id").select("start", "source_no", F.explode(F.arrays_zip(
        F.col("ranges").alias("range"), cut_words(F.col("text"), F.col("ranges")).alias("text"))).alias("part"))
        .select("source_no", "part.range.shard", "part.range.slot", F.struct(
            "start", (F.col("part.range.high") - F.col("part.range.low")).alias("n_words"), "part.text").alias("part")))
    blocks = parts.groupBy("source_no", "shard", "slot").agg(
        F.sum("part.n_words").alias("n_words"), F.array_sort(F.collect_list("part")).alias("parts"))
    return blocks.join(F.broadcast(sources.select("source_no", "source")), "source_no").select(
        "shard", F.col("source").alias(source_col), "slot", "n_words", F.array_join("parts.text", "\n\n").alias(text_col))


def resample_documents(spark: SparkSession, docs: DataFrame, sf_dir: str = "") -> DataFrame:
    """Repeat, cut or leave out documents so that the sources meet their targets.

    Every pass over a source gives one row for each unbroken run of drawn
    words of a document: the whole document, or the parts the mix takes.
    ``n_chars`` follows the text if there is one; other columns stay.
    """
    row, chosen = free_name(docs, "_row_number_"), free_name(docs, "_runs_")
    numbered = with_row_ids(docs, row)
    _, drawn, _ = draw_blocks(numbered, row, "text", "source", (1, 2, 3), 3, 0)
    # A run starts where no other block's words end, and ends where none start.
    runs = (drawn.groupBy(F.col("id").alias(row), "turn")
            .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
            .select(row, F.arrays_zip(F.array_sort(F.array_except("lows", "highs")).alias("low"),
                                      F.array_sort(F.array_except("highs", "lows")).alias("high")).alias(chosen)))
    parts = numbered.join(runs, row).withColumn("text", F.explode(cut_words(F.col("text"), F.col(chosen))))
    if "n_chars" in docs.columns:
        parts = parts.withColumn("n_chars", F.length("text").cast("long"))
    return parts.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
