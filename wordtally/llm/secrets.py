"""Secret scans: fixed patterns, and tokens that only one owner uses.

Three fixed patterns mark assigned secrets, access keys and long hex strings.
Other long tokens of letters and digits are only candidates: the corpus
decides about them.  All candidate values are hashed and counted by distinct
repositories and owners.  A value that many owners carry, none of them most of
it, is a widely copied example; any other looks like a live credential and is
marked as well, however often it occurs.

Everything is a DataFrame expression, and only hashes of values leave a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.row_ids import free_name, with_row_ids
from wordtally.session import checkpoint_root, materialize
from wordtally.sources.tables import read_table

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Parts of paths and names: words, also joined ones, with a short number, and numbers such as dates.
WORD_LIKE = (r"(?<![A-Za-z0-9])(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+|[A-Za-z]?[0-9]{0,8}+)(?![A-Za-z0-9])"
             r"|[+/_=-]")
FEWEST_RANDOM_CHARACTERS = 12
FEWEST_DIFFERENT_CHARACTERS = 6
# Any text with a match of one of the patterns above has one of these.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{20}"
KINDS = ["assign", "access", "hex", "live"]
# A value is a widely copied example from this many owners on, if none has a larger share of its repositories.
FEWEST_OWNERS_OF_AN_EXAMPLE = 5
LARGEST_SHARE_OF_AN_EXAMPLE = 0.5
MARK = "[secret removed]"


def _located(text: Column, kind: int, pattern: str, group: int = 0) -> Column:
    """``array<struct<start, end, kind, value>>`` of all matches, from the text between them.

    Positions count code points.
    """
    def step(done, pair):
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value")))).alias("spans"))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"),
                         found.alias("found"), value.alias("value"))
    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,kind:int,value:string>>) AS spans)")
    return F.aggregate(pairs, empty, step)["spans"]


def looks_random(token: Column) -> Column:
    """Whether enough different characters are left of a token without its word-like parts."""
    rest = F.regexp_replace(token, WORD_LIKE, "")
    return ((F.length(rest) >= FEWEST_RANDOM_CHARACTERS) & rest.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(rest, ""))) >= FEWEST_DIFFERENT_CHARACTERS))


def candidate_spans(text: Column) -> Column:
    """Spans of all patterns in ``text``, by start, then kind; long tokens only as candidates."""
    assigned = F.filter(_located(text, 0, ASSIGN, 1), lambda s: F.length(s["value"]) >= 8)
    fixed = F.concat(assigned, _located(text, 1, ACCESS), _located(text, 2, HEX))
    mixed = F.filter(_located(text, 3, LONG_TOKEN), lambda s: looks_random(s["value"]))
    free = F.filter(mixed, lambda s: ~F.exists(fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = F.transform(F.concat(fixed, free), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("value")))
    return F.when(text.rlike(HINT), F.array_sort(spans)).otherwise(F.expr(
        "CAST(array() AS array<struct<start:int,kind:int,end:int,value:bigint>>)"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id") -> DataFrame:
    """``(id, spans, n_live, n_copied)`` for every row of ``docs``.

    ``spans`` is an array of ``(start, kind, end, value)`` ordered by start,
    then kind: 0 assigned secret, 1 access key, 2 hex string, 3 another token
    that looks live.  ``n_copied`` counts the spans whose value is a widely
    copied example, and ``n_live`` all others.  Equal texts of an owner count as one repository.  Null texts have
    no spans; a null owner counts as one owner.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.xxhash64(text_col).alias("digest"),
        candidate_spans(F.coalesce(F.col(text_col), F.lit(""))).alias("found")).checkpoint(eager=True)
    spans = rows.select("row", "owner", "repository", "digest", F.explode("found").alias("span"))
    spread = (spans.groupBy(F.col("span.value").alias("value"), "owner", "digest").agg(F.min("repository").alias("repository"))
              .groupBy("value", "owner").agg(F.count_distinct("repository").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), (F.max("repositories") / F.sum("repositories")).alias("largest_share")))
    copied = (F.col("owners") >= FEWEST_OWNERS_OF_AN_EXAMPLE) & (F.col("largest_share") <= LARGEST_SHARE_OF_AN_EXAMPLE)
    live = ~copied
    judged = (spans.withColumn("value", F.col("span.value")).join(spread, "value")
              .where((F.col("span.kind") < 3) | live).groupBy("row")
              .agg(F.array_sort(F.collect_list("span")).alias("spans"),
                   F.count_if(live).alias("n_live"), F.count_if(copied).alias("n_copied")))
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.slice("found", 1, 0)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str = "") -> DataFrame:
    """Replace every marked span by a fixed mark; ``n_chars`` follows if there is one, other columns stay."""
    row, marked = free_name(docs, "_row_number_"), free_name(docs, "_spans_")
    numbered = with_row_ids(docs, row)
    # Written first, so that its size is known when it meets the texts and a short list moves to them.
    found = materialize(scan_secrets(numbered, id_col=row).where(F.size("spans") > 0).select(
        row, F.col("spans").alias(marked)), "secrets")

    def cut(done, span):
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.lit(MARK)))).otherwise(done["parts"]).alias("parts"))
    kept = F.aggregate(marked, F.expr("struct(0 AS at, CAST(array() AS array<string>) AS parts)"), cut)
    text = F.concat(F.array_join(kept["parts"], ""), F.substring(F.col("text"), kept["at"] + 1, F.length("text")))
    clean = numbered.join(found, row, "left").withColumn("text", F.when(F.col(marked).isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(marked).isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast("long")))
    return clean.select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{KINDS[kind]}")
              for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), "n_live", "n_copied")
