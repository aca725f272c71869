"""From text to word tokens, and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import word_tokens
from wordtally.operators.joins import broadcast_if_bounded, broadcast_if_small
from wordtally.sources.stop_lists import StopWords

# Stop lists up to this many entries become constants of the plan.
PLAN_STOP_WORDS = 10_000


def tokenize(df: DataFrame, text_col: str = "headline", keep=("post_id",),
             case_sensitive: bool = False, positions: bool = False,
             word_col: str = "word") -> DataFrame:
    """One row per token occurrence of ``text_col``.

    Keeps the ``keep`` columns; with ``positions`` adds ``position``, the
    token's 1-based order within its text.  Null or letter-free text gives no
    rows.  Folding, extraction and the explode stay in one code-generated
    stage.
    """
    toks = word_tokens(F.col(text_col), case_sensitive)
    keep = [c for c in keep]
    if positions:
        return (df.select(*keep, F.posexplode(toks).alias("_pos", word_col))
                .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), word_col))
    return df.select(*keep, F.explode(toks).alias(word_col))


def remove_stop_words(tokens: DataFrame, stop, word_col: str = "word") -> DataFrame:
    """Drop tokens equal byte for byte to a stop entry (a left anti-join).

    The stop set is broadcast when its size is bounded and small; the anti
    join then runs map-side next to the tokenizer, before any shuffle.
    """
    if stop is None:
        return tokens
    if isinstance(stop, StopWords):
        small = broadcast_if_bounded(stop.words, stop.max_size)
    else:
        small = broadcast_if_small(stop)
    small = small.select(F.col("word").alias("_stop"))
    return tokens.join(small, tokens[word_col] == small["_stop"], "left_anti")


def kept_tokens(df: DataFrame, stop, text_col: str = "headline", keep=("post_id",),
                case_sensitive: bool = False, positions: bool = False) -> DataFrame:
    """Tokens of ``text_col`` without stop entries (positions count all tokens)."""
    return remove_stop_words(
        tokenize(df, text_col, keep, case_sensitive, positions), stop)


def kept_word_lists(posts: DataFrame, stop: StopWords | None, text_col: str = "headline", keep=("post_id",)) -> DataFrame:
    """``(keep..., words)``: the words of each post other than ``stop``, in order, or [] or null if it has none.

    ``posts`` has one row per post.  The words stay in that row, so no task
    sorts or remembers the words of all its posts.  Only a stop list too long
    to be part of the plan takes the way over single tokens, where posts
    without words are missing.
    """
    if stop is not None and stop.max_size > PLAN_STOP_WORDS:
        found = kept_tokens(posts, stop, text_col, keep, positions=True).groupBy(*keep).agg(
            F.array_sort(F.collect_list(F.struct("position", "word"))).alias("_found"))
        return found.select(*keep, F.col("_found.word").alias("words"))
    words = word_tokens(text_col)
    if stop is not None:
        entries = [r[0] for r in stop.words.collect()]
        words = F.filter(words, lambda word: ~word.isin(entries))
    return posts.select(*keep, words.alias("words"))
