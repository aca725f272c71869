"""Top words after removing stop phrases of several words as well as single stop words."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import word_tokens
from wordtally.operators.ranking import top_k
from wordtally.operators.tokens import remove_stop_words
from wordtally.plans.corpus import DEFAULT_STOP_LIST
from wordtally.sources.headlines import read_posts
from wordtally.sources.stop_lists import load_stop_words

STOP_PHRASES = ["of the", "of the vote", "the vote", "vote in", "the deal", "a deal", "deal with the", "in court"]


def phrase_pattern(phrases) -> str:
    """A pattern that finds the longest of ``phrases`` at a word of a space-joined token list.

    The phrases form a trie of words, written as nested groups: every word
    may be followed by the words that continue some phrase, and a group may
    be left out where a phrase ends before it.
    """
    trie: dict = {}
    for phrase in phrases:
        node = trie
        for word in phrase.split():
            node = node.setdefault(word, {})
        node[""] = {}

    def written(node: dict, gap: str) -> str:
        following = [gap + re.escape(word) + r"\b" + written(rest, " ") for word, rest in sorted(node.items()) if word]
        return f"(?:{'|'.join(following)}){'?' if '' in node else ''}" if following else ""
    return r"\b" + written(trie, "") if trie else r"(?!)"


def without_phrases(posts: DataFrame, phrases, text_col: str = "headline") -> DataFrame:
    """``(word, in_phrase)``: one row per token; phrases match from the left, the longest first, without overlap."""
    pattern, tokens = phrase_pattern(phrases), F.array_join(word_tokens(text_col), " ")
    split = posts.select(tokens.alias("_tokens")).select(
        F.split(F.regexp_replace("_tokens", pattern, ""), " +").alias("kept"),
        F.split(F.array_join(F.regexp_extract_all("_tokens", F.lit(pattern), F.lit(0)), " "), " ").alias("removed"))

    def marked(column: str, in_phrase: bool):
        return F.transform(column, lambda word: F.struct(word.alias("word"), F.lit(in_phrase).alias("in_phrase")))
    return split.select(F.inline(F.concat(marked("kept", False), marked("removed", True)))).where("word != ''")


def top_words_without_stop_phrases(spark: SparkSession, data_dir: str, phrases=tuple(STOP_PHRASES), k: int = 100,
                                   stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(rank, word, cnt, removed)``: top words, and how often phrases took each of them away."""
    tokens = without_phrases(read_posts(spark, data_dir, ["headline"]), phrases)
    kept = remove_stop_words(tokens, load_stop_words(spark, data_dir, stop_list))
    counts = kept.groupBy("word").agg(F.count_if(~F.col("in_phrase")).alias("cnt"), F.count_if("in_phrase").alias("removed"))
    return top_k(counts.where("cnt > 0"), k).select("rank", "word", "cnt", "removed")
