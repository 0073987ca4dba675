"""Collocation mining: find phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.phrase_counts import SUFFIXES_PER_GROUP, count_phrases
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.operators.ranking import top_rows_per_group
from wordtide.session import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    top: int = 2000,
    budget: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the `top` phrases per language as `(lang, rank, phrase, a, l, r, n, score)`.

    ASCII letters are lowercased. Texts are split into clauses on `.,;:!?` and line breaks, then
    into words on spaces and tabs. A phrase is an n-gram of 2 to `max_words` words within a clause.
    Its frequency `a` must be at least `min_count`, and `n` is the language's total word count. See
    `score_phrases` for the other columns. Phrases are ranked by descending score, then descending
    `a`, with ties broken by UTF-8 byte order.

    Only `lang` and `text` are read, so duplicate rows are counted too. A null `lang` becomes `und`.
    Null and empty texts contribute no words. An empty input or a language with no phrases produces
    no rows. Very long texts are processed in chunks without losing phrases at chunk boundaries.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "root"
    )
    texts = docs.select(lang, F.col("text").cast("binary").alias("text"))
    counts = materialize(
        count_phrases(texts, max_words, min_count, budget), "phrase-counts"
    )
    scored = materialize(score_phrases(counts, subsumption_percent), "phrase-scores")
    ranked = top_rows_per_group(
        scored, ["root"], [F.desc("score"), F.desc("a"), "phrase"], top
    )
    word_totals = counts.filter(F.col("phrase") == "").select(
        "root", F.col("freq").alias("n")
    )
    return join_lookup(ranked, word_totals, "root").select(
        F.col("root").alias("lang"),
        F.col("rank_no").cast("long").alias("rank"),
        *("phrase", "a", "l", "r", "n", "score"),
    )


def score_phrases(counts: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Return `(root, phrase, a, l, r, score)` for the multi-word phrases in materialized `counts`.

    Each split of a phrase into parts with frequencies `l` and `r` is scored exactly as
    `floor(1000000 * a**2 / (l * r))`. The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped as subsumed if a single longer phrase accounts for at least
    `subsumption_percent` percent of its occurrences.
    """
    words = F.split("phrase", " ")
    splits = counts.filter(F.col("phrase").contains(" ")).select(
        "*",
        F.size(words).alias("n_words"),
        F.explode(F.sequence(F.lit(1), F.size(words) - 1)),
    )
    splits = splits.selectExpr(
        "root",
        "substring_index(phrase, ' ', col) AS head",
        "substring_index(phrase, ' ', col - n_words) AS tail",
        "freq AS a",
    )
    # The lookup is large (one row per phrase), and common words skew the join keys.
    freq_lookup = Lookup(counts, is_small=False)
    split_counts = freq_lookup.named("root", "head", "l").join(splits, ["root", "head"])
    split_counts = freq_lookup.named("root", "tail", "r").join(
        split_counts, ["root", "tail"], keys_like=splits
    )
    split_counts = materialize(split_counts, "phrase-cuts")

    def keep_if_subsumed(part_col: str, count_col: str) -> Column:
        is_subsumed = 100 * _widen_count("a") >= subsumption_percent * _widen_count(
            count_col
        )
        return F.when(F.col(part_col).contains(" ") & is_subsumed, F.col(part_col))

    subsumed_parts = F.array_compact(
        F.array(keep_if_subsumed("head", "l"), keep_if_subsumed("tail", "r"))
    )
    subsumed_phrases = split_counts.select(
        "root", F.explode(subsumed_parts).alias("phrase")
    )
    score = F.call_function(
        "div",
        SCORE_SCALE * _widen_count("a") * _widen_count("a"),
        _widen_count("l") * _widen_count("r"),
    )
    split = F.struct(
        score.alias("score"), F.octet_length("head").alias("place"), "a", "l", "r"
    )
    return (
        split_counts.groupBy("root", F.concat_ws(" ", "head", "tail").alias("phrase"))
        .agg(F.min(split).alias("cut"))
        .join(subsumed_phrases, ["root", "phrase"], "left_anti")
        .select("root", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal, as scaled products overflow 64 bits at a few million occurrences."""
    return F.col(count_col).cast("decimal(38,0)")
