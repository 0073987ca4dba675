"""Word and phrase searches, and full n-gram frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.functions.collation import Collation
from wordtide.operators.counting import (
    count,
    count_named_series,
    count_terms_by_collation,
)
from wordtide.operators.distribution import union_named
from wordtide.operators.ngrams import tokenized
from wordtide.queries.periodicals import (
    load_counts_corpus,
    documents,
    table,
    load_text_corpus,
)
from wordtide.session import materialize

HIT_MEASURES = ["WordCount", "TextCount"]


def filter_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count "war" or "peace" by year and genre. Duplicate and unknown terms have no effect."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits={"word": ["war", "peace", "War", "zzqx"]},
        groups=["year", "genre"],
        measures=HIT_MEASURES,
        collation="lowercase",
    )


def filter_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined yearly frequency of "railway station" and "iron bridge"."""
    return count(
        load_text_corpus(spark, data_dir),
        limits={"word": ["railway station", "Iron Bridge"]},
        groups="year",
        measures=[*HIT_MEASURES, "WordsPerMillion"],
        collation="lowercase",
    )


def filter_gram_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that follow "public" and those that precede "railway"."""
    limits_by_side = {
        "after_public": {"word1": "public"},
        "before_railway": {"word2": "railway"},
    }
    bigram_counts = count_named_series(
        load_text_corpus(spark, data_dir),
        "side",
        limits_by_side,
        groups=["bigram1", "bigram2"],
        measures=HIT_MEASURES,
        collation="lowercase",
    )
    is_after_public = F.col("side") == "after_public"
    neighbour = F.when(is_after_public, F.col("bigram2")).otherwise(F.col("bigram1"))
    return bigram_counts.select(
        "side", neighbour.alias("neighbour"), "word_count", "text_count"
    )


def match_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count "Café" by genre with exact, lowercase and accent-insensitive collations."""
    collations = [Collation.EXACT, Collation.LOWERCASE, Collation.INSENSITIVE]
    counts = count_terms_by_collation(
        load_counts_corpus(spark, data_dir), ["Café"], ["genre"], collations
    )
    return counts.drop("term", "n_spellings")


def match_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three terms by genre, using stemming to match their inflected forms."""
    terms = ["connected", "Trading", "wars"]
    counts = count_terms_by_collation(
        load_counts_corpus(spark, data_dir), terms, ["genre"], [Collation.STEM]
    )
    return counts.drop("words_collation")


def docs_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of "telegraph" in documents containing "harbor" and "the railway"."""
    return count(
        load_text_corpus(spark, data_dir),
        limits={"hasword": ["harbor", "the railway"], "word": "telegraph"},
        groups="genre",
        measures=[*HIT_MEASURES, "TotalWords", "TotalTexts", "WordsPerMillion"],
        collation="lowercase",
    )


def group_by_unigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all unigrams in fiction and poetry, by language."""
    corpus = load_counts_corpus(spark, data_dir)
    limits = {"genre": ["fiction", "poetry"]}
    return count(
        corpus, limits=limits, groups=["lang", "unigram"], measures=HIT_MEASURES
    )


def group_by_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams grouped by both words, by the first word and by the second word."""
    tokens = materialize(tokenized(table(spark, data_dir, "texts")), "tokens")
    corpus = Corpus.from_texts(documents(spark, data_dir), tokens)
    grouping_sets = {
        "both": ["bigram1", "bigram2"],
        "first": ["bigram1"],
        "second": ["bigram2"],
    }
    counts_by_grouping = {
        name: count(corpus, groups=groups, measures=HIT_MEASURES, collation="lowercase")
        for name, groups in grouping_sets.items()
    }
    return union_named("grouped_by", counts_by_grouping)
