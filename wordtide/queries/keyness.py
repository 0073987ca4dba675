"""Keyness queries that identify the distinctive words and phrases in a set of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import count
from wordtide.operators.keyness import find_distinctive_words, get_top_changes
from wordtide.queries.periodicals import load_counts_corpus, load_text_corpus

_PERIODS = {
    "limits": {"year": {"$gte": 1900}},
    "compare_limits": {"year": {"$lt": 1900}},
}


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for every word within each genre."""
    return count(
        load_counts_corpus(spark, data_dir),
        groups=["genre", "*unigram"],
        measures=["WordCount", "TextCount", "TFIDF"],
        collation="lowercase",
    )


def dunning_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's Dunning log-likelihood for fiction (positive) versus news (negative)."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits={"genre": "fiction"},
        compare_limits={"genre": "news"},
        groups="unigram",
        measures=["WordCount", "TotalWords", "Dunning"],
        collation="lowercase",
    )


def dunning_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Dunning scores on document frequency; positive means a higher share from 1900 on."""
    return count(
        load_counts_corpus(spark, data_dir),
        **_PERIODS,
        groups="unigram",
        measures=["TextCount", "TotalTexts", "DunningTexts"],
        collation="lowercase",
    )


def cooccurring_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word frequencies in documents containing "fever" against the whole corpus."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits={"*hasword": "fever"},
        groups="unigram",
        measures=[
            "WordCount",
            "TextCount",
            "TotalWords",
            "TotalTexts",
            "TextPercent",
            "Dunning",
        ],
        collation="lowercase",
    )


def distinctive_words_by_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's top 10 words by Dunning score against all other documents."""
    ranked = find_distinctive_words(
        load_counts_corpus(spark, data_dir), "publication", 10, "lowercase"
    )
    return ranked.select(
        "publication", "unigram", "rank_no", "word_count", "total_words", "dunning"
    )


def phrase_change_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 rising and top 100 falling bigrams from 1900 on, by Dunning score."""
    bigram_cols = ["bigram1", "bigram2"]
    scores = count(
        load_text_corpus(spark, data_dir),
        **_PERIODS,
        groups=bigram_cols,
        measures=["WordCount", "TotalWords", "Dunning"],
        collation="lowercase",
    )
    ranked = get_top_changes(scores, bigram_cols, k=100)
    return ranked.select(
        *bigram_cols, "direction", "rank_no", "word_count", "total_words", "dunning"
    )
