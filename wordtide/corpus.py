"""The corpus data model: a document catalog and its count tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators.lengths import add_lengths
from wordtide.operators.ngrams import explode_word_pairs
from wordtide.sources.counts import get_bigram_counts, get_unigram_counts
from wordtide.store import Store


@dataclass(frozen=True, eq=False)
class Corpus:
    """The lazily evaluated DataFrames that requests query, with `key` as their join key.

    Attributes:
        catalog: One row per document with its fields. If it has `nwords`, requests that do not
            reference a word skip the count tables.
        unigrams: `(key, word, freq)`. As in every count table, duplicate rows are summed.
        bigrams: `(key, word1, word2, freq)`; rows with a null `word2` are not bigrams.
        topic_words: `(key, word, topic, freq)`.
        topics: `(key, topic, freq)`; if absent, `topic_words` is aggregated instead.
        vocabulary: `(word_id, word)`, for count tables that store `word_id`, `word1_id` and
            `word2_id` in place of words.
        categories: Lookup tables for the dictionary-encoded `<field>__id` fields.
        n_buckets: Number of buckets, if the stored catalog is bucketed by `key`.
        words_of: Prunes the named count tables, where supported, to a given set of stored
            documents to reduce the data scanned. The result may include other documents.
    """

    catalog: DataFrame
    unigrams: DataFrame | None = None
    bigrams: DataFrame | None = None
    topic_words: DataFrame | None = None
    topics: DataFrame | None = None
    vocabulary: DataFrame | None = None
    categories: DataFrame | None = None
    key: str = "filename"
    n_buckets: int | None = None
    words_of: Callable[[DataFrame, Collection[str]], dict[str, DataFrame]] | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Corpus:
        """Open the corpus stored in `folder` at its latest commit."""
        return cls.from_store(Store(spark, folder))

    @classmethod
    def from_store(cls, store: Store) -> Corpus:
        """Load the corpus from an open store."""
        optional_tables = (
            "unigrams",
            "bigrams",
            "topic_words",
            "topics",
            "vocabulary",
            "categories",
        )
        tables = {name: store.get(name) for name in optional_tables}
        tables["words_of"] = partial(placement.words_of, store.snapshot())
        return cls(
            read_current_catalog(store),
            key="doc_id",
            n_buckets=_get_bucket_count(store),
            **tables,
        )

    @classmethod
    def from_texts(
        cls,
        documents: DataFrame,
        texts: DataFrame,
        key: str = "filename",
        pattern: str = TOKEN_PATTERN,
    ) -> Corpus:
        """Create a corpus from `(key, text)` rows, which are re-tokenized for each request.

        For multiple requests, pass persisted `wordtide.operators.ngrams.tokenized` rows instead.
        """
        pairs = explode_word_pairs(texts, [key], pattern)
        return cls(documents, unigrams=pairs, bigrams=pairs, key=key)

    @classmethod
    def from_feature_counts(cls, documents: DataFrame, features: DataFrame) -> Corpus:
        """Create a corpus from precomputed `(filename, ngram, freq)` rows."""
        return cls(
            documents,
            unigrams=get_unigram_counts(features),
            bigrams=get_bigram_counts(features),
        )

    @classmethod
    def from_topic_counts(
        cls,
        documents: DataFrame,
        topic_words: DataFrame,
        vocabulary: DataFrame | None = None,
    ) -> Corpus:
        """Create a corpus from a topic model's `(doc_id, word_id, topic, freq)` rows."""
        counts = topic_words.filter(F.col("freq") > 0)
        return cls(
            documents, counts, topic_words=counts, vocabulary=vocabulary, key="doc_id"
        )

    @property
    def arrival_order(self) -> str:
        """The catalog column that breaks ties between documents."""
        return "line_no" if "line_no" in self.catalog.columns else self.key


def read_current_catalog(store: Store) -> DataFrame:
    """Read the stored catalog, updating document lengths with data streamed since it was written.

    Streaming jobs record documents in `arrivals` to avoid rewriting the catalog on every batch.
    More rows can always arrive, so streamed data never marks a document as `completed`.
    """
    catalog = store.read_for_joins("catalog")
    if "arrivals" not in store:
        return catalog
    return add_lengths(
        catalog, store.read("arrivals"), n_buckets=_get_bucket_count(store)
    )


def _get_bucket_count(store: Store) -> int | None:
    return (buckets := store.buckets("catalog")) and buckets.number
