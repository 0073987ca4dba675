"""Dictionary encoding and decoding of filenames and words as integer ids.

Encoded counts are `(doc_id, word_id, freq)` for unigrams and `(doc_id, word1_id, word2_id, freq)`
for bigrams. A registry is any table with one `(doc_id, filename)` row per document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.logic import any_of
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators.distribution import summing_tasks, union_all
from wordtide.operators.lookup import Lookup
from wordtide.operators.ngrams import (
    sum_sparse_frequencies,
    tokenized,
    explode_word_pairs,
    words,
)
from wordtide.session import materialize
from wordtide.store import Store


class WordCodec:
    """Encodes words as ids and decodes them using a single vocabulary.

    A vocabulary of typical size is broadcast, so tokens are encoded before any shuffle. If
    `summed` is false, encoded rows may have duplicate keys and the caller must aggregate them.
    """

    def __init__(
        self, vocabulary: DataFrame, pattern: str = TOKEN_PATTERN, summed: bool = True
    ) -> None:
        self._vocabulary = Lookup.of(vocabulary.select("word", "word_id"))
        self._pattern, self._summed = pattern, summed

    def encode_texts(
        self, texts: DataFrame, doc_lookup: Lookup, include_bigrams: bool = True
    ) -> dict[str, DataFrame]:
        """Tokenize `(filename, text)` rows once and encode them with `encode_tokens`."""
        return self.encode_tokens(
            self.tokenize(texts, doc_lookup), doc_lookup, include_bigrams
        )

    def tokenize(self, texts: DataFrame, doc_lookup: Lookup) -> DataFrame:
        """Return materialized `(filename, tokens)` rows for at least the texts in `doc_lookup`."""
        selected = (
            doc_lookup.join(texts, "filename", "left_semi")
            if doc_lookup.is_small
            else texts
        )
        return materialize(tokenized(selected, pattern=self._pattern), "tokens")

    def encode_tokens(
        self, tokens: DataFrame, doc_lookup: Lookup, include_bigrams: bool = True
    ) -> dict[str, DataFrame]:
        """Encode materialized `(filename, tokens)` rows as `unigrams` and, optionally, `bigrams`.

        `doc_lookup` comes from `doc_id_lookup`. Pairs are formed before out-of-vocabulary words
        are dropped, so the neighbours of such a word do not become a bigram. A registry too large
        to broadcast is joined once, before the tokens are exploded, with a task count based on
        the size of `tokens`.
        """
        joined = doc_lookup.join(tokens, "filename", n_tasks=summing_tasks(tokens))
        if not doc_lookup.is_small:
            joined = materialize(joined.select("doc_id", "tokens"), "registered-tokens")
        tables = {"unigrams": self.encode_unigrams(words(joined, ["doc_id"]))}
        if include_bigrams:
            tables["bigrams"] = self.encode_bigrams(
                explode_word_pairs(joined, ["doc_id"])
            )
        return tables

    def encode_unigrams(self, counts: DataFrame, key: str = "doc_id") -> DataFrame:
        """Encode and aggregate `(key, word, freq)` rows, dropping out-of-vocabulary words."""
        return self._counts(self._vocabulary.join(counts, "word"), key, "word_id")

    def encode_bigrams(self, counts: DataFrame, key: str = "doc_id") -> DataFrame:
        """Encode and aggregate `(key, word1, word2, freq)` rows whose words are both known."""
        encoded = counts
        for name in ("word1", "word2"):
            encoded = self._lookup(name).join(encoded, name, keys_like=counts)
        return self._counts(encoded, key, "word1_id", "word2_id")

    def with_word_ids(self, df: DataFrame, word_col: str) -> DataFrame:
        """Add the `word_id` for `word_col`, or null for an out-of-vocabulary word."""
        return self._vocabulary.named(word_col, "word_id").join(df, word_col, "left")

    def decode(self, counts: DataFrame) -> DataFrame:
        """Replace each word id with its word, dropping rows with unknown ids."""
        return self._with_words(counts, "inner").drop(*word_id_columns(counts))

    def check(self, counts: DataFrame, registry: DataFrame) -> DataFrame:
        """Validate encoded counts, adding a rejection `reason` that is null for valid rows."""
        doc_lookup = doc_id_lookup(registry)
        joined = doc_lookup.join(
            self._with_words(counts, "left"), "doc_id", "left", counts
        )
        has_unknown_word = any_of(
            F.isnull(name.removesuffix("_id")) for name in word_id_columns(counts)
        )
        reason = (
            F.when(F.coalesce("freq", F.lit(0)) < 1, "bad_count")
            .when(F.isnull("filename"), "unknown_document")
            .when(has_unknown_word, "unknown_word")
        )
        return joined.select(*counts.columns, reason.alias("reason"))

    def _counts(self, df: DataFrame, *keys: str) -> DataFrame:
        return (
            sum_sparse_frequencies(df, *keys)
            if self._summed
            else df.select(*keys, "freq")
        )

    def _with_words(self, counts: DataFrame, how: str) -> DataFrame:
        decoded = counts
        for name in word_id_columns(counts):
            decoded = self._lookup(name.removesuffix("_id")).join(
                decoded, name, how, counts
            )
        return decoded

    def _lookup(self, name: str) -> Lookup:
        return self._vocabulary.named(name, f"{name}_id")


def word_id_columns(counts: DataFrame) -> list[str]:
    """Return the word id columns of an encoded table, ordered by word position."""
    return [
        name for name in ("word_id", "word1_id", "word2_id") if name in counts.columns
    ]


def doc_id_lookup(registry: DataFrame) -> Lookup:
    """Build a lookup from `filename` to `doc_id`."""
    return Lookup.of(registry.select("filename", "doc_id"))


def with_doc_ids(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `doc_id`, dropping rows whose `filename` is not registered."""
    return doc_id_lookup(registry).join(df, "filename")


def count_by_filename(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return `(filename, n_rows, doc_id)` per filename, with a null `doc_id` if unregistered."""
    row_counts = df.groupBy("filename").agg(F.count("*").alias("n_rows"))
    return row_counts.join(registry.select("filename", "doc_id"), "filename", "left")


def filter_unregistered(row_counts: DataFrame) -> DataFrame:
    """Return `(filename, n_rows)` for unregistered filenames in a `count_by_filename` result."""
    return row_counts.filter(F.isnull("doc_id")).select("filename", "n_rows")


def stack_counts(tables: Mapping[str, DataFrame] | Store) -> DataFrame:
    """Union the counts as `(doc_id, word1_id, word2_id, freq)`; `word2_id` is null for unigrams."""
    unigrams, bigrams = tables.get("unigrams"), tables.get("bigrams")
    if unigrams is not None:
        null_id = F.lit(None).cast("bigint")
        unigrams = unigrams.withColumns(
            {"word1_id": F.col("word_id"), "word2_id": null_id}
        )
    available = [table for table in (unigrams, bigrams) if table is not None]
    return union_all(
        table.select("doc_id", "word1_id", "word2_id", "freq") for table in available
    )


def split_counts(stacked: DataFrame) -> dict[str, DataFrame]:
    """Split the output of `stack_counts` back into `unigrams` and `bigrams`."""
    unigrams = stacked.filter(F.isnull("word2_id")).withColumnRenamed(
        "word1_id", "word_id"
    )
    bigrams = stacked.filter(F.isnotnull("word2_id"))
    return {
        "unigrams": unigrams.select("doc_id", "word_id", "freq"),
        "bigrams": bigrams.select("doc_id", "word1_id", "word2_id", "freq"),
    }


def summarize_documents(stacked: DataFrame) -> DataFrame:
    """Compute per-document statistics from stacked counts. Spark prunes unused columns.

    `nwords` and `nbigrams` are sums. `distinct_words`, `distinct_bigrams` and `top_word_id` (the
    most frequent word, lowest id on ties) assume one row per document and n-gram.
    """
    is_unigram = F.isnull("word2_id")
    rank_key = F.when(is_unigram, F.struct("freq", F.negative("word1_id")))
    return stacked.groupBy("doc_id").agg(
        F.sum(F.nvl2("word2_id", F.lit(0), "freq")).alias("nwords"),
        F.sum(F.nvl2("word2_id", "freq", F.lit(0))).alias("nbigrams"),
        F.count_if(is_unigram).alias("distinct_words"),
        F.count("word2_id").alias("distinct_bigrams"),
        F.max(F.when(is_unigram, F.col("word1_id"))).alias("max_word_id"),
        F.max_by("word1_id", rank_key).alias("top_word_id"),
    )
