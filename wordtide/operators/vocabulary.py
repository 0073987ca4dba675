"""Build `(word_id, word, freq)` vocabulary tables and their match key columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.collation import Collation
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranking import with_row_numbers
from wordtide.session import materialize

DEFAULT_SIZE = 1_000_000


def assign_word_ids(
    frequencies: DataFrame, max_size: int | None = None, after: int = 0
) -> DataFrame:
    """Assign ids to `(word, freq)` rows by descending frequency, keeping at most `max_size`.

    Ties are broken by word in descending order.
    """
    numbered = with_row_numbers(
        frequencies, [F.desc("freq"), F.desc("word")], "word_id", after
    )
    if max_size is not None:
        numbered = numbered.filter(F.col("word_id") <= after + max_size)
    return numbered.select("word_id", "word", "freq")


def extend_vocabulary(
    vocabulary: DataFrame, frequencies: DataFrame, max_size: int | None = DEFAULT_SIZE
) -> DataFrame:
    """Add the most frequent new words until the vocabulary reaches `max_size` (None for no limit).

    Existing ids are preserved and new ids start above the current maximum, so stored counts stay
    valid. In the result, `freq` comes only from `frequencies`, and `is_new` flags the added words.
    """
    frequencies = materialize(frequencies, "word-frequencies")
    size, max_id = vocabulary.agg(F.count("*"), F.max("word_id")).first()
    existing_words = vocabulary.select("word_id", "word").join(
        frequencies, "word", "left"
    )
    unknown_words = frequencies.join(vocabulary, "word", "left_anti")
    remaining_capacity = None if max_size is None else max(max_size - size, 0)
    new_words = assign_word_ids(unknown_words, remaining_capacity, after=max_id or 0)
    return new_words.withColumn("is_new", F.lit(True)).unionByName(
        existing_words.fillna(0, ["freq"]).withColumn("is_new", F.lit(False))
    )


def with_match_keys(
    vocabulary: DataFrame, collations: Iterable[Collation] = Collation
) -> DataFrame:
    """Add the match key column for each collation if it is missing."""
    missing = [
        collation
        for collation in collations
        if collation.column not in vocabulary.columns
    ]
    return vocabulary.select(
        "*", *[c.key(F.col("word")).alias(c.column) for c in missing]
    )


def filter_searchable_words(
    vocabulary: DataFrame, max_length: int = 30, max_word_id: int = 1_500_000
) -> DataFrame:
    """Return the searchable words with their lowercase and folded match keys.

    Very long and very rare tokens are excluded because they are almost always OCR noise.
    """
    words = vocabulary.filter(
        (F.length("word") <= max_length) & (F.col("word_id") <= max_word_id)
    )
    return with_match_keys(words, [Collation.LOWERCASE, Collation.INSENSITIVE])


def with_family_sizes(stemmed: DataFrame) -> DataFrame:
    """Add `family_size`, the number of words that share the word's `stem`."""
    stem_counts = stemmed.groupBy("stem").agg(F.count("*").alias("family_size"))
    return join_lookup(stemmed, stem_counts, "stem")


def vocabulary_coverage(
    counts: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    """Sum `(key, word, freq)` counts per document: total `n_tokens` and in-vocabulary `nwords`."""
    return (
        join_lookup(counts, vocabulary.select("word", "word_id"), "word", "left")
        .groupBy(key)
        .agg(
            F.sum("freq").alias("n_tokens"),
            F.sum(F.nvl2("word_id", "freq", F.lit(0))).alias("nwords"),
        )
    )
