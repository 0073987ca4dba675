"""Word and n-gram counts from `(filename, text)` rows. N-grams never span rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.tokens import (
    TOKEN_PATTERN,
    ngrams,
    tokenize,
    pair_with_next_token,
)
from wordtide.operators.distribution import repartition_for_aggregation, union_all
from wordtide.operators.lookup import Lookup
from wordtide.session import materialize

# Target bytes of text per task, summed over all n-gram sizes.
GRAM_BYTES_PER_TASK = 4 * 2**20


def tokenized(
    texts: DataFrame, keys: Sequence[str] = ("filename",), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return `(*keys, tokens)` per text, reusing `tokens` if there is no `text` column.

    Materializing the result needs no shuffle, and lets `words` and `explode_word_pairs` share one
    tokenization pass.
    """
    return texts.select(*keys, _tokens(texts, pattern).alias("tokens"))


def words(
    texts: DataFrame, keys: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Explode texts into one `(*keys, word, freq)` row per token, with a `freq` of 1."""
    word = F.explode(_tokens(texts, pattern)).alias("word")
    return texts.select(*keys, word, F.lit(1).cast("bigint").alias("freq"))


def explode_word_pairs(
    texts: DataFrame, keys: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return one `(*keys, word1, word2, freq)` row per token and its successor, with a `freq` of 1.

    A text's last token has a null `word2`, so one pass serves both unigram and bigram counts.
    """
    pairs = F.inline(pair_with_next_token("tokens"))
    freq = F.lit(1).cast("bigint").alias("freq")
    return tokenized(texts, keys, pattern).select(*keys, pairs, freq)


def sum_frequencies(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `freq` by `keys`."""
    return counts.groupBy(*keys).agg(F.sum("freq").alias("freq"))


def sum_sparse_frequencies(counts: DataFrame, *keys: str) -> DataFrame:
    """Run `sum_frequencies` in bounded memory for high-cardinality keys like document and word."""
    return sum_frequencies(
        repartition_for_aggregation(counts.select(*keys, "freq"), *keys), *keys
    )


def word_frequencies(texts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Return `(word, freq)` aggregated over all texts."""
    return sum_frequencies(words(texts, pattern=pattern), "word")


def word_dispersion(texts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Return `(word, freq, n_files)`: each word's total frequency and document frequency."""
    per_file = sum_frequencies(words(texts, ["filename"], pattern), "filename", "word")
    return per_file.groupBy("word").agg(
        F.sum("freq").alias("freq"), F.count("filename").alias("n_files")
    )


def unigram_counts(texts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Return `(filename, word, freq)`, summed across the rows of each non-empty filename."""
    valid = texts.filter(F.col("filename") != "")
    return sum_frequencies(words(valid, ["filename"], pattern), "filename", "word")


def ngram_counts(
    texts: DataFrame, sizes: Sequence[int], pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Return `(filename, gram_size, ngram, freq)`, with each n-gram's words joined by spaces.

    N-grams are many times larger than their source text, so texts are repartitioned by filename
    and aggregated within each partition. Only a filename with too much text for one task is split
    across several, whose partial counts are then shuffled.
    """
    sizes = sorted(set(sizes))
    valid = texts.filter(F.col("filename") != "")
    task_bytes = GRAM_BYTES_PER_TASK / len(sizes)
    lengths = valid.groupBy("filename").agg(
        F.sum(F.octet_length("text")).alias("n_bytes")
    )
    lengths = materialize(lengths, "text-lengths")
    n_bytes = lengths.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / task_bytes),
    )
    oversized = Lookup.of(
        lengths.filter(F.col("n_bytes") > task_bytes).select("filename")
    )
    subsets = [
        oversized.join(valid, "filename", "left_anti").repartition(n_tasks, "filename")
    ]
    if not oversized.table.isEmpty():
        subsets.append(
            oversized.join(valid, "filename", "left_semi").repartition(n_tasks)
        )
    return union_all(_count_ngrams(subset, sizes, pattern) for subset in subsets)


def _count_ngrams(texts: DataFrame, sizes: Sequence[int], pattern: str) -> DataFrame:
    # Pad the tokens so that every shorter n-gram is a prefix of an n-gram of the largest size.
    padding = F.array_repeat(F.lit(None).cast("string"), sizes[-1] - sizes[0])
    tokens = texts.select(
        "filename", F.concat(tokenize("text", pattern), padding).alias("tokens")
    )
    windows = tokens.select("filename", F.inline(ngrams("tokens", sizes[-1])))
    exprs = []
    for size in sizes:
        ngram = F.concat_ws(
            " ", *[f"word{position}" for position in range(1, size + 1)]
        )
        exprs += [F.lit(size), F.when(F.isnotnull(f"word{size}"), ngram)]
    stacked = windows.select(
        "filename", F.stack(F.lit(len(sizes)), *exprs).alias("gram_size", "ngram")
    )
    complete = stacked.filter(F.isnotnull("ngram"))
    return complete.groupBy("filename", "gram_size", "ngram").agg(
        F.count("*").alias("freq")
    )


def _tokens(texts: DataFrame, pattern: str) -> Column:
    return tokenize("text", pattern) if "text" in texts.columns else F.col("tokens")
