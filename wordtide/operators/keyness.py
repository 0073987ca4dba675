"""Keyness reports that rank distinctive words by log-likelihood."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.functions.collation import Collation
from wordtide.functions.measures import (
    ZERO_PSEUDOCOUNT,
    log_likelihood,
    smooth_zero_count,
)
from wordtide.operators.counting import count
from wordtide.operators.distribution import with_totals
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranking import top_rows_per_group
from wordtide.session import materialize


def find_distinctive_words(
    corpus: Corpus,
    field: str,
    k: int = 10,
    collation: Collation | str = Collation.INSENSITIVE,
) -> DataFrame:
    """Return the `k` most overrepresented words for each value of a single-valued field.

    Scores match those of one `Dunning` request per value, with `word_count` occurrences inside the
    group and `total_words` outside it. Pseudocounts for absent words are added to the set sizes
    arithmetically, which avoids a cross join of all values and words.
    """
    counts = count(
        corpus, groups=[field, "unigram"], measures="WordCount", collation=collation
    )
    counts = materialize(counts, "words-by-value")
    # `sole_user` is the only field value the word occurs with, or null if there are several.
    per_word = counts.groupBy("unigram").agg(
        F.sum("word_count").alias("overall"),
        F.when(F.count("*") == 1, F.any_value(field)).alias("sole_user"),
    )
    per_word = materialize(per_word, "words-overall")
    sizes = materialize(_compute_set_sizes(counts, per_word, field), "set-sizes")
    joined = join_lookup(
        join_lookup(counts, sizes, field), per_word.drop("sole_user"), "unigram"
    )
    joined = joined.withColumn("total_words", F.col("overall") - F.col("word_count"))
    score = log_likelihood(
        F.col("word_count"),
        smooth_zero_count(F.col("total_words")),
        F.col("size_inside"),
        F.col("size_outside"),
    )
    scored = joined.select(
        field, "unigram", "word_count", "total_words", score.alias("dunning")
    )
    overrepresented = scored.filter(F.col("dunning") > 0)
    return top_rows_per_group(
        overrepresented, [field], [F.desc("dunning"), "unigram"], k
    )


def get_top_changes(scores: DataFrame, keys: Sequence[str], k: int = 100) -> DataFrame:
    """Return the top `k` `rising` and top `k` `falling` rows by absolute `dunning` score."""
    score = F.col("dunning")
    direction = F.when(score > 0, "rising").otherwise("falling")
    changed = scores.filter(score != 0).withColumn("direction", direction)
    return top_rows_per_group(changed, ["direction"], [F.abs(score).desc(), *keys], k)


def _compute_set_sizes(counts: DataFrame, per_word: DataFrame, field: str) -> DataFrame:
    """Sum word counts inside and outside each group, replacing zeros with `ZERO_PSEUDOCOUNT`."""
    per_group = counts.groupBy(field).agg(
        F.sum("word_count").alias("words"), F.count("*").alias("types")
    )
    exclusive = per_word.groupBy(F.col("sole_user").alias(field)).agg(
        F.count("*").alias("only")
    )
    totals = per_word.agg(
        F.sum("overall").alias("all_words"), F.count("*").alias("all_types")
    )
    smoothing_inside = (F.col("all_types") - F.col("types")) * ZERO_PSEUDOCOUNT
    smoothing_outside = F.coalesce("only", F.lit(0)) * ZERO_PSEUDOCOUNT
    return with_totals(per_group.join(exclusive, field, "left"), totals).select(
        field,
        (F.col("words") + smoothing_inside).alias("size_inside"),
        (F.col("all_words") - F.col("words") + smoothing_outside).alias("size_outside"),
    )
