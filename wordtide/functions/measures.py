"""Measures available in count requests.

Each is computed from the four base counts of a result row: `word_count` and `text_count`, the
occurrence and document counts of the search set, and `total_words` and `total_texts`, the same
counts for the comparison set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_COUNT = "word_count"
TEXT_COUNT = "text_count"
TOTAL_WORDS = "total_words"
TOTAL_TEXTS = "total_texts"
BASE_COUNTS = (WORD_COUNT, TEXT_COUNT, TOTAL_WORDS, TOTAL_TEXTS)

# Replaces zero counts in a log-likelihood, so that the logarithm is defined.
ZERO_PSEUDOCOUNT = 0.1


def ratio(numerator: Column, denominator: Column, per: float = 1.0) -> Column:
    """Return `per * numerator / denominator`; 0/0 is 0 and any other division by zero is null."""
    return F.when(numerator == 0, 0.0).otherwise(
        F.try_divide(numerator * per, denominator)
    )


def smooth_zero_count(count: Column) -> Column:
    """Replace a zero count with `ZERO_PSEUDOCOUNT` for use in a log-likelihood."""
    return F.when(count == 0, ZERO_PSEUDOCOUNT).otherwise(count)


def log_likelihood(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Compute Dunning's (1993) G² for counts from two sets, negative if `a` has the lower rate."""
    pooled_rate = F.try_divide(a + b, size_a + size_b)
    score = 2 * (
        a * F.ln(F.try_divide(a, size_a * pooled_rate))
        + b * F.ln(F.try_divide(b, size_b * pooled_rate))
    )
    return F.signum(a * size_b - b * size_a) * F.abs(score)


def _tfidf(
    words: Column, texts: Column, total_words: Column, total_texts: Column
) -> Column:
    weight = ratio(words, total_words) * F.ln(F.try_divide(total_texts, texts))
    return F.when(texts == 0, 0.0).otherwise(weight)


def _dunning(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    return log_likelihood(smooth_zero_count(a), smooth_zero_count(b), size_a, size_b)


@dataclass(frozen=True)
class Measure:
    """A statistic, defined by its name in requests, its result column and its formula.

    `formula` takes the base counts listed in `inputs`. If the aggregate function `set_size` is
    given, `formula` also takes that aggregate of each input over the whole result.
    """

    name: str
    column: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column] = lambda count: count
    set_size: Callable[[Column], Column] | None = None

    @property
    def needs_comparison(self) -> bool:
        """Whether the measure requires the comparison set, which adds its groups to the result."""
        return self.column not in (WORD_COUNT, TEXT_COUNT)


_WORD_COUNT_COLUMNS = (WORD_COUNT, TOTAL_WORDS)
_TEXT_COUNT_COLUMNS = (TEXT_COUNT, TOTAL_TEXTS)

MEASURES = (
    Measure("WordCount", WORD_COUNT, (WORD_COUNT,)),
    Measure("TextCount", TEXT_COUNT, (TEXT_COUNT,)),
    Measure("TotalWords", TOTAL_WORDS, (TOTAL_WORDS,)),
    Measure("TotalTexts", TOTAL_TEXTS, (TOTAL_TEXTS,)),
    Measure("SumWords", "sum_words", _WORD_COUNT_COLUMNS, lambda x, y: x + y),
    Measure("SumTexts", "sum_texts", _TEXT_COUNT_COLUMNS, lambda x, y: x + y),
    Measure(
        "WordsPerMillion",
        "words_per_million",
        _WORD_COUNT_COLUMNS,
        lambda x, y: ratio(x, y, 1e6),
    ),
    Measure("WordsRatio", "words_ratio", _WORD_COUNT_COLUMNS, ratio),
    Measure(
        "TextPercent",
        "text_percent",
        _TEXT_COUNT_COLUMNS,
        lambda x, y: ratio(x, y, 100.0),
    ),
    Measure("TextRatio", "text_ratio", _TEXT_COUNT_COLUMNS, ratio),
    Measure("HitsPerMatch", "hits_per_match", (WORD_COUNT, TEXT_COUNT), ratio),
    Measure("TextLength", "text_length", (TOTAL_WORDS, TOTAL_TEXTS), ratio),
    Measure("TFIDF", "tfidf", BASE_COUNTS, _tfidf),
    Measure("Dunning", "dunning", _WORD_COUNT_COLUMNS, _dunning, F.sum),
    Measure("DunningTexts", "dunning_texts", _TEXT_COUNT_COLUMNS, _dunning, F.max),
)

# Maps measure names sent by older clients to their current names.
LEGACY_ALIASES = {
    "Raw_Counts": "WordCount",
    "Number_of_Books": "TextCount",
    "Occurrences_per_Million_Words": "WordsPerMillion",
    "Percentage_of_Books": "TextPercent",
    "HitsPerBook": "HitsPerMatch",
}


def find_measure(name: str) -> Measure | None:
    """Look up a measure by name, legacy alias or result column."""
    name = LEGACY_ALIASES.get(name, name)
    return next(
        (measure for measure in MEASURES if name in (measure.name, measure.column)),
        None,
    )
