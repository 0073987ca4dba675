"""Split text into tokens and n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, marks, decimal digits, letter-like numbers and connectors such as the underscore.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"

# Abbreviations whose trailing period is part of the token.
ABBREVIATIONS = "mr|ms|mrs|dr|prof|rev|rep|sen|st|sr|jr|ft|gen|adm|lt|col|etc"

# Tokenization rules in priority order. At each position, the first matching rule applies.
TOKEN_RULES = "(?i)" + "|".join(
    [
        r"\$?\p{Nd}+\.\p{Nd}+",  # decimal number or price
        rf"[{WORD_CHARACTERS}]+'s",  # possessive
        r"\$?\p{Nd}+",  # integer or price
        rf"(?:{ABBREVIATIONS})\.",  # abbreviation
        r"[a-gjx]#",  # musical sharp
        rf"[^{WORD_CHARACTERS}\p{{Z}}\t\n\r]",  # one punctuation mark or symbol
        rf"[{WORD_CHARACTERS}]+",  # word
    ]
)

# Equivalent to TOKEN_RULES but about three times faster. Spaces, periods, commas and plain words
# make up most text, so a fast path handles them before the individual rules are tried.
TOKEN_PATTERN = rf"(?! )(?:\p{{L}}++(?=[ ,])|[.,]|{TOKEN_RULES})"


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract all matches of the Java regex `pattern`. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def pair_with_next_token(tokens: str) -> Column:
    """Pair each token with the next as a `(word1, word2)` struct. The last `word2` is null."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.arrays_zip(F.col(tokens).alias("word1"), next_tokens.alias("word2"))


def ngrams(tokens: str, size: int) -> Column:
    """Return one `(word1, ..., word<size>)` struct per sliding window of `size` tokens."""
    if size < 1:
        raise ValueError(f"an n-gram has at least one word, not {size}")
    length = F.greatest(F.size(tokens) - (size - 1), F.lit(0))
    shifted = [
        F.slice(tokens, start, length).alias(f"word{start}")
        for start in range(1, size + 1)
    ]
    return F.arrays_zip(*shifted)
