"""Collation keys: two spellings match when their keys are equal."""

from __future__ import annotations

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.stemming import porter_stem

# Accented letters folded by insensitive matching, and their unaccented equivalents.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def fold_case_and_accents(word: Column | str) -> Column:
    """Lowercase the word and remove common Latin accents."""
    lower = F.lower(word)
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, lower).otherwise(F.translate(lower, ACCENTED, UNACCENTED))


def strip_accents(word: Column | str) -> Column:
    """Lowercase and decompose the word, drop combining marks U+0300 to U+036F, and map ς to σ.

    Letters with no decomposition, such as `ø`, `ł` and `ß`, stay distinct, as do the vowel signs
    of other scripts. Spark's accent-insensitive collations would merge those too, and expose no
    key that can be stored, so Spark's bundled ICU library is used only for the decomposition.
    """
    lower = F.lower(word)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(normalizer, F.lit("decompose"), lower, F.lit(False))
    unaccented = F.translate(
        F.regexp_replace(decomposed, r"[\u0300-\u036F]", ""), "ς", "σ"
    )
    return F.when(F.length(word) != F.octet_length(word), unaccented).otherwise(lower)


def stem(word: Column | str) -> Column:
    """Return the Porter stem, ignoring case and `'s`.

    Words with characters outside a-z are only case- and accent-folded.
    """
    normalized = F.replace(F.lower(word), F.lit("'s"))
    return (
        F.when(normalized.rlike(r"^[a-z]{3,}\z"), porter_stem(normalized))
        .when(normalized.rlike(r"^[a-z]{1,2}\z"), normalized)
        .otherwise(fold_case_and_accents(word))
    )


def may_have_stem(word: Column | str, stems: Iterable[str]) -> Column:
    """Build a cheap prefix filter, with no false negatives, to avoid stemming every word.

    A stem is a prefix of its word, except for its last letter, or last two if it ends in "ble".
    """
    normalized_stems = [key.replace("'s", "") for key in stems]
    prefixes = [
        key[:1] + key[1 : -2 if key.endswith("ble") else -1] for key in normalized_stems
    ]
    length = min(map(len, prefixes), default=0)
    prefix = F.substring(F.replace(F.lower(word), F.lit("'s")), 1, length)
    return F.translate(prefix, ACCENTED, UNACCENTED).isin(
        sorted({p[:length] for p in prefixes})
    )


class Collation(Enum):
    """How search terms are compared with the words of a corpus."""

    EXACT = "Case_Sensitive"
    LOWERCASE = "lowercase"
    INSENSITIVE = "Case_Insensitive"
    STEM = "stem"
    ANY_ACCENT = "any_accent"

    @classmethod
    def _missing_(cls, value: object) -> Collation | None:
        aliases = {
            "casesens": cls.EXACT,
            "case_insensitive": cls.INSENSITIVE,
            "All_Words_with_Same_Stem": cls.STEM,
        }
        return aliases.get(value) if isinstance(value, str) else None

    def key(self, word: Column) -> Column:
        """Return the collation key of `word`."""
        if self is Collation.EXACT:
            return word
        if self is Collation.LOWERCASE:
            return F.lower(word)
        if self is Collation.ANY_ACCENT:
            return strip_accents(word)
        return (
            fold_case_and_accents(word) if self is Collation.INSENSITIVE else stem(word)
        )

    @property
    def column(self) -> str:
        """The vocabulary column that stores this key."""
        return {
            Collation.EXACT: "word",
            Collation.LOWERCASE: "word_lower",
            Collation.INSENSITIVE: "word_fold",
            Collation.STEM: "stem",
            Collation.ANY_ACCENT: "word_bare",
        }[self]
