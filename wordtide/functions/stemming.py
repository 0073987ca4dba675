"""The Porter stemmer as a Spark expression.

Implements the rules in M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980,
without later amendments. During stemming, a `y` that acts as a consonant is marked as `Y`, so each
of the paper's conditions can be written as a plain regular expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = Callable[[Column], Column]

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SYLLABLE = f"{_VOWEL}++{_CONSONANT}"

# The paper's conditions, each matching a whole stem.
_HAS_VOWEL = f"^{_CONSONANT}*+{_VOWEL}.*"
_MEASURE_ABOVE_0 = f"^{_CONSONANT}*+{_SYLLABLE}.*"
_MEASURE_ABOVE_1 = f"^{_CONSONANT}*+{_SYLLABLE}{_CONSONANT}*+{_SYLLABLE}.*"
_ONE_SHORT_SYLLABLE = f"^{_CONSONANT}++{_VOWEL}[^aeiouywxY]"

# The suffix rules for steps 2 to 4, as "suffix:replacement".
_STEP_2 = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e "
    "ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous "
    "aliti:al iviti:ive biliti:ble"
)
_STEP_3 = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
_STEP_4 = (
    "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: "
    "ive: ize:"
)


def _mark_consonant_y(word: Column) -> Column:
    """Mark consonant `y` as `Y`: at the start, after a vowel, and alternately in a run of `y`s."""
    return F.regexp_replace(F.regexp_replace(word, "(^|[aeiou])y", "$1Y"), "yy", "yY")


def _strip_plural(word: Column) -> Column:
    return F.regexp_replace(word, "(?<=ss|i)es$|(?<!s)s$", "")


def _strip_participle(word: Column) -> Column:
    stem = F.regexp_replace(word, "(?:ed|ing)$", "")
    return (
        F.when(
            word.endswith("eed"),
            F.regexp_replace(word, f"({_MEASURE_ABOVE_0}ee)d$", "$1"),
        )
        .when(~word.rlike(f"{_HAS_VOWEL}(?:ed|ing)$"), word)
        .when(
            stem.rlike(f"(?:at|bl|iz|{_ONE_SHORT_SYLLABLE})$"),
            F.concat(stem, F.lit("e")),
        )
        .otherwise(F.regexp_replace(stem, r"([^aeiouylsz])\1$", "$1"))
    )


def _final_y_to_i(word: Column) -> Column:
    return F.regexp_replace(word, f"({_HAS_VOWEL})[yY]$", "$1i")


def _replace_longest_suffix(rules: str, condition: str) -> Step:
    """Build a step that replaces the longest matching suffix.

    If the stem fails `condition`, the word is unchanged; shorter suffixes are not tried.
    """
    suffixes = [rule.split(":")[0] for rule in rules.split()]
    alternatives = "|".join(
        "(?<=[st])ion" if suffix == "ion" else suffix for suffix in suffixes
    )
    pattern = f"(?:{alternatives})$"

    def replace_suffix(word: Column) -> Column:
        stem = F.regexp_replace(word, pattern, "")
        replacement = F.str_to_map(F.lit(rules), F.lit(" "))[
            F.regexp_extract(word, pattern, 0)
        ]
        should_replace = word.rlike(pattern) & stem.rlike(condition)
        return F.when(should_replace, F.concat(stem, replacement)).otherwise(word)

    return replace_suffix


def _strip_final_e_and_double_l(word: Column) -> Column:
    silent_e = f"^(?!{_ONE_SHORT_SYLLABLE}e$)({_MEASURE_ABOVE_0})e$"
    double_l = f"({_MEASURE_ABOVE_1})(?<=l)l$"
    return F.regexp_replace(F.regexp_replace(word, silent_e, "$1"), double_l, "$1")


_STEPS: tuple[Step, ...] = (
    _strip_participle,
    _final_y_to_i,
    _replace_longest_suffix(_STEP_2, _MEASURE_ABOVE_0),
    _replace_longest_suffix(_STEP_3, _MEASURE_ABOVE_0),
    _replace_longest_suffix(_STEP_4, _MEASURE_ABOVE_1),
)


def porter_stem(word: Column) -> Column:
    """Return the Porter stem of a word containing only the letters a-z."""
    # Most steps reference their input several times. Wrapping it in a one-element array keeps the
    # expression size linear in the number of steps, even when the optimizer inlines it.
    wrapped = F.array(_strip_plural(_mark_consonant_y(word)))
    for step in _STEPS:
        wrapped = F.transform(wrapped, step)
    return F.lower(_strip_final_e_and_double_l(wrapped[0]))
