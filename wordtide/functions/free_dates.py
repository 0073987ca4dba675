"""Column expressions for parsing dates that have no declared format.

The time of day is extracted first, then filler words and punctuation are removed. The rest must be
a four-digit year with at most a month and a day, identified by pattern and position. Any other
word makes parsing fail, so a title or shelf mark containing a number is not mistaken for a date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.constants import typed_literal

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Ways to resolve an ambiguous date, where either number before the year could be the month.
DATE_ORDERS = ("month_first", "day_first")

_MONTHS = {"sept": 9} | {
    spelling: number
    for number, name in enumerate(MONTH_NAMES, 1)
    for spelling in (name, name[:3], f"{number}", f"{number:02}")
}

# Words that are ignored because they do not determine the date.
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
_FILLER_WORDS = "tues thur thurs the of on at in day ad anno circa ca c about".split()
_IGNORED = "|".join([*_WEEKDAYS, *(day[:3] for day in _WEEKDAYS), *_FILLER_WORDS])
_NOISE_PATTERN = (
    rf"(?<![a-z])(?:a\. ?d\.|{_IGNORED})(?![a-z])|(?<=\d)(?:st|nd|rd|th|d)(?![a-z])"
)
_PUNCTUATION = r"[\s.,;/()\[\]©?–-]+"

_TIMEZONE_PATTERN = (
    r"(?: ?(?:z|utc?|gmt|bst|ces?t|[ecmp][sd]t)\b)?(?: ?[+-]\d\d(?::?\d\d)?(?![\d-]))?"
)
# Capture groups: hour, minute, second and AM/PM marker.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=:| ?[ap]\.?m\b)"
    rf"(?::([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?)?(?![\d:])(?: ?([ap])\.?m\b\.?)?{_TIMEZONE_PATTERN}"
)

# Add separators to compact formats, and reduce a year range to its start year.
_REWRITE_RULES = {
    r"^(\d{8})t?(\d\d)(\d\d)(\d\d)(?!\d)": "$1 $2:$3:$4",
    r"^(\d{8})t?(\d\d)(\d\d)(?!\d)": "$1 $2:$3",
    r"^(\d{4})(\d\d)(\d\d)(?!\d)": "$1-$2-$3",
    r"^(\D*\d{4}) ?[–/-] ?\d{4}(\W*)\z": "$1$2",
}


def parse_free_form(text: Column | str, order: str = "month_first") -> Column:
    """Parse a date in almost any English or numeric format as `timestamp_ntz`, or return null.

    Accepts `Friday, the 7th of April, 1893, at 6:30 p.m.`, `Fri Apr 7 18:30:00 GMT 1893`,
    `07-Apr-1893`, `1893.4.7`, `18930407T1830`, `Sept. 1893`, `[c1893?]` and `1893-1895`. A missing
    month or day defaults to 1, and time zones are ignored. `order` resolves ambiguous dates such
    as `7/4/1893`; `13/4/1893` is unambiguous. Invalid dates return null, as do years of fewer than
    four digits, because the century cannot be inferred for archival data.
    """
    if order not in DATE_ORDERS:
        raise ValueError(f"the order must be one of {', '.join(DATE_ORDERS)}")
    precedence = [order, *(other for other in DATE_ORDERS if other != order)]
    return _let(
        parse_date_candidates(text),
        lambda candidates: F.coalesce(*(candidates[key] for key in precedence)),
    )


def parse_date_candidates(text: Column | str) -> Column:
    """Return a struct with one timestamp for each of `DATE_ORDERS`, null where parsing fails."""
    lower = F.lower(F.trim(text))
    for pattern, replacement in _REWRITE_RULES.items():
        lower = F.regexp_replace(lower, pattern, replacement)
    return _let(_let(lower, _extract_date_parts), _parse_both_orders)


def _extract_date_parts(lower: Column) -> Column:
    """Extract the date tokens and the capture groups of each `_TIME_PATTERN` match."""
    cleaned = F.regexp_replace(
        F.regexp_replace(lower, _TIME_PATTERN, " "), _NOISE_PATTERN, " "
    )
    parts = F.array_remove(
        F.split(cleaned, rf"{_PUNCTUATION}|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"), ""
    )
    groups = enumerate(("hours", "minutes", "seconds", "halves"), 1)
    time_parts = [
        F.regexp_extract_all(lower, F.lit(_TIME_PATTERN), group).alias(name)
        for group, name in groups
    ]
    return F.struct(parts.alias("parts"), *time_parts)


def _parse_both_orders(extracted: Column) -> Column:
    parts = extracted["parts"]
    years = F.filter(parts, _is_year)
    month_day_parts = F.filter(parts, lambda part: ~_is_year(part))
    first, second = (
        F.coalesce(F.get(month_day_parts, index), F.lit("1")) for index in (0, 1)
    )
    has_day = F.size(month_day_parts) == 2
    is_date = (F.size(years) == 1) & (F.size(month_day_parts) <= 2)
    is_date &= F.size(extracted["hours"]) <= has_day.cast("int")

    def build_timestamp(month: Column, day: Column) -> Column:
        month_number = F.try_element_at(
            typed_literal(_MONTHS, "map<string,int>"), month
        )
        date = (
            F.get(years, 0).cast("int"),
            month_number,
            F.when(day.rlike(r"^\d\d?\z"), day.cast("int")),
        )
        return F.when(
            is_date, F.try_make_timestamp_ntz(*date, *_parse_time_of_day(extracted))
        )

    # A month name or a leading year makes the order unambiguous.
    second_is_name = second.rlike("^[a-z]")
    is_ambiguous = has_day & ~first.rlike("^[a-z]") & ~_is_year(F.get(parts, 0))
    swaps = dict(zip(DATE_ORDERS, (second_is_name, second_is_name | is_ambiguous)))
    candidates = [
        build_timestamp(
            F.when(swap, second).otherwise(first), F.when(swap, first).otherwise(second)
        )
        for swap in swaps.values()
    ]
    return F.struct(
        *[candidate.alias(order) for order, candidate in zip(swaps, candidates)]
    )


def _parse_time_of_day(extracted: Column) -> tuple[Column, Column, Column]:
    hour, minute, second = (
        F.coalesce(F.get(extracted[name], 0).try_cast("int"), F.lit(0))
        for name in ("hours", "minutes", "seconds")
    )
    am_pm = F.get(extracted["halves"], 0)
    hour_24 = F.when(hour.between(1, 12), hour % 12 + 12 * (am_pm == "p").cast("int"))
    return F.when(am_pm != "", hour_24).otherwise(hour), minute, second


def _is_year(part: Column) -> Column:
    return part.rlike(r"^(?!0000)\d{4}\z")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
