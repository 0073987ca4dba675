"""Parse catalog dates and map them to integer time axes.

Nothing here depends on the session's time zone, locale or parser policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.errors import FieldError
from wordtide.functions.constants import typed_literal
from wordtide.functions.free_dates import MONTH_NAMES, parse_free_form

# The day number of 1970-01-01, counting from year zero.
EPOCH_DAY_NUMBER = 719528

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}(?:-\d\d?(?:-\d\d?(?:[T ]\d\d:\d\d(?::\d\d)?Z?)?)?)?\z"

# Patterns for the non-ISO default formats, each mapped to its year-month-day replacement.
_ISO_REWRITE_RULES = {
    rf"^(\d\d?)/(\d\d?)/({_YEAR})\z": "$3-$1-$2",
    rf"^([a-z]+) (\d\d?), ({_YEAR})\z": "$3-$1-$2",
    rf"^(\d\d?) ([a-z]+) ({_YEAR})\z": "$3-$2-$1",
}
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(MONTH_NAMES, 1)
    for spelling in (name, name[:3])
}

# Maps each format directive to its date component and the regex that matches it in lowercase text.
_DIRECTIVES = {
    "%Y": ("year", _YEAR),
    "%m": ("month", r"\d\d?"),
    "%B": ("month", "|".join(MONTH_NAMES)),
    "%b": ("month", "|".join(name[:3] for name in MONTH_NAMES)),
    "%d": ("day", r"\d\d?"),
    "%H": ("hour", r"\d\d"),
    "%M": ("minute", r"\d\d"),
    "%S": ("second", r"\d\d"),
    "%z": ("offset", r"[+-](?:[01]\d|2[0-3]):?[0-5]\d"),
}


def parse_date(
    text: Column | str, formats: Sequence[str] = (), free_form: str | None = None
) -> Column:
    """Parse a date string as `timestamp_ntz`, returning null for malformed or invalid dates.

    The default formats are `1893`, `1893-4`, `1893-04-07`, `1893-04-07T06:30[:15][Z]` (with `T` or
    a space), `4/7/1893`, `April 7, 1893` and `7 Apr 1893`. A missing month or day defaults to 1.

    If those fail, the custom `formats` are tried in order, ignoring case. They use
    `%Y %m %B %b %d %H %M %S %z` as `strptime` does, so `%b. %d, %Y` parses `Apr. 7, 1893`. UTC
    offsets are ignored, which preserves the local date and time.

    If `free_form` is set to `month_first` or `day_first`, the `formats` are tried first, falling
    back to `wordtide.functions.free_dates.parse_free_form` with that order.
    """
    candidates = [
        _parse_with_format(F.lower(F.trim(text)), *compile_date_format(fmt))
        for fmt in formats
    ]
    if free_form:
        return F.coalesce(*candidates, parse_free_form(text, free_form))
    return F.coalesce(_parse_default_formats(text), *candidates)


def compile_date_format(date_format: str) -> tuple[str, str]:
    """Compile a date format to a regex and a replacement that puts its components in ISO order."""
    pattern, groups = "", {}
    for token in re.findall("%?.", date_format, re.DOTALL):
        if token in _DIRECTIVES and _DIRECTIVES[token][0] not in groups:
            part, part_pattern = _DIRECTIVES[token]
            groups[part] = f"${len(groups) + 1}"
            pattern += f"({part_pattern})"
        elif token.startswith("%") and token != "%%":
            raise FieldError(
                f"the date format {date_format!r} has an unknown or repeated {token}"
            )
        else:
            pattern += re.escape(token[-1].lower())
    if "year" not in groups:
        raise FieldError(f"the date format {date_format!r} has no year")
    parts = {
        "month": "1",
        "day": "1",
        "hour": "0",
        "minute": "0",
        "second": "0",
    } | groups
    return rf"^{pattern}\z", "{year}-{month}-{day} {hour}:{minute}:{second}".format(
        **parts
    )


def _parse_with_format(lower: Column, pattern: str, replacement: str) -> Column:
    reordered = F.regexp_replace(lower, pattern, replacement)
    iso = _replace_month_name(reordered, reordered)
    return F.when(lower.rlike(pattern), iso).try_cast("timestamp_ntz")


def _replace_month_name(date: Column, month_source: Column) -> Column:
    """Replace the letters in `date` with the number of the month named in `month_source`."""
    months = typed_literal(_MONTH_NUMBERS, "map<string,string>")
    month = F.coalesce(
        F.try_element_at(months, F.regexp_extract(month_source, "[a-z]+", 0)),
        F.lit("0"),
    )
    return F.regexp_replace(date, "[a-z]+", month)


def _parse_default_formats(text: Column | str) -> Column:
    trimmed = F.trim(text)
    reordered = lower = F.lower(trimmed)
    for pattern, replacement in _ISO_REWRITE_RULES.items():
        reordered = F.regexp_replace(reordered, pattern, replacement)
    iso = F.when(trimmed.rlike(_ISO_DATE), F.replace(trimmed, F.lit("Z"))).when(
        lower.rlike("|".join(_ISO_REWRITE_RULES)), _replace_month_name(reordered, lower)
    )
    return iso.try_cast("timestamp_ntz")


def year_as_date_text(digits: Column) -> Column:
    """Zero-pad a year of up to four digits for `parse_date`; return null for any other input."""
    return F.when(digits.rlike(r"^\d{1,4}\z"), F.lpad(digits, 4, "0"))


def day_number(timestamp: Column) -> Column:
    """Return the number of days since the start of year zero."""
    return F.unix_date(timestamp.cast("date")) + EPOCH_DAY_NUMBER


def _truncate_to_week(days: Column) -> Column:
    return days - days % 7


# Keyed by (resolution, aggregate). Without an aggregate, the axis is absolute and weeks start on
# Saturday. With one, it is the position within that period. Month-of-year is the day on which the
# month starts in a non-leap year, so that months, weeks and days share one scale.
TIME_AXES: dict[tuple[str, str | None], Callable[[Column], Column]] = {
    ("year", None): F.year,
    ("month", None): lambda ts: day_number(F.trunc(ts, "month")),
    ("week", None): lambda ts: _truncate_to_week(day_number(ts)),
    ("day", None): day_number,
    ("day", "year"): F.dayofyear,
    ("day", "month"): F.dayofmonth,
    ("day", "week"): lambda ts: F.dayofweek(ts) - 1,
    ("month", "year"): lambda ts: F.dayofyear(
        F.make_date(F.lit(1), F.month(ts), F.lit(1))
    ),
    ("week", "year"): lambda ts: _truncate_to_week(F.dayofyear(ts)),
    ("hour", "day"): F.hour,
    ("minute", "day"): lambda ts: F.hour(ts) * 60 + F.minute(ts),
}
