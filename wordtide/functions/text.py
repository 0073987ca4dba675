"""Small string expressions shared by readers, writers and filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?\d+(?:\.\d+)?"
FLOAT = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Patterns for percent-encoded, well-formed UTF-8 sequences (RFC 3629, section 4).
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_ENCODED_CHARACTER = "|".join(
    [
        "%[0-7][0-9a-f]",
        f"%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}",
        f"(?:%e0%[ab][0-9a-f]|%e[1-9a-cef]{_CONTINUATION_BYTE}|%ed%[89][0-9a-f]){_CONTINUATION_BYTE}",
        f"(?:%f0%[9ab][0-9a-f]|%f[1-3]{_CONTINUATION_BYTE}|%f4%8[0-9a-f]){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    ]
)


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`; return null unless it fully matches `pattern` and fits the type."""
    return F.when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and replacement characters."""
    return F.replace(F.make_valid_utf8(raw.cast("string")), F.lit("\ufffd"))


def single_line(text: Column) -> Column:
    """Replace each tab, carriage return and line feed with a space."""
    for separator in "\t\r\n":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def percent_decode(text: Column) -> Column:
    """Percent-decode text, preserving `+`. Return null for invalid escapes or invalid UTF-8."""
    well_formed = text.rlike(rf"(?i)^(?:[^%]++|{_ENCODED_CHARACTER})*+\z")
    return F.when(
        well_formed, F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    )
