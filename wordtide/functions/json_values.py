"""Strict parsing of JSON whose values may have any type.

Catalogs have many authors, so types vary: one line has `"issue": 12`, the next `"issue": "12"` or
`["12"]`. Spark's `from_json` with a fixed schema loses that difference, rewrites `1.50` as `1.5`
and accepts trailing text. Objects are therefore parsed as maps of *tagged values*: strings whose
first character identifies the JSON type, as it does in JSON itself.

    "abc      the string abc, escapes decoded
    1.50      a number, as written
    true      a boolean
    [...]     an array of tagged values; see `elements`
    {...}     an object of tagged values; see `members`

JSON null maps to SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]+)*+)({_NUMBER})(?!\s*:)'
_NEXT_STRING_VALUE = rf'\G((?:"{_STRING_BODY}"\s*:|[^"]+)*+)"({_STRING_BODY}")'


def parse_object(text: Column) -> Column:
    """Parse `text` as a map of tagged values; return null unless it is exactly one JSON object.

    Duplicate keys keep their last value.
    """
    tagged = F.regexp_replace(text, _NEXT_STRING_VALUE, r'$1"\\"$2')
    tagged = F.regexp_replace(tagged, _NEXT_NUMBER, '$1"$2"')
    # Append a sentinel element, which the parser reaches only if the object has no trailing text.
    # The input cannot imitate the sentinel, since all of its string values are tagged.
    wrapped = F.concat(F.lit("["), tagged, F.lit(',{"end":"end"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap(pair: Column) -> Column:
        return F.when(F.get(pair, 1)["end"] == "end", _deduplicate_keys(F.get(pair, 0)))

    return F.transform(F.array(parsed), unwrap)[0]


def members(value: Column) -> Column:
    """Parse a JSON object as a map of tagged values; return null for any other type."""
    parsed = F.when(value.startswith("{"), F.from_json(value, "map<string,string>"))
    return F.transform(F.array(parsed), _deduplicate_keys)[0]


def _deduplicate_keys(record: Column) -> Column:
    keys = F.reverse(F.map_keys(record))
    last_entries = F.filter(
        F.reverse(F.map_entries(record)),
        lambda entry, index: F.array_position(keys, entry["key"]) > index,
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(record))) < F.size(record)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)


def is_list(value: Column) -> Column:
    """Return whether the value is a JSON array."""
    return value.startswith("[")


def is_integer(value: Column) -> Column:
    """Return whether the value is a JSON number with no fraction or exponent."""
    return value.rlike(r"^-?\d+\z")


def elements(value: Column) -> Column:
    """Return a JSON array's tagged values. Any other value, even null, is wrapped in an array."""
    return F.when(is_list(value), F.from_json(value, "array<string>")).otherwise(
        F.array(value)
    )


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(value.startswith('"'), F.substr(value, F.lit(2)))


def as_text(value: Column) -> Column:
    """Return a string's text, or a number or boolean as written; null for arrays and objects."""
    return F.when(value.rlike(r"^[^\[{]"), F.regexp_replace(value, '^"', ""))


def strings(value: Column) -> Column:
    """Return the strings in `elements(value)`, preserving order."""
    return F.array_compact(F.transform(elements(value), as_string))


def texts(value: Column) -> Column:
    """Return the strings, numbers and booleans in `elements(value)` as text, preserving order."""
    return F.array_compact(F.transform(elements(value), as_text))
