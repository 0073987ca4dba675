"""Parsers that expand an anchor match to the surrounding PII span and validate it.

A parser takes `(text, start, end, floor)`: the text with one ASCII character per code point, the
anchor's offsets, and the lower bound for backward scans. It returns the consumed span and whether
it is valid. No span is parsed twice, so a scan takes linear time. An anchor that matches only part
of a word consumes nothing, since the full word may be a longer anchor.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from string import ascii_letters, ascii_uppercase, digits, hexdigits

ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult]

# Obfuscated forms of the at-sign and dots in an email address.
SPELLED_AT = ("[at]", "(at)", "{at}")
SPELLED_DOT = ("[dot]", "(dot)", "{dot}")
# The literal at-sign and its URL, HTML and JSON escapes.
AT_SIGNS = ("@", "%40", "&#64;", "&#064;", "&#x40;", "&commat;", "\\u0040")

# The length of an IBAN in each country of the Single Euro Payments Area.
IBAN_LENGTHS = {
    "AD": 24,
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CY": 28,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GI": 23,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IS": 26,
    "IT": 27,
    "LI": 21,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "MC": 27,
    "MT": 31,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
    "SM": 27,
    "VA": 22,
}

# Words allowed between a keyword and its identifier, as in "account number is".
_FILLER_WORDS = ("number", "no", "nr", "num", "id", "is", "was")

# Street suffixes. The ambiguous ones are common in other names, as in "Supreme Court".
STREET_SUFFIXES = "street st avenue ave road rd boulevard blvd lane drive terrace crescent parkway".split()
AMBIGUOUS_STREET_SUFFIXES = (
    "court ct place pl square way close circle highway gardens dr ln".split()
)

# Optional components after a street, in order: a quadrant, a unit, and a town with its postcode
# in US, UK or Canadian format.
_QUADRANT = re.compile(r"\.? [NS][EW]\b")
_UNIT = re.compile(
    r"\.?,? (?:(?:Apt|Apartment|Flat|Suite|Ste|Unit|Room)\.? |#)\d{1,5}[A-Z]?\b"
)
_TOWN = re.compile(
    r"\.?(?:,?\s{1,2}[A-Z][A-Za-z.'-]{1,24}){1,4}?,?\s{1,2}"
    r"(?:[A-Z]{2} \d{5}(?:-\d{4})?|[A-Z]{1,2}\d[A-Z\d]? \d[A-Z]{2}|[A-Z]\d[A-Z] \d[A-Z]\d)\b"
)
# A number that the preceding word identifies as a year, as in "in 1929 Wall Street fell".
_ENDS_IN_YEAR = re.compile(
    r"(?i)\b(?:in|since|until|by|during|the) (?:1[5-9]|20)\d\d\Z"
).search
_ENDS_IN_COUNTRY_CODE = re.compile(r"\+\d{1,3}[ .-]?\Z").search

# A street and house number in German, French, Spanish or Italian format.
_NAME = r"[A-Z][A-Za-z'-]{1,30}"
_HOUSE = r"\d{1,4}[A-Za-z]?"
_NAMES = rf"(?: (?:[a-z]{{1,5}} ){{0,2}}(?:[dl]')?{_NAME}){{1,4}}"
_ENDS_IN_STREET = re.compile(
    rf"\b(?:{_NAME} ?(?i:strass?e|str\.|weg|platz|gasse|allee) {_HOUSE}"
    rf"|{_HOUSE},? (?i:rue|avenue|boulevard|place|chemin|impasse|quai){_NAMES}"
    rf"|(?i:calle|avenida|plaza|paseo|via|viale|piazza|corso){_NAMES},? {_HOUSE}),?\r?\Z"
).search
_MAX_STREET_LENGTH = 80
_TOWN_NAME = re.compile(_NAME).match

# A card number, either unseparated or grouped as printed on the card.
_FORMATTED_CARD = re.compile(
    r"(?<![\w.])(?:\d{14,19}|\d{4}([ -])(?:\d{6}\1\d{4,5}|\d{4}\1\d{4}\1\d{4}))\b"
).match
# Issuer prefixes and lengths for Visa; Mastercard, JCB, Discover and UnionPay; Amex; Diners.
_HAS_KNOWN_ISSUER = re.compile(
    r"4\d{15}(\d{3})?|(5[1-5]|2[2-7]|35|6[025])\d{14}|3[47]\d{13}|3[068]\d{12}"
).fullmatch
_IS_EXPIRY = re.compile(r"(0[1-9]|1[0-2])[1-4]\d").fullmatch

# Only the area code may be in parentheses. Other groups are separated by a single character.
_INTERNATIONAL_PHONE = re.compile(
    r"(?<!\w)\+[1-9]\d*+\)?(?:[ .-]?\(\d{1,4}\)\d*+)?(?:[ ./-]\d++)*+(?<=\d)\b"
).match
_NORTH_AMERICAN_PHONE = re.compile(
    r"(?<![\w./-])[2-9]\d\d-[2-9]\d\d-\d{4}(?![\w-])"
).match


class _CharScanner:
    """Scans forward or backward from an offset over a run of allowed characters."""

    def __init__(self, characters: str) -> None:
        self._characters = frozenset(characters)
        self._match = re.compile(f"[{re.escape(characters)}]*").match

    def end(self, text: str, place: int) -> int:
        return self._match(text, place).end()

    def start(self, text: str, place: int, floor: int) -> int:
        while place > floor and text[place - 1] in self._characters:
            place -= 1
        return place


_DIGITS = _CharScanner(digits)
_LETTERS = _CharScanner(ascii_letters)
_WORD = _CharScanner(ascii_letters + digits)
_EMAIL_LOCAL_PART = _CharScanner(ascii_letters + digits + "._%+-")
_DOMAIN_LABEL = _CharScanner(ascii_letters + digits + "-")
_PHONE_CHARS = _CharScanner(digits + " ().-")
_COLON_HEX = _CharScanner(hexdigits + ":.")
_USER_INFO = _CharScanner(ascii_letters + digits + "-._~%!$&*+=:")
_CODE = _CharScanner(ascii_uppercase + digits + "-")
_SEPARATORS = _CharScanner(" \t:#=.\"'")


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and two or more domain labels."""
    span_start, (span_end, n_labels) = _EMAIL_LOCAL_PART.start(
        text, start, floor
    ), _scan_delimited_parts(text, end, _DOMAIN_LABEL, ".")
    return (
        (span_start, span_end, True)
        if span_start < start and n_labels > 1
        else (start, end, False)
    )


def ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address, valid if it has four octets of at most 255."""
    span_start = _DIGITS.start(text, start, floor)
    span_end, n_octets = _scan_delimited_parts(text, span_start, _DIGITS, ".", most=4)
    octets = [octet.lstrip("0") for octet in text[span_start:span_end].split(".")]
    return (
        span_start,
        span_end,
        n_octets == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number: 12 to 19 Luhn-valid digits with optional single spaces or hyphens."""
    # The first separator in a digit sequence is an anchor, so only digits can precede this anchor.
    span_start = _DIGITS.start(text, start, floor)
    span_end, n_groups = _scan_delimited_parts(text, span_start, _DIGITS, " -")
    has_valid_length = 12 <= span_end - span_start - (n_groups - 1) <= 19
    return (
        span_start,
        span_end,
        has_valid_length and _passes_luhn(_extract_digits(text[span_start:span_end])),
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number with a leading plus sign, valid if it has 9 to 15 digits."""
    number = text[start + 1 : _PHONE_CHARS.end(text, end)].rstrip(" ().-")
    return start, start + 1 + len(number), 9 <= len(_extract_digits(number)) <= 15


def email_variant(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address, allowing an escaped at-sign and an apostrophe in the local part."""
    if text[start:end].lower() not in AT_SIGNS:
        return floor, floor, False
    span_start, span_end, is_valid = email(text, start, end, floor)
    if not (
        is_valid and text[text.rindex(".", end, span_end) + 1 : span_end].isalpha()
    ):
        return start, end, False
    # Apostrophes on both sides are quotation marks, not part of the address.
    if text.endswith("'", floor, span_start) and not text.startswith("'", span_end):
        if (
            name_start := _EMAIL_LOCAL_PART.start(text, span_start - 1, floor)
        ) < span_start - 1:
            span_start = name_start
    return span_start, span_end, True


def card_variant(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a known issuer's card number next to other digits, such as an expiry or second card.

    An adjacent four-digit group indicates tabular data, unless it is an expiry or another card.
    """
    if not (match := _match_valid_card(text, start)):
        return floor, floor, False
    span_end, delimiter = match.end(), match[1]
    if delimiter and text.endswith(delimiter, floor, start):
        if _DIGITS.start(text, start - 1, max(floor, start - 6)) == start - 5:
            return floor, floor, False
    if (
        delimiter
        and text.startswith(delimiter, span_end)
        and _DIGITS.end(text, span_end + 1) == span_end + 5
    ):
        if not (
            _IS_EXPIRY(text, span_end + 1, span_end + 5)
            or _match_valid_card(text, span_end + 1)
        ):
            return floor, floor, False
    return start, span_end, True


def phone_variant(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number that contains a slash or precedes a date or number."""
    if not (match := _INTERNATIONAL_PHONE(text, start)):
        return start, end, False
    number = match[0]
    if len(_extract_digits(number)) > 15 and "." not in number:
        number = number.rpartition(" ")[0]
    if 9 <= len(_extract_digits(number)) <= 15 and number.count("/") < 2:
        return start, start + len(number), True
    return start, end, False


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address such as `ann [at] example [dot] org`."""
    local_end = start - text.endswith(" ", floor, start)
    span_start = _EMAIL_LOCAL_PART.start(text, local_end, floor)
    pos = end + text.startswith(" ", end)
    labels = []
    while (label_end := _DOMAIN_LABEL.end(text, pos)) > pos:
        labels.append(text[pos:label_end])
        span_end = label_end
        dot_start = label_end + text.startswith(" ", label_end)
        if text[dot_start : dot_start + 5].lower() in SPELLED_DOT:
            pos = dot_start + 5 + text.startswith(" ", dot_start + 5)
        else:
            pos = label_end + text.startswith(".", label_end)
    if span_start < local_end and len(labels) > 1 and labels[-1].isalpha():
        return span_start, span_end, True
    return start, end, False


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and optional password between a URL's scheme and host."""
    span_end = _USER_INFO.end(text, end)
    is_login = (
        span_end > end
        and text.startswith("@", span_end)
        and text[start - 1 : start].isalnum()
    )
    return (end, span_end, True) if is_login else (start, end, False)


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address, requiring at least three groups to exclude `a::b` in source code."""
    span_start, span_end, is_candidate = _parse_colon_hex(text, start, end, floor)
    address = text[span_start:span_end]
    if not is_candidate or sum(map(bool, address.split(":"))) < 3:
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, len(address.partition(":")[0]) in (0, 4)


def hardware_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a MAC address: six pairs of hex digits containing at least one letter."""
    span_start, span_end, is_candidate = _parse_colon_hex(text, start, end, floor)
    octets = text[span_start:span_end].split(":") if is_candidate else []
    return (
        span_start,
        span_end,
        list(map(len, octets)) == [2] * 6 and not "".join(octets).isdigit(),
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN (country code, two check digits, account), unseparated or in groups of four.

    Only grouped IBANs may have a lowercase country code, to avoid matching hex digests.
    """
    country = text[start : start + 2]
    is_grouped = text.startswith(" ", end)
    length = IBAN_LENGTHS.get(country.upper() if is_grouped else country, 0)
    span_end = start + length + ((length - 1) // 4 if is_grouped else 0)
    code = text[start:span_end].replace(" ", "")
    if not (
        length
        and len(code) == length
        and code.isalnum()
        and _has_word_boundaries(text, start, span_end)
    ):
        return start, end, False
    number = int("".join(str(int(character, 36)) for character in code[4:] + code[:4]))
    return (start, span_end, True) if number % 97 == 1 else (start, end, False)


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an address around a street suffix, from house number to any unit, town and postcode.

    An ambiguous suffix or a year-like house number requires a trailing address component. A failed
    parse consumes nothing, since the anchor may be the street name, as in "12 Court Road". The
    backward scan is limited to four words, so the running time stays linear.
    """
    suffix = text[start + 1 : end]
    if not (suffix[0].isupper() and _has_word_boundaries(text, start + 1, end)):
        return floor, floor, False
    if not (number_span := _find_house_number(text, start + 1, floor)):
        return floor, floor, False
    span_end = end
    for pattern in (_QUADRANT, _UNIT, _TOWN):
        if match := pattern.match(text, span_end):
            span_end = match.end()
    is_year = _ENDS_IN_YEAR(
        text, max(0, number_span.start - len("during ")), number_span.stop
    )
    is_unambiguous = span_end > end or not (
        is_year or suffix.lower() in AMBIGUOUS_STREET_SUFFIXES
    )
    return (
        (number_span.start, span_end, True) if is_unambiguous else (floor, floor, False)
    )


def continental_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a continental European address: street and house number, postcode, then town."""
    town = _TOWN_NAME(text, end)
    street = town and _ENDS_IN_STREET(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    return (street.start(), town.end(), True) if street else (floor, floor, False)


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number after a keyword, or a North American one with parentheses or hyphens."""
    if text[start].isalpha():
        return make_keyword_parser(read_dialled, make_digit_count_validator(7, 15))(
            text, start, end, floor
        )
    if _ENDS_IN_COUNTRY_CODE(text, max(0, start - len("+000 ")), start):
        return start, end, False
    if text[start] == "(":
        return (
            start,
            end,
            text[start + 1] >= "2" and _has_word_boundaries(text, start, end),
        )
    return start, end, bool(_NORTH_AMERICAN_PHONE(text, start))


def make_keyword_parser(
    read_value: Callable[[str, int], str], is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser for an identifier that follows a keyword such as "passport"."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if not _has_word_boundaries(text, start, end):
            return floor, floor, False
        value_start = _SEPARATORS.end(text, end)
        while (
            text[value_start : (word_end := _LETTERS.end(text, value_start))].lower()
            in _FILLER_WORDS
        ):
            value_start = _SEPARATORS.end(text, word_end)
        value = read_value(text, value_start)
        if (
            value
            and _has_word_boundaries(text, value_start, value_start + len(value))
            and is_valid(value)
        ):
            return value_start, value_start + len(value), True
        return start, value_start + len(value.rstrip(ascii_uppercase)), False

    return parse


def read_dialled(text: str, place: int) -> str:
    """Read a phone number made of digits, spaces, parentheses, dots and hyphens."""
    return text[place : _PHONE_CHARS.end(text, place)].split(". ")[0].rstrip(" ().-")


def read_grouped(text: str, place: int) -> str:
    """Read digit groups separated by single spaces or hyphens."""
    return text[place : _scan_delimited_parts(text, place, _DIGITS, " -")[0]]


def read_code(text: str, place: int) -> str:
    """Read a code made of uppercase letters, digits and hyphens."""
    return text[place : _CODE.end(text, place)].rstrip("-")


def make_digit_count_validator(least: int, most: int) -> Callable[[str], bool]:
    """Build a validator that accepts values with `least` to `most` digits and rejects dates."""
    is_date = re.compile(r"(19|20)\d\d-(\d\d-\d\d|(19|20)\d\d)").fullmatch
    return lambda value: least <= len(_extract_digits(value)) <= most and not is_date(
        value
    )


def is_social_security_number(value: str) -> bool:
    """Check for a nine-digit US Social Security number with a valid area, group and serial."""
    number = _extract_digits(value)
    parts = number[:3], number[3:5], number[5:]
    return (
        len(number) == 9
        and all(map(int, parts))
        and parts[0] != "666"
        and parts[0] < "900"
    )


def is_routing_number(value: str) -> bool:
    """Check for a nine-digit ABA routing number with a valid check digit."""
    number = _extract_digits(value)
    return (
        len(number) == 9
        and sum(int(d) * w for d, w in zip(number, (3, 7, 1) * 3)) % 10 == 0
    )


def _scan_delimited_parts(
    text: str, place: int, scanner: _CharScanner, delimiters: str, most: int = -1
) -> tuple[int, int]:
    """Scan parts separated by single delimiters from `place`. Return the end offset and count."""
    span_end, n_parts = place, 0
    while n_parts != most and (part_end := scanner.end(text, place)) > place:
        span_end = part_end
        place = part_end + 1
        n_parts = n_parts + 1
        if part_end == len(text) or text[part_end] not in delimiters:
            break
    return span_end, n_parts


def _find_house_number(text: str, place: int, floor: int) -> range | None:
    """Find the house number span, scanning back over one to three capitalized or ordinal words."""
    for n_name_words in range(4):
        if not text.endswith(" ", floor, place):
            break
        word_start = _WORD.start(text, place - 1, floor)
        word = text[word_start : place - 1]
        place = word_start
        if n_name_words and len(word) <= 6 and word.rstrip("ABCDabcd").isdigit():
            return range(word_start, word_start + len(word))
        if not (word.istitle() or word[:-2].isdigit() and word[-2:].isalpha()):
            break
    return None


def _match_valid_card(text: str, place: int) -> re.Match | None:
    match = _FORMATTED_CARD(text, place)
    number = _extract_digits(match[0]) if match else ""
    return match if _HAS_KNOWN_ISSUER(number) and _passes_luhn(number) else None


def _parse_colon_hex(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the hex groups around an anchor, excluding a leading label and trailing punctuation."""
    span_start = _COLON_HEX.start(text, start, floor)
    span_end = _COLON_HEX.end(text, end)
    if text[span_start - 1 : span_start].isalnum():
        span_start = text.index(":", span_start) + 1
    span_end = span_start + len(text[span_start:span_end].rstrip("."))
    span_end -= text.endswith(":", span_start, span_end) and not text.endswith(
        "::", span_start, span_end
    )
    return (
        span_start,
        max(span_end, end),
        span_end - span_start <= 45
        and _has_word_boundaries(text, span_start, span_end),
    )


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
