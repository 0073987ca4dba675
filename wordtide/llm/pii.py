"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, URL scheme separators, digit patterns and
keywords that indicate an identifier. Parsers run only at these anchors, to find the boundaries of
each candidate and validate it.

The base kinds match ASCII only. All other kinds match against ASCII-folded text, so accents,
non-breaking spaces and full-width digits do not prevent detection.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import pii_parsers as parse
from wordtide.llm.tasks import map_text

_HEX = "0abcdef"
_AREA_CODES = ("(000) 000-0000", "(000)000-0000", "000-000-0000")
_ALL_STREET_SUFFIXES = parse.STREET_SUFFIXES + parse.AMBIGUOUS_STREET_SUFFIXES

# PII kind -> (anchors, parser). Anchors are case-insensitive, and a digit matches any digit.
KINDS: dict[str, tuple[Sequence[str], parse.Parser]] = {
    "email": (["@"], parse.email),
    "ip": (["0.0"], parse.ip),
    "card": (["0 0", "0-0", "0" * 12], parse.card),
    "phone": (["+0"], parse.phone),
    "email_variant": (parse.AT_SIGNS, parse.email_variant),
    "card_variant": (["0000 0000", "0000-0000", "0" * 14], parse.card_variant),
    "phone_variant": (["+0"], parse.phone_variant),
    "spelled_email": (parse.SPELLED_AT, parse.spelled_email),
    "url_login": (["://"], parse.url_login),
    "ipv6": (
        ["::", *(f"{a}{b}{c}:{d}" for a, b, c, d in product(_HEX, repeat=4))],
        parse.ipv6,
    ),
    "mac": ([f":{a}{b}:" for a, b in product(_HEX, repeat=2)], parse.hardware_address),
    "street_address": (
        [f" {suffix}" for suffix in _ALL_STREET_SUFFIXES],
        parse.street_address,
    ),
    "continental_address": (
        [f"{sep}{postcode} " for sep, postcode in product(" \n", ("0000", "00000"))],
        parse.continental_address,
    ),
    "post_box": (
        ["p.o. box", "p. o. box", "po box", "post office box"],
        parse.make_keyword_parser(
            parse.read_code, parse.make_digit_count_validator(1, 8)
        ),
    ),
    "local_phone": (
        ["tel", "sms", "phone", "telephone", "mobile", "fax", *_AREA_CODES],
        parse.local_phone,
    ),
    "iban": ([f"{country.lower()}00" for country in parse.IBAN_LENGTHS], parse.iban),
    "account": (
        ["account", "acct", "a/c"],
        parse.make_keyword_parser(
            parse.read_grouped, parse.make_digit_count_validator(6, 20)
        ),
    ),
    "routing": (
        ["routing", "aba"],
        parse.make_keyword_parser(parse.read_grouped, parse.is_routing_number),
    ),
    "ssn": (
        ["ssn", "social security"],
        parse.make_keyword_parser(parse.read_grouped, parse.is_social_security_number),
    ),
    "passport": (
        ["passport"],
        parse.make_keyword_parser(
            parse.read_code, parse.make_digit_count_validator(5, 9)
        ),
    ),
}

# Kinds that need no context. Other kinds only add matches and never change the base matches.
BASE_KINDS = ("email", "ip", "card", "phone")
# A variant match is reported only if its base kind does not already cover the whole span.
_VARIANT = "_variant"

# Number of characters the automaton scans per chunk, at four bytes each.
WINDOW = 2**20

_SHAPE_TABLE = bytes.maketrans(b"123456789", b"0" * 9).lower()
_MAX_ANCHOR_LENGTH = max(
    len(anchor) for anchors, _ in KINDS.values() for anchor in anchors
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def pii_spans(text: Column, kinds: Collection[str] = tuple(KINDS)) -> Column:
    """Return an array column of PII spans `(kind, start, end)`, in code points, `end` exclusive.

    Spans are sorted by start, with ties in `KINDS` order. Spans of the same kind never overlap: the
    leftmost candidate is consumed in full, and no part of an invalid candidate is retried. Null or
    empty text has no spans. Very long texts take linear time and a few bytes per character.
    """
    selected_kinds = _order_kinds(kinds)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, selected_kinds) for text in _decode_texts(texts)],
            pa.list_(_SPAN_TYPE),
        )

    return map_text(
        text, scan_batch, "array<struct<kind:string, start:long, end:long>>"
    )


def redact_pii(docs: DataFrame, kinds: Collection[str] = tuple(KINDS)) -> DataFrame:
    """Replace each PII span in the `text` column with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Null texts, texts without PII and other
    columns are unchanged. Rows are processed independently, so duplicate and null ids are kept.
    """
    selected_kinds = _order_kinds(kinds)

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for kind, start, end in find_spans(text, selected_kinds):
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    f"[{kind.removesuffix(_VARIANT).upper()}]",
                ]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(text) for text in _decode_texts(texts)], pa.string()
        )

    return docs.withColumn(
        "text", F.coalesce(map_text(F.col("text"), redact_batch, "string"), "text")
    )


def find_spans(
    text: str, kinds: tuple[str, ...] = tuple(KINDS)
) -> list[tuple[str, int, int]]:
    """Return the PII spans in a single string; see `pii_spans`."""
    ascii_text = folded_text = text
    if not text.isascii():
        ascii_text = text.encode("ascii", "replace").decode()
        folded_text = text.translate(_get_ascii_folding_table())
    parsers = [KINDS[kind][1] for kind in kinds]
    cursors = [0] * len(kinds)
    matches = []
    for kind_idx, start, end in _find_anchors(folded_text, kinds):
        source = ascii_text if kinds[kind_idx] in BASE_KINDS else folded_text
        if start >= cursors[kind_idx] and "?" not in source[start:end]:
            span_start, cursors[kind_idx], is_valid = parsers[kind_idx](
                source, start, end, cursors[kind_idx]
            )
            if is_valid:
                matches.append((span_start, kind_idx, cursors[kind_idx]))

    spans, last_end_by_kind = [], {}
    for start, kind_idx, end in sorted(matches):
        if end > last_end_by_kind.get(kinds[kind_idx].removesuffix(_VARIANT), 0):
            spans.append((kinds[kind_idx], start, end))
            last_end_by_kind[kinds[kind_idx]] = end
    return spans


class _AsciiFoldingTable(dict):
    """Lazily populated translation table from code points to ASCII characters.

    Caseless scripts may be written without spaces, so their letters are treated as word boundaries.
    """

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        decomposed = unicodedata.normalize("NFKD", char)
        is_single_symbol = len(decomposed) == 1 and not decomposed.isalnum()
        if category == "Nd":
            self[code_point] = str(unicodedata.decimal(char))
        elif decomposed[0].isascii() and (category in ("Ll", "Lu") or is_single_symbol):
            self[code_point] = decomposed[0]
        else:
            self[code_point] = {"Ll": "x", "Lu": "X", "Mn": "x", "Pd": "-"}.get(
                category, "?"
            )
        return self[code_point]


@cache
def _get_ascii_folding_table() -> _AsciiFoldingTable:
    return _AsciiFoldingTable(str.maketrans({"ß": "s", "’": "'", "—": "?"}))


def _find_anchors(
    folded_text: str, kinds: tuple[str, ...]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(kind_idx, start, end)` for each anchor match, ordered by end offset."""
    for chunk_start in range(0, len(folded_text), WINDOW):
        offset = max(0, chunk_start - _MAX_ANCHOR_LENGTH)
        normalized = (
            folded_text[offset : chunk_start + WINDOW]
            .encode()
            .translate(_SHAPE_TABLE)
            .decode()
        )
        for last_idx, (length, kind_indices) in _build_automaton(kinds).iter(
            normalized
        ):
            if (end := offset + last_idx + 1) > chunk_start:
                for kind_idx in kind_indices:
                    yield kind_idx, end - length, end


@cache
def _build_automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind_idx, kind in enumerate(kinds):
        for anchor in KINDS[kind][0]:
            kinds_by_anchor[anchor.encode().translate(_SHAPE_TABLE).decode()].append(
                kind_idx
            )
    automaton = ahocorasick.Automaton()
    for anchor, kind_indices in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kind_indices))
    automaton.make_automaton()
    return automaton


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )


def _order_kinds(kinds: Collection[str]) -> tuple[str, ...]:
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"name one or more of the kinds {', '.join(KINDS)}")
    return tuple(kind for kind in KINDS if kind in kinds)
