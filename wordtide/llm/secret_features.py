"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run or a single ASCII punctuation character. Adjacent alphanumeric and
connector tokens form a *string*, such as an identifier or a key. A token's features cover its own
shape, its string's shape, the words and punctuation around that string, and the file type.

Passwords can contain symbols, so tokens are also grouped into *values*: adjacent tokens between two
delimiters, or everything inside the quotes after a keyword such as "password". A quoted value can
span several words on one line, as in a passphrase. Each token also gets the features of its value.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from wordtide.llm.words import hash_slices

_HASH_BITS = 15
_N_KINDS = 19
N_FEATURES = _N_KINDS << _HASH_BITS
KIND_OFFSETS = np.arange(_N_KINDS, dtype=np.int32) << _HASH_BITS

_LOWER, _UPPER, _DIGIT, _WIDE, _NOT_HEX, _CONNECTOR, _GAP, _LINE_END = (
    1 << n for n in range(8)
)
_WORD = _LOWER | _UPPER | _DIGIT | _WIDE
_CHAR_FLAGS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _WIDE: "".join(map(chr, range(128, 256))),
    _NOT_HEX: string.ascii_lowercase[6:] + string.ascii_uppercase[6:],
    _CONNECTOR: "_-+/",
    _GAP: string.whitespace,
    _LINE_END: "\n\r",
}
_FLAGS_BY_BYTE = np.array(
    [
        sum(flag for flag, chars in _CHAR_FLAGS.items() if chr(n) in chars)
        for n in range(256)
    ],
    np.uint8,
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LENGTH_CLASS = np.digitize(np.arange(40), [3, 6, 9, 13, 17, 24, 32])

# Name suffixes that indicate a password, a key, or a random-looking value that is not a secret.
_PASSWORD, _KEY, _DIGEST, _LINK, _LOGIN = range(1, 6)
_KEYWORDS = {
    _PASSWORD: "password passwd passphrase passcode pwd pass pw secret",
    _KEY: "token key apikey credential credentials auth bearer basic",
    _DIGEST: "commit checksum digest hash md5 sha1 sha256 sha512 etag id uuid",
    _LINK: "is was to",
}
_KEYWORD_SUFFIXES = {
    word[-8:].encode(): keyword_type
    for keyword_type, words in _KEYWORDS.items()
    for word in words.split()
}
_KEYWORD_LAST_BIGRAMS = np.array(
    [int.from_bytes(suffix[-2:], "little") for suffix in _KEYWORD_SUFFIXES], np.uint64
)


def _build_byte_lookup(characters: str) -> np.ndarray:
    return np.array([chr(byte) in characters for byte in range(256)])


_IS_QUOTE = _build_byte_lookup("\"'`")
_IS_DELIMITER = _build_byte_lookup("\"'`=:,;()<>[]{}|\\")
_IS_VOWEL = _build_byte_lookup("aeiouAEIOU")
_SYMBOL_CLASS = (
    _build_byte_lookup("!@#$%^&*~?") + 2 * _build_byte_lookup("./") + 4 * _IS_DELIMITER
)
_SEPARATOR_CLASS = _build_byte_lookup("=:>") + 2 * _build_byte_lookup(".?!;,)")


class Tokens:
    """A tokenized text column. Tokens are indexed consecutively across texts, as in `Words`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = from_binary(texts)
        self._traits = _FLAGS_BY_BYTE.take(self.data)
        in_word = self._traits & _WORD > 0
        in_token = self._traits < _GAP
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self._continues = continues_word[:-1]
        self.starts = np.flatnonzero(in_token & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self._counts = np.diff(self.offsets)
        self._firsts = self.offsets[:-1][self._counts > 0]
        self._lasts = self.offsets[1:][self._counts > 0] - 1

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature indices below `N_FEATURES` for each feature kind."""
        for kind, values in zip(range(_N_KINDS), self._descriptions(), strict=True):
            yield (values & (2**_HASH_BITS - 1)).astype(np.intp) + (kind << _HASH_BITS)

    def _descriptions(self) -> Iterator[np.ndarray]:
        flags = np.bitwise_or.reduceat(self._traits, self.starts).astype(np.int32)
        flags[self._lasts] |= _GAP | _LINE_END
        is_word = flags & _WORD > 0
        lengths = self.ends - self.starts
        gap_after = flags // _GAP
        gap_before = self._previous(gap_after, (_GAP | _LINE_END) // _GAP)
        punct = np.where(is_word, 0, self.data[self.starts]).astype(np.int32)

        is_joinable = flags & (_WORD | _CONNECTOR) > 0
        is_string_start = ~(
            is_joinable & self._previous(is_joinable) & (gap_before == 0)
        )
        string_starts = np.flatnonzero(is_string_start)
        string_ids = np.cumsum(is_string_start) - 1
        string_lengths = np.add.reduceat(lengths, string_starts)
        string_shape = _token_shape(
            np.bitwise_or.reduceat(flags, string_starts), string_lengths
        )
        role = (2 * is_string_start + is_word).astype(np.uint8)

        def encode_string_feature(values: np.ndarray) -> np.ndarray:
            return values[string_ids] * 4 + role

        # Shape features.
        yield np.where(
            is_word, _token_shape(flags, lengths), punct
        ) * 16 + gap_before * 4 + gap_after
        yield encode_string_feature(string_shape)
        transitions = self._switches()
        transition_rate = (
            8 * np.add.reduceat(transitions, string_starts) // string_lengths
        )
        yield encode_string_feature(
            transition_rate * 8 + _LENGTH_CLASS.take(string_lengths, mode="clip")
        )
        byte_starts = self.starts[string_starts]
        prefix_hash = hash_slices(
            self.data, byte_starts, byte_starts + np.minimum(string_lengths, 3)
        )
        yield encode_string_feature(prefix_hash * 2 + (string_lengths > 16))

        # Context features.
        shape = np.where(is_word, string_shape[string_ids], punct)
        yield (self._previous(shape) * 4 + gap_before) * 4 + role
        yield (self._next(shape) * 4 + gap_after) * 4 + role
        token_hash = hash_slices(
            _LOWERCASE_TABLE.take(self.data), self.starts, self.ends
        )
        yield token_hash
        yield self._next(token_hash)
        prev_word = self._of_last_word(token_hash, is_word)
        punct_bigram = self._previous(punct) * 61 + self._previous(
            self._previous(punct)
        )
        yield encode_string_feature(punct_bigram[string_starts])
        yield encode_string_feature(prev_word[string_starts])
        yield encode_string_feature(
            prev_word[string_starts]
            + mix64(self._of_last_word(prev_word, is_word)[string_starts])
        )
        yield encode_string_feature(
            prev_word[string_starts]
            + mix64(string_shape & _DIGIT | (punct_bigram[string_starts] > 0))
        )

        # Value features.
        yield from self._value_descriptions(flags, punct, gap_before, transitions)

        # File type (prose, markup or code), inferred from punctuation, casing and line length.
        indicators = (~is_word, flags & _WORD == _UPPER, flags & _LINE_END > 0)
        buckets = [
            self._grade(indicator) * 3**i for i, indicator in enumerate(indicators)
        ]
        yield np.repeat(sum(buckets), self._counts) * 2 + (
            string_shape[string_ids] & _DIGIT > 0
        )

    def _value_descriptions(
        self,
        flags: np.ndarray,
        punct: np.ndarray,
        gap_before: np.ndarray,
        transitions: np.ndarray,
    ) -> Iterator[np.ndarray]:
        keyword_types = self._cues()
        context_type, separator_type = self._announcements(
            keyword_types, punct, gap_before
        )
        chunk_ids = np.cumsum(gap_before > 0)
        prev_punct = self._previous(punct)
        is_scheme_separator = (
            (punct == ord("/"))
            & (prev_punct == ord(":"))
            & (self._next(punct) == ord("/"))
        )
        in_url = np.isin(chunk_ids, chunk_ids[is_scheme_separator])
        is_delimiter = self._delimiters(
            punct, chunk_ids, in_url, may_quote=(context_type > 0) & ~in_url
        )
        in_phrase = self._phrases(
            punct, gap_before, keyword_types, may_quote=context_type == _PASSWORD
        )
        is_value_start = (
            is_delimiter | self._previous(is_delimiter) | (gap_before > 0) & ~in_phrase
        )
        value_starts = np.flatnonzero(is_value_start)
        value_ids = np.cumsum(is_value_start) - 1
        role = is_value_start.astype(np.uint8) + is_delimiter

        def encode_value_feature(*columns: np.ndarray) -> np.ndarray:
            combined = sum(
                column.astype(np.int64) << 8 * n for n, column in enumerate(columns)
            )
            return mix64(combined)[value_ids] * 4 + role

        lengths = np.add.reduceat(self.ends - self.starts, value_starts)
        length_class = _LENGTH_CLASS.take(lengths, mode="clip")
        char_flags = np.bitwise_or.reduceat(flags, value_starts) & _WORD
        symbol_flags = np.bitwise_or.reduceat(_SYMBOL_CLASS.take(punct), value_starts)
        trailing_punct = np.roll(
            np.where(gap_before[value_starts] > 0, 0, punct[value_starts]), -1
        )
        is_login = (
            in_url[value_starts]
            & (prev_punct[value_starts] == ord(":"))
            & (trailing_punct == ord("@"))
        )
        context_type = np.where(is_login, _LOGIN, context_type[value_starts])
        is_phrase = in_phrase[value_starts]
        quote_flags = _IS_QUOTE[prev_punct[value_starts]] + 2 * is_phrase
        n_vowels = np.add.reduceat(
            _IS_VOWEL.take(self.data), self.starts[value_starts], dtype=np.int32
        )
        transition_rate = 8 * np.add.reduceat(transitions, value_starts) // lengths

        yield encode_value_feature(char_flags, symbol_flags, length_class, is_phrase)
        yield encode_value_feature(
            transition_rate,
            10 * n_vowels // lengths,
            length_class // 2,
            char_flags & _DIGIT,
        )
        yield encode_value_feature(
            context_type, separator_type[value_starts], quote_flags, length_class > 1
        )
        yield encode_value_feature(
            context_type,
            char_flags & (_DIGIT | _LOWER),
            symbol_flags,
            quote_flags,
            (length_class + 1) // 3,
        )
        yield encode_value_feature(context_type, punct[value_starts], trailing_punct)
        # Labels and messages use sentence case, which is rare in passphrases.
        first_char_flags = self._traits[self.starts[value_starts]] & _WORD
        yield encode_value_feature(
            is_phrase * first_char_flags, is_phrase * (char_flags & _DIGIT)
        )

    def _announcements(
        self, keyword_types: np.ndarray, punct: np.ndarray, gap_before: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's preceding keyword type and the type of separator between them."""
        is_word = punct == 0
        context_type = self._of_last_word(keyword_types, is_word)
        is_linked = context_type == _LINK
        context_type = (
            np.where(is_linked, self._of_last_word(context_type, is_word), context_type)
            % _LINK
        )
        separator_flags = self._previous(_SEPARATOR_CLASS.take(punct)) | 2 * (
            gap_before > 1
        )
        indices = np.arange(len(punct))
        after_word = np.maximum.accumulate(
            indices * self._previous(is_word, at_start=True)
        )
        has_assignment, has_terminator = (
            np.maximum.accumulate(np.where(separator_flags & bit, indices, -1))
            >= after_word
            for bit in (1, 2)
        )
        return np.where(has_terminator, 0, context_type), 2 * is_linked + has_assignment

    def _cues(self) -> np.ndarray:
        """Return each token's keyword type based on its suffix, or 0 if none matches.

        A short suffix must be the whole word or start with an uppercase letter.
        """
        padded = np.concatenate(
            [np.zeros(8, np.uint8), _LOWERCASE_TABLE.take(self.data)]
        )
        packed_suffixes = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[
            self.ends
        ]
        candidates = np.flatnonzero(
            np.isin(packed_suffixes >> 48, _KEYWORD_LAST_BIGRAMS, kind="table")
        )
        keyword_types = np.zeros(len(packed_suffixes), np.uint8)
        packed_suffixes = packed_suffixes[candidates]
        for suffix, keyword_type in _KEYWORD_SUFFIXES.items():
            matches = candidates[
                packed_suffixes >> 8 * (8 - len(suffix))
                == int.from_bytes(suffix, "little")
            ]
            prefix_len = self.ends[matches] - len(suffix) - self.starts[matches]
            is_upper = self._traits[self.starts[matches] + prefix_len] & _UPPER > 0
            keyword_types[
                matches[
                    (prefix_len == 0)
                    | (prefix_len > 0) & (is_upper | (len(suffix) > 4))
                ]
            ] = keyword_type
        return keyword_types

    def _delimiters(
        self,
        punct: np.ndarray,
        chunk_ids: np.ndarray,
        in_url: np.ndarray,
        may_quote: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of value delimiters, such as brackets and URL or sentence punctuation."""
        before_parameter = _build_byte_lookup("&?").take(punct) & (
            self._next(self._next(punct)) == ord("=")
        )
        ends_sentence = _build_byte_lookup(".?").take(punct) & (
            self._next(chunk_ids) != chunk_ids
        )
        is_url_separator = in_url & _build_byte_lookup("/@&?").take(punct)
        quotes = np.flatnonzero(_IS_QUOTE.take(punct))
        opens, closes = quotes[:-1], quotes[1:]
        is_pair = (
            may_quote[opens]
            & (punct[opens] == punct[closes])
            & (chunk_ids[opens] == chunk_ids[closes])
        )
        # Don't treat the closing quote of a name, as in "password":"x", as an opening quote.
        is_pair &= (self._previous(punct)[opens] > 0) | (
            self._previous(chunk_ids)[opens] != chunk_ids[opens]
        )
        is_delimiter = (
            _IS_DELIMITER.take(punct)
            | before_parameter
            | ends_sentence
            | is_url_separator
        )
        is_delimiter[
            concat_ranges(opens[is_pair] + 1, (closes - opens - 1)[is_pair])
        ] = False
        return is_delimiter

    def _phrases(
        self,
        punct: np.ndarray,
        gap_before: np.ndarray,
        keyword_types: np.ndarray,
        may_quote: np.ndarray,
    ) -> np.ndarray:
        """Flag tokens in quoted multi-word phrases that have no delimiter or password keyword."""
        is_break = (
            _IS_DELIMITER.take(punct) | (gap_before > 1) | (keyword_types == _PASSWORD)
        )
        breaks = np.flatnonzero(is_break)
        opens, closes = breaks[:-1], breaks[1:]
        is_pair = (
            may_quote[opens] & _IS_QUOTE[punct[opens]] & (punct[opens] == punct[closes])
        )
        is_pair &= (gap_before[opens + 1] == 0) & (gap_before[closes] == 0)
        # A quote directly after a word is an apostrophe or belongs to another pair.
        is_pair &= (gap_before[opens] > 0) | (punct[opens - 1] > 0)
        opens, lengths = opens[is_pair], (closes - opens - 1)[is_pair]
        quoted_indices = concat_ranges(opens + 1, lengths)
        in_phrase = np.zeros(len(punct), bool)
        in_phrase[quoted_indices] = np.repeat(
            row_sums(gap_before[quoted_indices], lengths_to_offsets(lengths)) > 0,
            lengths,
        )
        return in_phrase

    def _switches(self) -> np.ndarray:
        """Count the transitions between lowercase, uppercase and digits in each token."""
        char_classes = self._traits & (_LOWER | _UPPER | _DIGIT)
        is_transition = self._continues.copy()
        is_transition[1:] &= (
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] > 0)
            & (char_classes[:-1] > 0)
        )
        token_indices = np.searchsorted(self.starts, np.flatnonzero(is_transition)) - 1
        return np.bincount(token_indices, minlength=len(self.starts))

    def _previous(self, values: np.ndarray, at_start: int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._firsts] = at_start
        return shifted

    def _next(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self._lasts] = 0
        return shifted

    def _of_last_word(self, values: np.ndarray, is_word: np.ndarray) -> np.ndarray:
        """Return the value of each token's nearest preceding word in the same text, or 0."""
        is_source = self._previous(is_word, at_start=True)
        source_indices = np.maximum.accumulate(np.arange(len(values)) * is_source)
        return self._previous(values)[source_indices]

    def _grade(self, indicator: np.ndarray) -> np.ndarray:
        fraction = row_sums(indicator, self.offsets) / np.maximum(self._counts, 1)
        return np.digitize(fraction, [0.25, 0.45])


def _token_shape(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode character flags and length class as an integer above the ASCII punctuation codes."""
    return (
        128
        + _LENGTH_CLASS.take(lengths, mode="clip") * 32
        + (flags & (_WORD | _NOT_HEX))
    )
