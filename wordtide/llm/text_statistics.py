"""Document-level composition and repetition statistics. None requires a word list."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import find_run_offsets, row_numbers, row_sums, find_true_runs
from wordtide.llm.words import Words, hash_slices

_BYTE_KINDS = {
    "non_ascii": "".join(map(chr, range(128, 256))),
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "symbols": "",
}
_N_LETTER_KINDS = 3

STATISTICS = (
    *_BYTE_KINDS,
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "distinct_words",
    "commonest_word",
    "stutters",
    "repeated_trigrams",
    "line_length",
    "finished_lines",
    "repeated_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Most are ratios, with 0/0 treated as 0."""
    words = Words(texts)
    byte_kinds = _build_byte_kind_table().take(words.data)
    stats = _byte_statistics(words, byte_kinds) | _word_statistics(words, byte_kinds)
    stats |= _repetition_statistics(words) | _line_statistics(words)
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _build_byte_kind_table() -> np.ndarray:
    table = np.full(256, len(_BYTE_KINDS) - 1, np.uint8)
    for kind, characters in enumerate(_BYTE_KINDS.values()):
        table[list(map(ord, characters))] = kind
    return table


def _byte_statistics(words: Words, byte_kinds: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(words.byte_offsets)
    n_kinds = len(_BYTE_KINDS)
    bin_ids = np.repeat(np.arange(len(sizes)) * n_kinds, sizes) + byte_kinds
    counts = np.bincount(bin_ids, minlength=len(sizes) * n_kinds).reshape(-1, n_kinds)
    return {
        name: _safe_ratio(column, sizes) for name, column in zip(_BYTE_KINDS, counts.T)
    }


def _word_statistics(words: Words, byte_kinds: np.ndarray) -> dict[str, np.ndarray]:
    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(row_sums(values, words.offsets), words.counts)

    lengths = words.ends - words.starts
    first_symbol_kind = list(_BYTE_KINDS).index("exclamations")
    return {
        "n_words": words.counts,
        "word_length": mean(lengths),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths > 15),
        "words_without_letters": mean(
            np.minimum.reduceat(byte_kinds, words.starts) >= _N_LETTER_KINDS
        ),
        "words_ending_in_symbols": mean(
            byte_kinds[words.ends - 1] >= first_symbol_kind
        ),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    text_ids = row_numbers(words.counts)
    item_text_ids, frequencies = _count_items_per_text(text_ids, words.hashes, n_texts)
    max_frequencies = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequencies, item_text_ids, frequencies)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    trigram_text_ids, trigram_starts = words.windows(3)
    return {
        "distinct_words": _safe_ratio(
            np.bincount(item_text_ids, minlength=n_texts), words.counts
        ),
        "commonest_word": _safe_ratio(max_frequencies, words.counts),
        "stutters": _safe_ratio(
            np.bincount(text_ids[1:][repeats_previous], minlength=n_texts), words.counts
        ),
        "repeated_trigrams": _duplicate_fraction(
            trigram_text_ids, words.hash_runs(trigram_starts, 3), n_texts
        ),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    data = words.data
    starts, ends = find_true_runs(
        (data != ord("\n")) & (data != ord("\r")), words.byte_offsets
    )
    offsets = np.searchsorted(starts, words.byte_offsets)
    line_counts = np.diff(offsets)
    hashes = hash_slices(data, starts, ends)
    has_terminal_punctuation = np.isin(data[ends - 1], list(b'.?"'))
    return {
        "line_length": _safe_ratio(words.counts, line_counts),
        "finished_lines": _safe_ratio(
            row_sums(has_terminal_punctuation, offsets), line_counts
        ),
        "repeated_lines": _duplicate_fraction(
            row_numbers(line_counts), hashes, len(line_counts)
        ),
    }


def _duplicate_fraction(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in that text."""
    item_text_ids, frequencies = _count_items_per_text(text_ids, hashes, n_texts)
    return _safe_ratio(
        np.bincount(item_text_ids, frequencies - 1, n_texts),
        np.bincount(item_text_ids, frequencies, n_texts),
    )


def _count_items_per_text(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, item) pair."""
    hash_bits = 64 - max(20, n_texts.bit_length())
    keys = np.sort(text_ids.astype(np.uint64) << hash_bits | hashes >> (64 - hash_bits))
    run_offsets = find_run_offsets(keys)
    return (keys[run_offsets[:-1]] >> hash_bits).astype(np.int64), np.diff(run_offsets)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
