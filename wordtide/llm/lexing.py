"""Tokenize arrays of texts into exact, lowercased tokens, in chunks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    row_numbers,
    to_binary,
    find_true_runs,
)

STRETCH_BYTES = 4 * 2**20


class TokenChunk(NamedTuple):
    """A chunk of consecutive tokens from a text column.

    Token `i` starts at byte `starts[i]` of `data` and comes from text `rows[i]`. The first `n_own`
    tokens belong to this chunk. The rest are lookahead, repeated at the start of the next chunk.
    """

    data: bytes
    tokens: pa.Array
    starts: np.ndarray
    rows: np.ndarray
    n_own: int


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `byte_values`."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def iter_token_chunks(
    texts: pa.Array, separators: bytes, look_ahead: int = 0
) -> Iterator[TokenChunk]:
    """Split texts on runs of ASCII `separators`, lowercase A to Z, and yield the tokens in chunks.

    A chunk ends with the token that reaches `STRETCH_BYTES`, even in the middle of a text, and
    includes up to `look_ahead` additional tokens. Null texts have no tokens.
    """
    content, offsets = from_binary(texts)
    escaped = re.escape(separators)
    tail_pattern = re.compile(
        b"([^%s]*+)(?:[%s]*+[^%s]++){0,%d}" % (escaped, escaped, escaped, look_ahead)
    )
    start = 0
    while start < len(content):
        tail_match = tail_pattern.match(
            content.data, min(start + STRETCH_BYTES, len(content))
        )
        data = content[start : tail_match.end()].tobytes().lower()
        in_token = ~byte_mask(data, separators)
        bounds = np.clip(offsets - start, 0, len(data))
        starts, ends = find_true_runs(in_token, bounds)
        if n_chunk_tokens := int(np.searchsorted(starts, tail_match.end(1) - start)):
            tokens = to_binary(
                np.frombuffer(data, np.uint8)[in_token],
                lengths_to_offsets(ends - starts),
            )
            rows = row_numbers(np.diff(np.searchsorted(starts, bounds)))
            yield TokenChunk(data, tokens, starts, rows, n_chunk_tokens)
        start = tail_match.end(1)
