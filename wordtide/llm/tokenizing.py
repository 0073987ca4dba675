"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from wordtide.llm.arrays import from_lists
from wordtide.llm.chunk_cache import ChunkCache
from wordtide.llm.tasks import kept_while_used, map_column
from wordtide.llm.words import is_whitespace

# Tokenizer pipeline steps that split text at every boundary marked by `_word_boundary_mask`.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps whose output is unaffected by splitting the text at those boundaries.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`.

    The file must exist at this path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@kept_while_used
def load_encoder(path: str) -> ChunkCache:
    """Load an encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    Truncation and padding are disabled. Tokenizers not known to support per-word encoding fall back
    to whole texts, which is slower. The encoder and its cache stay loaded while tasks use them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    supports_per_word = _supports_per_word_encoding(json.loads(config_json))
    return ChunkCache(
        _word_boundary_mask if supports_per_word else _no_boundary_mask, encode
    )


def checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each row's ids, encoded as little-endian unsigned 32-bit integers."""
    buffer = memoryview(ids.astype("<u4"))
    bounds = offsets.tolist()
    return pa.array(
        [zlib.crc32(buffer[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.int64(),
    )


def ids_checksum(ids: Column) -> Column:
    """Apply `checksums` to a column of token id arrays, treating null arrays as empty."""
    return map_column(ids, lambda id_lists: checksums(*from_lists(id_lists)), "long")


def _supports_per_word_encoding(config: dict) -> bool:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            steps += step.get(sequence_key, [step])

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    def may_cross_boundary(token: dict) -> bool:
        has_delimiter = any(
            delimiter in token["content"] for delimiter in " \t\n\v\f\r,."
        )
        return has_delimiter or token["lstrip"] or token["rstrip"]

    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not any(map(may_cross_boundary, config.get("added_tokens", [])))
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the start of whitespace runs, and commas or periods after a lowercase ASCII letter."""
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_space[1:] & ~is_space[:-1]
    # These UTF-8 lead bytes can start Unicode whitespace, so the run may have begun earlier.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:] |= is_lowercase[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_boundary


def _no_boundary_mask(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)
