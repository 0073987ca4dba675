"""SentencePiece encoding and decoding as column functions. Neither triggers a shuffle.

Every executor must have the model file at the given path.
"""

from __future__ import annotations

import codecs
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wordtide.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    batch_slices_by_size,
    to_binary,
)
from wordtide.llm.chunk_cache import ENCODE_BATCH_BYTES, ChunkCache
from wordtide.llm.piece_model import PieceModel
from wordtide.llm.tasks import map_column, map_text

SPACE_MARK = "▁"
_IDS_PER_BATCH = 2**18

_DECODE_ERROR_HANDLER = "wordtide.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(text: Column, model_path: str) -> Column:
    """Encode text as an `array<int>` of token IDs, without truncation.

    Null or empty text returns an empty array.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return load_codec(model_path).encode(texts)

    return map_text(text, encode, "array<int>", ENCODE_BATCH_BYTES)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode token IDs to text, which matches the original up to the model's normalization.

    Null arrays and control IDs decode to an empty string. Null and out-of-vocabulary IDs decode to
    the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    return map_column(
        ids, lambda id_lists: load_codec(model_path).decode(id_lists), "string"
    )


def encode_and_check(text: Column, model_path: str) -> Column:
    """Return a struct of token `ids` and `round_trip`, true if they decode to the exact input.

    Both steps run in one Python worker to avoid sending the IDs back to Python for the check.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        codec = load_codec(model_path)
        ids = codec.encode(texts)
        matches_input = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trip"])

    result_schema = "struct<ids:array<int>, round_trip:boolean>"
    return map_text(text, encode_and_verify, result_schema, ENCODE_BATCH_BYTES)


class PieceCodec:
    """Encodes and decodes Arrow arrays, caching the segmentation of each distinct word."""

    def __init__(self, model: PieceModel) -> None:
        self._processor = processor = model.processor
        self._cache = ChunkCache(
            model.sure_boundaries,
            lambda chunks: [list(model.encode(chunk)) for chunk in chunks],
        )
        piece_ids = range(processor.vocab_size())
        self._surfaces, self._offsets = from_binary(
            pa.array(map(self._surface, piece_ids))
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._may_hold_added_space = np.array(
            [
                adds_dummy_prefix and processor.id_to_piece(i).startswith(SPACE_MARK)
                for i in piece_ids
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. `texts` must not contain nulls."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        return self._cache.encode(pa.array(normalized, pa.string()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        batches = batch_slices_by_size(counts, _IDS_PER_BATCH)
        return pa.concat_arrays(
            [self._decode(id_lists[batch], counts[batch]) for batch in batches]
        )

    def _decode(self, id_lists: pa.Array, counts: np.ndarray) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < self._processor.vocab_size())
        ids = np.where(in_vocab, ids, self._processor.unk_id())
        starts = self._offsets[ids]
        ends = self._offsets[ids + 1]

        non_empty = np.flatnonzero(ends > starts)
        first_in_row = non_empty[
            np.diff(row_numbers(counts)[non_empty], prepend=-1) > 0
        ]
        starts[first_in_row] += self._may_hold_added_space[ids[first_in_row]]
        text_bytes = self._surfaces[concat_ranges(starts, ends - starts)]
        texts = to_binary(
            text_bytes, lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)]
        ).to_pylist()
        return pa.array(
            [text.decode(errors=_DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._processor.is_control(piece_id) or self._processor.is_unknown(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


@lru_cache(maxsize=1)
def load_codec(model_path: str) -> PieceCodec:
    """Load the codec for a model file. Each Python worker reuses the codec and its cache."""
    return PieceCodec(PieceModel(Path(model_path).read_bytes()))
