"""SentencePiece tokenization using a streaming Viterbi search.

The search keeps the best path to each boundary where a piece may still start, so its window is
never longer than the longest piece. Once all of those paths share a common boundary, the token
ids before it are final, and are emitted and dropped from memory.

A unigram model scores a path by its pieces' log-probabilities. A BPE model uses merge ranks
instead: its segmentation is the unique path on which BPE merging reproduces every pair of adjacent
pieces. Each BPE transition is therefore either zero-cost or invalid, and the same search applies.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

# SentencePiece protobuf field numbers and enum values, and its penalty for unknown characters.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

# A path is (end position, score, last piece, parent path). The initial path has an empty piece.
Path = tuple[int, float, str, "Path | None"]
# Key under which a terminal trie node stores its piece.
_ENDS = ""


class PieceModel:
    """A unigram or BPE model without user-defined or unused pieces."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._is_bpe, normal_ids = _read_model_types(model_proto)
        self._ids = {processor.id_to_piece(idx): idx for idx in normal_ids}
        self._scores = {
            piece: processor.get_score(idx) for piece, idx in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, self._ids))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = byte_ids if all(map(processor.is_byte, byte_ids)) else None
        self._stay_apart = lru_cache(maxsize=2**18)(self._merging_keeps)

        self._trie: dict = {}
        for piece in self._ids:
            node = self._trie
            for char in piece:
                node = node.setdefault(char, {})
            node[_ENDS] = piece

        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for piece_bytes in map(str.encode, self._ids):
            self._joins[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        if self._byte_ids is None:
            is_unknown = [
                byte > 0x7F or chr(byte) not in self._ids for byte in range(256)
            ]
            self._joins |= np.outer(is_unknown, is_unknown)

    def sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets in normalized text that no piece can span."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary

    def encode(self, chars: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of normalized text as soon as each is known to be final.

        Out-of-vocabulary characters fall back to their UTF-8 bytes. If the model has no byte
        pieces, each run of such characters collapses to a single unknown id.
        """
        prev_was_unknown = False
        for piece in self._segment(chars):
            piece_id = self._ids.get(piece)
            if piece_id is not None:
                yield piece_id
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            elif not prev_was_unknown:
                yield self.processor.unk_id()
            prev_was_unknown = piece_id is None

    def _segment(self, chars: Iterable[str]) -> Iterator[str]:
        extend = self._extend_by_merges if self._is_bpe else self._extend_by_scores
        root = self._trie
        best_path: Path = (0, 0.0, "", None)
        window = [(root, best_path)]
        next_flush = self.longest
        for pos, char in enumerate(chars, 1):
            window = [(node[char], path) for node, path in window if char in node]
            best_path = extend(window, best_path, char, pos)
            window.append((root, best_path))
            if pos >= next_flush:
                ancestor = _last_common_boundary([path for _, path in window])
                yield from _backtrack_pieces(ancestor)
                window = _truncate_paths(ancestor, window)
                best_path = window[-1][1]
                # Back off while the paths have not converged, to keep the running time linear.
                next_flush = pos + max(self.longest, pos - ancestor[0])
        yield from _backtrack_pieces(best_path)

    def _extend_by_scores(
        self, window: list, prev_path: Path, char: str, pos: int
    ) -> Path:
        candidates = [
            (pos, path[1] + self._scores[node[_ENDS]], node[_ENDS], path)
            for node, path in window
            if _ENDS in node
        ]
        if char not in self._ids:
            candidates.append(
                (pos, prev_path[1] + self._unknown_score, char, prev_path)
            )
        return max(candidates, key=lambda candidate: candidate[1])

    def _extend_by_merges(
        self, window: list, prev_path: Path, char: str, pos: int
    ) -> Path:
        """Extend the BPE path. Exactly one step is valid, so a single character needs no check."""
        for node, path in window:
            if _ENDS in node and (
                path is prev_path or self._stay_apart(path[2], node[_ENDS])
            ):
                return pos, 0.0, node[_ENDS], path
        return pos, 0.0, char, prev_path

    def _merging_keeps(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` reproduces the same two pieces."""
        get_score, neg_inf = self._scores.get, -math.inf
        symbols, boundary = [*left, *right], len(left)
        merge_scores = [get_score(a + b, neg_inf) for a, b in zip(symbols, symbols[1:])]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            idx = merge_scores.index(best_score)
            if idx == boundary - 1:
                return False
            boundary -= idx < boundary
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], neg_inf
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], neg_inf)
        return boundary <= 1 and len(symbols) == boundary + 1


def _last_common_boundary(paths: list[Path]) -> Path:
    """Return the most recent common ancestor of all the paths."""
    frontier = {path[0]: path for path in paths}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[3]
        frontier[parent[0]] = parent
    return frontier.popitem()[1]


def _backtrack_pieces(path: Path) -> list[str]:
    pieces = []
    while path[3] is not None:
        pieces.append(path[2])
        path = path[3]
    return pieces[::-1]


def _truncate_paths(ancestor: Path, window: list) -> list:
    """Return a copy of the window with every path truncated to start at `ancestor`."""
    copies = {ancestor[0]: (*ancestor[:3], None)}
    for _, path in window:
        to_copy = []
        while path[0] not in copies:
            to_copy.append(path)
            path = path[3]
        for step in reversed(to_copy):
            copies[step[0]] = (*step[:3], copies[step[3][0]])
    return [(node, copies[path[0]]) for node, path in window]


def _read_model_types(model_proto: bytes) -> tuple[bool, list[int]]:
    """Return whether the model is BPE, and the ids of its normal pieces."""
    fields = list(_fields(model_proto))
    model_type = dict(_fields(dict(fields).get(_TRAINER, b""))).get(
        _MODEL_TYPE, _UNIGRAM
    )
    pieces = (
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    types = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
    if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
        raise ValueError(
            "the model must be unigram or BPE, without user-defined or unused pieces"
        )
    return model_type == _BPE, [
        idx for idx, kind in enumerate(types) if kind == _NORMAL
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
