"""Exact verification of candidate pairs within one block of texts.

A document just below the similarity threshold for a large near-duplicate cluster has many of its
members as candidates but matches none. Its overlap with the union of their shingles is an upper
bound on its overlap with any one member, so a single comparison with that union prunes most members
by set size alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

from wordtide.llm.pigeonhole import SimilarityOptions
from wordtide.llm.tasks import Batches, Columns

# With fewer candidates than this, comparing each one directly is faster.
_MIN_POOL_SIZE = 4


class DocumentBlock:
    """Build-side `(doc_id, text)` rows with lazily computed shingle sets and component unions."""

    def __init__(
        self, similarity: SimilarityOptions, build_rows: pa.RecordBatch
    ) -> None:
        self._similarity = similarity
        self._texts = build_rows["text"]
        self._row_of = {
            doc_id: row for row, doc_id in enumerate(build_rows["doc_id"].to_pylist())
        }
        self._sets: dict[int, set[bytes]] = {}
        self._pools: dict[int, set[bytes]] = defaultdict(set)
        self._pooled: set[int] = set()

    def within_reach(
        self, probe_shingles: set[bytes], component_id: int, members: list[int]
    ) -> list[int]:
        """Filter a component's `members` to those that could match `probe_shingles`."""
        if len(members) < _MIN_POOL_SIZE:
            return members
        shingle_union = self._pools[component_id]
        shingle_union.update(
            *(self._set_of(member) for member in members if member not in self._pooled)
        )
        self._pooled.update(members)
        max_overlap = len(probe_shingles & shingle_union)
        is_match = self._similarity.links
        return [
            member
            for member in members
            if is_match(max_overlap, len(probe_shingles), len(self._set_of(member)))
        ]

    def first_link(
        self, probe_shingles: set[bytes], members: list[int]
    ) -> tuple[int, float] | None:
        """Return the first matching member and its exact Jaccard similarity, or None."""
        for member in members:
            member_shingles = self._set_of(member)
            n_common = len(probe_shingles & member_shingles)
            if self._similarity.links(
                n_common, len(probe_shingles), len(member_shingles)
            ):
                return member, n_common / (
                    len(probe_shingles) + len(member_shingles) - n_common
                )
        return None

    def _set_of(self, doc_id: int) -> set[bytes]:
        if doc_id not in self._sets:
            text = self._texts[self._row_of[doc_id]].as_py()
            self._sets[doc_id] = self._similarity.shingles(text)
        return self._sets[doc_id]


def verify(
    similarity: SimilarityOptions, build_rows: pa.RecordBatch, visitors: Batches
) -> Iterator[Columns]:
    """Yield `(a, b, similarity)` edges, at most one per probe row and candidate component."""
    block = DocumentBlock(similarity, build_rows)
    for batch in visitors:
        edges = []
        probe_rows = zip(batch["doc_id"].to_pylist(), batch["text"], batch["partners"])
        for doc_id, text, candidates in probe_rows:
            probe_shingles = similarity.shingles(text.as_py())
            for component_id, members in _group_by_component(candidates.values).items():
                if match := block.first_link(
                    probe_shingles,
                    block.within_reach(probe_shingles, component_id, members),
                ):
                    match_id, jaccard = match
                    edges.append((*sorted([doc_id, match_id]), jaccard))
        if edges:
            yield list(zip(*edges))


def _group_by_component(candidates: pa.StructArray) -> dict[int, list[int]]:
    members = defaultdict(list)
    columns = (
        candidates.field(name).to_numpy().tolist()
        for name in ("doc_id", "component_id")
    )
    for doc_id, component_id in zip(*columns):
        members[component_id].append(doc_id)
    return members
