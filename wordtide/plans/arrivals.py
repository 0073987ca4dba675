"""Append-only ingestion of a single batch from a stream or bulk load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wordtide import placement
from wordtide.operators.lengths import compute_document_lengths
from wordtide.plans.topics import extend_topics
from wordtide.store import Store


def stage_new_counts(
    store: Store,
    counts: Mapping[str, DataFrame],
    shuffle: bool = False,
    **reports: DataFrame,
) -> None:
    """Stage new counts along with their document lengths, by-document copy and topics.

    Set `shuffle` for large batches to order them by word. Small batches are ordered at compaction.
    """
    staged = store.stage(
        append=placement.apply_layouts(store, counts, shuffle) | reports
    )
    store.stage(
        append={
            "arrivals": compute_document_lengths(staged),
            **placement.copies(store, staged),
        }
    )
    if "unigrams" in staged:
        extend_topics(store, staged["unigrams"])
