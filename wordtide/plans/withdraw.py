"""Remove documents from a stored corpus, e.g. after a takedown notice or a bad data load."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from wordtide.corpus import Corpus
from wordtide.errors import RequestError
from wordtide.functions.collation import Collation
from wordtide.operators.tallies import DocumentHits
from wordtide.plans.changes import TOMBSTONE_TABLE, stage_catalog_changes, stage_purge
from wordtide.request import Selection, parse_collation
from wordtide.session import materialize, scratch_scope
from wordtide.store import Store


def withdraw_documents(
    spark: SparkSession,
    folder: str,
    limits: Mapping[str, Any],
    collation: Collation | str = Collation.INSENSITIVE,
    defer: bool = False,
) -> Store:
    """Remove the documents that match the search filters in `limits`, in one commit.

    Their records and their rows in every other table are deleted, and the category dictionaries
    are updated. The `withdrawn` table retains each `filename` and `doc_id`, so that the id is never
    reused and no later load reinserts the document. The vocabulary is unchanged. If there is
    nothing to remove, nothing is written. Replaced files remain available to readers of earlier
    commits until a retention job expires `Store.unused_folders`.

    Counts are sorted by word, so deleting even one document may rewrite them all. With `defer`,
    documents are soft-deleted and only the catalog changes. They are excluded from query results
    immediately, but their other rows remain in storage until `purge_withdrawn`, a compaction or a
    non-deferred withdrawal.

    Raises:
        RequestError: If the limits are or contain an empty list or object. A search treats that as
            no filter, so an accidentally empty list of filenames would withdraw everything.
    """
    if _has_empty_part(limits):
        raise RequestError(
            "a withdrawal's limits cannot be empty, nor hold an empty list"
        )
    store = Store(spark, folder)
    corpus = Corpus.from_store(store)
    selection = Selection.from_limits(limits, corpus.catalog.columns)
    with scratch_scope(spark):
        hits = DocumentHits(corpus, [selection], parse_collation(collation))
        matches = hits.rows.filter(hits.includes(selection)).select(
            "filename", "doc_id"
        )
        withdrawn = materialize(matches, "withdrawn")
        if withdrawn.isEmpty():
            return store if defer else purge_withdrawn(spark, folder)
        if defer:
            store.stage(append={TOMBSTONE_TABLE: withdrawn})
        else:
            stage_purge(store, withdrawn)
        stage_catalog_changes(store, removed=withdrawn)
        store.commit(append={"withdrawn": withdrawn})
    return store


def purge_withdrawn(spark: SparkSession, folder: str) -> Store:
    """Hard-delete any rows left by deferred withdrawals, in one pass and one commit."""
    store = Store(spark, folder)
    if TOMBSTONE_TABLE in store:
        stage_purge(store)
        store.commit()
    return store


def _has_empty_part(value: object) -> bool:
    if isinstance(value, Mapping):
        value = list(value.values())
    return isinstance(value, (list, tuple)) and (
        not value or any(map(_has_empty_part, value))
    )
