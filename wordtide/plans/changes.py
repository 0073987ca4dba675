"""Incremental document upserts and deletes, with cost proportional to the size of the change."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.operators.categories import compute_count_deltas, rank_changed_categories
from wordtide.operators.distribution import summing_tasks, union_all
from wordtide.operators.lengths import add_lengths
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.plans import layout
from wordtide.session import materialize, run_concurrently
from wordtide.store import Store
from wordtide.tables import range_of

# A catalog range that reaches this many slices is compacted during the next change.
MOST_SLICES = 8

# Lists withdrawn documents that are deleted from the catalog but not yet purged from other tables.
TOMBSTONE_TABLE = "unpurged"


def stage_catalog_changes(
    store: Store,
    records: DataFrame | None = None,
    *,
    removed: DataFrame | None = None,
    lengths: DataFrame | None = None,
    completes: bool = False,
) -> None:
    """Stage catalog changes, rewriting only the slices that contain a changed document.

    New documents are written to a separate slice. Category dictionaries are updated from the count
    deltas of added and removed rows, without a full recount, and are unchanged if these cancel out.

    Args:
        store: The corpus store.
        records: Catalog rows to upsert by `doc_id`, without supplement columns.
        removed: The `doc_id` of each document to delete.
        lengths: Newly computed lengths to add; see `add_lengths` for these and for `completes`.
    """
    empty_catalog = store.read("catalog", [])
    upserts = empty_catalog
    if records is not None:
        upserts = materialize(
            empty_catalog.unionByName(layout.with_supplements(store, records)),
            "records",
        )
    if lengths is not None:
        lengths = materialize(lengths, "lengths")
    changed_ids = _union_doc_ids(upserts, removed)

    slices = store.slices("catalog")
    ranges_to_compact = {
        n for n, count in Counter(map(range_of, slices)).items() if count >= MOST_SLICES
    }
    affected_slices = placement.slices_holding(
        store, "catalog", Lookup.of(_union_doc_ids(changed_ids, lengths))
    )
    slices_to_rewrite = sorted(
        {
            *affected_slices,
            *(name for name in slices if range_of(name) in ranges_to_compact),
        }
    )
    existing = store.read("catalog", slices_to_rewrite)
    merged = (
        existing.join(changed_ids, "doc_id", "left_anti")
        .select(*existing.columns)
        .unionByName(upserts)
    )
    if lengths is not None:
        merged = add_lengths(merged, lengths, completes)

    replacements = {}
    if category_cols := layout.categorical_columns(store):
        stale_rows = existing.join(changed_ids, "doc_id", "left_semi")
        deltas = materialize(
            compute_count_deltas(upserts, stale_rows, category_cols), "category-changes"
        )
        if not deltas.isEmpty():
            categories = store.read("categories")
            replacements["categories"] = partial(
                rank_changed_categories, categories, deltas
            )
    store.stage(
        replacements,
        {"catalog": placement.apply_layout(store, "catalog", merged)},
        slices_to_rewrite,
    )


def stage_removal(store: Store, tables: Iterable[str], documents: DataFrame) -> None:
    """Stage the deletion of stored `documents` from `tables`, rewriting only affected slices.

    Rows are matched on `doc_id`, falling back to `filename`. Tables with neither are skipped.
    """
    doc_lookup, lookups = Lookup.of(documents), {}
    for table in tables:
        dtypes = dict(store.read(table, []).dtypes)
        if join_key := next(
            (name for name in ("doc_id", "filename") if name in dtypes), None
        ):
            lookups[table] = replace(
                doc_lookup,
                table=documents.select(F.col(join_key).cast(dtypes[join_key])),
            )
    slice_searches = [
        partial(placement.slices_holding, store, *entry) for entry in lookups.items()
    ]

    retained, slices_to_rewrite = {}, []
    for (table, lookup), slices in zip(
        lookups.items(), run_concurrently(store.spark, slice_searches)
    ):
        if slices:
            df = store.read(table, slices)
            retained[table] = lookup.join(df, lookup.table.columns, "left_anti").select(
                *df.columns
            )
            slices_to_rewrite += slices
    # A broadcast join preserves the files' range partitioning by word. However, one input split of
    # a large table combines many files, which is too many rows for a single task to sort.
    needs_shuffle = not doc_lookup.is_small or any(
        map(summing_tasks, retained.values())
    )
    write_specs = placement.apply_layouts(store, retained, shuffle=needs_shuffle)
    store.stage(append=write_specs, instead_of=slices_to_rewrite)


def stage_purge(
    store: Store, removed: DataFrame | None = None, spared: Collection[str] = ()
) -> None:
    """Stage a purge of the documents in `TOMBSTONE_TABLE` and the stored documents in `removed`.

    Tables in `spared` are the caller's responsibility, for example when it rewrites them anyway.
    """
    if documents := [
        df for df in (store.get(TOMBSTONE_TABLE), removed) if df is not None
    ]:
        store.forget(TOMBSTONE_TABLE)
        tables = set(store.tables) - {"catalog", "withdrawn", *spared}
        stage_removal(store, tables, union_all(documents))


def exclude_withdrawn(store: Store, counts: DataFrame) -> DataFrame:
    """Filter tombstoned documents out of `counts`, for jobs that do not join to the catalog."""
    if TOMBSTONE_TABLE not in store:
        return counts
    return join_lookup(
        counts, store.read(TOMBSTONE_TABLE).select("doc_id"), "doc_id", "left_anti"
    )


def _union_doc_ids(*tables: DataFrame | None) -> DataFrame:
    return union_all(table.select("doc_id") for table in tables if table is not None)
