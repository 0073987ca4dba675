"""Merge independently built corpora into one stored corpus without recounting any text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.corpus import read_current_catalog
from wordtide.errors import RequestError
from wordtide.fields import catalog_fields, merge_field_schemas
from wordtide.filesystem import Location
from wordtide.operators.catalog import project_fields
from wordtide.operators.distribution import spread, union_all
from wordtide.operators.encoding import word_id_columns
from wordtide.operators.lengths import (
    add_lengths,
    compute_document_lengths,
    with_initial_lengths,
)
from wordtide.operators.lookup import Lookup
from wordtide.operators.ngrams import sum_frequencies
from wordtide.operators.ranking import with_row_numbers
from wordtide.operators.vocabulary import with_match_keys
from wordtide.plans import layout
from wordtide.session import materialize, run_concurrently, scratch_scope
from wordtide.store import Store

# Composite key of a source entry: the 1-based source index and the entry's id in that source.
_SOURCE_ID_COLUMNS = ["_source", "_old_id"]


def merge_corpora(spark: SparkSession, folders: Sequence[str], output: str) -> Store:
    """Merge the corpora in `folders` into `output` in one commit, leaving the sources unchanged.

    Filenames and words are matched exactly. The first corpus keeps its ids, and new entries from
    each later one get the next ids in their original order. A document's entire record comes from
    the first corpus that lists it, and its counts from the first in which it has words. The merge
    is therefore idempotent: listing a corpus twice or merging it in again has no effect.

    The catalog has the fields of every source, including supplements; see `merge_field_schemas`.
    A filename withdrawn in any source stays withdrawn. Documents from a source without bigrams
    have none. Topics are not carried over, as they are specific to each source's model.

    The `origins` table records each document's lineage, with `record_from` and `counts_from` as
    1-based source indexes. `shared_filenames` lists the sources of each filename found in several.
    """
    stores = [Store(spark, folder) for folder in folders]
    if not stores or Location(spark, output).uri() in {
        Location(spark, f).uri() for f in folders
    }:
        raise RequestError(
            "a merge takes one or more corpora, and an output that is none of them"
        )
    if len(set(map(layout.token_pattern, stores))) > 1:
        raise RequestError("corpora with different token patterns cannot be merged")
    target = Store(spark, output)
    draft = target.draft("merge")
    _declare_merged_settings(draft, stores)
    with scratch_scope(spark):
        doc_mapping, word_mapping = run_concurrently(
            spark,
            [
                lambda: _assign_merged_ids(
                    stores, layout.registry, "filename", "doc_id"
                ),
                lambda: _assign_merged_ids(
                    stores, lambda store: store.read("vocabulary"), "word", "word_id"
                ),
            ],
        )
        origins = materialize(
            _resolve_document_sources(draft, stores, doc_mapping), "origins"
        )
        remapped_counts = _counts(stores, doc_mapping, word_mapping, origins)
        counts = draft.stage(
            placement.aggregate_and_apply_layouts(draft, remapped_counts)
        )

        catalog = _build_merged_catalog(draft, stores, doc_mapping, origins)
        if counts:
            catalog = add_lengths(catalog, compute_document_lengths(counts))
        tables = {
            "vocabulary": lambda: _vocabulary(word_mapping, counts.get("unigrams")),
            "origins": origins.select(
                "filename", "doc_id", "record_from", "counts_from"
            ),
            "shared_filenames": origins.filter(F.size("held_by") > 1).select(
                "filename", "held_by"
            ),
        }
        layout.stage_catalog(
            draft, catalog, beside=tables | placement.copies(draft, counts)
        )
        target.publish(draft)
    return target


def _declare_merged_settings(draft: Store, stores: Sequence[Store]) -> None:
    """Inherit the first corpus's settings, merging all schemas and summing the vocabulary limits."""
    layout.declare_fields(
        draft, merge_field_schemas(map(layout.described_fields, stores))
    )
    placement.declare_layout(draft, **placement.declared(stores[0]))
    sizes = [layout.vocabulary_size(store) for store in stores]
    draft.properties["vocabulary_size"] = None if None in sizes else sum(sizes)
    draft.properties["token_pattern"] = layout.token_pattern(stores[0])


def _union_sources(
    stores: Sequence[Store], read: Callable[[Store], DataFrame | None]
) -> DataFrame:
    """Union the DataFrames that `read` returns for the stores, tagging each row with `_source`."""
    tables = {index: read(store) for index, store in enumerate(stores, 1)}
    available = {index: df for index, df in tables.items() if df is not None}
    return union_all(
        df.withColumn("_source", F.lit(index)) for index, df in available.items()
    )


def _assign_merged_ids(
    stores: Sequence[Store],
    read: Callable[[Store], DataFrame],
    key_col: str,
    id_col: str,
) -> DataFrame:
    """Materialize a mapping from each source entry to its merged `id_col` and `is_first` flag."""
    entries = _union_sources(
        stores,
        lambda store: read(store).select(key_col, F.col(id_col).alias("_old_id")),
    )
    first_entries = entries.groupBy(key_col).agg(
        F.min(F.struct(*_SOURCE_ID_COLUMNS)).alias("first")
    )
    first_entries = materialize(first_entries, f"first-{key_col}s")
    keeps_id = F.col("_source") == 1
    is_new = F.col("first._source") > 1
    (max_id,) = entries.filter(keeps_id).agg(F.max("_old_id")).first()
    new_entries = with_row_numbers(
        first_entries.filter(is_new), ["first"], id_col, after=max_id or 0
    )
    merged_ids = (
        first_entries.filter(~is_new)
        .withColumn(id_col, F.col("first._old_id"))
        .unionByName(new_entries)
    )
    id_mapping = entries.join(merged_ids, key_col).select(
        *(key_col, *_SOURCE_ID_COLUMNS),
        F.when(keeps_id, F.col("_old_id")).otherwise(F.col(id_col)).alias(id_col),
        (keeps_id | (F.struct(*_SOURCE_ID_COLUMNS) == F.col("first"))).alias(
            "is_first"
        ),
    )
    return materialize(id_mapping, f"merged-{id_col}s")


def _resolve_document_sources(
    draft: Store, stores: Sequence[Store], doc_mapping: DataFrame
) -> DataFrame:
    """Resolve the source of each document's record, counts and `state`, and stage withdrawals."""
    if any("withdrawn" in store for store in stores):
        withdrawn_filenames = _union_sources(
            stores, lambda store: store.get("withdrawn")
        ).select("filename")
        withdrawn = doc_mapping.filter("is_first").join(
            withdrawn_filenames, "filename", "left_semi"
        )
        draft.stage({"withdrawn": withdrawn.select("filename", "doc_id")})
        doc_mapping = doc_mapping.join(withdrawn_filenames, "filename", "left_anti")
    columns = (
        "doc_id AS _old_id",
        "nwords > 0 AS has_words",
        "(completed, n_texts) AS state",
    )
    states = _union_sources(
        stores, lambda store: read_current_catalog(store).selectExpr(*columns)
    )
    candidates = doc_mapping.join(states, _SOURCE_ID_COLUMNS)
    return candidates.groupBy("filename", "doc_id").agg(
        F.min("_source").alias("record_from"),
        F.min(F.when(F.col("has_words"), F.col("_source"))).alias("counts_from"),
        F.min_by("state", F.struct(~F.col("has_words"), *_SOURCE_ID_COLUMNS)).alias(
            "_state"
        ),
        F.sort_array(F.collect_set("_source")).alias("held_by"),
    )


def _counts(
    stores: Sequence[Store],
    doc_mapping: DataFrame,
    word_mapping: DataFrame,
    origins: DataFrame,
) -> dict[str, DataFrame]:
    """Remap count rows to the merged ids, using one source per document, without aggregating."""
    count_sources = origins.select("doc_id", F.col("counts_from").alias("_source"))
    docs_with_counts = doc_mapping.join(count_sources, count_sources.columns).select(
        *_SOURCE_ID_COLUMNS, "doc_id"
    )
    doc_lookup = Lookup.of(materialize(docs_with_counts, "counted-documents"))
    word_lookup = Lookup.of(word_mapping.select(*_SOURCE_ID_COLUMNS, "word_id"))
    tables = {}
    for table in ("unigrams", "bigrams"):
        if any(table in store for store in stores):
            df = source_df = _union_sources(stores, lambda store: store.get(table))
            keys = ["doc_id", *word_id_columns(source_df)]
            for key in keys:
                lookup = (doc_lookup if key == "doc_id" else word_lookup).named(
                    "_source", key, "_new_id"
                )
                df = lookup.join(df, ["_source", key], keys_like=source_df)
                df = df.drop(key).withColumnRenamed("_new_id", key)
            tables[table] = df.select(*keys, "freq")
    return tables


def _build_merged_catalog(
    draft: Store, stores: Sequence[Store], doc_mapping: DataFrame, origins: DataFrame
) -> DataFrame:
    """Build the merged catalog. The caller adds document lengths from the counts."""
    fields = catalog_fields(layout.declared_fields(draft))

    def read_conformed_catalog(store: Store) -> DataFrame:
        records = store.read("catalog").withColumnRenamed("doc_id", "line_no")
        return project_fields(records, fields).withColumnRenamed("line_no", "_old_id")

    first_entries = doc_mapping.filter("is_first").select(*_SOURCE_ID_COLUMNS, "doc_id")
    active_docs = first_entries.join(origins.select("doc_id", "_state"), "doc_id")
    records = with_initial_lengths(
        active_docs.join(
            _union_sources(stores, read_conformed_catalog), _SOURCE_ID_COLUMNS
        ).drop(*_SOURCE_ID_COLUMNS)
    )
    state_columns = {name: F.col("_state")[name] for name in ("completed", "n_texts")}
    return records.withColumns(state_columns).drop("_state")


def _vocabulary(word_mapping: DataFrame, unigrams: DataFrame | None) -> DataFrame:
    """Return all source words, including unused ones, with their frequency in the merged corpus."""
    words = word_mapping.filter("is_first").select("word_id", "word")
    if unigrams is None:
        return with_match_keys(words.withColumn("freq", F.lit(0).cast("bigint")))
    word_counts = words.join(
        sum_frequencies(unigrams, "word_id"), "word_id", "left"
    ).fillna(0, ["freq"])
    return with_match_keys(spread(materialize(word_counts, "merged-words")))
