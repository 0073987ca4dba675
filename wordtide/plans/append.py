"""Incremental corpus loads. Each job commits once, so a failed run never loses or duplicates data.

New counts are written to new folders and assigned topics if the corpus has a topic model. Only the
catalog slices that contain a changed document are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.corpus import read_current_catalog
from wordtide.errors import RequestError
from wordtide.fields import Field
from wordtide.operators import encoding
from wordtide.operators.catalog import (
    conform_records,
    assign_new_doc_ids,
    prepare_documents,
)
from wordtide.operators.distribution import union_all
from wordtide.operators.lengths import (
    LENGTH_COLUMNS,
    add_lengths,
    is_unprocessed,
    compute_document_lengths,
    with_initial_lengths,
)
from wordtide.operators.lookup import Lookup
from wordtide.operators.ngrams import sum_frequencies, tokenized, word_frequencies
from wordtide.operators.vocabulary import extend_vocabulary, with_match_keys
from wordtide.plans import layout
from wordtide.plans.changes import stage_catalog_changes
from wordtide.plans.metadata import get_upsert_records, get_upsert_outcomes
from wordtide.plans.topics import extend_topics
from wordtide.session import materialize, scratch_scope
from wordtide.sources.catalog import (
    filter_accepted,
    parse_catalog_lines,
    read_catalog,
    filter_rejected,
)
from wordtide.sources.counts import read_feature_counts, with_rejection_reason
from wordtide.sources.identity import digest_rows
from wordtide.sources.lines import read_numbered_lines
from wordtide.sources.texts import read_text_dir, read_text_lines
from wordtide.store import Store

# Maximum vocabulary size: a number, None for no limit, or "unchanged" to keep the current limit.
VocabularySize = int | None | Literal["unchanged"]


def import_corpus(
    folder: str,
    registry: DataFrame,
    vocabulary: DataFrame,
    counts: DataFrame | None = None,
    records: DataFrame | None = None,
    fields: Sequence[Field] = (),
    by_document: bool = True,
) -> Store:
    """Import the output of another build as a corpus, preserving all of its ids.

    Args:
        folder: Root directory of the corpus.
        registry: `(doc_id, filename, completed)` rows.
        vocabulary: `(word_id, word, freq)` rows.
        counts: `(doc_id, word1_id, word2_id, freq)` rows. Counts for incomplete documents are
            written to the `leftovers` table, which searches ignore and which
            `append_documents` can clear without rewriting any completed counts.
        records: Catalog records for the registered filenames.
        fields: Field descriptions for the columns of `records`.
        by_document: See `BuildOptions`.
    """
    store = Store(registry.sparkSession, folder)
    draft = store.draft("import")
    layout.declare_fields(draft, fields)
    n_docs, min_id, max_id = registry.agg(
        F.count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    # External ids may be sparse, so widen the ranges to keep about the same document count in each.
    id_spacing = max(1, (max_id - min_id) // n_docs) if n_docs else 1
    placement.declare_layout(draft, by_document, placement.IDS_PER_RANGE * id_spacing)
    entries = registry.select(
        "doc_id", "filename", F.col("completed").alias("_completed")
    )
    if records is not None:
        metadata = prepare_documents(records, fields).drop("line_no")
        entries = entries.join(metadata, "filename", "left")
    catalog = (
        with_initial_lengths(entries)
        .withColumn("completed", F.col("_completed"))
        .drop("_completed")
    )

    tables = {"vocabulary": vocabulary}
    if counts is not None:
        completed_ids = Lookup.of(registry.filter("completed").select("doc_id"))
        completed_counts = encoding.split_counts(
            completed_ids.join(counts, "doc_id", "left_semi")
        )
        tables |= placement.apply_layouts(draft, completed_counts)
        tables["leftovers"] = completed_ids.join(counts, "doc_id", "left_anti")
    staged = draft.stage(tables)
    if counts is not None:
        catalog = add_lengths(catalog, compute_document_lengths(staged))
    layout.stage_catalog(draft, catalog, beside=placement.copies(draft, staged))
    store.publish(draft)
    return store


def append_documents(
    folder: str,
    records: DataFrame,
    texts: DataFrame | None = None,
    *,
    feature_counts: DataFrame | None = None,
) -> Store:
    """Register new filenames from `records` and append counts using the existing vocabulary.

    `texts` are counted only for documents that have no counts yet; other documents are unchanged.
    Texts with unregistered filenames are reported in the `unclaimed` table.

    Unigrams in `feature_counts` are added to any registered document, because suppliers send long
    works page by page. Other rows are written to `dropped_counts` with a rejection reason, and
    `last_append` reports `added_words` and `dropped_rows` per document.

    Appending the same input again does not change any id or count.
    """
    if (texts is None) == (feature_counts is None):
        raise RequestError("an append takes either texts or feature counts")
    store = Store(records.sparkSession, folder)
    with scratch_scope(store.spark):
        if feature_counts is None:
            return _append_texts(store, records, texts)
        return _append_counts(store, records, feature_counts)


def append_from_files(
    spark: SparkSession,
    folder: str,
    catalog_path: str,
    bundles_path: str | None = None,
    text_dir: str | None = None,
    counts_path: str | None = None,
) -> Store:
    """Like `append_documents`, but read a JSONL catalog and bundles, text files or count files.

    Invalid input lines are written to the `rejected_records` and `skipped_lines` tables.
    """
    if bool(bundles_path or text_dir) == bool(counts_path):
        raise RequestError("an append takes either texts or feature counts")
    with scratch_scope(spark):
        store = Store(spark, folder)
        parsed = read_catalog(spark, catalog_path)
        store.stage({"rejected_records": filter_rejected(parsed)})
        records = conform_records(
            filter_accepted(parsed), layout.declared_fields(store)
        )
        if counts_path:
            return _append_counts(
                store, records, read_feature_counts(spark, counts_path)
            )
        return _append_texts(
            store, records, _read_input_texts(store, bundles_path, text_dir)
        )


def update_corpus(
    folder: str,
    catalog_lines: DataFrame,
    texts: DataFrame,
    earlier_texts: DataFrame | None = None,
    vocabulary_size: VocabularySize = "unchanged",
) -> Store:
    """Upsert numbered `catalog_lines`, extend the vocabulary and count the new texts.

    Records are upserted as in `merge_records`, and all `texts` contribute to the vocabulary. Only
    documents without counts are counted, using both `texts` and `earlier_texts`, so a late-arriving
    record is matched to a text received before it. Existing ids are preserved and the update is
    idempotent. The `last_update` table reports `outcome` and `n_new_texts` per document.

    The vocabulary keeps the size limit it was built with unless `vocabulary_size` overrides it.
    """
    store = Store(texts.sparkSession, folder)
    with scratch_scope(store.spark):
        return _apply_update(
            store, catalog_lines, texts, earlier_texts, vocabulary_size
        )


def update_from_files(
    spark: SparkSession,
    folder: str,
    catalog_path: str,
    bundles_path: str | None = None,
    text_dir: str | None = None,
    earlier_texts: DataFrame | None = None,
    vocabulary_size: VocabularySize = "unchanged",
) -> Store:
    """Like `update_corpus`, but read files. Bundle lines without a tab go to `skipped_lines`."""
    if not (bundles_path or text_dir):
        raise RequestError(
            "name the line bundles or the folder of texts of the delivery"
        )
    with scratch_scope(spark):
        store = Store(spark, folder)
        catalog_lines = read_numbered_lines(spark, catalog_path)
        texts = _read_input_texts(store, bundles_path, text_dir)
        return _apply_update(
            store, catalog_lines, texts, earlier_texts, vocabulary_size
        )


def grow_vocabulary(
    folder: str, texts: DataFrame, max_size: VocabularySize = "unchanged"
) -> Store:
    """Add new words from `texts` to the corpus vocabulary. Call this before appending the texts.

    Existing ids are preserved. Counts for the new words are not backfilled for earlier documents.
    """
    store = Store(texts.sparkSession, folder)
    with scratch_scope(store.spark):
        store.commit({"vocabulary": _build_extended_vocabulary(store, texts, max_size)})
    return store


def _read_input_texts(
    store: Store, bundles_path: str | None, text_dir: str | None
) -> DataFrame:
    text_dfs = []
    if bundles_path:
        bundle_texts, skipped_lines = read_text_lines(store.spark, bundles_path)
        store.stage({"skipped_lines": skipped_lines})
        text_dfs.append(bundle_texts)
    if text_dir:
        text_dfs.append(
            materialize(read_text_dir(store.spark, text_dir), "single-texts")
        )
    return union_all(text_dfs)


def _build_extended_vocabulary(
    store: Store, texts: DataFrame, max_size: VocabularySize
) -> DataFrame:
    if max_size != "unchanged":
        store.properties["vocabulary_size"] = max_size
    existing = with_match_keys(store.read("vocabulary"))
    frequencies = word_frequencies(texts, layout.token_pattern(store))
    extended = extend_vocabulary(existing, frequencies, layout.vocabulary_size(store))
    return existing.unionByName(
        with_match_keys(extended.filter("is_new").drop("is_new"))
    )


def _prepare_new_documents(store: Store, records: DataFrame) -> DataFrame:
    documents = prepare_documents(records, layout.declared_fields(store))
    return with_initial_lengths(assign_new_doc_ids(documents, layout.registry(store)))


def _get_document_progress(store: Store, new_docs: DataFrame) -> DataFrame:
    """Return the ids, status and lengths of stored and new documents, without metadata fields."""
    columns = ("filename", "doc_id", "completed", *LENGTH_COLUMNS)
    return read_current_catalog(store).select(*columns).union(new_docs.select(*columns))


def _append_texts(store: Store, records: DataFrame, texts: DataFrame) -> Store:
    new_docs = _prepare_new_documents(store, records)
    codec = layout.word_codec(store, summed=False)
    documents = _get_document_progress(store, new_docs)
    pending = _build_pending_lookup(documents).narrowed_to(texts, "filename")
    encoded = codec.encode_texts(texts, pending, layout.should_store_bigrams(store))
    _stage_counted_texts(store, new_docs, documents, encoded, texts)
    store.commit()
    return store


def _apply_update(
    store: Store,
    catalog_lines: DataFrame,
    texts: DataFrame,
    earlier_texts: DataFrame | None,
    max_size: VocabularySize,
) -> Store:
    updated, inserted = get_upsert_records(store, parse_catalog_lines(catalog_lines))
    documents = _get_document_progress(store, inserted)
    tokens = input_texts = materialize(
        tokenized(texts, pattern=layout.token_pattern(store)), "tokens"
    )
    store.stage({"vocabulary": _build_extended_vocabulary(store, tokens, max_size)})

    pending = _build_pending_lookup(documents)
    codec = layout.word_codec(store, summed=False)
    if earlier_texts is not None:
        input_texts = union_all([tokens, earlier_texts])
        tokens = tokens.union(
            codec.tokenize(
                earlier_texts, pending.narrowed_to(earlier_texts, "filename")
            )
        )
    encoded = codec.encode_tokens(tokens, pending, layout.should_store_bigrams(store))
    records = updated.unionByName(inserted)
    counted_docs = _stage_counted_texts(store, records, documents, encoded, input_texts)

    report = documents.select("filename").join(
        get_upsert_outcomes(updated, inserted), "filename", "left"
    )
    report = report.join(
        counted_docs.withColumnRenamed("n_rows", "n_new_texts"), "filename", "left"
    )
    report = report.drop("doc_id").fillna({"outcome": "kept", "n_new_texts": 0})
    store.commit({"last_update": report})
    return store


def _build_pending_lookup(documents: DataFrame) -> Lookup:
    unprocessed = documents.filter(is_unprocessed()).select("filename", "doc_id")
    return Lookup.of(materialize(unprocessed, "pending-documents"))


def _stage_counted_texts(
    store: Store,
    records: DataFrame,
    documents: DataFrame,
    encoded: dict[str, DataFrame],
    input_texts: DataFrame,
) -> DataFrame:
    """Stage changed `records` and new counts, and return `n_rows` per newly completed document."""
    staged = store.stage(
        replace={"offered": encoding.count_by_filename(input_texts, documents)},
        append=placement.aggregate_and_apply_layouts(store, encoded),
    )
    counted_docs = staged["offered"].join(
        documents.filter(is_unprocessed()), "doc_id", "left_semi"
    )
    counted_docs = materialize(counted_docs, "counted-documents")
    reports = {"unclaimed": encoding.filter_unregistered(staged["offered"])}
    if "leftovers" in store:
        recounted_ids = Lookup.of(counted_docs.select("doc_id"))
        reports["leftovers"] = recounted_ids.join(
            store.read("leftovers"), "doc_id", "left_anti"
        )
    store.stage(reports, append=placement.copies(store, staged))
    store.forget("offered")
    lengths = compute_document_lengths(staged | {"deliveries": counted_docs})
    stage_catalog_changes(store, records, lengths=lengths, completes=True)
    extend_topics(store, staged["unigrams"], recounted=counted_docs)
    return counted_docs


def _append_counts(
    store: Store, records: DataFrame, feature_counts: DataFrame
) -> Store:
    new_docs = _prepare_new_documents(store, records)
    appended_digests = store.properties.setdefault("appended", [])
    digest = digest_rows(feature_counts.select("filename", "ngram", "freq"))
    if digest in appended_digests:
        stage_catalog_changes(store, new_docs)
    else:
        appended_digests.append(digest)
        validated = _validate_counts(
            store, _get_document_progress(store, new_docs), feature_counts
        )
        _stage_validated_counts(
            store, new_docs, materialize(validated, "checked-counts")
        )
    store.commit()
    return store


def _stage_validated_counts(
    store: Store, new_docs: DataFrame, validated: DataFrame
) -> None:
    is_valid = F.isnull("reason")
    counts = {
        "unigrams": sum_frequencies(validated.filter(is_valid), "doc_id", "word_id")
    }
    rejected = validated.filter(~is_valid).select("filename", "ngram", "freq", "reason")
    staged = store.stage(
        append=placement.apply_layouts(store, counts) | {"dropped_counts": rejected}
    )
    report = validated.groupBy("doc_id").agg(
        F.sum(F.when(is_valid, F.col("freq")).otherwise(0)).alias("added_words"),
        F.count("reason").alias("dropped_rows"),
    )
    store.stage({"last_append": report}, append=placement.copies(store, staged))
    stage_catalog_changes(store, new_docs, lengths=compute_document_lengths(staged))
    extend_topics(store, staged["unigrams"])


def _validate_counts(
    store: Store, catalog: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Look up `doc_id` and `word_id` for each row, and set a rejection `reason` on invalid rows."""
    rows = with_rejection_reason(feature_counts).select(
        "filename", "ngram", "freq", "reason"
    )
    encoded = layout.word_codec(store).with_word_ids(rows, "ngram")
    registry = Lookup.of(materialize(catalog.select("filename", "doc_id"), "registry"))
    unmatched_reason = (
        F.when(F.isnull("doc_id"), "unknown_document")
        .when(F.col("ngram").contains(" "), "several_words")
        .when(F.isnull("word_id"), "unknown_word")
    )
    joined = registry.join(encoded, "filename", "left", keys_like=rows)
    return joined.withColumn("reason", F.coalesce("reason", unmatched_reason))
