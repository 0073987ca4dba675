"""Build a stored corpus from texts or from a supplier's word counts.

A build writes its stages to a draft, so the existing corpus in the folder stays readable until
the new one is complete. An interrupted build skips its completed stages on retry, provided its
inputs are unchanged. A completed build is replaced by the next one.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wordtide import placement
from wordtide.errors import RequestError
from wordtide.fields import Field, format_fields
from wordtide.filesystem import Location
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators import catalog, encoding, ngrams, profiling
from wordtide.operators.categories import rank_categories
from wordtide.operators.distribution import spread, union_all
from wordtide.operators.lengths import (
    add_lengths,
    compute_document_lengths,
    with_initial_lengths,
)
from wordtide.operators.vocabulary import DEFAULT_SIZE, assign_word_ids, with_match_keys
from wordtide.plans import layout
from wordtide.session import run_concurrently, scratch_scope
from wordtide.sources import counts
from wordtide.sources.catalog import (
    filter_accepted,
    read_catalog,
    read_fields,
    filter_rejected,
)
from wordtide.sources.identity import identify_path, identify_rows
from wordtide.sources.texts import read_text_dir, read_text_lines
from wordtide.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a corpus build.

    Attributes:
        vocabulary_size: Number of most frequent words to keep; None keeps all. N-grams with an
            out-of-vocabulary word are dropped. Defaults to one million words for texts and no
            limit for feature counts. Later updates use the same limit.
        bigrams: Whether to store bigram counts, which phrase searches require.
        token_pattern: Java regular expression that matches a token.
        by_document: Whether to store a second copy of the unigrams, so word counts for a few
            documents can be read without a full scan. Does not affect query results. Can also
            list the tables to copy; see `wordtide.plans.maintenance.index_by_document`.
        ids_per_range: Number of consecutive document ids in each partition of that copy.
    """

    vocabulary_size: int | Literal["default"] | None = "default"
    bigrams: bool = True
    token_pattern: str = TOKEN_PATTERN
    by_document: bool | tuple[str, ...] = True
    ids_per_range: int = placement.IDS_PER_RANGE


def build_corpus(
    folder: str,
    records: DataFrame,
    fields: Sequence[Field],
    *,
    texts: DataFrame | None = None,
    feature_counts: DataFrame | None = None,
    options: BuildOptions = BuildOptions(),
    resume: bool = True,
) -> Store:
    """Build a corpus in `folder` and return its store.

    Args:
        folder: Root directory of the corpus; open it later with `Corpus.open`.
        records: Rows with `line_no`, `filename` and one typed column per field. Deduplicated by
            filename, keeping the first record.
        fields: Field descriptions for those columns.
        texts: `(filename, text)` rows. Texts with no matching document still contribute to the
            vocabulary and are reported in the `unclaimed` table.
        feature_counts: `(filename, ngram, freq)` rows, as an alternative to `texts`. Invalid rows
            are written to the `rejected_counts` table.
        options: See `BuildOptions`.
        resume: Whether to resume an interrupted build with the same inputs, fields and options.
    """
    if (texts is None) == (feature_counts is None):
        raise RequestError("a build takes either texts or feature counts")
    spark = records.sparkSession
    inputs = [records, feature_counts if texts is None else texts]
    with scratch_scope(spark):
        fingerprints = run_concurrently(
            spark, [partial(identify_rows, df) for df in inputs]
        )
        builder = _CorpusBuilder(
            Store(spark, folder), fields, options, fingerprints, resume
        )
        if feature_counts is None:
            return builder.from_texts(records, texts)
        return builder.from_feature_counts(records, feature_counts)


def build_corpus_from_files(
    spark: SparkSession,
    folder: str,
    *,
    catalog_path: str,
    fields_path: str | None = None,
    bundles_path: str | None = None,
    text_dir: str | None = None,
    counts_path: str | None = None,
    options: BuildOptions = BuildOptions(),
    resume: bool = True,
) -> Store:
    """Like `build_corpus`, but read raw input files.

    The catalog is JSONL. Provide texts as line bundles, a directory tree or both, or provide
    feature counts in `counts_path`. Invalid field descriptions fail before any processing. If
    omitted, they are inferred and written under `<folder>/_descriptions`. Invalid lines never
    fail the build; they are written to the `rejected_records` and `skipped_lines` tables.
    """
    fields = read_fields(spark, fields_path) if fields_path else None
    if bool(bundles_path or text_dir) == bool(counts_path):
        raise RequestError("a build takes either texts or feature counts")
    paths = [catalog_path, bundles_path, text_dir, counts_path]
    with scratch_scope(spark):
        fingerprints = run_concurrently(
            spark, [partial(identify_path, spark, p) for p in paths if p]
        )
        builder = _CorpusBuilder(
            Store(spark, folder), fields, options, [*paths, *fingerprints], resume
        )

        inputs = {"catalog_lines": lambda: read_catalog(spark, catalog_path)}
        text_dfs = []
        if bundles_path:
            bundle_texts, inputs["skipped_lines"] = read_text_lines(spark, bundles_path)
            text_dfs.append(bundle_texts)
        if text_dir:
            text_dfs.append(read_text_dir(spark, text_dir))
        catalog_lines = builder.stage(**inputs)["catalog_lines"]
        builder.stage(rejected_records=filter_rejected(catalog_lines))
        if fields is None:
            fields = builder.guess_fields(filter_accepted(catalog_lines))

        records = catalog.conform_records(filter_accepted(catalog_lines), fields)
        if counts_path:
            feature_counts = counts.read_feature_counts(spark, counts_path)
            return builder.from_feature_counts(records, feature_counts)
        return builder.from_texts(records, union_all(text_dfs))


def build_catalog(folder: str, records: DataFrame, fields: Sequence[Field]) -> Store:
    """Build a corpus that has documents and metadata but no counts."""
    store = Store(records.sparkSession, folder)
    draft = store.draft("catalog")
    layout.declare_fields(draft, fields)
    documents = catalog.assign_new_doc_ids(catalog.prepare_documents(records, fields))
    layout.stage_catalog(draft, with_initial_lengths(documents))
    store.publish(draft)
    return store


class _CorpusBuilder:
    """Runs the build stages: tokenize, assign ids, count, then write the catalog with lengths."""

    def __init__(
        self,
        store: Store,
        fields: Sequence[Field] | None,
        options: BuildOptions,
        fingerprints: Sequence[str | None],
        resume: bool,
    ) -> None:
        self._store, self._options = store, options
        descriptions = fields and [field.description() for field in fields]
        settings = json.dumps([fingerprints, asdict(options), descriptions])
        self._name = hashlib.sha256(settings.encode()).hexdigest()[:16]
        self._draft = store.draft(f"build-{self._name}")
        if not resume:
            self._draft.forget(*self._draft.tables)
        layout.declare_fields(self._draft, fields or ())
        self._draft.properties["token_pattern"] = options.token_pattern
        placement.declare_layout(
            self._draft, options.by_document, options.ids_per_range
        )

    def guess_fields(self, records: DataFrame) -> list[Field]:
        """Infer and declare a field for each key in the JSON records, and save the descriptions."""
        fields = profiling.collect_fields(profiling.infer_fields(records))
        layout.declare_fields(self._draft, fields)
        fields_file = Location(
            self._store.spark, f"{self._store.root}/_descriptions/{self._name}.json"
        )
        if not fields_file.exists():
            fields_file.create_text(format_fields(fields))
        return fields

    def stage(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the tables that a previous attempt did not commit, then read all of them back."""
        missing = {
            name: table for name, table in tables.items() if name not in self._draft
        }
        if missing:
            log.info("building %s", ", ".join(missing))
            self._draft.commit(missing)
        return {name: self._draft.read(name) for name in tables}

    def from_texts(self, records: DataFrame, texts: DataFrame) -> Store:
        """Finish the build with `(filename, text)` rows, which are read once and not shuffled."""
        tokens = ngrams.tokenized(texts, pattern=self._options.token_pattern)
        staged = self.stage(tokens=tokens, documents=partial(self._documents, records))
        tokens = staged["tokens"]
        documents = staged["documents"]
        self._limit_vocabulary(DEFAULT_SIZE)
        self.stage(vocabulary=partial(self._vocabulary, ngrams.words(tokens)))
        registry = encoding.doc_id_lookup(documents)
        codec = layout.word_codec(self._draft, summed=False)
        count_tables = self._count(
            documents,
            codec.encode_tokens(tokens, registry, self._options.bigrams),
            deliveries=encoding.count_by_filename(tokens, documents),
        )
        unregistered = encoding.filter_unregistered(count_tables["deliveries"])
        return self._publish(documents, count_tables, unclaimed=unregistered)

    def from_feature_counts(
        self, records: DataFrame, feature_counts: DataFrame
    ) -> Store:
        """Finish the build with `(filename, ngram, freq)` rows."""
        unigrams = counts.get_unigram_counts(feature_counts)
        self._limit_vocabulary(None)
        build_vocabulary = partial(self._vocabulary, unigrams)
        staged = self.stage(
            documents=partial(self._documents, records), vocabulary=build_vocabulary
        )
        documents = staged["documents"]
        codec = layout.word_codec(self._draft, summed=False)
        encoded = {
            "unigrams": codec.encode_unigrams(
                encoding.with_doc_ids(unigrams, documents)
            )
        }
        if self._options.bigrams:
            bigrams = encoding.with_doc_ids(
                counts.get_bigram_counts(feature_counts), documents
            )
            encoded["bigrams"] = codec.encode_bigrams(bigrams)
        count_tables = self._count(
            documents,
            encoded,
            unclaimed=encoding.filter_unregistered(
                encoding.count_by_filename(feature_counts, documents)
            ),
            rejected_counts=counts.rejected_counts(feature_counts),
        )
        return self._publish(documents, count_tables)

    def _documents(self, records: DataFrame) -> DataFrame:
        fields = layout.declared_fields(self._draft)
        return catalog.assign_new_doc_ids(catalog.prepare_documents(records, fields))

    def _limit_vocabulary(self, default_size: int | None) -> None:
        size = self._options.vocabulary_size
        self._draft.properties["vocabulary_size"] = (
            default_size if size == "default" else size
        )

    def _vocabulary(self, words: DataFrame) -> DataFrame:
        vocabulary = assign_word_ids(
            ngrams.sum_frequencies(words, "word"), layout.vocabulary_size(self._draft)
        )
        return with_match_keys(spread(vocabulary))

    def _count(
        self, documents: DataFrame, encoded: dict[str, DataFrame], **reports: DataFrame
    ) -> dict[str, DataFrame]:
        tables = placement.aggregate_and_apply_layouts(self._draft, encoded)
        category_cols = layout.categorical_columns(self._draft)
        return self.stage(
            **tables,
            **reports,
            categories=lambda: rank_categories(documents, category_cols),
        )

    def _publish(
        self,
        documents: DataFrame,
        count_tables: dict[str, DataFrame],
        **reports: DataFrame,
    ) -> Store:
        catalog_df = add_lengths(
            with_initial_lengths(documents),
            compute_document_lengths(count_tables),
            completes=True,
        )
        catalog_spec = placement.bucket_full_catalog(
            self._draft, catalog_df, documents.count()
        )
        copies = placement.copies(self._draft, count_tables)
        self._draft.stage({"catalog": catalog_spec, **copies, **reports})
        self._draft.forget("catalog_lines", "tokens", "documents", "deliveries")
        self._store.publish(self._draft)
        return self._store
