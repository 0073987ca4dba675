"""Stream word counts into a stored corpus whose documents and vocabulary are fixed.

Every delivered row is counted once, so counts for a filename accumulate within and across batches.
Each batch is queryable as soon as it is committed. `wordtide.plans.maintenance.compact_store`
compacts the per-batch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators import encoding
from wordtide.operators.distribution import spread
from wordtide.plans import layout
from wordtide.plans.arrivals import stage_new_counts
from wordtide.sources.counts import get_unigram_counts
from wordtide.store import Store
from wordtide.streaming.batches import start_stream_to_store
from wordtide.streaming.state import deduplicate_stream, state_on_disk


def ingest_texts(
    texts: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    skip_repeats: bool = False,
) -> StreamingQuery:
    """Encode a stream of `(filename, text)` rows for documents that are not yet completed.

    Ingesting rows does not mark a document completed, even if maintenance runs between batches.
    The `deliveries` table records each batch's filenames; skipped ones have no `doc_id`.

    For at-least-once sources, `skip_repeats` drops any text that this stream has already received
    for the same filename, with no time limit. Spark's state store keeps a digest of each text, and
    a batch looks up only its own digests, at the cost of one shuffle of its texts. The setting
    cannot be changed after the corpus's first batch.
    """
    store = Store(texts.sparkSession, folder)
    pending_lookup = encoding.doc_id_lookup(
        store.read("catalog").filter(~F.col("completed"))
    )
    codec = layout.word_codec(store)
    include_bigrams = layout.should_store_bigrams(store)

    def stage_batch(batch: DataFrame) -> None:
        doc_lookup = pending_lookup.narrowed_to(batch, "filename")
        encoded = codec.encode_texts(spread(batch), doc_lookup, include_bigrams)
        deliveries = encoding.count_by_filename(batch, doc_lookup.table)
        stage_new_counts(store, encoded, deliveries=deliveries)

    if not skip_repeats:
        return start_stream_to_store(
            texts, store, "texts", stage_batch, trigger_interval
        )
    hashed = texts.select(
        "filename", "text", F.unhex(F.sha2("text", 256)).alias("_digest")
    )
    deduplicated = deduplicate_stream(hashed, ["filename", "_digest"]).drop("_digest")
    with state_on_disk(store.spark):
        return start_stream_to_store(
            deduplicated, store, "texts", stage_batch, trigger_interval, has_state=True
        )


def ingest_feature_counts(
    features: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Encode the unigrams in a stream of `(filename, ngram, freq)` rows.

    Providers send long works page by page, so rows are also accepted for completed documents.
    """
    store = Store(features.sparkSession, folder)
    doc_lookup = encoding.doc_id_lookup(store.read("catalog"))
    codec = layout.word_codec(store)

    def stage_batch(batch: DataFrame) -> None:
        unigrams = doc_lookup.narrowed_to(batch, "filename").join(
            get_unigram_counts(batch), "filename"
        )
        stage_new_counts(store, {"unigrams": codec.encode_unigrams(unigrams)})

    return start_stream_to_store(
        features, store, "feature_counts", stage_batch, trigger_interval
    )
