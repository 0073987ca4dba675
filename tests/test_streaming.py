"""Streaming tests. Each stream gets three micro-batches, fails in the second, and is restarted."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tests import small_library
from tests.small_library import DOCUMENTS, FIELDS, assert_corpus_matches, expected_rows
from tests.support import assert_rows, create_df, create_lines_df, stopping_at_commit
from wordtide import Corpus, Field, StoreError
from wordtide.filesystem import Location
from wordtide.plans import maintenance, metadata
from wordtide.plans.append import append_documents, import_corpus
from wordtide.session import materialize
from wordtide.store import Store
from wordtide.streaming.batches import (
    to_history_rows,
    lookup_history,
    start_stream_to_store,
)
from wordtide.streaming.catalog import read_records, upsert_records
from wordtide.streaming.ingest import ingest_feature_counts, ingest_texts
from wordtide.streaming.search_log import track_searches
from wordtide.streaming.trend import track_words

TEXT_SCHEMA = "filename string, text string"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def run_interrupted(spark, tmp_path):
    def run(start_query, schema, rows):
        for batch_index in range(3):
            create_df(spark, schema, rows[batch_index::3]).coalesce(1).write.parquet(
                str(tmp_path / "in"), "append"
            )
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "in"))
        )
        with stopping_at_commit(2):
            start_query(stream).awaitTermination()
        for _ in range(2):
            start_query(stream).awaitTermination()

    return run


@pytest.fixture
def empty_corpus(stored_corpus, spark, folder):
    """Return the path of a corpus with the small library's documents and vocabulary but no counts."""
    registry = stored_corpus.catalog.selectExpr(
        "doc_id", "filename", "false AS completed"
    )
    records = small_library.create_records_df(spark)
    return import_corpus(
        folder, registry, stored_corpus.vocabulary, records=records, fields=FIELDS
    ).root


def test_committed_batch_is_skipped_on_replay(spark, tmp_path, folder):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))

    def run_stream(store):
        query = start_stream_to_store(
            stream, store, "ids", lambda df: store.stage(append={"ids": df})
        )
        query.awaitTermination()

    run_stream(Store(spark, folder))
    # A new checkpoint makes Spark replay batch 0, simulating a lost checkpoint commit.
    reopened_store = Store(spark, folder)
    reopened_store.properties["streams"]["ids"]["checkpoint"] = "_streams/forgetful"
    run_stream(reopened_store)
    assert_rows(Store(spark, folder).read("ids"), [(0,), (1,), (2,)])


def test_streaming_ingest_matches_batch_build(spark, run_interrupted, empty_corpus):
    run_interrupted(
        lambda texts: ingest_texts(texts, empty_corpus),
        TEXT_SCHEMA,
        small_library.text_rows(),
    )
    assert_corpus_matches(Corpus.open(spark, empty_corpus), DOCUMENTS)
    deliveries = Store(spark, empty_corpus).read("deliveries")
    assert_rows(
        deliveries.filter("doc_id IS NULL").select("filename"), [("stray",), (None,)]
    )

    append_documents(
        empty_corpus, small_library.create_records_df(spark), small_library.texts(spark)
    )
    assert_corpus_matches(
        Corpus.from_store(maintenance.compact_store(spark, empty_corpus)), DOCUMENTS
    )


def test_skip_repeats_deduplicates_texts(
    spark, run_interrupted, empty_corpus, tmp_path
):
    # Each row appears twice in every batch.
    rows = [row for row in small_library.text_rows() for _ in range(6)]
    run_interrupted(
        lambda texts: ingest_texts(texts, empty_corpus, skip_repeats=True),
        TEXT_SCHEMA,
        rows,
    )
    deduplicated = [{**d, "texts": list(dict.fromkeys(d["texts"]))} for d in DOCUMENTS]
    assert_corpus_matches(Corpus.open(spark, empty_corpus), deduplicated)
    with pytest.raises(StoreError, match="remembers earlier rows"):
        ingest_texts(
            spark.readStream.schema(TEXT_SCHEMA).parquet(str(tmp_path / "in")),
            empty_corpus,
        )


def test_maintenance_between_batches_does_not_lose_later_rows(spark, tmp_path, folder):
    registry = create_df(
        spark, "doc_id long, filename string, completed boolean", [(1, "a", False)]
    )
    vocabulary = create_df(spark, "word_id long, word string, freq long", [(7, "x", 0)])
    import_corpus(folder, registry, vocabulary)
    note_fields = [Field("note", "etc")]
    lines = create_lines_df(spark, ['{"filename": "a", "note": "new"}'])
    maintenance_jobs = [
        lambda: maintenance.compact_store(spark, folder),
        lambda: metadata.add_json_metadata(
            folder, "notes", lines, "filename", note_fields
        ),
        lambda: metadata.merge_records(folder, lines),
        lambda: maintenance.compact_store(spark, folder),
    ]
    for job in maintenance_jobs:
        create_df(spark, TEXT_SCHEMA, [("a", "x x")]).write.parquet(
            str(tmp_path / "in"), "append"
        )
        stream = spark.readStream.schema(TEXT_SCHEMA).parquet(str(tmp_path / "in"))
        ingest_texts(stream, folder).awaitTermination()
        job()
    with stopping_at_commit(1):
        maintenance.compact_store(spark, folder)
    store = Store(spark, folder)
    assert_rows(
        store.read("catalog").select("completed", "n_texts", "nwords"), [(False, 4, 8)]
    )
    assert_rows(store.read("unigrams"), [(1, 7, 8)])
    assert_rows(store.read("bigrams"), [(1, 7, 7, 4)])


def test_long_running_stream_compacts_history_and_skips_unrelated_data(
    spark, tmp_path, folder
):
    spark.range(3000, numPartitions=30).write.parquet(str(tmp_path / "in"))
    reader = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    store = Store(spark, folder)
    day = F.expr("id DIV 100")
    scratch_files = []
    folder_counts = []

    def stage_batch(batch):
        materialized = materialize(batch, "arrived")
        scratch_files.extend(materialized.inputFiles())
        store.stage(append={"seen": to_history_rows(materialized, day)})
        folder_counts.append(len(store.folders("seen")))

    start_stream_to_store(
        reader.parquet(str(tmp_path / "in")), store, "ids", stage_batch
    ).awaitTermination()
    history = Store(spark, folder).read("seen")
    assert_rows(history.select("id"), [(number,) for number in range(3000)])
    assert len(folder_counts) == 30 and max(folder_counts) <= 10
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )

    # Corrupt a history file that the lookup should skip, so the test fails if its data is read.
    (skipped_file,) = Path(store.folders("seen")[-1]).glob("*.parquet")
    lookup_keys = (
        spark.read.parquet(store.folders("seen")[0]).select("id").limit(1).collect()
    )
    content = bytearray(skipped_file.read_bytes())
    content[4:60] = bytes(56)
    skipped_file.write_bytes(content)
    skipped_file.with_name(f".{skipped_file.name}.crc").unlink()
    assert_rows(
        lookup_history(history, create_df(spark, "id long", lookup_keys), ["id"], day),
        lookup_keys,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_streamed_counts_accumulate_across_batches(
    spark, run_interrupted, empty_corpus
):
    filename = DOCUMENTS[0]["filename"]
    rows = [(filename, "cat", 2)] * 4 + [
        (filename, "dog", 7),
        (filename, "dog", -1),
        (filename, "the cat", 9),
        (filename, "zzqx", 9),
        ("stray", "cat", 9),
    ]
    schema = "filename string, ngram string, freq long"
    run_interrupted(
        lambda features: ingest_feature_counts(features, empty_corpus), schema, rows
    )
    store = Store(spark, empty_corpus)
    cat_word_id = store.read("vocabulary").filter("word = 'cat'").first().word_id
    summary = maintenance.summarize_counts(store).select(
        "doc_id", "nwords", "distinct_words", "top_word_id"
    )
    assert_rows(summary, [(1, 15, 2, cat_word_id)])


def test_trend_ignores_duplicate_texts(spark, raw_corpus, run_interrupted, folder):
    rows = small_library.text_rows()
    rows_with_duplicates = [*rows, *rows[:7], *rows[::-2], *[rows[-5]] * 40]
    run_interrupted(
        lambda texts: track_words(texts, raw_corpus.catalog, folder, ["THE"], ["year"]),
        TEXT_SCHEMA,
        rows_with_duplicates,
    )
    request = {
        "search_limits": {"word": "the"},
        "groups": ["year"],
        "counttype": ["WordCount", "TextCount", "TotalWords", "WordsPerMillion"],
    }
    assert_rows(Store(spark, folder).read("trend"), expected_rows(request))


def test_upsert_keeps_highest_line_no_regardless_of_arrival_order(
    spark, run_interrupted, folder
):
    def make_json_line(filename, **values):
        return json.dumps({"filename": filename, **values})

    rows = [
        (9, make_json_line("a")),
        (2, make_json_line("a", title="old")),
        (5, make_json_line("a", title="old")),
        (1, make_json_line("b", title="x")),
        (3, "{"),
        (4, make_json_line("b", title="y")),
    ]
    run_interrupted(
        lambda lines: upsert_records(lines, folder, [Field("title")], merge_after=1),
        "line_no long, line string",
        rows,
    )
    assert_rows(read_records(spark, folder), [("a", 9, 3, None), ("b", 4, 2, "y")])
    assert_rows(Store(spark, folder).read("rejected_records"), [(3, "{", "malformed")])


def test_late_searches_are_aggregated_by_event_time_hour(
    spark, run_interrupted, folder
):
    # Generate synthetic access log lines.
    visits = [
        (f"192.0.2.{n % 5}", n * n % 4 or None, "ab"[n % 7 == 0]) for n in range(50)
    ]
    lines = []
    for ip, day, corpus in visits:
        request = quote(json.dumps({"database": corpus, "search_limits": [{}, {}]}))
        timestamp = f"0{day}/Mar/2024:10:59:59 +0100"
        lines.append(
            (f'{ip} - - [{timestamp}] "GET /counts.py?query={request} HTTP/1.1"',)
        )
    run_interrupted(lambda stream: track_searches(stream, folder), "line string", lines)

    request_counts = Counter(v[1:] for v in visits)
    client_counts = Counter(v[1:] for v in set(visits))
    expected = [
        (day and datetime(2024, 3, day, 9), corpus, 2 * n, client_counts[day, corpus])
        for (day, corpus), n in request_counts.items()
    ]
    assert_rows(Store(spark, folder).read("hourly"), expected)
