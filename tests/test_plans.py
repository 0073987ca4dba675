"""Test building and updating stored corpora, including reruns of interrupted jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import plain, small_library
from tests.small_library import DOCUMENTS, FIELDS, REQUESTS, assert_corpus_matches
from tests.support import (
    assert_rows,
    read_output_text,
    create_df,
    create_lines_df,
    collect_sorted_rows,
    stopping_at_commit,
    write_files,
)
from wordtide import (
    BuildOptions,
    Corpus,
    Field,
    FieldError,
    RequestError,
    StoreError,
    count,
)
from wordtide.plans import (
    append,
    build,
    exchange,
    layout,
    maintenance,
    metadata,
    topics,
)
from wordtide.store import Store

COUNT_TABLES = ("vocabulary", "unigrams", "bigrams")
ENCODED_BIGRAM_SCHEMA = "doc_id long, word1_id long, word2_id long, freq long"


def collect_tables(store, tables=("catalog", "categories", *COUNT_TABLES)):
    return {table: collect_sorted_rows(store.read(table)) for table in tables}


def build_library(spark, folder, documents=DOCUMENTS, **kwargs):
    records = small_library.create_records_df(spark, documents)
    texts = small_library.texts(spark, documents)
    return build.build_corpus(str(folder), records, FIELDS, texts=texts, **kwargs)


def test_commit_is_atomic_and_rejects_conflicting_writes(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    concurrent_writer = Store(spark, str(tmp_path))
    writer.stage({"numbers": spark.range(1)})
    assert "numbers" not in Store(spark, str(tmp_path))
    writer.commit(append={"numbers": spark.range(1, 2)})
    with pytest.raises(StoreError, match="another job"):
        concurrent_writer.commit({"numbers": spark.range(9)})
    reopened = Store(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read("numbers")) == [(0,), (1,)]
    assert reopened.unused_folders() == concurrent_writer.folders("numbers")


def test_build_assigns_doc_ids_and_reports_unmatched_texts(spark, built_folder):
    store = Store(spark, built_folder)
    expected = [
        (
            doc_id,
            doc["filename"],
            bool(doc["texts"]),
            len(doc["texts"]),
            sum(len(plain.tokens(text)) for text in doc["texts"]),
        )
        for doc_id, doc in enumerate(DOCUMENTS, 1)
    ]
    assert_rows(
        store.read("catalog").select(
            "doc_id", "filename", "completed", "n_texts", "nwords"
        ),
        expected,
    )
    assert_rows(store.read("unclaimed"), [("stray", 1), (None, 1)])
    assert layout.declared_fields(store) == FIELDS


def test_interrupted_build_keeps_previous_corpus_readable_and_resumes(
    spark, built_folder, tmp_path
):
    original_tables = collect_tables(build_library(spark, tmp_path, DOCUMENTS[:5]))
    with stopping_at_commit(3):
        build_library(spark, tmp_path)
    assert collect_tables(Store(spark, str(tmp_path))) == original_tables

    resumed = build_library(spark, tmp_path)
    assert collect_tables(resumed) == collect_tables(Store(spark, built_folder))
    write_counts = {
        table: len(list((tmp_path / table).iterdir())) for table in COUNT_TABLES
    }
    assert write_counts == {"vocabulary": 2, "unigrams": 3, "bigrams": 3}


def test_vocabulary_size_limit_drops_rare_words_and_their_bigrams(spark, tmp_path):
    records = create_df(spark, "line_no long, filename string", [(1, "a")])
    texts = create_df(
        spark,
        "filename string, text string",
        [("a", "x-y rare z x-y z"), ("stray", "z")],
    )
    options = BuildOptions(vocabulary_size=2, token_pattern="[^ ]+")
    store = build.build_corpus(str(tmp_path), records, [], texts=texts, options=options)
    counts = [("x-y", None, 2), ("z", None, 2), ("z", "x-y", 1), ("x-y", "z", 1)]
    assert_rows(exchange.decode_counts(store).drop("filename"), counts)
    assert_rows(store.read("catalog").select("nwords", "nbigrams"), [(4, 2)])


def test_rebuild_from_feature_counts_overwrites_existing_counts(spark, tmp_path):
    records = create_df(spark, "line_no long, filename string", [(1, "a"), (2, "b")])
    rows = [
        ("a", "x.", 2),
        ("a", "x.", 3),
        ("a", "x. x.", 1),
        ("a", "y", 0),
        ("stray", "z", 9),
        (None, "x.", 1),
    ]
    features = create_df(spark, "filename string, ngram string, freq long", rows)
    for _ in range(2):
        store = build.build_corpus(str(tmp_path), records, [], feature_counts=features)
    assert_rows(
        exchange.decode_counts(store), [("a", "x.", None, 5), ("a", "x.", "x.", 1)]
    )
    assert_rows(
        store.read("vocabulary").select("word_id", "word"), [(1, "z"), (2, "x.")]
    )
    assert_rows(
        store.read("rejected_counts").select("reason"),
        [("bad_count",), ("no_filename",)],
    )


def test_build_fails_fast_on_malformed_field_definitions(spark, tmp_path):
    root = write_files(tmp_path, {"fields.json": "[{"})
    with pytest.raises(FieldError):
        build.build_corpus_from_files(
            spark,
            f"{root}/corpus",
            catalog_path=root,
            fields_path=f"{root}/fields.json",
            text_dir=root,
        )
    assert not Path(root, "corpus").exists()


def test_append_is_idempotent_and_matches_full_build(spark, tmp_path):
    folder = build_library(spark, tmp_path, DOCUMENTS[:3]).root
    records = small_library.create_records_df(spark)
    texts = small_library.texts(spark)
    append.grow_vocabulary(folder, texts)
    with stopping_at_commit(1):
        append.append_documents(folder, records, texts)
    first_run_tables = collect_tables(append.append_documents(folder, records, texts))
    rerun_store = append.append_documents(folder, records, texts)
    assert collect_tables(rerun_store) == first_run_tables
    assert_rows(rerun_store.read("unclaimed"), [("stray", 1), (None, 1)])

    compacted = maintenance.compact_store(spark, folder)
    assert len(compacted.folders("unigrams")) == 1
    assert collect_tables(compacted) == first_run_tables
    assert_corpus_matches(Corpus.open(spark, folder), DOCUMENTS)


def import_interrupted_build(spark, folder, counts=None):
    registry = [(1, "done", True), (2, "redone", False), (5, "waiting", False)]
    return append.import_corpus(
        str(folder),
        create_df(spark, "doc_id long, filename string, completed boolean", registry),
        create_df(
            spark, "word_id long, word string, freq long", [(7, "a", 0), (8, '"', 0)]
        ),
        counts and create_df(spark, ENCODED_BIGRAM_SCHEMA, counts),
    )


def test_append_replaces_partial_counts_from_interrupted_build(spark, tmp_path):
    import_interrupted_build(
        spark, tmp_path, [(1, 7, None, 3), (2, 7, None, 50), (5, 7, 7, 4)]
    )
    records = create_df(spark, "line_no long, filename string", [(1, "new")])
    texts = create_df(
        spark,
        "filename string, text string",
        [("done", "a"), ("redone", "a a"), ("new", None)],
    )
    store = append.append_documents(str(tmp_path), records, texts)
    assert_rows(
        store.read("catalog").select(
            "filename", "doc_id", "completed", "nwords", "nbigrams"
        ),
        [
            ("done", 1, True, 3, 0),
            ("redone", 2, True, 2, 1),
            ("waiting", 5, False, 0, 0),
            ("new", 6, True, 0, 0),
        ],
    )
    assert_rows(store.read("unigrams"), [(1, 7, 3), (2, 7, 2)])
    assert_rows(store.read("leftovers"), [(5, 7, 7, 4)])


def test_interrupted_load_ingests_each_file_exactly_once(spark, tmp_path):
    folder = import_interrupted_build(
        spark, tmp_path / "corpus", [(1, 7, None, 100)]
    ).root
    files = {f"unigrams/{i}.txt": "1\t7\t1\n" for i in range(3)}
    files["bigrams/0.txt"] = "2\t7\t8\t5\n2\t7\t9\t6\n3\t7\t8\t7\n2\t7\t8\t0\n2\t7\n"
    input_dir = write_files(tmp_path / "delivery", files)
    with stopping_at_commit(2):
        exchange.load_encoded_counts(spark, input_dir, folder, batch_bytes=1)
    for _ in range(2):
        store = exchange.load_encoded_counts(spark, input_dir, folder)
    assert_rows(
        exchange.decode_counts(store),
        [("done", "a", None, 103), ("redone", "a", '"', 5)],
    )
    rejects = [
        (6, "unknown_word"),
        (7, "unknown_document"),
        (0, "bad_count"),
        (None, "bad_count"),
    ]
    assert_rows(store.read("rejected_lines").drop("line"), rejects)

    with stopping_at_commit(2):
        exchange.load_encoded_counts(spark, input_dir, folder, replace=True)
    assert_rows(
        count(Corpus.open(spark, folder), groups=[], measures="WordCount"), [(103,)]
    )
    exchange.load_encoded_counts(spark, input_dir, folder, replace=True)
    write_files(tmp_path / "delivery", {"unigrams/late.txt": "1\t7\t10\n"})
    store = exchange.load_encoded_counts(spark, input_dir, folder)
    assert_rows(
        exchange.decode_counts(store),
        [("done", "a", None, 13), ("redone", "a", '"', 5)],
    )
    assert_rows(
        count(Corpus.from_store(store), groups=[], measures="WordCount"), [(13,)]
    )


def test_write_encoded_counts_lists_encoded_and_unmatched_documents(spark, tmp_path):
    store = import_interrupted_build(spark, tmp_path / "corpus")
    texts = create_df(
        spark, "filename string, text string", [("done", 'a " ?'), ("stray", "a")]
    )
    exchange.write_encoded_counts(
        texts, store.read("catalog"), store.read("vocabulary"), str(tmp_path)
    )
    outputs = {
        name: read_output_text(tmp_path / name)
        for name in ("bigrams", "encoded", "unclaimed")
    }
    assert outputs == {
        "bigrams": "1\t7\t8\t1\n",
        "encoded": "1\tdone\n",
        "unclaimed": "stray\t1\n",
    }


def test_merge_upserts_records_and_reapplies_supplements_without_rewriting_counts(
    spark, corpus_folder
):
    before = Store(spark, corpus_folder)
    author_metadata = create_lines_df(spark, ['{"author": "New--Name", "born": 1800}'])
    metadata.add_json_metadata(corpus_folder, "authors", author_metadata, "author")
    filename = DOCUMENTS[4]["filename"]
    records = [
        {"filename": "z"},
        {"filename": filename, "year": 1},
        {"filename": "y"},
        {"filename": filename, "author": ["New", "Name"]},
        {"filename": "z", "year": "2"},
    ]
    lines = create_lines_df(spark, [*map(json.dumps, records), "{"])
    with stopping_at_commit(1):
        metadata.merge_records(corpus_folder, lines)
    assert_rows(
        metadata.merge_records(corpus_folder, lines),
        [(filename, "replaced"), ("y", "inserted"), ("z", "inserted")],
    )

    store = Store(spark, corpus_folder)
    upserted = store.read("catalog").filter(F.col("filename").isin(filename, "y", "z"))
    n_words = sum(len(plain.tokens(text)) for text in DOCUMENTS[4]["texts"])
    assert_rows(
        upserted.select("filename", "doc_id", "author", "year", "born", "nwords"),
        [
            (filename, 5, "New--Name", None, "1800", n_words),
            ("z", 91, None, 2, None, 0),
            ("y", 92, None, None, None, 0),
        ],
    )
    assert store.read("categories").filter("category = 'New--Name'").count() == 1
    assert store.read("rejected_records").count() == 1
    assert all(store.folders(table) == before.folders(table) for table in COUNT_TABLES)
    metadata.merge_records(corpus_folder, lines)
    assert collect_tables(Store(spark, corpus_folder)) == collect_tables(store)


def test_supplements_can_be_chained_and_queried(spark, corpus_folder):
    parity_lines = create_lines_df(
        spark,
        ["issue\toddness", "5\todd", "007\todd", "10\teven", "5\tlate", "\tno key"],
    )
    first_run_tables = collect_tables(
        metadata.add_tsv_metadata(corpus_folder, "parity", parity_lines)
    )
    store = metadata.add_tsv_metadata(corpus_folder, "parity", parity_lines)
    assert collect_tables(store) == first_run_tables
    assert_rows(store.read("parity_repeated_keys"), [("5", 2, 2)])
    assert_rows(
        store.read("parity_rejected").select("line_no", "reason"), [(6, "no_issue")]
    )

    luck_lines = create_lines_df(spark, ["luck\toddness", "good\todd"])
    corpus = Corpus.from_store(
        metadata.add_tsv_metadata(corpus_folder, "luck", luck_lines, key="oddness")
    )
    result = count(
        corpus,
        limits={"luck": "good", "word": "cat"},
        groups="oddness",
        measures=["WordCount", "TextCount"],
    )
    ((_, _, expected_counts),) = plain.answer(
        DOCUMENTS,
        {**REQUESTS["totals"], "search_limits": {"issue": [5, 7], "word": "cat"}},
    )
    assert_rows(result, [("odd", *expected_counts)])
    assert corpus.catalog.count() == len(DOCUMENTS)
    with pytest.raises(FieldError, match="no field 'colour'"):
        metadata.add_tsv_metadata(
            corpus_folder, "paint", create_lines_df(spark, ["colour\tprice"])
        )


def test_supplement_joined_on_array_field_produces_arrays(spark, corpus_folder):
    records = [
        {"tags": "sea", "realm": "water", "ships": ["b", "a"]},
        {"tags": "war", "realm": "land", "ships": "a"},
    ]
    fields = [Field("realm"), Field("ships", is_unique=False)]
    store = metadata.add_json_metadata(
        corpus_folder,
        "realms",
        create_lines_df(spark, map(json.dumps, records)),
        "tags",
        fields,
    )
    expected = []
    for document in DOCUMENTS:
        has_sea = "sea" in document["tags"]
        has_war = "war" in document["tags"]
        ships = ["a", "b"] if has_sea else ["a"] * has_war
        expected.append(
            (
                document["filename"],
                has_sea or has_war,
                ["land"] * has_war + ["water"] * has_sea,
                ships,
            )
        )
    assert_rows(
        store.read("catalog").select("filename", "has_realms", "realm", "ships"),
        expected,
    )


def test_stored_topics_can_be_filtered_and_grouped(spark, tmp_path):
    folder = import_interrupted_build(
        spark, tmp_path, [(1, 7, None, 10), (1, 8, None, 10)]
    ).root
    rows = [(1, 7, 0, 2), (1, 7, 0, 1), (1, 7, 1, 4), (1, 8, 1, 1), (1, 8, 2, 0)]
    topic_words = create_df(
        spark, "doc_id long, word_id long, topic int, freq long", rows
    )
    corpus = Corpus.from_store(topics.add_topics(folder, topic_words))
    assert_rows(
        count(corpus, groups="*topic", measures="WordsRatio"), [(0, 0.15), (1, 0.25)]
    )
    assert_rows(
        count(
            corpus, limits={"word": "A", "topic": 1}, groups=[], measures="WordsRatio"
        ),
        [(0.8,)],
    )
    assert_rows(
        count(corpus, limits={"*topic": 0}, groups="unigram", measures="WordsRatio"),
        [("a", 0.3), ('"', 0.0)],
    )
    with pytest.raises(RequestError, match="single words"):
        count(corpus, limits={"word": "a a"}, groups="topic", measures="WordCount")
