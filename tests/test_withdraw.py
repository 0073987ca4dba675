"""Tests for withdrawing (deleting) documents from a stored corpus."""

import json

import pytest

from tests import plain, small_library
from tests.small_library import (
    DOCUMENTS,
    REQUESTS,
    assert_corpus_matches,
    expected_rows,
)
from tests.support import (
    assert_rows,
    create_lines_df,
    collect_sorted_rows,
    stopping_at_commit,
)
from wordtide import (
    Corpus,
    CountRequest,
    Field,
    RequestError,
    add_json_metadata,
    add_topics,
    answer,
    append_documents,
    count,
    merge_records,
    purge_withdrawn,
    withdraw_documents,
)
from wordtide.operators.categories import rank_categories
from wordtide.plans import layout
from wordtide.plans.changes import TOMBSTONE_TABLE
from wordtide.plans.maintenance import summarize_counts
from wordtide.plans.topics import stored_topics, update_topic_model
from wordtide.session import materialize
from wordtide.store import Store


def test_withdrawal_removes_documents_from_tables_and_query_results(
    spark, corpus_folder
):
    notes = [json.dumps({"filename": d["filename"], "note": "n"}) for d in DOCUMENTS]
    lines = create_lines_df(spark, notes)
    store = add_json_metadata(
        corpus_folder, "notes", lines, "filename", [Field("note")]
    )
    original_store = add_topics(
        corpus_folder, store.read("unigrams").selectExpr("*", "0 AS topic")
    )
    limits = {"$or": [{"author": "ames"}, {"year": {"$gte": 1910}}]}
    remaining_docs = [
        d
        for d in DOCUMENTS
        if d["author"] not in ("Ames", "AMES") and d["year"] != 1910
    ]
    withdrawn_rows = [
        (d["filename"], doc_id)
        for doc_id, d in enumerate(DOCUMENTS, 1)
        if d not in remaining_docs
    ]

    with stopping_at_commit(1):
        withdraw_documents(spark, corpus_folder, limits)
    assert Corpus.open(spark, corpus_folder).catalog.count() == len(DOCUMENTS)
    store = withdraw_documents(spark, corpus_folder, limits)
    assert_rows(store.read("withdrawn"), withdrawn_rows)
    count_tables = ("unigrams", "words_by_document", "bigrams", "topic_words", "topics")
    for table in ("catalog", "notes_supplement", *count_tables):
        join_key = "doc_id" if "doc_id" in store.read(table).columns else "filename"
        assert (
            store.read(table).join(store.read("withdrawn"), join_key).isEmpty()
        ), table
    assert store.slices("vocabulary") == original_store.slices("vocabulary")
    ranked_df = rank_categories(
        store.read("catalog"), layout.categorical_columns(store)
    )
    assert_rows(store.read("categories"), collect_sorted_rows(ranked_df))

    corpus = Corpus.open(spark, corpus_folder)
    request = REQUESTS["by stem"]
    assert_corpus_matches(corpus, remaining_docs)
    assert_rows(
        answer(corpus, CountRequest.from_json(request)),
        expected_rows(request, remaining_docs),
    )
    assert withdraw_documents(spark, corpus_folder, limits).version == store.version


def test_deferred_withdrawal_updates_results_without_rewriting_count_tables(
    spark, corpus_folder
):
    per_doc_topics = (
        Store(spark, corpus_folder)
        .read("unigrams")
        .selectExpr("*", "int(doc_id) topic")
    )
    original_store = add_topics(corpus_folder, per_doc_topics)
    for limits in ({"author": "ames"}, {"year": {"$gte": 1910}}):
        deferred_store = withdraw_documents(spark, corpus_folder, limits, defer=True)
    remaining_docs = [
        d
        for d in DOCUMENTS
        if d["author"] not in ("Ames", "AMES") and d["year"] != 1910
    ]
    count_tables = ("unigrams", "words_by_document", "bigrams", "topic_words", "topics")
    assert all(
        deferred_store.slices(table) == original_store.slices(table)
        for table in count_tables
    )
    corpus = Corpus.from_store(deferred_store)
    request = REQUESTS["by first word"]
    assert_corpus_matches(corpus, remaining_docs)
    assert_rows(
        answer(corpus, CountRequest.from_json(request)),
        expected_rows(request, remaining_docs),
    )
    topics = stored_topics(update_topic_model(spark, corpus_folder))

    with stopping_at_commit(1):
        purge_withdrawn(spark, corpus_folder)
    purged_store = withdraw_documents(spark, corpus_folder, limits)
    assert TOMBSTONE_TABLE not in purged_store
    assert all(
        purged_store.read(t).join(purged_store.read("withdrawn"), "doc_id").isEmpty()
        for t in count_tables
    )
    assert_rows(
        purged_store.read("topics").select("topic"), [(topic,) for topic in topics]
    )
    assert_rows(
        summarize_counts(deferred_store),
        collect_sorted_rows(summarize_counts(purged_store)),
    )
    assert purge_withdrawn(spark, corpus_folder).version == purged_store.version


@pytest.mark.usefixtures("nothing_is_small")
def test_withdraws_documents_matching_word_filter(spark, corpus_folder):
    withdraw_documents(
        spark, corpus_folder, {"word": "Cat"}, collation="Case_Sensitive"
    )
    remaining_docs = [
        d
        for d in DOCUMENTS
        if not any("Cat" in plain.tokens(text) for text in d["texts"])
    ]
    assert_corpus_matches(Corpus.open(spark, corpus_folder), remaining_docs)


def test_ids_are_not_reused_and_withdrawn_documents_are_not_reingested(
    spark, corpus_folder
):
    empty_corpus = Corpus.from_store(
        withdraw_documents(spark, corpus_folder, {"doc_id": {"$gt": 0}})
    )
    assert_rows(
        count(empty_corpus, limits={"word": "cat"}, groups=[], measures="TotalTexts"),
        [(0,)],
    )

    batch = [DOCUMENTS[5], {**DOCUMENTS[5], "filename": "new", "texts": ["the cat"]}]
    merge_records(corpus_folder, create_lines_df(spark, [json.dumps(DOCUMENTS[6])]))
    records = small_library.create_records_df(spark, batch)
    texts = small_library.texts(spark, batch)
    catalog = append_documents(corpus_folder, records, texts).read("catalog")
    assert_rows(
        catalog.select("filename", "doc_id", "nwords"), [("new", len(DOCUMENTS) + 1, 2)]
    )


@pytest.mark.parametrize(
    "limits", [{}, {"filename": []}, {"$or": [{"year": 1}, {"year": {}}]}]
)
def test_rejects_empty_limits_that_would_withdraw_all_documents(
    spark, built_folder, limits
):
    with pytest.raises(RequestError, match="cannot be empty"):
        withdraw_documents(spark, built_folder, limits)
