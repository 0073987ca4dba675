"""Test count requests on each corpus type against a pure-Python reference on a small dataset."""

import json

import pytest
from pyspark.sql import functions as F

from tests import plain, small_library
from tests.small_library import DOCUMENTS, REQUESTS, expected_rows
from tests.support import (
    assert_rows,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_cases_concurrently,
)
from wordtide import Collation, Corpus, CountRequest, RequestError, answer, count
from wordtide.operators import matching
from wordtide.operators.catalog import get_earliest_records
from wordtide.operators.counting import count_terms_by_collation
from wordtide.operators.keyness import find_distinctive_words
from wordtide.session import materialize


@pytest.fixture(scope="module")
def answers(request, raw_corpus, stored_corpus):
    def query_both_corpora(name):
        count_request = CountRequest.from_json(REQUESTS[name])
        return [
            answer(corpus, count_request).collect()
            for corpus in (raw_corpus, stored_corpus)
        ]

    return run_cases_concurrently(request, test_request, query_both_corpora)


@pytest.mark.parametrize("name", REQUESTS)
def test_request(answers, name):
    raw_rows, stored_rows = answers[name].result()
    assert_rows_equal(raw_rows, expected_rows(REQUESTS[name]))
    assert_rows_equal(stored_rows, expected_rows(REQUESTS[name]))


def test_measures_match_published_values(spark):
    texts = [
        ("d1", "The cat saw the dog."),
        ("d2", "A dog's day"),
        ("d3", "the cat, the cat"),
        ("d4", "No match"),
    ]
    authors = [("d1", "A"), ("d2", "A"), ("d3", "B"), ("d4", "C")]
    corpus = Corpus.from_texts(
        create_df(spark, "filename string, author string", authors),
        create_df(spark, "filename string, text string", texts),
    )
    measures = ["WordsPerMillion", "TextPercent", "TFIDF", "Dunning", "DunningTexts"]
    result = count(corpus, limits={"word": "the"}, groups="author", measures=measures)
    assert_rows(
        result.select("author", *[F.round(name, 6) for name in result.columns[1:]]),
        [
            ("A", 222222.222222, 50.0, 0.154033, -0.034226, 0.0),
            ("B", 400000.0, 100.0, 0.0, 0.264468, 0.235566),
            ("C", 0.0, 0.0, 0.0, -0.426406, -0.360453),
        ],
    )


def test_columns_follow_request_order_and_legacy_measure_names_are_accepted(raw_corpus):
    legacy_measures = [
        "Percentage_of_Books",
        "Raw_Counts",
        "Occurrences_per_Million_Words",
        "Number_of_Books",
    ]
    assert count(
        raw_corpus, groups=["year", "*author"], measures=legacy_measures
    ).columns == [
        *(
            "year",
            "author",
            "text_percent",
            "word_count",
            "words_per_million",
            "text_count",
        )
    ]


BAD_REQUESTS = {
    "names no groups": {"groups": None},
    "names no measures": {"counttype": []},
    "unknown measure": {"counttype": "Guess"},
    "unknown field 'colour'": {"groups": "colour"},
    "unknown field 'size'": {"search_limits": {"$or": [{"size": 1}]}},
    "unknown operator": {"search_limits": {"year": {"$near": 1}}},
    "unknown collation": {"words_collation": ["stem"]},
    "pattern is invalid": {"search_limits": {"author": {"$grep": "a{"}}},
    "too long": {"search_limits": {"word": "the cat saw"}},
    "cannot mix": {"search_limits": {"word": ["cat", "the cat"]}},
    "is blank": {"search_limits": {"word": " "}},
    "must be strings": {"search_limits": {"word": [12]}},
    "cannot be compared": {"search_limits": {"author": [{"$eq": "Ames"}]}},
    "cannot stand inside": {"search_limits": {"$or": [{"word": "cat"}]}},
    "not by unigram": {"search_limits": {"word": "the cat"}, "groups": "unigram"},
    "named twice": {"groups": ["year", "*year"]},
    "expected an object": {"search_limits": [7]},
    "does not ask for counts": {"method": "search_results"},
    "topic": {"groups": "topic"},
}


def bad_request(message):
    return {"groups": [], "counttype": "WordCount", **BAD_REQUESTS[message]}


@pytest.mark.parametrize("message", BAD_REQUESTS)
def test_invalid_requests_raise_request_error(raw_corpus, message):
    with pytest.raises(RequestError, match=message):
        answer(raw_corpus, CountRequest.from_json(bad_request(message)))


def test_keep_unlisted_groups_untagged_documents_under_null(raw_corpus):
    result = count(raw_corpus, groups="tags", measures="TextCount", keep_unlisted=True)
    untagged_count = sum(not set(document["tags"]) - {None} for document in DOCUMENTS)
    assert (None, untagged_count) in collect_sorted_rows(result)


@pytest.mark.parametrize("name", ["every rate", "starred words", "likelihoods"])
def test_counts_are_summed_across_corpora_before_computing_rates(
    spark, stored_corpus, name
):
    extra_docs = DOCUMENTS[:30]
    catalog = get_earliest_records(small_library.create_records_df(spark, extra_docs))
    second_corpus = Corpus.from_texts(catalog, small_library.texts(spark, extra_docs))
    result = answer(
        [stored_corpus, second_corpus], CountRequest.from_json(REQUESTS[name])
    )
    assert_rows(
        result,
        expected_rows(
            REQUESTS[name], DOCUMENTS + [{**d, "filename": id(d)} for d in extra_docs]
        ),
    )


@pytest.mark.parametrize("name", ["stems", "stemmed phrase", "phrases do not mix"])
def test_terms_over_spelling_limit_fall_back_to_join(corpus, monkeypatch, name):
    monkeypatch.setattr(matching, "MAX_LISTED_SPELLINGS", 1)
    assert_rows(
        answer(corpus, CountRequest.from_json(REQUESTS[name])),
        expected_rows(REQUESTS[name]),
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["company of a word", "words only", "starred words", "by stem"]
)
def test_results_do_not_depend_on_broadcasting(corpus, name):
    assert_rows(
        answer(corpus, CountRequest.from_json(REQUESTS[name])),
        expected_rows(REQUESTS[name]),
    )


def test_category_ids_support_filtering_and_grouping(stored_corpus):
    top_rows = collect_sorted_rows(
        stored_corpus.categories.filter("category_id = 1").drop("category_id")
    )
    most_common_by_field = {field: (value, n_docs) for field, value, n_docs in top_rows}
    by_author = count(
        stored_corpus, limits={"author__id": 1}, groups="author", measures="TextCount"
    )
    assert collect_sorted_rows(by_author) == [most_common_by_field["author"]]
    by_tag = count(stored_corpus, groups="tags__id", measures="TextCount")
    assert (1, most_common_by_field["tags"][1]) in collect_sorted_rows(by_tag)


def test_spellings_are_counted_under_each_collation(corpus):
    result = count_terms_by_collation(corpus, ["Cat", "zzqx"], [], list(Collation))
    expected = []
    for name, n_spellings in {
        "Case_Sensitive": 1,
        "lowercase": 2,
        "Case_Insensitive": 2,
        "stem": 4,
        "any_accent": 2,
    }.items():
        request = {
            **REQUESTS["totals"],
            "search_limits": {"word": "Cat"},
            "words_collation": name,
        }
        expected += [
            ("Cat", name, *counts, n_spellings) for counts in expected_rows(request)
        ]
    assert_rows(result, expected)


def test_distinctive_words_match_per_value_requests(corpus):
    expected = []
    for year in (1880, 1890, 1900, 1910):
        request = {
            "search_limits": {"year": year},
            "compare_limits": {"year": {"$ne": year}},
            "groups": ["unigram"],
            "counttype": ["WordCount", "TotalWords", "Dunning"],
        }
        top_rows = sorted(expected_rows(request), key=lambda row: (-row[3], row[0]))[:3]
        expected += [(year, *row, rank) for rank, row in enumerate(top_rows, 1)]
    assert_rows(find_distinctive_words(corpus, "year", k=3), expected)
