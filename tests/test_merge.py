"""Tests for merging stored corpora."""

import pytest

from tests import small_library
from tests.small_library import (
    DOCUMENTS,
    FIELDS,
    REQUESTS,
    assert_corpus_matches,
    expected_rows,
)
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    stopping_at_commit,
)
from wordtide import (
    Corpus,
    CountRequest,
    Field,
    RequestError,
    answer,
    append_documents,
    build_corpus,
    merge_corpora,
    withdraw_documents,
)
from wordtide.fields import merge_field_schemas
from wordtide.plans import exchange
from wordtide.plans.append import import_corpus
from wordtide.session import run_concurrently
from wordtide.store import Store


def collect_tables(store):
    tables = ("catalog", "categories", "vocabulary", "unigrams", "bigrams")
    return {table: collect_sorted_rows(store.read(table)) for table in tables}


def test_merging_overlapping_corpora_matches_full_build_and_is_idempotent(
    spark, built_folder, tmp_path
):
    def build(name, documents):
        records_df = small_library.create_records_df(spark, documents)
        texts_df = small_library.texts(spark, documents)
        return build_corpus(
            str(tmp_path / name), records_df, FIELDS, texts=texts_df
        ).root

    build_tasks = [
        lambda: build("a", DOCUMENTS[:20]),
        lambda: build("b", DOCUMENTS[10:]),
    ]
    input_dirs = run_concurrently(spark, build_tasks)
    output_dir = str(tmp_path / "merged")
    merged = merge_corpora(spark, input_dirs, output_dir)
    corpus = Corpus.open(spark, output_dir)
    full_store = Store(spark, built_folder)
    request_name = "likelihoods"
    assert_corpus_matches(corpus, DOCUMENTS)
    result_df = answer(corpus, CountRequest.from_json(REQUESTS[request_name]))
    assert_rows(result_df, expected_rows(REQUESTS[request_name]))
    for table in ("catalog", "categories"):
        assert_rows(merged.read(table), collect_sorted_rows(full_store.read(table)))
    expected_shared = [(document["filename"], [1, 2]) for document in DOCUMENTS[10:20]]
    assert_rows(merged.read("shared_filenames"), expected_shared)
    assert [Store(spark, input_dir).version for input_dir in input_dirs] == [1, 1]

    remerged = merge_corpora(
        spark, [output_dir, *reversed(input_dirs)], str(tmp_path / "again")
    )
    assert collect_tables(remerged) == collect_tables(merged)


def import_test_corpus(spark, folder, documents, words, counts, field):
    """Import a corpus from `{doc_id: (filename, value)}`, `{word_id: word}` and encoded counts."""
    registry = [(doc_id, name, True) for doc_id, (name, _) in documents.items()]
    value_type = {"integer": "long", "character": "string"}[field.storage_type]
    value_type = value_type if field.is_unique else f"array<{value_type}>"
    records = [(doc_id, *record) for doc_id, record in documents.items()]
    return import_corpus(
        str(folder),
        create_df(spark, "doc_id long, filename string, completed boolean", registry),
        create_df(
            spark,
            "word_id long, word string, freq long",
            [(*w, 0) for w in words.items()],
        ),
        create_df(
            spark, "doc_id long, word1_id long, word2_id long, freq long", counts
        ),
        create_df(
            spark,
            f"line_no long, filename string, `{field.name}` {value_type}",
            records,
        ),
        [field],
    ).root


@pytest.mark.usefixtures("nothing_is_small")
def test_ids_records_and_counts_come_from_the_first_corpus_that_has_them(
    spark, tmp_path
):
    inputs = [
        (
            {2: ("a", 5), 9: ("b", 6)},
            {4: "x"},
            [(2, 4, None, 1)],
            Field("shelf", "etc", "integer"),
        ),
        (
            {1: ("z", ["p"]), 2: ("b", ["q"]), 3: ("c", ["r", "s"]), 4: ("a", None)},
            {1: "unused", 2: "y", 3: "x"},
            [(2, 2, None, 7), (2, 2, 3, 6), (4, 2, None, 99), (1, 3, None, 99)],
            Field("shelf", is_unique=False),
        ),
        (
            {5: ("z", "t"), 6: ("c", "u"), 7: ("d", "v")},
            {8: "X"},
            [(6, 8, None, 3)],
            Field("source"),
        ),
    ]
    folders = run_concurrently(
        spark,
        [
            lambda n=n: import_test_corpus(spark, tmp_path / str(n), *inputs[n])
            for n in range(3)
        ],
    )
    withdraw_documents(spark, folders[2], {"filename": "z"})
    store = merge_corpora(spark, folders, str(tmp_path / "merged"))
    words = [(4, "x", 1), (5, "unused", 0), (6, "y", 7), (7, "X", 3)]
    assert_rows(store.read("vocabulary").select("word_id", "word", "freq"), words)
    origins = [("a", 2, 1, 1), ("b", 9, 1, 2), ("c", 11, 2, 3), ("d", 12, 3, None)]
    assert_rows(store.read("origins"), origins)
    assert_rows(store.read("withdrawn"), [("z", 10)])
    counts = [
        ("a", "x", None, 1),
        ("b", "y", None, 7),
        ("b", "y", "x", 6),
        ("c", "X", None, 3),
    ]
    assert_rows(exchange.decode_counts(store), counts)

    batch_df = create_df(
        spark, "line_no long, filename string, text string", [(1, "e", "y X")]
    )
    catalog_df = append_documents(store.root, batch_df, batch_df).read("catalog")
    assert_rows(
        catalog_df.select("doc_id", "shelf", "source", "nwords", "nbigrams"),
        [
            (2, ["5"], None, 1, 0),
            (9, ["6"], None, 7, 6),
            (11, ["r", "s"], None, 3, 0),
            (12, None, "v", 0, 0),
            (13, None, None, 2, 1),
        ],
    )


def test_interrupted_merge_leaves_output_unchanged(spark, built_folder, corpus_folder):
    with stopping_at_commit(1):
        merge_corpora(spark, [built_folder], corpus_folder)
    assert Store(spark, corpus_folder).tables == Store(spark, built_folder).tables


def test_merge_rejects_mismatched_token_patterns(spark, built_folder, corpus_folder):
    store = Store(spark, corpus_folder)
    store.properties["token_pattern"] = "[^ ]+"
    store.commit()
    with pytest.raises(RequestError, match="token patterns"):
        merge_corpora(spark, [built_folder, corpus_folder], f"{corpus_folder}-merged")


def test_schema_merge_preserves_time_axes_and_widens_conflicting_types_to_text():
    year, month = ("year", None), ("month", None)
    left_fields = [
        Field("made", "time", derived=(year,)),
        Field("sold", "time", derived=(year, month)),
    ]
    right_fields = [
        Field("made", "time", derived=(month, year), date_formats=("%Y/%m",)),
        Field("sold_year"),
    ]
    assert merge_field_schemas([left_fields, right_fields]) == [
        Field("made", "time", derived=(year, month), date_formats=("%Y/%m",)),
        Field("sold_year", "categorical", "text"),
        Field("sold", "time", derived=(month,)),
    ]
    merged_with_non_date = merge_field_schemas([left_fields[:1], [Field("made")]])
    assert merged_with_non_date == [
        Field("made_year", "time", "integer"),
        Field("made"),
    ]
