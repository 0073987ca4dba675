"""Tests for incremental corpus updates and arbitrary field names. All data is synthetic."""

import json

import pytest

from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    stopping_at_commit,
    write_files,
)
from wordtide import BuildOptions, Corpus, Field, count
from wordtide.fields import column_name, field_name
from wordtide.plans import append, build, exchange, layout, metadata
from wordtide.sinks.nested_json import write_result_json
from wordtide.sinks.tsv import write_result_tsv
from wordtide.store import Store

TEXT_SCHEMA = "filename string, text string"
FEATURE_SCHEMA = "filename string, ngram string, freq long"


def create_records_df(spark, *filenames):
    return create_df(spark, "line_no long, filename string", list(enumerate(filenames)))


def collect_tables(store):
    tables = ("catalog", "vocabulary", "unigrams", "bigrams")
    return {table: collect_sorted_rows(store.read(table)) for table in tables}


def test_interrupted_build_restarts_only_if_input_changed(spark, tmp_path):
    folder = tmp_path / "corpus"
    input_path = str(tmp_path / "in box")

    def run_build():
        texts = spark.read.parquet(input_path)
        return build.build_corpus(
            str(folder), create_records_df(spark, "a"), [], texts=texts
        )

    create_df(spark, TEXT_SCHEMA, [("a", "old")]).write.parquet(input_path)
    with stopping_at_commit(2):
        run_build()
    create_df(spark, TEXT_SCHEMA, [("a", "mended")]).write.mode("overwrite").parquet(
        input_path
    )
    with stopping_at_commit(2):
        run_build()
    assert_rows(exchange.decode_counts(run_build()), [("a", "mended", None, 1)])
    assert len(list((folder / "tokens").iterdir())) == 2


def test_feature_counts_keep_full_vocabulary_and_append_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(build, "DEFAULT_SIZE", 1)
    initial_df = create_df(spark, FEATURE_SCHEMA, [("a", "x", 5), ("a", "y", 1)])
    folder = build.build_corpus(
        str(tmp_path), create_records_df(spark, "a"), [], feature_counts=initial_df
    ).root
    valid_rows = [("a", "y", 2), ("a", "y", 2), ("b", "x", 3)]
    dropped_rows = [
        ("b", "x y", 1, "several_words"),
        ("b", "z", 1, "unknown_word"),
        ("a", "x", 0, "bad_count"),
        ("c", "x", 1, "unknown_document"),
    ]
    rows = valid_rows + [row[:3] for row in dropped_rows]

    def append_batch(rows):
        features = create_df(spark, FEATURE_SCHEMA, rows)
        return append.append_documents(
            folder, create_records_df(spark, "b", "a"), feature_counts=features
        )

    with stopping_at_commit(1):
        append_batch(rows)
    append_batch(rows)
    store = append_batch(rows[::-1])
    expected_counts = [("a", "x", None, 5), ("a", "y", None, 5), ("b", "x", None, 3)]
    assert_rows(exchange.decode_counts(store), expected_counts)
    documents = store.read("catalog").select(
        "filename", "doc_id", "completed", "nwords"
    )
    assert_rows(documents, [("a", 1, True, 10), ("b", 2, False, 3)])
    assert_rows(store.read("dropped_counts"), dropped_rows)
    assert_rows(store.read("last_append"), [(1, 4, 1), (2, 3, 2), (None, 0, 1)])


def test_update_counts_only_incomplete_documents(spark, tmp_path):
    earlier_texts = create_df(
        spark, TEXT_SCHEMA, [("done", "old old"), ("late", "early word")]
    )
    folder = str(tmp_path / "corpus")
    fields = [Field("genre")]
    build.build_corpus(
        folder, create_records_df(spark, "done", "waiting"), fields, texts=earlier_texts
    )
    batch_files = {
        "catalog": '{"filename": "late"}\n{\n{"filename": "done", "genre": "news"}',
        "bundle": "done\tnew\nwaiting\tnew old\nlate\tnew\nno tab\nstray\tunused",
    }
    root = write_files(tmp_path, batch_files)

    def run_update():
        paths = f"{root}/catalog", f"{root}/bundle"
        return append.update_from_files(
            spark, folder, *paths, earlier_texts=earlier_texts
        )

    with stopping_at_commit(1):
        run_update()
    store = run_update()
    expected_report = [
        ("done", "replaced", 0),
        ("waiting", "kept", 1),
        ("late", "inserted", 2),
    ]
    assert_rows(store.read("last_update"), expected_report)
    words = ["old", "word", "early", "new", "unused"]
    assert_rows(store.read("vocabulary").select("word_id", "word"), enumerate(words, 1))
    documents = store.read("catalog").select(
        "filename", "doc_id", "genre", "nwords", "nbigrams"
    )
    expected = [
        ("done", 1, "news", 2, 1),
        ("waiting", 2, None, 2, 1),
        ("late", 3, None, 3, 1),
    ]
    assert_rows(documents, expected)
    assert_rows(store.read("unclaimed"), [("stray", 1)])
    assert [
        store.read(name).count() for name in ("rejected_records", "skipped_lines")
    ] == [1, 1]
    corpus = Corpus.open(spark, folder)
    result = count(corpus, limits={"word": "NEW"}, groups=[], measures="TextCount")
    assert_rows(result, [(2,)])
    assert collect_tables(run_update()) == collect_tables(store)


@pytest.mark.parametrize(
    "built, asked, size", [(3, {}, 3), (3, {"vocabulary_size": None}, 5)]
)
def test_update_uses_build_vocabulary_size_unless_overridden(
    spark, tmp_path, built, asked, size
):
    folder = str(tmp_path / "corpus")
    texts = create_df(spark, TEXT_SCHEMA, [("a", "v w")])
    build.build_corpus(
        folder,
        create_records_df(spark, "a"),
        [],
        texts=texts,
        options=BuildOptions(built),
    )
    root = write_files(tmp_path, {"catalog": '{"filename": "b"}', "bundle": "b\tx y z"})
    store = append.update_from_files(
        spark, folder, f"{root}/catalog", f"{root}/bundle", **asked
    )
    assert store.read("vocabulary").count() == size
    assert layout.vocabulary_size(Store(spark, folder)) == asked.get(
        "vocabulary_size", built
    )


EDGE_CASE_FIELD_NAMES = [
    "topic",
    "_id",
    "dc.title",
    "Genre",
    "genre",
    "completed",
    "line_no",
    "*x",
    "",
]


def test_field_names_map_to_unique_columns():
    names = [
        *EDGE_CASE_FIELD_NAMES,
        "%",
        "%74opic",
        "a__id",
        "$or",
        "`",
        "ſ",
        "s",
        "Straße",
        "année",
    ]
    columns = [column_name(name) for name in names]
    assert len({column.upper().lower() for column in columns}) == len(names)
    assert [field_name(column) for column in columns] == names
    assert column_name("année") == "année" and column_name("pub_date") == "pub_date"


def test_typed_supplement_joins_on_array_field(spark, tmp_path):
    documents = [
        (1, "a", ["sea", "war", "sea", None]),
        (2, "b", ["Sea", ""]),
        (3, "c", None),
    ]
    catalog = create_df(
        spark, "line_no long, filename string, tags array<string>", documents
    )
    folder = build.build_catalog(
        str(tmp_path), catalog, [Field("tags", is_unique=False)]
    ).root
    rows = [
        (5, "sea", 9, ["late"]),
        (1, "sea", 2, ["y", None, "x"]),
        (2, "war", 2, ["x"]),
        (3, "", None, None),
        (4, None, 7, ["none"]),
    ]
    supplement_df = create_df(
        spark, "line_no long, tags string, shelf int, readers array<string>", rows
    )
    fields = [Field("shelf", "etc", "integer"), Field("readers", is_unique=False)]
    for _ in range(2):
        store = metadata.add_table_metadata(
            folder, "shelves", supplement_df, "tags", fields
        )
    enriched_df = store.read("catalog").select(
        "filename", "has_shelves", "shelf", "readers"
    )
    assert_rows(
        enriched_df,
        [("a", True, [2], ["x", "y"]), ("b", True, [], []), ("c", False, [], [])],
    )
    assert_rows(store.read("shelves_repeated_keys"), [("sea", 2, 1)])
    assert not any(field.is_unique for field in layout.stored_fields(store))
