"""Test that the storage layout limits the data scanned by queries and rewritten by updates."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import small_library
from tests.small_library import DOCUMENTS, assert_corpus_matches
from tests.support import (
    assert_rows,
    executed_nodes,
    create_df,
    create_lines_df,
    plan_nodes,
    collect_sorted_rows,
    scan_metric,
    scans_table,
    settings,
)
from wordtide import (
    BuildOptions,
    Corpus,
    Field,
    add_topics,
    build_corpus,
    count,
    placement,
)
from wordtide.operators.categories import rank_categories
from wordtide.placement import WORDS_BY_DOCUMENT, BY_DOCUMENT_TABLES
from wordtide.plans import append, changes, maintenance, metadata
from wordtide.plans.withdraw import withdraw_documents
from wordtide.store import Store
from wordtide.streaming import batches
from wordtide.streaming.ingest import ingest_texts

N_DOCUMENTS, N_WORDS, PER_RANGE = 3000, 100, 100
TEXT_SCHEMA = "filename string, text string"
RECORD_SCHEMA = "line_no long, filename string, author string"


@pytest.fixture(scope="module")
def shelves(spark, tmp_path_factory):
    """Build documents `d1` onward, three per author with widely spaced IDs. Ten have no text yet."""
    ids = spark.range(1, N_DOCUMENTS + 1).withColumn(
        "filename", F.format_string("d%d", "id")
    )
    records = ids.selectExpr(
        "id AS line_no", "filename", "concat('a', id % 1000) AS author"
    )
    word_expr = "concat('w', pmod(hash(id, n), 2000))"
    text_expr = (
        f"array_join(transform(sequence(1, {N_WORDS}), n -> {word_expr}), ' ') AS text"
    )
    texts = ids.filter("id NOT BETWEEN 1501 AND 1510").selectExpr("filename", text_expr)
    folder = str(tmp_path_factory.mktemp("shelves"))
    options = BuildOptions(ids_per_range=PER_RANGE)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(placement, "ROW_GROUP_BYTES", 2**14)
        patch.setattr(placement, "_FEWEST_BUCKETS", 1)
        patch.setattr(placement, "DOCUMENTS_PER_BUCKET", 1000)
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            return build_corpus(
                folder, records, [Field("author")], texts=texts, options=options
            )


@pytest.fixture
def folder(shelves, tmp_path):
    """Return a modifiable copy of the corpus, at a path that needs escaping."""
    return str(shutil.copytree(shelves.root, tmp_path / "Ann's 100% shelves"))


def count_words_for_author(corpus, author):
    return count(
        corpus, limits={"author": author}, groups="unigram", measures="WordCount"
    )


def test_author_word_counts_scan_only_matching_id_ranges(shelves):
    corpus = Corpus.from_store(shelves)
    nodes = executed_nodes(count_words_for_author(corpus, "a7"))
    assert 3 <= scan_metric(nodes, WORDS_BY_DOCUMENT, "numFiles") <= 6
    assert (
        scan_metric(nodes, WORDS_BY_DOCUMENT, "numOutputRows")
        <= 3 * PER_RANGE * N_WORDS
    )
    assert scan_metric(nodes, "unigrams", "numFiles") == 0

    unindexed_counts = count_words_for_author(replace(corpus, words_of=None), "a7")
    n_full_scan_rows = scan_metric(
        executed_nodes(unindexed_counts), "unigrams", "numOutputRows"
    )
    assert n_full_scan_rows > 0.9 * N_DOCUMENTS * N_WORDS
    assert_rows(
        count_words_for_author(corpus, "a7"), collect_sorted_rows(unindexed_counts)
    )
    assert_rows(count_words_for_author(corpus, "nobody"), [])


def test_document_index_covers_appended_and_streamed_documents(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT", 2)
    records = create_df(
        spark, RECORD_SCHEMA, [(1, "new", "a501"), (2, "later", "Late")]
    )
    append.append_documents(
        folder, records, create_df(spark, TEXT_SCHEMA, [("new", "w1 w1")])
    )
    for rows in ([("later", "w1 w2"), ("d1501", "w3")], [("later", "w2")]):
        create_df(spark, TEXT_SCHEMA, rows).coalesce(1).write.parquet(
            str(tmp_path / "in"), "append"
        )
    reader = spark.readStream.schema(TEXT_SCHEMA).option("maxFilesPerTrigger", 1)
    ingest_texts(reader.parquet(str(tmp_path / "in")), folder).awaitTermination()

    streamed = Store(spark, folder)
    compacted = maintenance.compact_store(spark, folder)
    assert [len(store.parts(WORDS_BY_DOCUMENT)) for store in (streamed, compacted)] == [
        3,
        1,
    ]
    for store in (streamed, compacted):
        author_counts = count_words_for_author(Corpus.from_store(store), "late")
        assert (
            scan_metric(
                executed_nodes(author_counts), WORDS_BY_DOCUMENT, "numOutputRows"
            )
            < 2 * N_WORDS
        )
        assert_rows(author_counts, [("w1", 1), ("w2", 2)])
        sums = (
            store.read(table).groupBy().sum()
            for table in ("unigrams", WORDS_BY_DOCUMENT)
        )
        assert_rows(next(sums), collect_sorted_rows(next(sums)))


def test_author_bigrams_and_topic_words_scan_only_matching_id_ranges(
    spark, folder, shelves
):
    add_topics(
        folder, shelves.read("unigrams").selectExpr("*", "int(word_id % 3) AS topic")
    )
    corpus = Corpus.from_store(
        maintenance.index_by_document(spark, folder, list(BY_DOCUMENT_TABLES))
    )
    for table, groups in (
        ("bigrams", "bigram1 bigram2"),
        ("topic_words", "topic unigram"),
    ):
        request = {
            "limits": {"author": "a7"},
            "groups": groups.split(),
            "measures": "WordCount",
        }
        nodes = executed_nodes(result := count(corpus, **request))
        assert (
            0
            < scan_metric(nodes, BY_DOCUMENT_TABLES[table], "numOutputRows")
            <= 3 * PER_RANGE * N_WORDS
        )
        assert scan_metric(nodes, table, "numFiles") == 0
        assert_rows(
            result,
            collect_sorted_rows(count(replace(corpus, words_of=None), **request)),
        )

    reindexed = maintenance.index_by_document(spark, folder, ["unigrams"])
    assert set(BY_DOCUMENT_TABLES.values()) & set(reindexed.tables) == {
        WORDS_BY_DOCUMENT
    }
    assert reindexed.slices(WORDS_BY_DOCUMENT) == shelves.slices(WORDS_BY_DOCUMENT)


def test_updates_keep_document_indexes_in_sync_with_base_tables(spark, tmp_path):
    def assert_indexes_in_sync(store):
        for table, index_table in BY_DOCUMENT_TABLES.items():
            assert (
                collect_sorted_rows(store.read(index_table))
                == collect_sorted_rows(store.read(table))
                != []
            )

    folder = str(tmp_path / "corpus")
    options = BuildOptions(by_document=tuple(BY_DOCUMENT_TABLES))
    records = create_df(
        spark,
        RECORD_SCHEMA,
        [(n, filename, "Ames") for n, filename in enumerate("abcd")],
    )
    texts = create_df(spark, TEXT_SCHEMA, [("a", "x y"), ("b", "y y x")])
    build_corpus(folder, records, [Field("author")], texts=texts, options=options)
    for topic in (0, 1):
        columns = "id AS doc_id", "1L AS word_id", f"{topic} AS topic", "id AS freq"
        add_topics(folder, spark.range(1, 4).selectExpr(*columns))
    assert_indexes_in_sync(
        append.append_documents(
            folder, records, create_df(spark, TEXT_SCHEMA, [("c", "x y y")])
        )
    )
    create_df(spark, TEXT_SCHEMA, [("d", "y x")]).write.parquet(str(tmp_path / "in"))
    text_stream = spark.readStream.schema(TEXT_SCHEMA).parquet(str(tmp_path / "in"))
    ingest_texts(text_stream, folder).awaitTermination()
    assert_indexes_in_sync(withdraw_documents(spark, folder, {"filename": "a"}))
    withdraw_documents(spark, folder, {"filename": "d"}, defer=True)
    assert_indexes_in_sync(store := maintenance.compact_store(spark, folder))
    for table in (*BY_DOCUMENT_TABLES, "topics", "catalog"):
        assert_rows(store.read(table).select("doc_id").distinct(), [(2,), (3,)])
    assert changes.TOMBSTONE_TABLE not in store


def test_document_index_can_be_disabled(spark, tmp_path):
    records = create_df(spark, RECORD_SCHEMA, [(1, "a", "Ames")])
    texts = create_df(spark, TEXT_SCHEMA, [("a", "x X")])
    options = BuildOptions(by_document=False)
    store = build_corpus(
        str(tmp_path), records, [Field("author")], texts=texts, options=options
    )
    assert WORDS_BY_DOCUMENT not in store
    assert_rows(count_words_for_author(Corpus.from_store(store), "ames"), [("x", 2)])


@pytest.mark.parametrize("position, most_read", [("word1", 0.3), ("word2", 0.15)])
def test_filter_on_either_bigram_word_skips_most_rows(shelves, position, most_read):
    corpus = Corpus.from_store(shelves)
    result = count(corpus, limits={position: "w77"}, groups=[], measures="WordCount")
    n_scanned = scan_metric(executed_nodes(result), "bigrams", "numOutputRows")
    assert (
        0 < result.first().word_count <= n_scanned < most_read * corpus.bigrams.count()
    )


def test_bigram_row_groups_cover_narrow_word2_id_ranges(shelves):
    footers = [
        pq.read_metadata(path)
        for path in Path(shelves.root, "bigrams").rglob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    word2_stats = [row_group.column(2).statistics for row_group in row_groups]
    assert row_groups[0].column(2).path_in_schema == "word2_id" and len(
        row_groups
    ) > 5 * len(footers)
    assert sum(stats.min <= 1000 <= stats.max for stats in word2_stats) <= 2 * len(
        footers
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("has_arrivals", [False, True])
def test_join_with_counts_does_not_shuffle_catalog(
    spark, folder, stored_corpus, has_arrivals
):
    store = Store(spark, folder)
    if has_arrivals:
        schema = "doc_id long, n_texts long, nwords long, nbigrams long"
        store.stage({"arrivals": create_df(spark, schema, [(1501, 1, 0, 0)])})
    corpora = {3: Corpus.from_store(store), 8: stored_corpus}
    for n_buckets, corpus in corpora.items():
        result = count(
            corpus,
            limits={"word": ["w7", "cat"]},
            groups="author",
            measures="WordsRatio",
        )
        joins = [node for node in executed_nodes(result) if "Join" in node.nodeName()]
        assert corpus.n_buckets == n_buckets and joins
        for join in joins:
            left_nodes = list(plan_nodes(join.left()))
            scan_index = next(
                i for i, node in enumerate(left_nodes) if scans_table(node, "catalog")
            )
            assert "Broadcast" not in join.nodeName()
            assert not any(
                "Exchange" in node.nodeName() for node in left_nodes[:scan_index]
            )


def assert_categories_are_current(store):
    assert_rows(
        store.read("categories"),
        collect_sorted_rows(rank_categories(store.read("catalog"), ["author"])),
    )


def test_append_rewrites_only_slices_with_changed_documents(spark, shelves, folder):
    original_slices = set(shelves.slices("catalog"))
    records = create_df(
        spark,
        RECORD_SCHEMA,
        [(1, "new", "a7"), (2, "newer", "Bell"), (3, "d1", "ignored")],
    )
    appended = append.append_documents(
        folder, records, create_df(spark, TEXT_SCHEMA, [("new", "w1")])
    )
    assert len(original_slices) == 11 and original_slices < set(
        appended.slices("catalog")
    )
    assert (
        appended.read(
            "catalog", sorted(set(appended.slices("catalog")) - original_slices)
        ).count()
        == 2
    )
    assert_rows(
        appended.read("categories").filter("category_id = 1"), [("author", "a7", 4, 1)]
    )
    assert_categories_are_current(appended)

    backfilled = append.append_documents(
        folder, records, create_df(spark, TEXT_SCHEMA, [("d1505", "w1 w2")])
    )
    (rewritten_slice,) = set(appended.slices("catalog")) - set(
        backfilled.slices("catalog")
    )
    assert f"{folder}/{rewritten_slice}" in backfilled.unused_folders()
    assert backfilled.slices("categories") == appended.slices("categories")
    totals = count(
        Corpus.from_store(backfilled), groups=[], measures=["TextCount", "WordCount"]
    )
    assert_rows(totals, [(N_DOCUMENTS + 2, (N_DOCUMENTS - 10) * N_WORDS + 3)])


def test_upserts_update_category_counts_and_compact_fragmented_ranges(
    spark, shelves, folder, monkeypatch
):
    monkeypatch.setattr(changes, "MOST_SLICES", 2)
    for filenames in (["d7", "d1007", "d2007", "new"], ["newer"]):
        lines = [
            json.dumps({"filename": filename, "author": "Cole"})
            for filename in filenames
        ]
        metadata.merge_records(folder, create_lines_df(spark, lines))
    store = Store(spark, folder)
    assert len(store.slices("catalog")) == 11
    assert len(set(shelves.slices("catalog")) - set(store.slices("catalog"))) == 4
    assert store.read("categories").filter("category = 'a7'").isEmpty()
    assert_categories_are_current(store)


def test_document_deletion_rewrites_only_affected_range(spark, shelves, folder):
    store = withdraw_documents(spark, folder, {"filename": "d250"})
    for table in ("catalog", WORDS_BY_DOCUMENT):
        assert len(set(shelves.slices(table)) - set(store.slices(table))) == 1


def test_sparse_ids_share_one_range(spark, tmp_path):
    ids = [-(2**62), 5, 2**40, 2**62]
    registry = [(doc_id, str(doc_id), True) for doc_id in ids]
    counts = [(doc_id, 1, None, 2) for doc_id in ids]
    store = append.import_corpus(
        str(tmp_path),
        create_df(spark, "doc_id long, filename string, completed boolean", registry),
        create_df(spark, "word_id long, word string, freq long", [(1, "x", 0)]),
        create_df(
            spark, "doc_id long, word1_id long, word2_id long, freq long", counts
        ),
    )
    assert [len(store.slices(table)) for table in ("catalog", WORDS_BY_DOCUMENT)] == [
        1,
        1,
    ]


def test_append_supports_legacy_corpus_without_ranges_or_buckets(spark, corpus_folder):
    store = Store(spark, corpus_folder)
    del store.properties["placement"]
    store.forget(WORDS_BY_DOCUMENT)
    store.commit({"catalog": store.read("catalog")})
    new_docs = [{**DOCUMENTS[0], "filename": "new", "texts": ["the cat saw"]}]
    records = small_library.create_records_df(spark, new_docs)
    texts = small_library.texts(spark, new_docs)
    append.append_documents(corpus_folder, records, texts)
    assert_corpus_matches(Corpus.open(spark, corpus_folder), [*DOCUMENTS, *new_docs])
