"""Scalability tests for large, skewed data: physical plans, shuffles and partitioning."""

import json
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.small_library import REQUESTS, expected_rows, create_records_df
from tests.support import assert_rows, create_df, collect_sorted_rows, settings
from wordtide import (
    Corpus,
    CountRequest,
    answer,
    build_corpus,
    count,
    placement,
    session,
)
from wordtide.models.topics import TopicOptions
from wordtide.operators import distribution, ngrams, ranking, tallies
from wordtide.operators.encoding import WordCodec
from wordtide.operators.lookup import BROADCAST_LIMIT, Lookup
from wordtide.plans.append import append_documents
from wordtide.plans.maintenance import (
    compact_store,
    index_by_document,
    summarize_counts,
)
from wordtide.plans.merge import merge_corpora
from wordtide.plans.topics import add_topics, learn_topics
from wordtide.plans.withdraw import purge_withdrawn, withdraw_documents
from wordtide.queries import builds, filters, keyness, search, terms, text, trends
from wordtide.store import Store


@pytest.fixture
def plan_of(capsys, spark):
    """Yield a function that executes a DataFrame and returns its final physical plan."""

    def run_and_explain(df):
        df.collect()
        df.explain()
        lines, skip_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = len(line) - len(line.lstrip(" :"))
            if skip_depth is None or depth <= skip_depth:
                skip_depth = depth if "== Initial Plan ==" in line else None
                lines.append(line)
        return "\n".join(lines)

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield run_and_explain


def test_stored_corpus_pushes_down_word_id_filters(stored_corpus, plan_of):
    for term, filter_column in {"cats": "word_id", "the cats": "word2_id"}.items():
        result = count(
            stored_corpus,
            limits={"word": term},
            groups="year",
            measures="TextPercent",
            collation="stem",
        )
        plan = plan_of(result)
        assert re.search(rf"PushedFilters: \[.*In\({filter_column}, ", plan)
        assert "/vocabulary/" not in plan


def test_request_without_words_scans_only_catalog(stored_corpus, plan_of):
    plan = plan_of(
        count(
            stored_corpus,
            limits={"author": "Ames"},
            groups="year",
            measures="TextLength",
        )
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<author:string,year:bigint,nwords:bigint>"
    ]


@pytest.mark.parametrize(
    "query",
    [
        trends.words_per_million_by_year,
        trends.multi_series,
        terms.docs_with_words,
        terms.match_case,
        filters.corpus_totals,
        keyness.dunning_words,
        keyness.dunning_texts,
        keyness.phrase_change_between_periods,
        search.top_documents_per_point,
    ],
)
def test_query_scans_words_once_without_python_udfs(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert len(re.findall(r"FileScan .*/(?:texts|feature_counts)\.parquet", plan)) == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop|title", plan)


def test_large_input_is_filtered_before_tokenization(spark, raw_corpus, monkeypatch):
    monkeypatch.setattr(tallies, "NARROWED_FROM_BYTES", 1)
    catalog = spark.range(100).selectExpr("string(id) AS filename", "id % 10 AS shelf")
    texts = catalog.selectExpr(
        "filename", "if(shelf = 3, 'a b', raise_error('tokenized')) AS text"
    )
    corpus = Corpus.from_texts(catalog, texts)
    assert_rows(
        count(corpus, limits={"shelf": 3}, groups=[], measures="WordCount"), [(20,)]
    )
    for name in ("nested limits", "limit on the grouped list", "explicit comparison"):
        result = answer(raw_corpus, CountRequest.from_json(REQUESTS[name]))
        assert_rows(result, expected_rows(REQUESTS[name]))


def test_top_k_per_group_applies_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(search.top_documents_per_point(spark, data_dir)),
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame the test writes or collects."""
    plans = []

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("parquet", "text"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    patch_action(type(spark.range(0)), "collect", lambda df: df)
    return plans


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query", [builds.build_corpus, text.encode_ngrams, terms.group_by_bigram]
)
def test_texts_are_tokenized_once_and_never_joined(spark, data_dir, plans, query):
    query(spark, data_dir).limit(1).collect()
    (scan_plan,) = [plan for plan in plans if "text:string" in plan]
    assert scan_plan.count("regexp_extract_all") == 1
    assert not re.search("Join|hashpartitioning", scan_plan)


@pytest.mark.parametrize("query", [keyness.tfidf, trends.word_year_table])
def test_starred_word_groups_share_scan_with_parent_totals(
    spark, data_dir, plans, query
):
    query(spark, data_dir).limit(1).collect()
    assert "".join(plans).count("ngram:string") == 1


def test_word_table_prepares_catalog_once(spark, data_dir, plans):
    keyness.dunning_texts(spark, data_dir).limit(1).collect()
    assert sum("pub_date:string" in plan for plan in plans) == 1


def numbered_texts(spark):
    """Return materialized texts that each contain 50 distinct words, each occurring twice."""
    words = "transform(sequence(0, 99), n -> string((id * 7 + n % 50) % 900))"
    columns = (
        "id AS line_no",
        "string(id) AS filename",
        f"concat_ws(' ', {words}) AS text",
    )
    return session.materialize(
        spark.range(400, numPartitions=1).selectExpr(*columns), "test"
    )


def set_small_task_limit(monkeypatch, df):
    """Lower the byte limit so aggregating `df` needs three tasks per core. Return the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = distribution.estimate_size_bytes(df) / (3 * cores)
    monkeypatch.setattr(distribution, "BYTES_PER_SUMMING_TASK", bytes_per_task)
    return cores


def test_large_build_increases_aggregation_parallelism(spark, tmp_path, monkeypatch):
    texts = numbered_texts(spark)
    cores = set_small_task_limit(monkeypatch, texts)
    store = build_corpus(
        str(tmp_path), texts.drop("text"), [], texts=texts.drop("line_no")
    )
    assert_rows(store.read("unigrams").groupBy("freq").count(), [(2, 400 * 50)])
    assert_rows(
        store.read("bigrams").groupBy("freq").count(), [(1, 400), (2, 400 * 49)]
    )
    assert len(store.read("bigrams").inputFiles()) > cores


def test_ngrams_are_shuffled_only_for_oversized_documents(spark, plan_of, monkeypatch):
    texts = create_df(
        spark, "filename string, text string", [("a", "x y"), *[("b", "x y z")] * 9]
    )
    expected = [
        ("a", 2, "x y", 1),
        ("b", 2, "x y", 9),
        ("b", 2, "y z", 9),
        ("b", 3, "x y z", 9),
    ]
    for bytes_per_task, is_shuffled in ((1000, False), (20, True)):
        monkeypatch.setattr(ngrams, "GRAM_BYTES_PER_TASK", bytes_per_task)
        counts = ngrams.ngram_counts(texts, [2, 3])
        assert (
            bool(re.search(r"hashpartitioning\(.*ngram", plan_of(counts)))
            == is_shuffled
        )
        assert_rows(counts, expected)


def count_bigram_shuffles(plans):
    return len(re.findall(r"Exchange \w+\(.*word2_id", "\n".join(plans)))


def test_merge_shuffles_bigrams_once(spark, built_folder, tmp_path, plans):
    merge_corpora(spark, [built_folder], str(tmp_path))
    assert count_bigram_shuffles(plans) == 1


def test_compaction_shuffles_bigrams_once(spark, corpus_folder, plans):
    compact_store(spark, corpus_folder)
    assert count_bigram_shuffles(plans) == 1


def count_topic_word_shuffles(plans):
    (agg_plan,) = [
        plan for plan in plans if re.search(r"keys=\[doc_id\S+ word_id\S+ topic", plan)
    ]
    return len(re.findall(r"Exchange \w+partitioning", agg_plan))


def test_learned_topic_counts_are_shuffled_once(spark, corpus_folder, plans):
    learn_topics(spark, corpus_folder, options=TopicOptions(n_topics=2, rounds=1))
    assert count_topic_word_shuffles(plans) == 1


def test_supplied_topics_and_appended_bigrams_are_shuffled_once(
    spark, corpus_folder, plans
):
    topic_counts = create_df(
        spark, "doc_id long, word_id long, topic int, freq long", [(1, 1, 0, 2)] * 2
    )
    assert_rows(
        add_topics(corpus_folder, topic_counts).read("topic_words"), [(1, 1, 0, 4.0)]
    )
    assert count_topic_word_shuffles(plans) == 1
    batch = create_df(
        spark, "line_no long, filename string, text string", [(1, "new", "the cats")]
    )
    append_documents(
        corpus_folder,
        create_records_df(spark).unionByName(batch.drop("text"), True),
        batch,
    )
    assert count_bigram_shuffles(plans) == 1


def test_document_lengths_of_updated_corpus_avoid_shuffling_word_counts(
    spark, tmp_path, plans
):
    store = Store(spark, str(tmp_path))
    for batch in ([(1, 7, 2), (1, 8, 3)], [(1, 7, 2), (2, 9, 1)]):
        unigrams = create_df(spark, "doc_id long, word_id long, freq long", batch)
        store.commit(append={"unigrams": unigrams})
    summary = summarize_counts(store)
    assert_rows(
        summary.select("doc_id", "nwords", "max_word_id"), [(1, 7, 8), (2, 1, 9)]
    )
    assert not re.search(r"Exchange \w+\(.*word", plans[-1])
    assert_rows(summary, [(1, 7, 0, 2, 0, 8, 7), (2, 1, 0, 1, 0, 9, 9)])


@pytest.fixture
def numbered_store(spark, tmp_path):
    texts = numbered_texts(spark)
    return build_corpus(
        str(tmp_path), texts.drop("text"), [], texts=texts.drop("line_no")
    )


def test_large_purge_increases_sort_parallelism(spark, numbered_store, monkeypatch):
    withdraw_documents(spark, numbered_store.root, {"filename": "0"}, defer=True)
    cores = set_small_task_limit(monkeypatch, numbered_store.read("bigrams"))
    remaining = purge_withdrawn(spark, numbered_store.root).read("bigrams")
    assert_rows(
        remaining,
        collect_sorted_rows(numbered_store.read("bigrams").filter("doc_id != 1")),
    )
    assert len(remaining.inputFiles()) >= 3 * cores


@pytest.mark.usefixtures("nothing_is_small")
def test_large_registry_is_joined_before_exploding_tokens(spark, plans, monkeypatch):
    texts = numbered_texts(spark)
    tokens = session.materialize(ngrams.tokenized(texts), "test")
    cores = set_small_task_limit(monkeypatch, tokens)
    codec = WordCodec(
        spark.range(900).selectExpr("string(id) word", "id word_id"), summed=False
    )
    registry = Lookup.of(
        texts.filter("line_no < 300").selectExpr("filename", "line_no doc_id")
    )
    bigrams = codec.encode_tokens(tokens, registry)["bigrams"]
    assert_rows(
        ngrams.sum_frequencies(bigrams, "doc_id"),
        [(doc_id, 99) for doc_id in range(300)],
    )
    (join_plan,) = [plan for plan in plans if "Join [filename" in plan]
    assert "explode(tokens" not in join_plan
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", join_plan)
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 3 * cores


def test_large_unigram_document_index_increases_sort_parallelism(
    spark, tmp_path, monkeypatch
):
    texts = numbered_texts(spark)
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(placement, "summing_tasks", lambda df: 2 * cores + 9)
    store = build_corpus(
        str(tmp_path), texts.drop("text"), [], texts=texts.drop("line_no")
    )
    assert_rows(
        store.read("words_by_document"), collect_sorted_rows(store.read("unigrams"))
    )
    assert len(store.read("words_by_document").inputFiles()) == 2 * cores + 9


def test_large_bigram_document_index_increases_parallelism(
    spark, numbered_store, monkeypatch
):
    cores = set_small_task_limit(monkeypatch, numbered_store.read("bigrams"))
    index = index_by_document(spark, numbered_store.root, ["bigrams"]).read(
        "pairs_by_document"
    )
    assert_rows(index, collect_sorted_rows(numbered_store.read("bigrams")))
    assert len(index.inputFiles()) >= 3 * cores


def skewed_rows(spark, n=60_000):
    """Return a DataFrame in which 50% of rows share one key and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 997)
    return spark.range(n, numPartitions=8).withColumn("key", key)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_distributes_skewed_keys_and_matches_plain_join(spark, how):
    df = skewed_rows(spark)
    table = spark.range(900).select(F.col("id").alias("key"), F.lit("x"))
    joined = Lookup.of(table).join(df, "key", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(table, "key", how)
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * df.count()


def test_only_tables_within_size_limit_are_broadcast(spark):
    table = spark.range(10).select(
        F.struct(F.array(F.repeat(F.lit("x"), 1000))).alias("nested")
    )
    assert Lookup.of(table).is_small
    with settings(spark, {BROADCAST_LIMIT: "10000"}):
        assert not Lookup.of(table).is_small
        assert Lookup.of(table.limit(9)).is_small


def test_large_lookup_is_filtered_to_batch_keys(spark):
    with settings(spark, {BROADCAST_LIMIT: "1000"}):
        large_lookup = Lookup.of(spark.range(1000))
        batch = spark.range(995, 1005)
        filtered_lookup = large_lookup.narrowed_to(batch, "id")
    assert filtered_lookup.is_small and not large_lookup.is_small
    assert_rows(
        filtered_lookup.join(batch, "id"), [(number,) for number in range(995, 1000)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered = ranking.with_row_numbers(
        spark.range(5000), [F.desc("id")], "number", after=10
    )
    assert len(numbered.inputFiles()) == 8
    assert_rows(numbered, [(value, 5010 - value) for value in range(5000)])
    assert ranking.with_row_numbers(spark.range(0), ["id"], "number").isEmpty()


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("k", [3, ranking.SMALL_TOP_K + 1])
def test_top_rows_are_correct_for_small_and_large_k(spark, k):
    df = spark.range(5000).withColumn("odd", F.when(F.col("id") % 2 == 1, True))
    assert_rows(
        ranking.top_rows(df.select("id"), ["id"], k), [(n, n + 1) for n in range(k)]
    )
    expected = [(n, n % 2 == 1 or None, n // 2 + 1) for n in range(2 * k)]
    assert_rows(ranking.top_rows_per_group(df, ["odd"], ["id"], k), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    (output_file,) = session.materialize(
        spark.range(3, numPartitions=1), "test"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in output_file


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_folder(mock_spark, "test")
