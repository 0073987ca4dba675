"""Jobs that build and update stored corpora. Every result is read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.functions.measures import ratio
from wordtide.operators.counting import count, count_named_series
from wordtide.operators.distribution import union_named
from wordtide.operators.encoding import stack_counts, summarize_documents
from wordtide.operators.ngrams import sum_frequencies
from wordtide.operators.tallies import get_catalog_with_fields
from wordtide.plans import append, layout, withdraw
from wordtide.plans.maintenance import (
    describe_documents,
    index_by_document,
    summarize_counts,
)
from wordtide.plans.metadata import merge_records
from wordtide.plans.requests import find_documents
from wordtide.queries.periodicals import (
    get_append_outcomes,
    build_store_from_counts,
    build_store_from_texts,
    table,
    import_interrupted_build,
)
from wordtide.store import Store


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus from the texts and return per-document statistics."""
    return describe_documents(build_store_from_texts(spark, data_dir)).select(
        "filename",
        "doc_id",
        F.col("pub_date_year").alias("year"),
        *("nwords", "distinct_words", "nbigrams", "distinct_bigrams", "max_word_id"),
    )


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus, reopen it, and count stemmed matches of "railway stations" by year."""
    return count(
        Corpus.open(spark, build_store_from_texts(spark, data_dir).root),
        limits={"word": "railway stations"},
        groups="pub_date_year",
        measures=["WordCount", "TextCount", "WordsPerMillion"],
        collation="stem",
    )


def build_from_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus from the supplier's feature counts and return per-document statistics."""
    return describe_documents(build_store_from_counts(spark, data_dir)).select(
        "filename", "doc_id", "nwords", "distinct_words", "top_word_id", "max_word_id"
    )


def rebuild_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new and corrected JSON records into a stored corpus without recounting."""
    folder = build_store_from_counts(spark, data_dir).root
    outcomes = merge_records(folder, table(spark, data_dir, "catalog_lines"))
    merged = Corpus.open(spark, folder).catalog.join(outcomes, "filename", "left")
    return merged.fillna("kept", ["outcome"]).select(
        "filename",
        "doc_id",
        "outcome",
        "genre",
        F.col("pub_date_year").alias("year"),
        "nwords",
    )


def update_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON records and return each category's count and id before and after.

    Use the result to migrate saved requests that reference a `<field>__id`. An added or removed
    category has a count of 0 and a null id on the side where it is missing.
    """
    before = build_store_from_counts(spark, data_dir)
    merge_records(before.root, table(spark, data_dir, "catalog_lines"))
    column_renames = {name: f"{name}_before" for name in ("n_docs", "category_id")}
    old = before.read("categories").withColumnsRenamed(column_renames)
    new = Store(spark, before.root).read("categories")
    return old.join(new, ["field_name", "category"], "full").fillna(
        0, ["n_docs_before", "n_docs"]
    )


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the interrupted build and append the texts that it had not finished processing."""
    records = table(spark, data_dir, "catalog_records")
    texts = table(spark, data_dir, "texts")
    store = append.append_documents(
        import_interrupted_build(spark, data_dir), records, texts
    )
    catalog = get_append_outcomes(spark, data_dir, store)
    leftover_summary = summarize_documents(store.read("leftovers"))
    total_columns = [
        (catalog[n] + F.coalesce(leftover_summary[n], F.lit(0))).alias(n)
        for n in ("nwords", "nbigrams")
    ]
    joined = catalog.join(leftover_summary, "doc_id", "left")
    return joined.select("filename", "doc_id", "outcome", *total_columns)


def append_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the interrupted build and add the supplier's feature counts to its stored counts."""
    records, features = (
        table(spark, data_dir, t) for t in ("catalog_records", "feature_counts")
    )
    store = append.append_documents(
        import_interrupted_build(spark, data_dir), records, feature_counts=features
    )
    counts = stack_counts(store).unionByName(store.read("leftovers"))
    summary = summarize_documents(
        sum_frequencies(counts, "doc_id", "word1_id", "word2_id")
    )
    documents = store.read("catalog").select("filename", "doc_id")
    joined = documents.join(store.read("last_append"), "doc_id", "left")
    count_columns = ["added_words", "dropped_rows", "nwords", "distinct_words"]
    return (
        joined.join(summary, "doc_id", "left")
        .select("filename", "doc_id", *count_columns)
        .fillna(0)
    )


def query_stored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a corpus and run word, phrase, stem, category rank and document queries against it."""
    corpus = Corpus.open(spark, build_store_from_texts(spark, data_dir).root)
    top_category_limits = {
        "word": "war",
        "genre__id": [1, 3],
        "subjects__id": {"$lt": 6},
    }
    requests = {
        "word": {"limits": {"word": "Café"}, "groups": "pub_date_year"},
        "phrase": {"limits": {"word": "steam engine"}, "groups": "genre"},
        "stem": {
            "limits": {"word": "connected"},
            "groups": "publication",
            "collation": "stem",
        },
        "category_id": {"limits": top_category_limits, "groups": "author__id"},
    }
    measures = ["WordCount", "TextCount", "TotalWords", "TotalTexts", "WordsPerMillion"]
    results = {}
    for name, request in requests.items():
        group_column, *measure_columns = (
            counts := count(corpus, measures=measures, **request)
        ).columns
        keys = F.lit(1).alias("series_no"), F.col(group_column).cast("string").alias(
            "group_value"
        )
        results[name] = counts.select(*keys, *measure_columns)

    matches = find_documents(
        corpus, {"search_limits": [{"word": "canal"}, {"word": "free trade"}]}
    )
    text_count = F.lit(1).cast("bigint")
    words_per_million = ratio(F.col("hits"), F.col("nwords"), per=1e6)
    doc_counts = matches.select(
        "series_no",
        "filename",
        "hits",
        text_count,
        "nwords",
        text_count,
        words_per_million,
    )
    return union_named(
        "request", results | {"documents": doc_counts.toDF(*results["word"].columns)}
    )


def stored_word_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a corpus, compare two authors by unigram, and list their per-document word counts."""
    corpus = Corpus.open(spark, build_store_from_texts(spark, data_dir).root)
    author = "vanaboba, dalur"
    compare_author = "wiloharu, hihis"
    author_comparison = count(
        corpus,
        limits={"author": author},
        compare_limits={"author": compare_author},
        groups="unigram",
        measures=["WordCount", "TotalWords", "Dunning"],
    )
    doc_counts = count(
        corpus,
        limits={"author": [author, compare_author]},
        groups=["filename", "*unigram"],
        measures=["WordCount", "TotalWords", "WordsPerMillion"],
    )
    return union_named(
        "request", {"documents": doc_counts, "authors": author_comparison}
    )


def stored_phrase_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a stored corpus's counts by document and compare two authors by bigram."""
    folder = build_store_from_texts(spark, data_dir).root
    return count(
        Corpus.from_store(index_by_document(spark, folder, ["unigrams", "bigrams"])),
        limits={"author": "vanaboba, dalur"},
        compare_limits={"author": "wiloharu, hihis"},
        groups=["bigram1", "bigram2"],
        measures=["WordCount", "TotalWords", "Dunning"],
    )


def stored_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a corpus and count the bigrams that end or start with "railway", by genre."""
    return count_named_series(
        Corpus.open(spark, build_store_from_texts(spark, data_dir).root),
        "side",
        {"before": {"word2": "railway"}, "after": {"word1": "railway"}},
        groups=["genre", "bigram1", "bigram2"],
        measures=["WordCount", "TextCount"],
        collation="lowercase",
    )


def withdraw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw advertisements and all documents from 1930 on; summarize the remaining data per id."""
    limits = {"$or": [{"genre": "advertisement"}, {"pub_date_year": {"$gte": 1930}}]}
    store = withdraw.withdraw_documents(
        spark, build_store_from_texts(spark, data_dir).root, limits
    )
    active_docs = get_catalog_with_fields(
        Corpus.from_store(store), {"author__id"}
    ).select(
        "doc_id", F.lit("kept").alias("outcome"), F.col("author__id").alias("author_id")
    )
    summary = summarize_counts(store).select(
        "doc_id", "nwords", "nbigrams", "max_word_id"
    )
    joined = (
        layout.registry(store)
        .join(active_docs, "doc_id", "left")
        .join(summary, "doc_id", "left")
    )
    result = joined.fillna({"outcome": "withdrawn", "nwords": 0, "nbigrams": 0})
    return result.select("filename", "doc_id", *result.columns[2:])


def purge_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete advertisements, then documents from 1930 on, and purge both sets in one pass.

    Returns the stored word count for each id before and after the purge.
    """
    folder = build_store_from_texts(spark, data_dir).root
    for limits in ({"genre": "advertisement"}, {"pub_date_year": {"$gte": 1930}}):
        before_purge = withdraw.withdraw_documents(spark, folder, limits, defer=True)
    after_purge = withdraw.purge_withdrawn(spark, folder)
    active_docs = after_purge.read("catalog").select("filename", "doc_id")
    result = union_named(
        "outcome", {"kept": active_docs, "withdrawn": after_purge.read("withdrawn")}
    )
    for name, store in (("nwords_before", before_purge), ("nwords", after_purge)):
        lengths = sum_frequencies(store.read("unigrams"), "doc_id").withColumnRenamed(
            "freq", name
        )
        result = result.join(lengths, "doc_id", "left")
    return result.select(
        "filename", "doc_id", "outcome", "nwords_before", "nwords"
    ).fillna(0)
