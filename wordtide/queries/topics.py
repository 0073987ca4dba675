"""Topic count queries, topic modeling and genre classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.functions.constants import typed_literal
from wordtide.models.labels import fill_missing_labels
from wordtide.models.topic_shares import (
    estimate_shares,
    explode_shares,
    model_from_counts,
)
from wordtide.models.topics import TopicOptions, fit_topics
from wordtide.operators.counting import count
from wordtide.operators.encoding import WordCodec, with_doc_ids
from wordtide.operators.lookup import join_lookup
from wordtide.plans.append import append_documents
from wordtide.plans.topics import (
    add_topics,
    learn_topics,
    model_drift,
    stored_topics,
    update_topic_model,
)
from wordtide.queries.periodicals import (
    get_append_outcomes,
    build_store_from_counts,
    documents,
    table,
    import_interrupted_build,
)
from wordtide.session import scratch_folder
from wordtide.sources.counts import get_unigram_counts
from wordtide.store import Store

_IS_ENGLISH = "lower(lang) = 'en'"
_HAS_MIN_WORD_LENGTH = r"word RLIKE r'^[a-z]{4,}\z'"
_TOPIC_OPTIONS = TopicOptions(n_topics=12, seed=42)


def count_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of the topic-assigned words per year."""
    return count(
        _build_topic_corpus(spark, data_dir, table(spark, data_dir, "topic_words")),
        groups=["year", "*topic"],
        measures=["WordCount", "TextCount", "TotalWords", "WordsRatio"],
    )


def topic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic word frequencies for topics 2 to 4 in English documents."""
    return count(
        _build_topic_corpus(spark, data_dir, _decode_topic_words(spark, data_dir)),
        limits={"topic": [2, 3, 4], "lang": "en"},
        groups=["topic", "*unigram"],
        measures=["WordCount", "TextCount", "WordsPerMillion"],
        collation="lowercase",
    )


def infer_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topic shares with the supplied model for all documents, including unseen ones."""
    model, topics = model_from_counts(_decode_topic_words(spark, data_dir))
    shares = estimate_shares(
        get_unigram_counts(table(spark, data_dir, "feature_counts")), model
    )
    return explode_shares(
        shares.join(documents(spark, data_dir), "filename", "left_semi"), topics
    )


def fit_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a 12-topic model on words of four or more letters in English documents."""
    english_docs = documents(spark, data_dir).filter(_IS_ENGLISH).select("filename")
    counts = join_lookup(
        _load_lowercase_words(spark, data_dir).filter(_HAS_MIN_WORD_LENGTH),
        english_docs,
        "filename",
    )
    store = fit_topics(counts, scratch_folder(spark, "topics"), options=_TOPIC_OPTIONS)
    return store.read("shares")


def query_learned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 topics on a stored corpus and count words and "railway" hits by genre and topic."""
    store_path = build_store_from_counts(spark, data_dir).root
    learn_topics(spark, store_path, _IS_ENGLISH, _HAS_MIN_WORD_LENGTH, _TOPIC_OPTIONS)
    counts = _count_railway_by_topic(Store(spark, store_path), "genre")
    return counts.withColumn("words_ratio", F.col("word_count") / F.col("total_words"))


def append_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted build with its supplied topics and count by document and topic."""
    store = _append_with_supplied_topics(spark, data_dir)
    outcomes = get_append_outcomes(spark, data_dir, store).select(
        "doc_id", "filename", "outcome"
    )
    counts_with_outcomes = _count_railway_by_topic(store, "doc_id").join(
        outcomes, "doc_id"
    )
    return counts_with_outcomes.select(
        "filename", "topic", "outcome", "word_count", "hits"
    )


def refresh_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the supplied model after an append and return the drift in word weights."""
    previous_store = _append_with_supplied_topics(spark, data_dir)
    return model_drift(previous_store, update_topic_model(spark, previous_store.root))


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a genre classifier on words, holding out every fifth record; score all documents."""
    label = F.nullif(F.lower(F.trim("genre")), F.lit(""))
    store = fill_missing_labels(
        documents(spark, data_dir).withColumn("label", label),
        _load_lowercase_words(spark, data_dir),
        held_out=F.col("line_no") % 5 == 0,
        folder=scratch_folder(spark, "genre-model"),
        field="predicted_genre",
    )
    return store.read("predictions").select("filename", "split", "label", "predicted")


def _append_with_supplied_topics(spark: SparkSession, data_dir: str) -> Store:
    store_path = add_topics(
        import_interrupted_build(spark, data_dir), table(spark, data_dir, "topic_words")
    ).root
    records = table(spark, data_dir, "catalog_records")
    texts = table(spark, data_dir, "texts")
    return Store(spark, append_documents(store_path, records, texts).root)


def _count_railway_by_topic(store: Store, group_col: str) -> DataFrame:
    """Count words and "railway" hits per group and topic, zero-filled and with group totals."""
    sparse_counts = count(
        Corpus.from_store(store),
        limits={"word": "railway"},
        groups=[group_col, "topic"],
        measures=["TotalWords", "WordCount"],
        collation="lowercase",
    ).toDF(group_col, "topic", "words", "hits")
    by_topic = F.map_from_entries(
        F.collect_list(F.struct("topic", F.struct("words", "hits")))
    )
    group_counts = sparse_counts.groupBy(group_col).agg(
        by_topic.alias("by_topic"),
        F.sum("words").alias("total_words"),
        F.sum("hits").alias("total_hits"),
    )
    exploded = group_counts.withColumn(
        "topic", F.explode(typed_literal(stored_topics(store), "array<int>"))
    )
    topic_counts = F.col("by_topic")[F.col("topic")]
    words, hits = (
        F.coalesce(topic_counts[name], F.lit(0)).cast("double")
        for name in ("words", "hits")
    )
    count_cols = (
        words.alias("word_count"),
        hits.alias("hits"),
        "total_words",
        "total_hits",
    )
    return exploded.select(group_col, "topic", *count_cols)


def _build_topic_corpus(
    spark: SparkSession, data_dir: str, topic_words: DataFrame
) -> Corpus:
    docs_with_ids = with_doc_ids(
        documents(spark, data_dir), table(spark, data_dir, "text_ids")
    )
    return Corpus.from_topic_counts(docs_with_ids, topic_words)


def _decode_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = WordCodec(table(spark, data_dir, "word_list"))
    return codec.decode(table(spark, data_dir, "topic_words"))


def _load_lowercase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    words = get_unigram_counts(table(spark, data_dir, "feature_counts"))
    return words.withColumn("word", F.lower("word"))
