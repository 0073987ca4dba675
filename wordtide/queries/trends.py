"""Trend chart queries that measure a search set against a comparison set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.fields import Field
from wordtide.operators.catalog import prepare_documents
from wordtide.operators.counting import answer, count
from wordtide.operators.encoding import WordCodec, split_counts
from wordtide.queries.periodicals import load_counts_corpus, table, load_text_corpus
from wordtide.request import CountRequest
from wordtide.session import scratch_folder, write_table

HIT_MEASURES = ["WordCount", "TextCount"]
TOTAL_MEASURES = ["TotalWords", "TotalTexts"]


def words_per_million_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly occurrences of "railway" per million words from the raw texts."""
    return count(
        load_text_corpus(spark, data_dir),
        limits={"word": "railway"},
        groups="year",
        measures=["WordCount", "TotalWords", "WordsPerMillion"],
    )


def answer_count_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chart client request for "railway" in English documents with all per-row measures."""
    request = {
        "search_limits": {"word": "railway", "lang": "en"},
        "groups": "genre",
        "counttype": [
            *HIT_MEASURES,
            *TOTAL_MEASURES,
            *(
                "SumWords",
                "SumTexts",
                "WordsPerMillion",
                "WordsRatio",
                "TextPercent",
                "TextRatio",
            ),
            *("HitsPerMatch", "TextLength", "TFIDF"),
        ],
    }
    return answer(load_counts_corpus(spark, data_dir), CountRequest.from_json(request))


def compare_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare "harbor" in news with the older spelling "harbour" in all English texts."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits={"word": "harbor", "genre": "news"},
        compare_limits={"word": "harbour", "lang": "en"},
        groups="year",
        measures=[
            *HIT_MEASURES,
            *TOTAL_MEASURES,
            "SumWords",
            "SumTexts",
            "WordsRatio",
            "TextRatio",
        ],
        collation="lowercase",
    )


def compare_starred_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly share of "liberty" occurrences that appear in editorials."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits={"word": ["liberty"], "*genre": ["editorial"]},
        groups="year",
        measures=[*HIT_MEASURES, *TOTAL_MEASURES, "WordsRatio", "TextPercent"],
        collation="lowercase",
    )


def compare_starred_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of documents and words per year."""
    measures = [*HIT_MEASURES, *TOTAL_MEASURES, "TextPercent", "WordsRatio"]
    return count(
        load_counts_corpus(spark, data_dir),
        groups=["year", "*genre"],
        measures=measures,
    )


def multi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three chart series in a single scan, each with its own filters and denominator."""
    return count(
        load_counts_corpus(spark, data_dir),
        limits=[
            {"word": "railway"},
            {"word": "canal", "lang": "en"},
            {"word": ["telegraph", "courier"], "genre": ["news", "report"]},
        ],
        groups="year",
        measures=[*HIT_MEASURES, "WordsPerMillion", "TextPercent"],
        collation="lowercase",
    )


def multi_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count "the" by language across supplied counts, encoded counts and raw texts."""
    counts_corpus = load_counts_corpus(spark, data_dir)
    completed_docs = table(spark, data_dir, "text_ids").filter("completed")
    encoded_counts = split_counts(
        table(spark, data_dir, "encoded_counts").filter(F.col("freq") > 0)
    )
    encoded_corpus = Corpus(
        completed_docs.join(counts_corpus.catalog, "filename", "left"),
        WordCodec(table(spark, data_dir, "word_list")).decode(
            encoded_counts["unigrams"]
        ),
        key="doc_id",
    )
    raw_texts = table(spark, data_dir, "documents")
    return count(
        [
            counts_corpus,
            encoded_corpus,
            Corpus.from_texts(raw_texts.drop("text"), raw_texts, key="doc_id"),
        ],
        limits={"word": "the"},
        groups="lang",
        measures=[*HIT_MEASURES, *TOTAL_MEASURES, "WordsPerMillion"],
        collation="lowercase",
    )


def word_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly frequencies for all words, sorted by word so charts only need a lookup."""
    yearly_counts = count(
        load_counts_corpus(spark, data_dir),
        groups=["*unigram", "year"],
        measures=[*HIT_MEASURES, "WordsPerMillion", "TextPercent"],
        collation="lowercase",
    )
    return write_table(
        yearly_counts.orderBy("unigram", "year"), scratch_folder(spark, "word-years")
    )


def seasonal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of "harvest", "snow" and "blossom" by month of year."""
    return count(
        _build_corpus_with_time_cycle(spark, data_dir, "month", "year"),
        limits={"word": ["harvest", "snow", "blossom"]},
        groups=["pub_date_month_year", "*unigram"],
        measures=[*HIT_MEASURES, "WordsPerMillion", "HitsPerMatch"],
        collation="lowercase",
    ).withColumnRenamed("pub_date_month_year", "month_year")


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count "telegraph" by publication hour, treating dates without a time as midnight."""
    return count(
        _build_corpus_with_time_cycle(spark, data_dir, "hour", "day"),
        limits={"word": "telegraph"},
        groups="pub_date_hour_day",
        measures=[*HIT_MEASURES, "WordsPerMillion"],
        collation="lowercase",
    )


def _build_corpus_with_time_cycle(
    spark: SparkSession, data_dir: str, resolution: str, cycle: str
) -> Corpus:
    date_field = Field("pub_date", "time", derived=((resolution, cycle),))
    catalog = prepare_documents(table(spark, data_dir, "catalog_records"), [date_field])
    return load_counts_corpus(spark, data_dir, catalog)
