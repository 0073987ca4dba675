"""Predefined jobs over the tables `documents`, `labels`, `pages`, `embeddings` and `benchmark`.

Each job applies one operator to a whole table. Row-wise jobs (encoding, scoring, and secret or PII
scanning) report on every row, including those with null or duplicate ids, and phrase mining counts
every row. The other jobs deduplicate by id.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import lexical_search, pii, quality
from wordtide.llm.additive_model import AdditiveModel
from wordtide.llm.collocations import mine_collocations
from wordtide.llm.jaccard_join import near_duplicate_groups
from wordtide.llm.neighbours import nearest_neighbours
from wordtide.llm.packing import pack_documents
from wordtide.llm.secret_scan import PATTERNS, Span, fit_secret_tagger, secret_spans
from wordtide.llm.sentence_pieces import encode_and_check
from wordtide.llm.substring_dedup import remove_repeated_passages_with_counts
from wordtide.llm.token_files import read_token_files, write_token_files
from wordtide.llm.tokenizing import ids_checksum, vocabulary_path
from wordtide.llm.warc import describe_payloads, read_warc, write_warc
from wordtide.operators.distribution import spread
from wordtide.session import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, partitioned to use every core."""
    return spread(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit a quality classifier on the labelled `docs`, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.fit_quality_model(
        docs, labels.filter(~quality.is_held_out(F.col("doc_id")))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to its text."""
    round_trip = encode_and_check(F.col("text"), vocabulary_path(PIECE_MODEL))
    encoded = table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("checked")
    )
    n_tokens = F.size("checked.ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "checked.*")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC, then read the archives back and summarize each payload."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), output_dir)
    return describe_payloads(read_warc(spark, output_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(
            F.col("text"), quality_model(spark, docs, data_dir)
        ).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern matches."""
    docs = table(spark, data_dir, "documents")
    spans = secret_spans(F.col("text"), fit_secret_tagger(docs), whole_matches=True)
    return _span_report(docs, spans, PATTERNS)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each chunk's position."""
    docs = table(spark, data_dir, "documents")
    return pack_documents(docs, vocabulary_path(BYTE_VOCABULARY), end_id=0)


def export_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as Parquet, then read the files back and summarize each document."""
    output_dir = scratch_folder(spark, "token-ids")
    docs = table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, vocabulary_path(WORD_VOCABULARY), end_id=1)
    checksum = ids_checksum(F.col("ids")).alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def cut_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents. Report word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages_with_counts(
        table(spark, data_dir, "documents")
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language, ranked by cohesion."""
    return mine_collocations(table(spark, data_dir, "documents"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    docs, items = (table(spark, data_dir, name) for name in ("documents", "benchmark"))
    index = lexical_search.build_index(docs, scratch_folder(spark, "lexical-index"))
    return lexical_search.search(index, items, k=50)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base kinds."""
    docs = table(spark, data_dir, "documents")
    return _span_report(docs, pii.pii_spans(F.col("text")), pii.BASE_KINDS)


def _span_report(
    docs: DataFrame, spans: Column, base_kinds: Collection[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        span_strings = F.transform(
            span_array, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
        )
        return F.array_join(span_strings, ",")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
