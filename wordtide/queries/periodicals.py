"""Readers and views for the raw periodicals tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.fields import Field
from wordtide.functions.dates import parse_date
from wordtide.operators.catalog import get_earliest_records
from wordtide.operators.distribution import spread
from wordtide.operators.profiling import collect_fields
from wordtide.plans.append import import_corpus
from wordtide.plans.build import BuildOptions, build_corpus
from wordtide.session import scratch_folder
from wordtide.sources.counts import ENCODED_COUNTS_SCHEMAS, FEATURE_COUNTS_SCHEMA
from wordtide.store import Store

SCHEMAS = {
    "texts": "filename string, text string",
    "catalog_records": """line_no bigint, filename string, searchstring string, title string,
        author string, publication string, genre string, lang string, issue string,
        pub_date string, acquired int, pages int, price decimal(9,4), subjects array<string>""",
    "feature_counts": FEATURE_COUNTS_SCHEMA,
    "text_files": "file_path string, content binary",
    "catalog_lines": "line_no bigint, line string",
    "field_descriptions": """field_name string, datatype string, storage_type string,
        is_unique boolean, derived array<struct<resolution:string, aggregate:string>>""",
    "supplement_lines": "line_no bigint, file_path string, line string",
    "word_list": "word_id bigint, word string, freq bigint",
    "text_ids": "doc_id bigint, filename string, completed boolean",
    "encoded_counts": ENCODED_COUNTS_SCHEMAS["bigrams"],
    "topic_words": "doc_id bigint, word_id bigint, topic int, freq bigint",
    "access_log": "file_path string, line string",
    "subject_headings": """line_no bigint, subject string, department string, shelf int,
        audiences array<string>""",
    "documents": "doc_id bigint, text string, lang string",
}

# Tables whose rows take far longer to process than to read.
_CPU_INTENSIVE_TABLES = ("texts", "documents", "catalog_lines", "access_log")

# Field definitions for the columns of `catalog_records`.
FIELDS = (
    Field("searchstring", "searchstring", "text"),
    Field("title", "etc", "text"),
    Field("author"),
    Field("publication"),
    Field("genre"),
    Field("lang"),
    Field("issue"),
    Field("pub_date", "time", derived=(("year", None), ("month", None), ("day", None))),
    Field("acquired", "time", "integer"),
    Field("pages", "etc", "integer"),
    Field("price", "etc", "decimal"),
    Field("subjects", is_unique=False),
)
CATEGORICAL_FIELDS = [field.name for field in FIELDS if field.datatype == "categorical"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return spread(df) if name in _CPU_INTENSIVE_TABLES else df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Read a raw table as a stream, in micro-batches of about `batch_bytes`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so the path can be either a directory or a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest catalog record per filename, with its publication `year` added."""
    records = get_earliest_records(table(spark, data_dir, "catalog_records"))
    return records.withColumn("year", F.year(parse_date("pub_date")))


def read_field_descriptions(spark: SparkSession, data_dir: str) -> list[Field]:
    """Read the field definitions from the `field_descriptions` table."""
    return collect_fields(table(spark, data_dir, "field_descriptions"))


def load_counts_corpus(
    spark: SparkSession, data_dir: str, catalog: DataFrame | None = None
) -> Corpus:
    """Load a corpus from the supplier's word counts. `catalog` defaults to `documents()`."""
    catalog = documents(spark, data_dir) if catalog is None else catalog
    return Corpus.from_feature_counts(catalog, table(spark, data_dir, "feature_counts"))


def load_text_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load a corpus from the catalog and the raw texts."""
    return Corpus.from_texts(
        documents(spark, data_dir), table(spark, data_dir, "texts")
    )


def build_store_from_texts(spark: SparkSession, data_dir: str) -> Store:
    """Build a new corpus store from the catalog and the raw texts."""
    records = table(spark, data_dir, "catalog_records")
    texts = table(spark, data_dir, "texts")
    return build_corpus(scratch_folder(spark, "corpus"), records, FIELDS, texts=texts)


def build_store_from_counts(spark: SparkSession, data_dir: str) -> Store:
    """Build a new corpus store from the catalog and the supplier's unigram counts."""
    return build_corpus(
        scratch_folder(spark, "corpus"),
        table(spark, data_dir, "catalog_records"),
        FIELDS,
        feature_counts=table(spark, data_dir, "feature_counts"),
        options=BuildOptions(bigrams=False),
    )


def import_interrupted_build(spark: SparkSession, data_dir: str) -> str:
    """Import the interrupted build's partial output into a new store and return its path."""
    partial_tables = (
        table(spark, data_dir, t) for t in ("text_ids", "word_list", "encoded_counts")
    )
    return import_corpus(scratch_folder(spark, "corpus"), *partial_tables).root


def get_append_outcomes(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Return the imported catalog after an append, with `outcome` (`kept`, `added`, `waiting`)."""
    prior_status = table(spark, data_dir, "text_ids").selectExpr(
        "doc_id", "completed AS was_completed"
    )
    outcome = F.when(F.col("was_completed"), "kept").when(F.col("completed"), "added")
    joined = store.read("catalog").join(prior_status, "doc_id", "left")
    return joined.withColumn("outcome", outcome.otherwise("waiting")).drop(
        "was_completed"
    )
