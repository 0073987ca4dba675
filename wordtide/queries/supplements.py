"""Queries that enrich the catalog with supplementary metadata and aggregate by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.fields import Field
from wordtide.operators.counting import count
from wordtide.operators.supplements import (
    join_supplement,
    resolve_supplement_chain,
    build_supplement_rows,
)
from wordtide.plans.build import build_catalog
from wordtide.plans.metadata import (
    add_json_metadata,
    add_table_metadata,
    add_tsv_metadata,
)
from wordtide.queries.periodicals import FIELDS, load_counts_corpus, documents, table
from wordtide.session import scratch_folder
from wordtide.sources.catalog import filter_accepted, parse_json_lines
from wordtide.sources.metadata import parse_cells, parse_tsv_lines

SCAN_FIELDS = (
    Field("library"),
    Field("ocr_score", "etc", "float", shape=r"\d+(?:\.\d+)?"),
    Field("paper_state"),
)
AUTHOR_FIELDS = (
    Field("gender"),
    Field("country"),
    Field("birth_year", "time", "integer", shape=r"\d{1,4}"),
    Field("occupations", is_unique=False),
)
HEADING_FIELDS = (
    Field("subject"),
    Field("department"),
    Field("shelf", "etc", "integer"),
    Field("audiences", is_unique=False),
)


def add_metadata_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, join TSV scan metadata on filename, and read back the result."""
    store_dir = _build_scratch_catalog(spark, data_dir)
    lines = _read_supplement_lines(spark, data_dir, "scans/%.tsv")
    store = add_tsv_metadata(store_dir, "scans", lines, "filename", SCAN_FIELDS)
    has_scans = F.col("has_scans").alias("covered")
    return store.read("catalog").select(
        "filename", has_scans, "library", "ocr_score", "paper_state"
    )


def add_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, join JSON author metadata on author, and read back the result."""
    store_dir = _build_scratch_catalog(spark, data_dir)
    lines = _read_supplement_lines(spark, data_dir, "authors/%.json")
    catalog = add_json_metadata(
        store_dir, "authors", lines, "author", AUTHOR_FIELDS
    ).read("catalog")
    return catalog.select(
        "filename",
        "author",
        F.col("has_authors").alias("covered"),
        "gender",
        "country",
        F.col("birth_year").cast("int"),
        "occupations",
    )


def attach_by_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, join headings on the `subjects` array, and read back the result."""
    headings = table(spark, data_dir, "subject_headings").withColumn(
        "subjects", F.col("subject")
    )
    store_dir = _build_scratch_catalog(spark, data_dir)
    store = add_table_metadata(
        store_dir, "headings", headings, "subjects", HEADING_FIELDS
    )
    return store.read("catalog").select(
        "filename",
        F.size("subject").alias("n_matched"),
        F.col("department").alias("departments"),
        F.col("shelf").alias("shelves"),
        "audiences",
    )


def attach_supplement_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field reachable from each document by transitively joining the supplements."""
    return resolve_supplement_chain(
        documents(spark, data_dir),
        parse_cells(_read_supplement_lines(spark, data_dir, "%.tsv")),
    )


def usage_by_author_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of "mother" or "father" by author gender and occupation."""
    lines = filter_accepted(
        parse_json_lines(
            _read_supplement_lines(spark, data_dir, "authors/%.json"), "author"
        ),
        "author",
    )
    authors = build_supplement_rows(lines, "author", AUTHOR_FIELDS)
    return count(
        load_counts_corpus(
            spark,
            data_dir,
            join_supplement(documents(spark, data_dir), authors, "author"),
        ),
        limits={"word": ["mother", "father"]},
        groups=["gender", "occupations"],
        measures=[
            "WordCount",
            "TextCount",
            "TotalWords",
            "TotalTexts",
            "WordsPerMillion",
        ],
        collation="lowercase",
        keep_unlisted=True,
    ).withColumnRenamed("occupations", "occupation")


def attach_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and documents by `paper_state`, joined from the scan metadata."""
    with_scans = _attach_tsv(
        documents(spark, data_dir), data_dir, "scans", "filename", "paper_state"
    )
    corpus = load_counts_corpus(spark, data_dir, with_scans)
    return count(corpus, groups="paper_state", measures=["WordCount", "TextCount"])


def attach_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by the scanning library's `funding`, looked up through two joins."""
    with_scans = _attach_tsv(
        documents(spark, data_dir), data_dir, "scans", "filename", "library"
    )
    with_funding = _attach_tsv(with_scans, data_dir, "libraries", "library", "funding")
    return count(
        load_counts_corpus(spark, data_dir, with_funding),
        groups="funding",
        measures="TextCount",
    )


def _read_supplement_lines(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    return table(spark, data_dir, "supplement_lines").filter(
        F.col("file_path").like(pattern)
    )


def _build_scratch_catalog(spark: SparkSession, data_dir: str) -> str:
    records = table(spark, data_dir, "catalog_records")
    return build_catalog(scratch_folder(spark, "corpus"), records, FIELDS).root


def _attach_tsv(
    catalog: DataFrame, data_dir: str, source: str, join_key: str, field: str
) -> DataFrame:
    parsed = parse_tsv_lines(
        _read_supplement_lines(catalog.sparkSession, data_dir, f"{source}/%.tsv"),
        join_key,
    )
    return join_supplement(
        catalog,
        build_supplement_rows(
            filter_accepted(parsed, join_key), join_key, [Field(field)]
        ),
        join_key,
    )
