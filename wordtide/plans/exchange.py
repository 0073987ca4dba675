"""Import and export id-encoded count files for exchange with other systems.

An exchange directory has `unigrams` and `bigrams` subdirectories containing headerless TSV
files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.filesystem import Location
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators import encoding
from wordtide.operators.distribution import union_all
from wordtide.operators.lengths import with_initial_lengths
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ngrams import sum_frequencies
from wordtide.plans import layout
from wordtide.plans.arrivals import stage_new_counts
from wordtide.session import materialize
from wordtide.sinks.tsv import write_tsv_tables
from wordtide.sources.counts import ENCODED_COUNTS_SCHEMAS
from wordtide.sources.lines import read_lines, split_cells, stream_lines
from wordtide.store import Store
from wordtide.streaming.batches import start_stream_to_store


def write_encoded_counts(
    texts: DataFrame,
    registry: DataFrame,
    vocabulary: DataFrame,
    output_dir: str,
    pattern: str = TOKEN_PATTERN,
) -> None:
    """Encode texts with registered filenames and write their counts to a new directory.

    Also writes those filenames to `encoded` and the unregistered ones to `unclaimed`.
    """
    codec = encoding.WordCodec(vocabulary, pattern)
    filename_counts = encoding.count_by_filename(texts, registry)
    tables = {
        **codec.encode_texts(texts, encoding.doc_id_lookup(registry)),
        "encoded": filename_counts.filter(F.isnotnull("doc_id")).select(
            "doc_id", "filename"
        ),
        "unclaimed": encoding.filter_unregistered(filename_counts),
    }
    write_tsv_tables(tables, output_dir)


def read_encoded_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read count files as `(doc_id, word1_id, word2_id, freq)` rows, without validation."""
    tables = {
        table: split_cells(read_lines(spark, path), ENCODED_COUNTS_SCHEMAS[table])
        for table, path in _find_count_folders(spark, input_dir).items()
    }
    return encoding.stack_counts(tables)


def load_encoded_counts(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    replace: bool = False,
    batch_bytes: int = 2**38,
) -> Store:
    """Load count files into the corpus in `folder`, appending to or replacing its counts.

    Files are processed in batches of about `batch_bytes`, and an interrupted load resumes with the
    unprocessed files. Replaced counts stay readable until the load is complete. Rows with unknown
    ids or invalid counts are written to the `rejected_lines` table.
    """
    store = Store(spark, folder)
    catalog = store.read("catalog")
    codec = layout.word_codec(store)
    paths = _find_count_folders(spark, input_dir)
    lines = union_all(
        stream_lines(spark, path, maxBytesPerTrigger=batch_bytes).withColumn(
            "table", F.lit(table)
        )
        for table, path in paths.items()
    )
    load_name = (
        "load-"
        + hashlib.sha256(Location(spark, input_dir).uri().encode()).hexdigest()[:16]
    )
    target = store.draft(load_name) if replace else store
    placement.declare_layout(target, **placement.declared(store))

    def load_batch(batch: DataFrame) -> None:
        counts, rejected = _split_valid_and_rejected(batch, paths, catalog, codec)
        stage_new_counts(target, counts, shuffle=True, rejected_lines=rejected)

    start_stream_to_store(lines, target, load_name, load_batch).awaitTermination()
    if replace:
        store.forget(
            *placement.include_table_copies(store, ENCODED_COUNTS_SCHEMAS),
            "arrivals",
            "rejected_lines",
        )
        reset_catalog = placement.bucket_full_catalog(
            store, with_initial_lengths(catalog), catalog.count()
        )
        store.stage({"catalog": reset_catalog})
        store.publish(target, keep_others=True)
    return store


def decode_counts(store: Store) -> DataFrame:
    """Return corpus counts as `(filename, word1, word2, freq)`, with null `word2` for unigrams."""
    codec = layout.word_codec(store)
    aggregated = sum_frequencies(
        encoding.stack_counts(store), "doc_id", "word1_id", "word2_id"
    )
    decoded_dfs = [
        codec.decode(counts) for counts in encoding.split_counts(aggregated).values()
    ]
    decoded = union_all(
        counts.withColumnRenamed("word", "word1") for counts in decoded_dfs
    )
    documents = store.read("catalog").select("doc_id", "filename")
    return join_lookup(decoded, documents, "doc_id").select(
        "filename", "word1", "word2", "freq"
    )


def _split_valid_and_rejected(
    lines: DataFrame,
    tables: Iterable[str],
    registry: DataFrame,
    codec: encoding.WordCodec,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split `(table, line)` rows into valid counts per table and rejected lines."""
    table_filters = {table: F.col("table") == table for table in tables}
    parsed = {
        t: split_cells(lines.filter(table_filters[t]), ENCODED_COUNTS_SCHEMAS[t])
        for t in table_filters
    }
    validated = union_all(codec.check(df, registry) for df in parsed.values())
    is_valid = F.isnull("reason")
    validated = materialize(
        validated.withColumn("line", F.when(~is_valid, F.col("line"))), "checked"
    )

    counts = {}
    for table, df in parsed.items():
        valid_rows = validated.filter(is_valid & table_filters[table])
        counts[table] = sum_frequencies(
            valid_rows, "doc_id", *encoding.word_id_columns(df)
        )
    return counts, validated.filter(~is_valid).select("line", "freq", "reason")


def _find_count_folders(spark: SparkSession, input_dir: str) -> dict[str, str]:
    paths = {table: f"{input_dir}/{table}" for table in ENCODED_COUNTS_SCHEMAS}
    existing_paths = {
        table: path for table, path in paths.items() if Location(spark, path).exists()
    }
    if not existing_paths:
        raise FileNotFoundError(
            f"{input_dir} has neither a unigrams nor a bigrams folder"
        )
    return existing_paths
