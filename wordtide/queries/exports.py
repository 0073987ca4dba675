"""Export query results and catalogs as TSV or JSON for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.catalog import assign_new_doc_ids
from wordtide.operators.counting import count
from wordtide.operators.distribution import union_named
from wordtide.queries.periodicals import load_counts_corpus, documents
from wordtide.session import materialize, scratch_folder
from wordtide.sinks import nested_json, tsv


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat catalog and its subjects sidecar file, and return the written lines."""
    catalog = assign_new_doc_ids(documents(spark, data_dir).drop("pub_date"))
    output_paths = tsv.export_catalog(catalog, scratch_folder(spark, "catalog-export"))
    output_dfs = {
        name: spark.read.text(path).toDF("line") for name, path in output_paths.items()
    }
    return union_named("output_name", output_dfs)


def export_result_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word and document counts by publication and genre as TSV, and return the records."""
    corpus = load_counts_corpus(spark, data_dir)
    output_dir = scratch_folder(spark, "result-tsv")
    result = count(
        corpus, groups=["publication", "genre"], measures=["WordCount", "TextCount"]
    )
    tsv.write_result_tsv(result, output_dir)
    return tsv.read_result_records(spark, output_dir)


def export_result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts of "trade" by publication and year as nested JSON, and return the objects."""
    groups = ["publication", "year"]
    result = count(
        load_counts_corpus(spark, data_dir),
        limits={"word": "trade"},
        groups=groups,
        measures=["WordCount", "TextCount"],
        collation="lowercase",
    )
    nested = materialize(nested_json.nest_result(result, groups), "nested-result")
    nested_json.write_nested(nested, scratch_folder(spark, "result-json"))
    return nested
