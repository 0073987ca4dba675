"""Command-line interface: `python -m wordtide <command>`, or `spark-submit` with `__main__.py`."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordtide.corpus import Corpus
from wordtide.errors import FieldError, RequestError, StoreError
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.models.topics import TopicOptions
from wordtide.plans import (
    append,
    build,
    exchange,
    maintenance,
    metadata,
    requests,
    topics,
)
from wordtide.plans.merge import merge_corpora
from wordtide.plans.withdraw import purge_withdrawn, withdraw_documents
from wordtide.session import create_session
from wordtide.sinks import nested_json, tsv
from wordtide.sinks.word_list import write_word_list
from wordtide.sources.catalog import read_fields
from wordtide.sources.lines import read_lines, read_numbered_lines
from wordtide.store import Store

Command = Callable[[SparkSession, argparse.Namespace], object]

_ARGUMENT_HELP = {
    "corpus": "the corpus's folder",
    "catalog": "a JSON-lines catalog: a file or a folder",
    "fields": "a JSON file of field descriptions",
    "field": "the name of a field in the catalog",
    "delivery": "a folder that holds unigrams/ and bigrams/",
    "name": "the supplement's name",
    "files": "the supplement: a file or a folder",
    "logs": "a folder of plain and gzipped access logs",
    "word_list": "the folder of the word list's editions",
    "output": "a new folder",
}

# Maximum number of rows to print when no output folder is given.
_MAX_DISPLAY_ROWS = 200

# Message templates for Spark error conditions caused by an invalid path argument.
_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "{path} does not exist",
    "PATH_ALREADY_EXISTS": "{outputPath} already exists; name a new folder",
}

# Tables whose row counts are reported after a build.
_BUILD_SUMMARY_TABLES = (
    "catalog",
    "vocabulary",
    "rejected_records",
    "rejected_counts",
    "skipped_lines",
    "unclaimed",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    try:
        options.run(create_session(), options)
    except (
        FieldError,
        RequestError,
        StoreError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"wordtide: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        params = error.getMessageParameters()
        print(
            f"wordtide: {_PATH_ERROR_MESSAGES[error.getCondition()].format(**params)}",
            file=sys.stderr,
        )
        return 1
    return 0


def _guess_fields(spark: SparkSession, options: argparse.Namespace) -> None:
    """Infer and write field descriptions for a catalog that has none."""
    _show(
        metadata.describe_catalog(
            read_numbered_lines(spark, options.catalog), options.fields
        )
    )


def _audit_dates(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a catalog field's most common date formats and how many values can be parsed."""
    date_formats = metadata.describe_dates(
        read_numbered_lines(spark, options.catalog), options.field
    )
    _show(date_formats.orderBy("n_records", ascending=False))


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a corpus from files, or resume an interrupted build."""
    size = (
        "default"
        if options.vocabulary_size is None
        else options.vocabulary_size or None
    )
    store = build.build_corpus_from_files(
        spark,
        options.corpus,
        catalog_path=options.catalog,
        fields_path=options.fields,
        bundles_path=options.bundles,
        text_dir=options.text_dir,
        counts_path=options.counts,
        options=build.BuildOptions(
            size,
            not options.no_bigrams,
            options.token_pattern,
            not options.no_document_lookup,
        ),
        resume=not options.restart,
    )
    for table in _BUILD_SUMMARY_TABLES:
        if table in store:
            print(f"{table}: {store.read(table).count()} rows")


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new documents, along with feature counts or texts for incomplete documents."""
    inputs = options.catalog, options.bundles, options.text_dir, options.counts
    append.append_from_files(spark, options.corpus, *inputs)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a batch of records, extend the vocabulary and count words in incomplete documents."""
    inputs = options.catalog, options.bundles, options.text_dir
    size = (
        "unchanged"
        if options.vocabulary_size is None
        else options.vocabulary_size or None
    )
    store = append.update_from_files(
        spark, options.corpus, *inputs, vocabulary_size=size
    )
    _show(store.read("last_update").groupBy("outcome").sum("n_new_texts"))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge stored corpora into one, preserving the ids of the first corpus."""
    origins = merge_corpora(spark, options.corpora, options.output).read("origins")
    _show(origins.groupBy("record_from", "counts_from").count().orderBy(1, 2))


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the documents that match a JSON filter, along with all their counts."""
    store = withdraw_documents(
        spark, options.corpus, options.limits, defer=options.defer
    )
    withdrawn = store.get("withdrawn")
    print(
        f"withdrawn so far: {0 if withdrawn is None else withdrawn.count()} documents"
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the counts left by deferred withdrawals and list unused folders."""
    print(*purge_withdrawn(spark, options.corpus).unused_folders(), sep="\n")


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain document-indexed copies of only the specified count tables."""
    maintenance.index_by_document(spark, options.corpus, options.tables)


def _update_topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Re-estimate the topic model from the stored topic counts and show the drift per topic."""
    original_store = Store(spark, options.corpus)
    drift = topics.model_drift(
        original_store, topics.update_topic_model(spark, options.corpus)
    )
    _show(drift.groupBy("topic").sum("drift").orderBy("topic"))


def _learn_topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a topic model on the stored counts so requests can filter or group by topic."""
    topics.learn_topics(
        spark, options.corpus, options=TopicOptions(options.topics, options.seed)
    )


def _load_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load id-encoded count files, or resume an interrupted load."""
    exchange.load_encoded_counts(
        spark, options.delivery, options.corpus, options.replace
    )


def _merge_records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert new and corrected catalog records."""
    outcomes = metadata.merge_records(
        options.corpus, read_numbered_lines(spark, options.catalog)
    )
    _show(outcomes.groupBy("outcome").count())


def _add_metadata(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add fields from TSV or JSON-lines files that are keyed on an existing field."""
    fields = read_fields(spark, options.fields) if options.fields else None
    lines = read_numbered_lines(spark, options.files)
    if options.format == "tsv":
        metadata.add_tsv_metadata(
            options.corpus, options.name, lines, options.key, fields
        )
    else:
        join_key = options.key or "filename"
        metadata.add_json_metadata(
            options.corpus, options.name, lines, join_key, fields
        )


def _fields(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the public fields and their ranges."""
    _show(maintenance.describe_fields(Store(spark, options.corpus)))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one JSON request for counts, documents or fields."""
    result, groups = requests.respond(Store(spark, options.corpus), options.request)
    if not options.output:
        _show(result.orderBy(*range(1, len(groups) + 1)) if groups else result)
    elif options.format == "tsv":
        tsv.write_result_tsv(result, options.output)
    elif options.format == "json":
        nested_json.write_result_json(result, groups, options.output)
    else:
        result.write.parquet(options.output)


def _answer_logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run each distinct request in a folder of access logs."""
    corpus = Corpus.open(spark, options.corpus)
    lines = read_lines(spark, options.logs)
    store = requests.answer_logged_requests(corpus, lines, options.output)
    _show(
        store.read("requests")
        .groupBy("error")
        .count()
        .orderBy("count", ascending=False)
    )


def _route_logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run each distinct logged request against the corpus mapped to its database name."""
    lines = read_lines(spark, options.logs)
    store = requests.route_logged_requests(
        dict(options.database), lines, options.output
    )
    _show(store.read("series").groupBy("database", "status").count())


def _export_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the catalog as tab-separated files."""
    tsv.export_catalog(
        Corpus.open(spark, options.corpus).catalog, options.output, options.gzip
    )


def _export_vocabulary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the vocabulary as the next version of a word list."""
    print(
        write_word_list(
            Store(spark, options.corpus).read("vocabulary"), options.word_list
        )
    )


def _export_searches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one tab-separated line per search in a folder of access logs."""
    requests.export_searches(spark, options.logs, options.output)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact appended counts and list unused folders."""
    print(*maintenance.compact_store(spark, options.corpus).unused_folders(), sep="\n")


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_json_argument(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"not valid JSON: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wordtide", description="Word statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return command

    _add_write_commands(add_command)
    _add_read_commands(add_command)
    return parser


def _add_write_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_command("guess-fields", _guess_fields, "catalog", "fields")
    add_command("audit-dates", _audit_dates, "catalog", "field")
    build_parser, append_parser, update_parser = (
        add_command(name, handler, "corpus", "catalog")
        for name, handler in (
            ("build", _build),
            ("append", _append),
            ("update", _update),
        )
    )
    for command in (build_parser, append_parser, update_parser):
        command.add_argument("--bundles", help="files of lines: filename, tab, text")
        command.add_argument("--text-dir", help="a folder tree with one text per file")
    for command in (build_parser, append_parser):
        command.add_argument(
            "--counts", help="files of lines: filename, n-gram and count"
        )
    build_parser.add_argument(
        "fields", nargs="?", help="field descriptions; guessed if there are none"
    )
    build_parser.add_argument(
        "--vocabulary-size", type=int, help="0 keeps all, the default for counts"
    )
    build_parser.add_argument(
        "--token-pattern", default=TOKEN_PATTERN, help="a regular expression"
    )
    build_parser.add_argument(
        "--no-bigrams", action="store_true", help="store no word pairs"
    )
    build_parser.add_argument(
        "--no-document-lookup",
        action="store_true",
        help="store single words in word order only",
    )
    update_parser.add_argument(
        "--vocabulary-size", type=int, help="0 keeps all; by default as built"
    )
    build_parser.add_argument(
        "--restart", action="store_true", help="ignore a stopped build's stages"
    )

    command = add_command("load-counts", _load_counts, "corpus", "delivery")
    command.add_argument(
        "--replace", action="store_true", help="drop the corpus's earlier counts"
    )

    add_command("merge-records", _merge_records, "corpus", "catalog")
    command = add_command("add-metadata", _add_metadata, "corpus", "name", "files")
    command.add_argument("--format", choices=["tsv", "json"], default="tsv")
    command.add_argument("--key", help="by default a TSV's first column, or filename")
    command.add_argument(
        "--fields", help="field descriptions; by default they are guessed"
    )
    add_command("compact", _compact, "corpus")
    add_command("merge", _merge, "output").add_argument(
        "corpora", nargs="+", help="folders, in order"
    )
    command = add_command("withdraw", _withdraw, "corpus")
    command.add_argument(
        "limits", type=_parse_json_argument, help="search limits as JSON"
    )
    command.add_argument(
        "--defer", action="store_true", help="leave the counts to a later purge"
    )
    add_command("purge", _purge, "corpus")
    command = add_command("index", _index, "corpus")
    command.add_argument(
        "tables", nargs="+", help="any of unigrams, bigrams and topic_words"
    )
    add_command("update-topics", _update_topics, "corpus")
    command = add_command("learn-topics", _learn_topics, "corpus")
    command.add_argument(
        "--topics", type=int, default=TopicOptions.n_topics, help="how many"
    )
    command.add_argument("--seed", type=int, default=TopicOptions.seed)


def _add_read_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_command("fields", _fields, "corpus")
    command = add_command("query", _query, "corpus")
    command.add_argument(
        "request", type=_parse_json_argument, help="the request as JSON"
    )
    command.add_argument(
        "--output", help="a new folder; by default the first rows are printed"
    )
    command.add_argument("--format", choices=["tsv", "json", "parquet"], default="tsv")

    add_command("answer-logs", _answer_logs, "corpus", "logs", "output")
    command = add_command("route-logs", _route_logs, "logs", "output")
    database_kwargs = {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "CORPUS"),
    }
    command.add_argument(
        "--database",
        **database_kwargs,
        help="a name in the logs and its corpus's folder",
    )
    add_command("export-searches", _export_searches, "logs", "output")
    add_command("export-vocabulary", _export_vocabulary, "corpus", "word_list")
    command = add_command("export-catalog", _export_catalog, "corpus", "output")
    command.add_argument("--gzip", action="store_true", help="compress the files")
