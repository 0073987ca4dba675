"""Word and phrase statistics over large text collections and their metadata, on Spark."""

from wordtide.corpus import Corpus
from wordtide.errors import FieldError, RequestError, StoreError
from wordtide.fields import Field
from wordtide.functions.collation import Collation
from wordtide.operators.counting import answer, count
from wordtide.operators.search import sample_documents, search_documents
from wordtide.plans.append import append_documents, update_corpus
from wordtide.plans.build import BuildOptions, build_corpus, build_corpus_from_files
from wordtide.plans.maintenance import index_by_document
from wordtide.plans.merge import merge_corpora
from wordtide.plans.metadata import (
    add_json_metadata,
    add_table_metadata,
    add_tsv_metadata,
    merge_records,
)
from wordtide.plans.topics import add_topics, learn_topics
from wordtide.plans.withdraw import purge_withdrawn, withdraw_documents
from wordtide.request import CountRequest
from wordtide.session import create_session

__all__ = [
    "BuildOptions",
    "Collation",
    "Corpus",
    "CountRequest",
    "Field",
    "FieldError",
    "RequestError",
    "StoreError",
    "add_json_metadata",
    "add_table_metadata",
    "add_topics",
    "add_tsv_metadata",
    "answer",
    "append_documents",
    "build_corpus",
    "build_corpus_from_files",
    "count",
    "create_session",
    "index_by_document",
    "learn_topics",
    "merge_corpora",
    "merge_records",
    "purge_withdrawn",
    "sample_documents",
    "search_documents",
    "update_corpus",
    "withdraw_documents",
]
