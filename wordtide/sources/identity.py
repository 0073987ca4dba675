"""Input fingerprints for change detection."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources import tree


def digest_rows(rows: DataFrame) -> str:
    """Compute a content digest in one scan, independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return "{}:{}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())


def identify_rows(rows: DataFrame) -> str:
    """Return a fingerprint that changes whenever the rows may have changed.

    File-backed DataFrames are fingerprinted by query plan and file metadata, without a data scan.
    """
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in rows.inputFiles()
    ]
    if not paths:
        return digest_rows(rows)
    files = rows.sparkSession.read.format("binaryFile").load(paths)
    return f"{rows.semanticHash()}:{digest_rows(files.drop('content'))}"


def identify_path(spark: SparkSession, path: str) -> str:
    """Fingerprint the names, sizes and modification times of the files under `path`.

    If the path cannot be listed, every call returns a different value.
    """
    if not tree.can_list(spark, path):
        return uuid.uuid4().hex
    files, uri = tree.list_files(spark, path)
    return f"{uri}:{digest_rows(files)}"
