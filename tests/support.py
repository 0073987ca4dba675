"""Test helpers for comparing results and building small inputs."""

import gzip
import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.filesystem import Location


def create_df(spark, schema, rows):
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_lines_df(spark, lines, file_path="lines"):
    rows = [(line_no, file_path, line) for line_no, line in enumerate(lines, 1)]
    return create_df(spark, "line_no long, file_path string, line string", rows)


def evaluate(spark, expression, values):
    """Evaluate `expression` over a string column named `value`, preserving input order."""
    df = create_df(spark, "place int, value string", list(enumerate(values)))
    return [row[1] for row in df.select("place", expression).orderBy("place").collect()]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted independently of Spark's output order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_rows(df, expected):
    assert_rows_equal(df.collect(), expected)


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"autoinstall_known_extensions": False})
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def plan_nodes(node):
    """Yield physical plan nodes in pre-order, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from plan_nodes(child)


def executed_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    df.collect()
    return list(plan_nodes(df._jdf.queryExecution().executedPlan()))


def scans_table(node, table):
    """Return whether the node is a Parquet scan of the given stored table."""
    is_scan = node.nodeName().startswith("Scan parquet")
    return is_scan and f"/{table}/" in node.relation().location().rootPaths().mkString(
        " "
    )


def scan_metric(nodes, table, metric):
    """Sum a metric, such as `numOutputRows`, over all scans of a stored table."""
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if scans_table(node, table)
    )


def run_cases_concurrently(request, test_func, compute):
    """Run `compute(**params)` for each selected test case and return futures keyed by case ID.

    Small Spark queries are dominated by single-threaded planning, so they parallelize well.
    """
    cases = [
        item.callspec for item in request.session.items if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case.id: pool.submit(compute, **case.params) for case in cases}


def get_public_functions(module):
    """Return the public functions defined in the module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def write_files(base_dir, files):
    """Write `{relative path: text or bytes}` under `base_dir` and return its path as a string."""
    for relative_path, content in files.items():
        path = base_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def read_output_text(output_dir):
    """Concatenate the non-hidden files of a Spark output directory in filename order."""
    files = sorted(
        path for path in Path(output_dir).iterdir() if path.name[0] not in "._"
    )
    content = b"".join(path.read_bytes() for path in files)
    return (gzip.decompress(content) if files[0].suffix == ".gz" else content).decode()


@contextmanager
def settings(spark, overrides):
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_commit(commit_no):
    """Fail the enclosed job just before commit `commit_no` (1-based), after it writes the tables."""
    original_create_text = Location.create_text
    commit_counter = count(1)

    def create_or_fail(location, text):
        if next(commit_counter) == commit_no:
            raise Stopped("Stopped on purpose")
        original_create_text(location, text)

    with mock.patch.object(Location, "create_text", create_or_fail):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped on purpose"
        ):
            yield


def _sort_rows(rows):
    def sort_key(row):
        non_float_cells = [repr(cell) for cell in row if not _is_inexact(cell)]
        return non_float_cells, [cell for cell in row if isinstance(cell, float)]

    return sorted(rows, key=sort_key)


def _is_inexact(cell):
    return isinstance(cell, float) or (
        isinstance(cell, list) and any(map(_is_inexact, cell))
    )


def _same(a, b):
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
