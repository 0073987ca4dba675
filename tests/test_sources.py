"""Tests for readers, using real files. Malformed lines, bytes and log entries are synthetic."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, write_files
from wordtide import Field, FieldError
from wordtide.fields import format_fields
from wordtide.sources import catalog, counts, metadata


def test_catalog_lines_are_accepted_or_rejected_with_a_reason(spark, tmp_path):
    cases = {
        '{"filename": "a\tb"} ': ("accepted", "ab", True),
        '{"filename": "x", "filename": "a\\u0062"}': ("accepted", "ab", False),
        '{"filename": ""}': ("no_filename", None, None),
        '{"filename": 7}': ("no_filename", None, None),
        "{'filename': 'a'}": ("malformed", None, None),
        '{"filename": "a"},': ("malformed", None, None),
        '[{"filename": "a"}]': ("malformed", None, None),
        "": ("malformed", None, None),
        "null": ("malformed", None, None),
    }
    parsed = catalog.read_catalog(
        spark, write_files(tmp_path, {"catalog": "\n".join(cases)}) + "/catalog"
    )
    flagged = catalog.with_first_flag(parsed).select(
        "line", "status", "filename", "is_first"
    )
    assert_rows(flagged, [(line, *expected) for line, expected in cases.items()])
    expected_rejects = [
        ("catalog", line, status)
        for line, (status, *_) in cases.items()
        if status != "accepted"
    ]
    assert_rows(catalog.filter_rejected(parsed).drop("line_no"), expected_rejects)


def test_field_definitions_round_trip_through_json_file(spark, tmp_path):
    fields = [
        Field("année", "time", "numeric", derived=(("week", "year"), ("day", None))),
        Field("tags", is_unique=False),
    ]
    root = write_files(tmp_path, {"fields.json": format_fields(fields)})
    assert catalog.read_fields(spark, f"{root}/fields.json") == fields


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"\xff",
        "[{",
        "{}",
        "[7]",
        '[{"field": "a"}]',
        '[{"field": "a", "datatype": "colour"}]',
        '[{"field": "a", "datatype": "etc", "type": "blob"}]',
        '[{"field": "filename", "datatype": "etc"}]',
        '[{"field": "a", "datatype": "etc"}, {"field": "a", "datatype": "time"}]',
    ],
)
def test_read_fields_raises_on_missing_or_invalid_file(spark, tmp_path, content):
    root = write_files(tmp_path, {} if content is None else {"fields.json": content})
    with pytest.raises(FieldError):
        catalog.read_fields(spark, f"{root}/fields.json")


def test_metadata_cells_are_parsed_with_per_file_headers(spark, tmp_path):
    files = {
        "1.tsv": 'id\ta\tb\nx\t"open\tNULL\textra\n\ny\n',
        "2.tsv": "key\tb\r\n\t 1\r\n",
        "3.tsv": "k\nv\n",
    }
    assert_rows(
        metadata.read_metadata_cells(spark, write_files(tmp_path, files)),
        [
            (2, 2, "id", "x", "a", '"open'),
            (2, 3, "id", "x", "b", "NULL"),
            (4, 2, "id", "y", "a", None),
            (4, 3, "id", "y", "b", None),
            (6, 2, "key", None, "b", " 1"),
        ],
    )


def test_feature_counts_are_validated_per_line(spark, tmp_path):
    valid_lines = ['f\t"\t2', 'f\t"\t3', "f\t\\N\t1", "f\ta b\t4", "f\ta b c\t5"]
    invalid_lines = {
        "\t\t": "no_filename",
        "f\t\t1": "no_ngram",
        "f\ta\t0": "bad_count",
        "f\ta\tmany": "bad_count",
        "g\ta\t1\t1": "wrong_cell_count",
    }
    parsed = counts.read_feature_counts(
        spark,
        write_files(tmp_path, {"part": "\n".join([*valid_lines, *invalid_lines])}),
    )
    assert_rows(
        parsed.filter(F.isnotnull("reason")).select("line", "reason"),
        invalid_lines.items(),
    )
    assert_rows(
        counts.get_unigram_counts(parsed),
        [("f", '"', 2), ("f", '"', 3), ("f", "\\N", 1)],
    )
    assert_rows(counts.get_bigram_counts(parsed), [("f", "a", "b", 4)])
    summary = [
        ("f", 3, 5, 6, 4, 5, 4),
        ("g", 1, 0, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows(counts.summarize_feature_counts(parsed), summary)
