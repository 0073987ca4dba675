"""Tests for writers, verified by reading the output files without Spark."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows, read_output_text, create_df, write_files
from wordtide.sinks import nested_json, tsv
from wordtide.sinks.word_list import read_word_list, write_word_list


def test_result_tsv_has_one_leading_header_and_escapes_separators(spark, tmp_path):
    rows = [(' "a"\t\\\n\r', 1), (None, 2), ("", None), ("ends in \\", 4)]
    records = [' "a"\\\t\\\\\\\n\\\r\t1', "\t2", "\t", "ends in \\\\\t4"]
    folder = str(tmp_path / "result")
    tsv.write_result_tsv(create_df(spark, "name string, n long", rows), folder)
    assert read_output_text(folder) == "".join(
        f"{record}\n" for record in ["name\tn", *records]
    )
    expected = [("name\tn", True), *((record, False) for record in records)]
    assert_rows(tsv.read_result_records(spark, folder), expected)


def test_writers_do_not_overwrite_existing_directory(spark, tmp_path):
    folder = write_files(tmp_path, {"precious": "keep"})
    result = create_df(spark, "n long", [(1,)])
    for write in (tsv.write_result_tsv, tsv.write_tsv, nested_json.write_nested):
        with pytest.raises(AnalysisException, match="already exists"):
            write(nested_json.nest_result(result, []), folder)
    assert read_output_text(folder) == "keep"


@pytest.mark.parametrize("compress", [False, True])
def test_catalog_export_writes_array_columns_to_separate_files(
    spark, tmp_path, compress
):
    rows = [(1, "a\tb\r\n\\", ["x", None, "", "x"]), (2, None, None)]
    catalog = create_df(spark, "doc_id long, title string, tags array<string>", rows)
    outputs = tsv.export_catalog(catalog, str(tmp_path), compress)
    contents = {name: read_output_text(folder) for name, folder in outputs.items()}
    assert contents == {"catalog": "1\ta b  \\\n2\t\n", "tags": "1\tx\n1\t\n1\tx\n"}


def test_result_json_nests_by_any_number_of_group_columns(spark, tmp_path):
    rows = [
        ('q"\n', "a", 10, 1, 0.5),
        ('q"\n', "a", 9, 2, None),
        ('q"\n', "a", None, 3, 1.0),
        (None, None, 1, 4, 2.0),
    ]
    result = create_df(
        spark, "outer string, middle string, year int, n long, rate double", rows
    )
    nested_json.write_result_json(
        result, ["outer", "middle", "year"], str(tmp_path / "three")
    )
    lines = sorted(read_output_text(tmp_path / "three").splitlines())
    assert lines == [
        '{"null":{"null":{"1":[4,2.0]}}}',
        '{"q\\"\\n":{"a":{"9":[2,null],"10":[1,0.5],"null":[3,1.0]}}}',
    ]

    single_row_df = result.filter("year = 10")
    nested_json.write_result_json(
        single_row_df.select("year", "n"), ["year"], str(tmp_path / "one")
    )
    nested_json.write_result_json(
        single_row_df.select("n", "rate"), [], str(tmp_path / "none")
    )
    assert json.loads(read_output_text(tmp_path / "one")) == {"10": [1]}
    assert json.loads(read_output_text(tmp_path / "none")) == [1, 0.5]


@pytest.mark.usefixtures("nothing_is_small")
def test_large_json_object_is_written_in_parallel(spark, tmp_path):
    rows = [("en", f"w{n // 7}", n % 7 or None, n) for n in range(700)] + [
        ("fr", None, 1, 0)
    ]
    result = create_df(spark, "lang string, word string, year int, n long", rows)
    folder = tmp_path / "result"
    nested_json.write_result_json(
        result, ["lang", "word", "year"], str(folder), rows_per_line=10
    )
    *english_lines, french_line = read_output_text(folder).splitlines()
    expected = {}
    for _, word, year, n in rows[:-1]:
        expected.setdefault(word, {})[json.dumps(year)] = [n]
    assert json.loads("\n".join(english_lines)) == {"en": expected}
    assert french_line == '{"fr":{"null":{"1":[0]}}}'
    assert len(english_lines) == 70 and len(list(folder.glob("part-*"))) > 4


def test_word_list_round_trips_special_characters(spark, tmp_path):
    words = ['"', "\\", "\\N", "\\t", "\t", "a\\\n\\\\", "NULL", " ", "﻿", "\x00"]
    rows = [(word_id, word, 5) for word_id, word in enumerate(words, 1)]
    version_path = write_word_list(
        create_df(spark, "word_id long, word string, freq long", rows), str(tmp_path)
    )
    assert read_output_text(version_path).startswith(
        '1\t"\t5\n2\t\\\\\t5\n3\t\\\\N\t5\n'
    )
    assert_rows(read_word_list(spark, str(tmp_path)), rows)
    assert_rows(read_word_list(spark, version_path), rows)


def test_read_word_list_uses_latest_complete_version(spark, tmp_path):
    folder = str(tmp_path)
    schema = "word_id long, word string, freq long"
    write_word_list(create_df(spark, schema, [(1, "old", 1)]), folder)
    write_files(tmp_path, {"00002/part-0": "1\thalf-written\t1\n"})
    assert_rows(read_word_list(spark, folder), [(1, "old", 1)])
    write_word_list(create_df(spark, schema, [(1, "new", 1)]), folder)
    assert_rows(read_word_list(spark, folder), [(1, "new", 1)])
