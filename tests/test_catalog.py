"""Tests for catalog preparation and profiling, using messy synthetic records."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, evaluate, create_df, create_lines_df
from wordtide import Field, FieldError
from wordtide.fields import format_fields, parse_fields
from wordtide.functions.dates import parse_date
from wordtide.operators import catalog, categories, profiling, supplements
from wordtide.plans import layout, metadata
from wordtide.sources.catalog import filter_accepted, parse_catalog_lines, read_fields
from wordtide.sources.metadata import parse_cells


def create_catalog_lines(spark, values):
    """Create one catalog line per JSON value, with the value under the key `v`."""
    return create_lines_df(
        spark, [f'{{"filename": "f{n}", "v": {v}}}' for n, v in enumerate(values)]
    )


def conform_values(spark, field, values, coerce=True):
    parsed_df = filter_accepted(
        parse_catalog_lines(create_catalog_lines(spark, values))
    )
    rows = (
        catalog.conform_records(parsed_df, [field], coerce).orderBy("line_no").collect()
    )
    return {
        value: (row.v, row[catalog.DROPPED_VALUES].get("v", 0))
        for value, row in zip(values, rows)
    }


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            Field("v", "categorical", "integer"),
            {
                '["a", 1.50, null, ["x"], true]': ("a--1.50--true", 0),
                '" 007"': (" 007", 0),
                '""': ("", 0),
                "[]": (None, 0),
                '{"a": 1}': (None, 0),
            },
        ),
        (
            Field("v", "etc", "integer"),
            {
                '"+007"': (7, 0),
                "[-0]": (0, 0),
                "[1, 2]": (None, 1),
                "2.0": (None, 1),
                '" 2"': (None, 1),
                "9223372036854775808": (None, 1),
            },
        ),
        (
            Field("v", "etc", "decimal"),
            {
                "0.00005": (Decimal("0.0001"), 0),
                '"-0.00005"': (Decimal("-0.0001"), 0),
                "0." + "4" * 60: (Decimal("0.4444"), 0),
                "100000": (None, 1),
                "1e2": (None, 1),
            },
        ),
        (
            Field("v", "etc", "float", is_unique=False),
            {
                '[1e2, "x", ".5", "NaN"]': ([100.0, 0.5], 2),
                "3": ([3.0], 0),
                "null": ([], 0),
            },
        ),
    ],
    ids=["category", "integer", "decimal", "floats"],
)
def test_values_are_coerced_to_their_declared_type(spark, field, cases):
    assert conform_values(spark, field, cases) == cases


def test_non_string_values_are_null_without_coercion(spark):
    cases = {'"a"': ("a", 0), "12": (None, 0), '["a"]': (None, 0)}
    assert conform_values(spark, Field("v"), cases, coerce=False) == cases


def test_date_fields_are_replaced_by_derived_columns(spark, tmp_path):
    derived = (("year", None), ("year", None), ("day", "week"), ("year", "month"))
    values = ['"4/7/1893"', "893", '"893"', "0", "1893.0", '["1893"]', "oops"]
    store = metadata.prepare_catalog(
        str(tmp_path),
        create_catalog_lines(spark, values),
        [Field("v", "time", derived=derived)],
    )
    expected = [
        (1, 1893, 5),
        (2, 893, 4),
        *((line_no, None, None) for line_no in range(3, 7)),
    ]
    assert_rows(
        store.read("records").select("line_no", "v_year", "v_day_week"), expected
    )
    assert_rows(
        store.read("rejected_records").select("line_no", "reason"), [(7, "malformed")]
    )
    assert [field.name for field in layout.declared_fields(store)] == [
        "v_year",
        "v_day_week",
    ]


def test_typed_records_accept_date_columns_of_any_type(spark):
    records_df = create_df(
        spark,
        "line_no long, filename string, a int, b date, c double",
        [(1, "f", 7, date(1900, 2, 3), 1.0)],
    )
    fields = [
        *(Field(name, "time", derived=(("year", None),)) for name in "abcd"),
        Field("tags", is_unique=False),
    ]
    assert_rows(
        catalog.prepare_documents(records_df, fields),
        [(1, "f", 7, 1900, None, None, None)],
    )


def test_typed_records_are_cast_to_their_declared_types(spark):
    schema = "line_no long, filename string, n string, code int, names array<string>, tag string"
    rows = [(1, "a", "12", 7, ["x", None, "y"], "sea"), (2, "b", "12a", None, [], None)]
    fields = [Field("n", "etc", "integer"), Field("code"), Field("names")]
    fields.append(Field("tag", is_unique=False))
    assert_rows(
        catalog.prepare_documents(create_df(spark, schema, rows), fields),
        [(1, "a", 12, "7", "x--y", ["sea"]), (2, "b", None, None, None, [])],
    )


def test_explode_list_fields_preserves_element_positions(spark):
    parsed_df = filter_accepted(
        parse_catalog_lines(
            create_catalog_lines(spark, ['[null, "", 1.0, ["x"], ""]', '"one"', "[]"])
        )
    )
    elements_df = catalog.explode_list_fields(
        parsed_df, [Field("v", is_unique=False)]
    ).drop("field_name")
    assert_rows(
        elements_df, [("f0", 2, ""), ("f0", 3, "1.0"), ("f0", 5, ""), ("f1", 1, "one")]
    )


def test_describe_catalog_infers_schema_and_refuses_to_overwrite(spark, tmp_path):
    lines_df = create_lines_df(
        spark,
        [
            '{"filename": "a", "date": "1", "update": 1, "n": 12, "tags": [], "searchstring": [1]}',
            '{"filename": "a", "date": "2", "update": 1, "n": "12", "word": null}',
            '{"filename": "b", "date": "2", "update": 1, "n": 12.0, "N": 3}',
            '{"other": "not accepted"}',
        ],
    )
    path = str(tmp_path / "fields.json")
    assert_rows(
        metadata.describe_catalog(lines_df, path),
        [
            ("date", "time", "character", True, 3, 2),
            ("update", "categorical", "integer", True, 3, 1),
            ("n", "categorical", "character", True, 3, 2),
            ("N", "categorical", "integer", True, 1, 1),
            ("tags", "categorical", "character", False, 0, 0),
            ("word", "categorical", "character", True, 0, 0),
            ("searchstring", "searchstring", "text", True, 1, 1),
        ],
    )
    assert [field.name for field in read_fields(spark, path)] == [
        "N",
        "date",
        "n",
        "searchstring",
        "tags",
        "update",
        "word",
    ]
    with pytest.raises(FileExistsError):
        metadata.describe_catalog(lines_df, path)


def test_describe_catalog_handles_thousands_of_keys(spark, tmp_path):
    lines_df = create_lines_df(
        spark, [f'{{"filename": "f", "key {n}": {n}}}' for n in range(2500)]
    )
    assert (
        metadata.describe_catalog(lines_df, f"{tmp_path}/fields.json").count() == 2500
    )
    assert len(read_fields(spark, f"{tmp_path}/fields.json")) == 2500


def test_custom_date_formats_are_tried_after_defaults(spark):
    formats = (
        "%B %Y",
        "%Y/%m/%d",
        "%b. %d, %Y",
        "%Y-%m-%dT%H:%M:%S%z",
        "%d/%m/%Y",
        "(%Y)%%",
    )
    cases = {
        " MARCH 1893 ": datetime(1893, 3, 1),
        "1893/4/07": datetime(1893, 4, 7),
        "May. 7, 1893": datetime(1893, 5, 7),
        "1893-04-07T23:30:15-05:00": datetime(1893, 4, 7, 23, 30, 15),
        "4/7/1893": datetime(1893, 4, 7),
        "14/7/1893": datetime(1893, 7, 14),
        "(1893)%": datetime(1893, 1, 1),
    }
    unparseable = ["1893/02/29", "Mar 1893", "Mayx 7, 1893", "March 0000"]
    unparseable.append("1893-04-07T24:00:00+01:00")
    cases |= dict.fromkeys([*unparseable, None])
    assert evaluate(spark, parse_date("value", formats), cases) == list(cases.values())
    assert evaluate(spark, parse_date("value"), ["March 1893"]) == [None]

    date_field = Field("v", "time", derived=(("year", None),), date_formats=formats)
    fields = parse_fields(format_fields([date_field]))
    parsed_df = filter_accepted(
        parse_catalog_lines(create_catalog_lines(spark, ['"March 1893"']))
    )
    typed_df = create_df(
        spark, "line_no long, filename string, v string", [(1, "f", "March 1893")]
    )
    prepared_dfs = catalog.conform_records(
        parsed_df, fields
    ), catalog.prepare_documents(typed_df, fields)
    for records_df in prepared_dfs:
        assert_rows(records_df.select("v_year"), [(1893,)])
    for invalid_format in ("%m/%d", "%Y %Y", "%Y %q"):
        with pytest.raises(FieldError, match="date format"):
            Field("v", "time", date_formats=(invalid_format,))


def test_audit_inputs_reports_data_quality_problems(spark):
    texts = [("sound", "a"), ("twice", "a"), ("twice", "b"), ("blank", " ")]
    texts += [("stray", "a"), ("", "a")]
    records = [
        (1, "sound", "label", "1900"),
        (2, "twice", "label", None),
        (3, "blank", "", " "),
        (4, "bare", "label", "soon"),
        (5, "bare", None, "1900"),
    ]
    problems_df = profiling.audit_inputs(
        create_df(spark, "filename string, text string", texts),
        create_df(
            spark,
            "line_no long, filename string, searchstring string, day string",
            records,
        ),
        date_field="day",
    )
    expected = [
        *(
            ("twice", problem, 2, 1)
            for problem in ("repeated_text", "conflicting_text")
        ),
        *(("blank", problem, 1, 1) for problem in ("no_tokens", "no_searchstring")),
        *(
            ("bare", problem, 0, 2)
            for problem in ("no_text", "repeated_record", "bad_date")
        ),
        ("stray", "no_record", 1, 0),
    ]
    assert_rows(problems_df, expected)


def test_extend_registry_assigns_ids_above_current_max(spark):
    registry_df = create_df(
        spark,
        "doc_id long, filename string, completed boolean",
        [(2, "gone", True), (9, "a", False)],
    )
    records_df = create_df(
        spark,
        "line_no long, filename string",
        [(5, "A"), (-1, "z"), (3, "a"), (7, "z"), (8, ""), (9, None)],
    )
    extended_df = catalog.extend_registry(registry_df, records_df)
    expected = [("gone", 2), ("a", 9), ("z", 10), ("A", 11)]
    assert_rows(extended_df.select("filename", "doc_id"), expected)
    assert_rows(
        catalog.extend_registry(extended_df, records_df).select("filename", "doc_id"),
        expected,
    )


def test_categories_are_ranked_and_filtered(spark):
    documents_df = create_df(
        spark,
        "kind string, tags array<string>",
        [("b", ["x", "x"]), ("a", ["x", "", None]), ("b", None), (None, [])],
    )
    ranked = [
        ("kind", "b", 2, 1),
        ("kind", "a", 1, 2),
        ("tags", "x", 2, 1),
        ("tags", "", 1, 2),
    ]
    assert_rows(categories.rank_categories(documents_df, ["kind", "tags"]), ranked)
    assert_rows(
        categories.rank_categories(documents_df, ["kind", "tags"], min_share=0.5),
        ranked[::2],
    )
    assert_rows(
        categories.top_categories(documents_df, ["kind", "tags"], more_than=0, limit=1),
        ranked[::2],
    )


def test_time_ranges_ignore_unknown_values(spark):
    documents_df = create_df(
        spark,
        "bought int, kind string, note string",
        [(0, "a", ""), (1950, "a", ""), (-1, "a", ""), (1960, "a", "")],
    )
    fields = [
        Field("bought", "time", "integer"),
        Field("kind", storage_type="text"),
        Field("note", "etc"),
    ]
    assert_rows(
        profiling.profile_fields(documents_df, fields),
        [
            ("bought", "time", "integer", True, 1950, 1960),
            ("kind", "categorical", "character", True, None, None),
        ],
    )


def test_supplement_chain_uses_first_match_and_terminates_on_cycles(spark):
    files = {
        "towns": ["town\tlibrary\tdistrict\tfilename", "T\tcycle\tfar\tother"],
        "scans": [
            "filename\tlibrary\towner",
            "a\tL\tO",
            "a\tlate\tlate",
            "b\t\tO",
            "b\tL\t",
            "c\tunknown\t",
            "stray\tL\t",
        ],
        "owners": ["owner\tdistrict", "O\tfirst"],
        "libraries": ["library\ttown\tdistrict", "L\tT\tsecond"],
        "districts": ["district\tregion", "first\tR", "second\twrong"],
    }
    rows = [(path, line) for path, lines in files.items() for line in lines]
    lines = create_df(
        spark,
        "line_no long, file_path string, line string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    documents_df = create_df(spark, "filename string", [(name,) for name in "abcd"])
    owner_attributes = [("owner", "O", 1), ("district", "first", 2), ("region", "R", 3)]
    assert_rows(
        supplements.resolve_supplement_chain(documents_df, parse_cells(lines)),
        [
            *((name, *attribute) for name in "ab" for attribute in owner_attributes),
            ("a", "library", "L", 1),
            ("a", "town", "T", 2),
            ("c", "library", "unknown", 1),
        ],
    )


def test_join_supplement_rejects_column_name_collisions(spark):
    documents_df = create_df(spark, "filename string, author string", [("a", "x")])
    with pytest.raises(FieldError, match="already has"):
        supplements.join_supplement(
            documents_df, documents_df.toDF("filename", "Author"), "filename"
        )
