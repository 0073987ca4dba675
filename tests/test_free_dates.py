"""Tests for parsing dates with no declared format. The unparseable examples are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows, connect_duckdb, evaluate, create_df, write_files
from wordtide import Corpus, append_documents, build_corpus_from_files, cli, count
from wordtide.errors import FieldError
from wordtide.fields import Field, merge_field_schemas
from wordtide.functions.dates import parse_date
from wordtide.functions.free_dates import DATE_ORDERS, parse_free_form
from wordtide.operators.date_audit import audit_dates
from wordtide.queries import catalog
from wordtide.queries.periodicals_sql import with_date

DAY = datetime(1893, 4, 7)
EVENING = datetime(1893, 4, 7, 18, 30)
YEAR_FIELD_SPEC = {
    "field": "made",
    "datatype": "time",
    "derived": [{"resolution": "year"}],
}

PARSEABLE_DATES = {
    "Friday, the 7th of April, 1893, at 6:30 p.m.": EVENING,
    "Fri Apr  7 18:30:00 GMT 1893": EVENING,
    "Fri, 07 Apr 1893 18:30:00 -0500": EVENING,
    "1893-04-07T18:30:00.250+01:00": EVENING,
    "18:30 1893-04-07": EVENING,
    "18930407T1830": EVENING,
    "18930407183000Z": EVENING,
    "April 7, 1893 12 AM": DAY,
    "April 7, 1893 12pm": datetime(1893, 4, 7, 12),
    "07-APR-1893": DAY,
    "7Apr1893": DAY,
    "1893, April 7": DAY,
    "1893. 4. 7.": DAY,
    " 18930407 ": DAY,
    "the 7th day of April, A.D. 1893": DAY,
    "August 22d, 1851": datetime(1851, 8, 22),
    "Sept. 1893": datetime(1893, 9, 1),
    "4/1893": datetime(1893, 4, 1),
    "[c1893?]": datetime(1893, 1, 1),
    "ca. 1893": datetime(1893, 1, 1),
    "©1893": datetime(1893, 1, 1),
    "[1893–1895]": datetime(1893, 1, 1),
    "29 Feb. 1896": datetime(1896, 2, 29),
    "10 Oct 1582": datetime(1582, 10, 10),
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        " ",
        "n.d.",
        "unknown",
        "189?",
        "[18--]",
        "1112034",
        "0000-00-00",
        "Friday",
    ),
    *(
        "4/7/93",
        "April 7",
        "Vol. 3, 1893",
        "1893 1894 1895",
        "1890s",
        "1893 B.C.",
        "١٨٩٣",
    ),
    *(
        "29 Feb 1900",
        "31/4/1893",
        "13/13/1893",
        "1893-13-01",
        "May June 1893",
        "1 2 3 1893",
    ),
    *(
        "1893-04-07 24:00",
        "1893-04-07 18:61",
        "1893-04-07 18:30:60",
        "1893-04-07 13 pm",
    ),
    *(
        "1893 18:30",
        "1893-04-07 6:30 7:30",
        "+7 April 1893",
        "9" * 100_000,
        "1 " * 100_000,
    ),
]


@pytest.mark.parametrize("order", DATE_ORDERS)
def test_unambiguous_formats_parse_the_same_in_either_date_order(spark, order):
    cases = PARSEABLE_DATES | dict.fromkeys(UNPARSEABLE_DATES)
    results = evaluate(spark, parse_free_form("value", order), cases)
    assert {
        text: actual for text, actual in zip(cases, results) if actual != cases[text]
    } == {}


def test_date_order_only_affects_ambiguous_dates(spark):
    texts = ["7/4/1893", "7.4.1893", "13/4/1893", "4/13/1893", "1893-04-07", "1893|7|4"]
    unambiguous = [datetime(1893, 4, 13)] * 2 + [DAY] * 2
    for order, expected in (("month_first", datetime(1893, 7, 4)), ("day_first", DAY)):
        parsed = parse_date("value", ["%Y|%d|%m"], free_form=order)
        assert evaluate(spark, parsed, texts) == [expected, expected, *unambiguous]


@pytest.mark.parametrize("order", DATE_ORDERS)
def test_free_form_parsing_matches_strptime_on_random_timestamps(spark, order):
    numeric_format = "%m{0}%d{0}%Y" if order == "month_first" else "%d{0}%m{0}%Y"
    rng = random.Random(order)
    texts = []
    expected = []
    date_formats = [
        numeric_format,
        "%Y{0}%m{0}%d",
        "%d{0}%b{0}%Y",
        "%B{0}%d, %Y",
        "%Y{0}%b{0}%d",
        "%d %B %Y",
    ]
    time_formats = [
        "",
        " %H:%M",
        " %H:%M:%S",
        ", %I:%M %p",
        " at %I%p",
        "T%H:%M:%SZ",
        " %H:%M EST",
    ]
    for _ in range(3000):
        timestamp = datetime(1000, 1, 1) + timedelta(
            seconds=rng.randrange(1100 * 365 * 86400)
        )
        date_format = rng.choice(date_formats).format(rng.choice("-/. "))
        timestamp_format = (
            rng.choice(["", "%a ", "%A, "]) + date_format + rng.choice(time_formats)
        )
        texts.append(timestamp.strftime(timestamp_format))
        expected.append(datetime.strptime(texts[-1], timestamp_format))
    assert evaluate(spark, parse_free_form("value", order), texts) == expected


def test_free_form_setting_is_validated_serialized_and_merged():
    field = Field.from_description(YEAR_FIELD_SPEC | {"free_form": "day_first"})
    assert Field.from_description(field.description()) == field
    assert merge_field_schemas(
        [[Field.from_description(YEAR_FIELD_SPEC)], [field]]
    ) == [field]
    with pytest.raises(FieldError, match="month_first"):
        Field.from_description(YEAR_FIELD_SPEC | {"free_form": True})


def test_free_form_dates_are_parsed_on_build_and_append(spark, tmp_path):
    overrides = {
        "derived": [{"resolution": "day", "aggregate": "month"}],
        "free_form": "day_first",
    }
    dates = {"a": "7/4/1893", "b": "Friday, April 7th, 1893", "c": "n.d.", "d": 1893}
    files = {
        "catalog": "\n".join(
            json.dumps({"filename": n, "made": d}) for n, d in dates.items()
        ),
        "fields": json.dumps([YEAR_FIELD_SPEC | overrides]),
        "bundles": "\n".join(f"{name}\tsome words" for name in dates),
    }
    input_dir = write_files(tmp_path / "delivery", files)
    corpus_dir = str(tmp_path / "corpus")
    build_corpus_from_files(
        spark, corpus_dir, **{f"{n}_path": f"{input_dir}/{n}" for n in files}
    )
    schema = "line_no long, filename string, made string, text string"
    batch_df = create_df(spark, schema, [(1, "e", "9.2.1901", "some")])
    append_documents(corpus_dir, batch_df, batch_df.select("filename", "text"))
    by_day_df = count(
        Corpus.open(spark, corpus_dir), groups="made_day_month", measures="TextCount"
    )
    assert_rows(by_day_df, [(7, 2), (None, 1), (1, 1), (9, 1)])


def test_audit_dates_counts_evidence_for_each_date_order(spark):
    texts = ["13/04/1893"] * 3 + [
        "04/13/1893",
        "04/07/1893",
        " 04/04/1893",
        "31/04/1893",
    ]
    records_df = create_df(
        spark, "n string", [(text,) for text in [*texts, "Sept. 1893", "été", None]]
    )
    expected = [
        ("99/99/9999", "04/04/1893", 7, 3, 6, 1, 3, 1),
        ("a. 9999", "Sept. 1893", 1, 0, 1, 0, 0, 0),
        ("a", "été", 1, 0, 0, 0, 0, 0),
        (None, None, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows(audit_dates(records_df, "n"), expected)
    assert audit_dates(records_df.limit(0), "n").collect() == []


def test_parseable_periodicals_dates_use_default_formats_and_month_first_order(
    spark, data_dir
):
    expected_sql = f"""SELECT
            regexp_replace(regexp_replace(text, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g'),
            min(text), count(*), count(parsed), count(parsed),
            count(*) FILTER (contains(text, '/') AND day(parsed) > 12), 0,
            count(*) FILTER (contains(text, '/') AND day(parsed) <= 12
                AND day(parsed) <> month(parsed))
        FROM {with_date("(SELECT pub_date, trim(pub_date, ' ') AS text FROM catalog_records)")}
        GROUP BY 1"""
    with connect_duckdb(data_dir) as connection:
        assert_rows(
            catalog.audit_dates(spark, data_dir),
            connection.sql(expected_sql).fetchall(),
        )


def test_cli_audits_catalog_dates(spark, tmp_path, capsys):
    records = [
        {"filename": "a", "dc.date": "7.4.1893"},
        {"filename": "b", "dc.date": 893},
    ]
    folder = write_files(tmp_path, {"catalog": "\n".join(map(json.dumps, records))})
    assert cli.main(["audit-dates", f"{folder}/catalog", "dc.date"]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|9.9.9999|7.4.1893|1|0|1|0|0|1|" in output
        and "|9999|0893|1|1|1|0|0|0|" in output
    )
