"""Tests for column expressions, using fixed cases and fuzzing against plain-Python references."""

import json
import random
from datetime import datetime
from itertools import product
from urllib.parse import unquote

import pytest
import regex
from pyspark.sql import functions as F

from tests import plain
from tests.support import evaluate
from wordtide.functions import json_values
from wordtide.functions.collation import (
    Collation,
    fold_case_and_accents,
    may_have_stem,
    stem,
)
from wordtide.functions.dates import TIME_AXES, parse_date
from wordtide.functions.logic import any_of
from wordtide.functions.text import decode_utf8, percent_decode
from wordtide.functions.tokens import tokenize


def random_strings(fragments, n, max_fragments, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n)
    ]


def assert_matches_reference(spark, expression, values, reference_fn):
    results = dict(zip(values, evaluate(spark, expression, values)))
    mismatches = {
        value: (actual, reference_fn(value))
        for value, actual in results.items()
        if actual != reference_fn(value)
    }
    assert not mismatches


def test_tokenize_preserves_abbreviations_prices_and_possessives(spark):
    cases = {
        "Mr. Smith's $3.50 C#": ["Mr.", "Smith's", "$3.50", "C#"],
        "isn't 1,000 3rd": ["isn", "'", "t", "1", ",", "000", "3", "rd"],
        "abc123 1990's first. 1st.": ["abc123", "1990's", "first", ".", "1", "st."],
        "John’s o'shea x_y é-ß": ["John", "’", "s", "o's", "hea", "x_y", "é", "-", "ß"],
        "a\tb\r\nc d": ["a", "b", "c", "d"],
        "": [],
        None: [],
    }
    assert_matches_reference(spark, tokenize("value"), list(cases), cases.get)


def test_optimized_token_pattern_matches_reference_tokenizer(spark):
    fragments = [
        *"aCs.,'$#12_- \t\n",
        "Mr",
        "ST",
        "'s",
        "é",
        "́",
        "ſ",
        "K",
        "٣",
        "Ⅷ",
        "𝒜",
        "😀",
        "\x0b",
    ]
    assert_matches_reference(
        spark, tokenize("value"), random_strings(fragments, 5000, 12), plain.tokens
    )


def test_stems_match_porter_paper_examples(spark):
    examples = """caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre bled:bled
        plastered:plaster motoring:motor sing:sing conflated:conflat troubled:troubl sized:size
        hopping:hop falling:fall hissing:hiss fizzed:fizz filing:file happy:happi sky:sky
        relational:relat conditional:condit rational:ration generalizations:gener roll:roll
        oscillators:oscil adoption:adopt probate:probat rate:rate cease:ceas controll:control
        Connections:connect connection's:connect as:as Café:cafe 1990's:1990's"""
    cases = dict(example.split(":") for example in examples.split())
    assert_matches_reference(spark, stem("value"), list(cases), cases.get)


def inflected_words():
    suffixes = ["", "s", "es", "ed", "ing", "y", "e", "'s", *plain.SUFFIXES]
    roots = random_strings([*"aeiyyybltswxz", "ll", "É", "'s"], 12000, 6)
    rng = random.Random(2)
    return [
        root + "".join(rng.choices(suffixes, k=rng.randint(1, 2))) for root in roots
    ]


def test_stems_match_reference_stemmer(spark):
    assert_matches_reference(spark, stem("value"), inflected_words(), plain.stem)


def test_stem_prefilter_has_no_false_negatives(spark):
    words = inflected_words()[:150] + [
        "abilities",
        "sensibility",
        "dying",
        "ies",
        "o'shea",
        "Wär",
    ]
    cases = [
        F.when(F.col("value") == w, may_have_stem("value", [plain.stem(w)]))
        for w in words
    ]
    assert_matches_reference(spark, F.coalesce(*cases), words, lambda word: True)


def test_folding_strips_only_listed_accents(spark):
    assert_matches_reference(
        spark,
        fold_case_and_accents("value"),
        ["CAFÉ", "Straße", "é", "ŒUVRE", "Ÿ", "ЁЖ", "x"],
        plain.fold,
    )


def test_collation_accepts_aliases():
    assert Collation("casesens") is Collation.EXACT
    assert Collation("All_Words_with_Same_Stem") is Collation.STEM
    with pytest.raises(ValueError):
        Collation("sloppy")


def test_parse_date_accepts_all_default_formats(spark):
    day = datetime(1893, 4, 7)
    cases = {
        "1893": datetime(1893, 1, 1),
        " 1893-4 ": datetime(1893, 4, 1),
        "1893-04-07T06:30Z": datetime(1893, 4, 7, 6, 30),
        "1893-4-7 23:59:59": datetime(1893, 4, 7, 23, 59, 59),
        "0001": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["4/7/1893", "April 7, 1893", "APR 07, 1893", "7 apr 1893"], day
        ),
    }
    assert_matches_reference(spark, parse_date("value"), list(cases), cases.get)


def test_malformed_and_out_of_range_dates_are_null(spark):
    invalid_dates = """893 0000 18930 1900-02-29 1893-13 1893-0 1893-04-07T24:00 1893-04-07T06:60 1893Z
        1893-04-07T06:30:60 1893-04-07t06:30 1893-04-07T6:30 1893-04T06:30 13/1/1893 ١٨٩٣
        1893-04-07T06:30+01:00 [18--] 1/1/0000"""
    whitespace_cases = [
        "Sept 7, 1893",
        "April 7 1893",
        "7 Foo 1893",
        "\t1893",
        "1893\n",
        " ",
        "",
    ]
    values = [*invalid_dates.split(), *whitespace_cases, None]
    assert_matches_reference(spark, parse_date("value"), values, lambda text: None)


def test_time_axes(spark):
    axes = F.struct(*[axis_fn(parse_date("value")) for axis_fn in TIME_AXES.values()])
    saturday, leap_day = evaluate(spark, axes, ["1787-10-27", "1904-03-01T13:07"])
    assert tuple(saturday) == (1787, 652962, 652988, 652988, 300, 27, 6, 274, 294, 0, 0)
    assert tuple(leap_day) == (1904, 695481, 695478, 695481, 61, 1, 2, 60, 56, 13, 787)


def test_json_values_preserve_type_and_source_text(spark):
    line = r'{"n": 1.50, "s": "1.50", "e": "\"é\\", "l": [-0, "x", null, [1], true], "n": 1E3}'
    record = json_values.parse_object(F.col("value"))
    extracted = F.struct(
        json_values.as_text(record["n"]),
        json_values.as_string(record["n"]),
        json_values.as_string(record["s"]),
        json_values.as_string(record["e"]),
        json_values.texts(record["l"]),
        json_values.strings(record["l"]),
        json_values.texts(record["missing"]),
        F.size(record),
    )
    (row,) = evaluate(spark, extracted, [line])
    assert tuple(row) == (
        "1E3",
        None,
        "1.50",
        '"é\\',
        ["-0", "x", "true"],
        ["x"],
        [],
        4,
    )


def test_parse_object_matches_strict_json_parser(spark):
    # Start from valid synthetic lines and apply up to two random mutations to each.
    valid_lines = [
        '{"a": "x\\"y", "b": [1, -2.50, {"c": null}], "a:": true}',
        "{}",
        '{"a":12,"a":"é"}',
    ]
    fragments = [*"{}[]\",:'\\0.-e \r\x01/", "NaN", "null", ',{"end":"end"}]', ""]
    rng = random.Random(3)
    lines = []
    for line in rng.choices(valid_lines, k=8000):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(fragments) + line[pos + rng.randrange(2) :]
        lines.append(line)

    def parse_scalars(line):
        try:
            parsed = json.loads(
                line, parse_int=str, parse_float=str, parse_constant=int
            )
            pairs = parsed.items()
        except (ValueError, AttributeError):
            return None
        formatters = {str: str, bool: json.dumps}
        return {
            key: formatters.get(type(value), lambda _: None)(value)
            for key, value in pairs
        }

    record = json_values.parse_object(F.col("value"))
    assert_matches_reference(
        spark,
        F.transform_values(record, lambda _, v: json_values.as_text(v)),
        lines,
        parse_scalars,
    )


def test_very_long_json_lines_are_parsed(spark):
    line = json.dumps({"title": 'a"\\' * 200_000, "list": list(range(100_000))})
    record = json_values.parse_object(F.col("value"))
    sizes = F.array(
        F.length(json_values.as_string(record["title"])),
        F.size(json_values.texts(record["list"])),
    )
    assert evaluate(spark, sizes, [line]) == [[600_000, 100_000]]


def test_decode_utf8_drops_invalid_bytes_and_preserves_adjacent_text(spark):
    hex_bytes = "41 0a 80 bf c0 c3 a9 e0 e2 82 ed a0 ef bd f0 9f f4 90 ff".split()
    assert_matches_reference(
        spark,
        decode_utf8(F.unhex("value")),
        random_strings(hex_bytes, 8000, 7),
        lambda hex_str: bytes.fromhex(hex_str)
        .decode("utf-8", "ignore")
        .replace("�", ""),
    )


def test_percent_decoding_is_strict(spark):
    def decode_strict(text):
        try:
            return (
                None
                if regex.search("%(?![0-9a-fA-F]{2})", text)
                else unquote(text, errors="strict")
            )
        except UnicodeDecodeError:
            return None

    fragments = "a + % - 1 é %2B %25 %c3 %A9 %E2%82 %ac %ED%A0 %F0%9F%98 %80 %EF%BF%BD %C0".split()
    values = ["".join(parts) for parts in product(fragments, repeat=3)]
    assert_matches_reference(
        spark, percent_decode(F.col("value")), values, decode_strict
    )


def test_thousands_of_conditions_can_be_combined(spark):
    predicate = any_of(F.expr(f"value = '{number}'") for number in range(2000))
    assert evaluate(spark, predicate, ["1999", "2000"]) == [True, False]
