"""Tests for anchor-based PII detection against reference regexes. All PII here is synthetic."""

import random
import re
import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import assert_rows
from wordtide.llm import pii
from wordtide.llm.pii import BASE_KINDS, KINDS, find_spans, pii_spans, redact_pii


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    digits = extract_digits(text)
    weighted = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return 12 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_regex_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_pii(text):
    return [(kind, text[start:end]) for kind, start, end in find_spans(text)]


FRAGMENTS = [
    *"@@..  --++()_%:0127aZé𝒳٣\n",
    *(
        "a.b",
        "255",
        "256",
        "0000",
        "1.2",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 555",
        "0" * 11,
    ),
    *(
        "::",
        "://",
        "tel ",
        " St",
        "[at]",
        "[dot]",
        "DE00",
        "ab:cd",
        "SSN ",
        "passport ",
    ),
    *("\u00a0", "＠", "４", "＋", "–", "'", "/", "%40", "Weg 1, 10999 A"),
]


@settings(deadline=None, max_examples=3000)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    st.sampled_from([3, 999]),
)
def test_base_spans_match_reference_regexes(text, window):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pii, "WINDOW", window)
        spans = find_spans(text)
    assert [span for span in spans if span[0] in BASE_KINDS] == find_regex_spans(text)
    assert spans == find_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e.f x@y", [("email", "a@b.c")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("300.1.2.3.4.5.6.7.8", [("ip", "4.5.6.7")]),
        ("1 4111 1111 1111 1111", [("card_variant", "4111 1111 1111 1111")]),
        (
            "+0000 0000 0000.",
            [("phone", "+0000 0000 0000"), ("card", "0000 0000 0000")],
        ),
        ("1.2.3.4@a.b", [("email", "1.2.3.4@a.b"), ("ip", "1.2.3.4")]),
        (
            "Ask ann [AT] example [dot] org.",
            [("spelled_email", "ann [AT] example [dot] org")],
        ),
        ("bo(at)mail.example.org, then", [("spelled_email", "bo(at)mail.example.org")]),
        ("see ftp://ann:s3cr!t@intranet/x", [("url_login", "ann:s3cr!t")]),
        ("from 2001:db8::8a2e:370:7334.", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("host:2001:db8:0:0:0:0:2:1: down", [("ipv6", "2001:db8:0:0:0:0:2:1")]),
        ("(00:1A:2B:3C:4D:5E)", [("mac", "00:1A:2B:3C:4D:5E")]),
        ("at 221B Old Mill Road, near", [("street_address", "221B Old Mill Road")]),
        ("9 West 42nd St. is shut", [("street_address", "9 West 42nd St")]),
        ("Phone: (555) 010-0199. 12 more", [("local_phone", "(555) 010-0199")]),
        ("ring (555) 010-0199 soon", [("local_phone", "(555) 010-0199")]),
        ("ring +1 (555) 010-0199 soon", [("phone", "+1 (555) 010-0199")]),
        ('<a href="tel:555-0100">', [("local_phone", "555-0100")]),
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("call 415-555-0132 now", [("local_phone", "415-555-0132")]),
        ("call +1 415-555-0132 now", [("phone", "+1 415-555-0132")]),
        ("de89 3704 0044 0532 0130 00", [("iban", "de89 3704 0044 0532 0130 00")]),
        ("账号DE89370400440532013000或", [("iban", "DE89370400440532013000")]),
        ("请联系ann@example.org谢谢", [("email", "ann@example.org")]),
        ("to = f'ann@example.org'", [("email", "ann@example.org")]),
        ("her address—ann@example.org¹—is new", [("email", "ann@example.org")]),
        ("DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("My account number is 12-345678.", [("account", "12-345678")]),
        ("ABA routing no. 123456780", [("routing", "123456780")]),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("PASSPORT PASSPORT NO X1234567", [("passport", "X1234567")]),
    ],
)
def test_detects_each_kind_with_exact_boundaries(text, expected):
    assert extract_pii(text) == expected


@pytest.mark.parametrize(
    "address",
    [
        "12 Old Mill Street",
        "12 Court Road",
        "5 Earls Court Road",
        "1840 Harbor Avenue NW, Port Alder, DC 20599",
        "7B Tanner Street, Little Marsh NW9 6ZZ",
        "12 Elm Court, Apt. 4B",
        "350 9th Ave., Suite 200\nSt. Alder, NY 10999-0110",
        "88 Birch Way #3, Lakeside, ON K1Z 0B9",
    ],
)
def test_address_span_includes_unit_city_and_postcode(address):
    assert extract_pii(f"Write to {address}. Thank You, Ann") == [
        ("street_address", address)
    ]


@pytest.mark.parametrize(
    "kind, marked",
    [
        (
            "email_variant",
            "write to <müller@example.de>, <josé@example.org> or <ann@köln.example>",
        ),
        (
            "email_variant",
            "<иван@пример.рф> and <jose\u0301@example.org> and <ann＠example.org>",
        ),
        ("email_variant", "<pat.o'brien@example.org> or <d’arcy@example.org>"),
        (
            "email_variant",
            "/join?mail=<ann%2Bnews%40example.org>&x=1 <bo&#64;example.org>",
        ),
        ("card_variant", "<4111 1111 1111 1111> 12/25, or <3782-822463-10005> 1234"),
        (
            "card_variant",
            "<4111 1111 1111 1111> 1225 123 and <4111111111111111> 2025 12",
        ),
        (
            "card_variant",
            "<4111 1111 1111 1111> <5555 5555 5555 4444> <4111111111111111>",
        ),
        ("card_variant", "<4111\u00a01111\u00a01111\u00a01111>"),
        ("card_variant", "<４１１１–１１１１–１１１１–１１１１>"),
        (
            "phone_variant",
            "<+44 20 7946 0958> (2024). Or <+44 (0)20 7946 0958>. 2024 was good",
        ),
        (
            "phone_variant",
            "<+1 415 555 0132> - 020 7946 0958, <+44 20 7946 0958> 2024-03-07",
        ),
        (
            "phone_variant",
            "<+49 30/5550123> or <+33\u202f1\u202f99\u202f00\u202f67\u202f89>",
        ),
        (
            "continental_address",
            "an <Mühlenstraße 12a, 10999 Altdorf>, <Alter Weg 3\n8999 Ürk>",
        ),
        ("continental_address", "au <12 rue de l'Écluse, 75999 Valmont>, merci"),
        (
            "continental_address",
            "<Calle del Olmo, 7, 28999 Ávila> o <Via Verdi 1 00999 Borgo>",
        ),
    ],
)
def test_detects_full_span_of_variants_missed_by_base_kinds(kind, marked):
    detected = extract_pii(re.sub("[<>]", "", marked))
    assert [value for span_kind, value in detected if span_kind == kind] == re.findall(
        "<([^>]*)>", marked
    )


def test_numeric_tables_yield_few_non_base_false_positives():
    rng = random.Random(0)
    rows = [
        " ".join(f"{rng.randrange(10_000):04d}" for _ in range(8)) for _ in range(2000)
    ]
    rows += [
        " ".join(f"{rng.uniform(-9, 9):+.16f}" for _ in range(3)) for _ in range(2000)
    ]
    false_positives = [
        span for span in find_spans("\n".join(rows)) if span[0] not in BASE_KINDS
    ]
    assert len(false_positives) < len(rows) / 400


def test_prefix_anchor_does_not_shadow_longer_anchor():
    for street_suffix in KINDS["street_address"][0]:
        address = f"4 Elm{street_suffix.title()}, Flat 2"
        assert extract_pii(f"at {address} now") == [("street_address", address)]
    values = {"local_phone": "555-0100", "account": "12345678", "post_box": "41"}
    for kind, value in values.items():
        for keyword in (anchor for anchor in KINDS[kind][0] if "0" not in anchor):
            assert extract_pii(f"{keyword.title()}: {value}, thanks") == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "std::vector<int> a = b[1::2]; Face::add(), 12:30:45, 10:20:30:40:50:60, @home a@b",
        "https://example.org/a?b=1 version 1.2.3 costs 1 000 000 or +5 on 2024-03-07",
        "By one account 1914-1918 was worse; the hotel 5550100; Wall Street; 3 men cross the Road",
        "DE00370400440532013000, SSN 000-12-3456, routing 123456789, passport control, [at] noon",
        "In 1929 Wall Street fell; 9 Supreme Court judges; 3 First Place, Top Prize; 2 Old Stories",
        "a telephone box, a PO box for letters, pages (123) 456-7890 and (555) 010-01999",
        "left-pad%401.3.0, a%20b.html, up +5 03/07/2024, part 100-200-3000 or A-415-555-0132",
        "first place 12, 1984 Olympics; sent via Rome, 1850 Edition; 2 rue the day, 1999 Prince",
        generate_text(1, 5000),
        *filter(None, EDGE_CASE_TEXTS),
    ],
    ids=lambda text: text[:12].encode("unicode_escape").decode(),
)
def test_text_without_pii_has_no_spans(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "7",
            "1 ",
            "1.",
            "@",
            "a@",
            "+1",
            "ab:",
            "::",
            "a[at]",
            "PASSPORT-",
            " St",
            "tel no ",
        ),
        *("1 Elm Court ", "A" * 5000 + " Way ", "telephon"),
        *("a%40", "a%20", "é@", "4111 ", "+1 2/", "Aa Bb 1234 ", "4111111111111111 "),
    ],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * (300_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_long_text_is_fully_scanned_with_bounded_memory():
    text = "nothing to sée here " * 1_000_000 + "ann@example.org"
    tracemalloc.start()
    spans = find_spans(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [("email", len(text) - 15, len(text))] and peak < 3 * len(text)


def test_pii_spans_returns_code_point_offsets_for_every_row(spark):
    docs = make_dirty_docs(
        documents(spark, ["😀 é ann@example.org", None, ""]), "kind", "spans"
    )
    spans_df = docs.select("doc_id", pii_spans(F.col("text")))
    expected = [[("email", 4, 19)], [], []]
    assert_rows(
        spans_df,
        [
            *enumerate(expected),
            *enumerate(expected),
            *((None, spans) for spans in expected),
        ],
    )
    assert docs.limit(0).select(pii_spans(F.col("text"))).isEmpty()


def test_variant_is_fully_redacted_with_base_kind_placeholder(spark):
    docs = documents(spark, ["müller@example.de paid by 4111 1111 1111 1111 12/25"])
    assert_rows(redact_pii(docs).select("text"), [("[EMAIL] paid by [CARD] 12/25",)])


def test_redaction_changes_only_detected_spans(spark):
    texts = ["é 1.2.3.4@a.b or 192.0.2.7, SSN 123-45-6789", "plain", None]
    docs = make_dirty_docs(documents(spark, texts), "kind")
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    expected = ["é [EMAIL] or [IP], SSN [SSN]", "plain", None]
    assert_rows(redacted_df.select("text"), [(text,) for text in expected] * 3)
    assert (
        redact_pii(docs, ["ssn"]).filter("text LIKE '%a.b or 192%[SSN]'").count() == 3
    )
    with pytest.raises(ValueError, match="kinds"):
        redact_pii(docs, ["name"])
