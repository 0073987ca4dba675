"""Tests for the CRF tagger against exhaustive search and for the scanner on injected secrets.

All credentials in this file are synthetic.
"""

import itertools
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.llm.written_secrets import FILES
from wordtide.llm import secret_scan
from wordtide.llm.crf import OUTSIDE, TAGS, Crf, tagged_spans
from wordtide.llm.secret_features import KIND_OFFSETS, Tokens
from wordtide.llm.secret_scan import (
    find_spans,
    fit_secret_tagger,
    pattern_spans,
    redact_secrets,
    secret_spans,
)
from wordtide.llm.secret_training import labelled_tokens, inject_synthetic_line

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        make_dirty_docs(
            documents(spark, [None, *(generate_text(n, 90) for n in range(1500))])
        )
    )


def chain_score(emissions, transitions, tags):
    transition_score = sum(transitions[pair] for pair in itertools.pairwise(tags))
    return transition_score + sum(row[tag] for row, tag in zip(emissions, tags))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 6, 6, 7, 12])
    for bias in np.linspace(0, 5, 30):
        crf = Crf(np.empty(0), rng.normal(0, 1.5, (3, 3)))
        emissions = rng.normal(0, 2, (12, 3)) + [bias, 0, 0]
        expected = []
        for start, end in itertools.pairwise(offsets):
            padded = np.pad(emissions[start:end], [(1, 1), (0, 0)])
            tag_paths = itertools.product([OUTSIDE], *[TAGS] * (end - start), [OUTSIDE])
            expected += max(
                tag_paths, key=lambda t: chain_score(padded, crf.transitions, t)
            )[1:-1]
        assert crf.decode(emissions, offsets).tolist() == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(4, size=(2, 4, 1))
    tags = np.array([[0], [1], [2], [0]])

    def log_likelihood():
        emissions = crf.emissions(features)[:, 0]
        tag_paths = [tags[:, 0], *itertools.product(TAGS, repeat=4)]
        gold_score, *all_scores = (
            chain_score(emissions, crf.transitions, path) for path in tag_paths
        )
        return gold_score - np.logaddexp.reduce(all_scores)

    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(features, tags)
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é😀 API_KEY\"  : 'abc.def'", [("assign", 16, 23)]),
        ("token=abcde token\n=abcdef ſecret=abcdef", []),
        ("secret=token=abcdef", [("assign", 7, 19)]),
        ("passwd=token: abcdef", []),
        (f"apikey={HEX}", [("assign", 7, 39), ("hex", 7, 39)]),
        (f"xAKIA{'Z' * 16} AKIA{'Z' * 15}", [("access", 1, 21)]),
        (f"g{HEX[:24]}g {HEX[:23]} {HEX.upper()}", [("hex", 1, 25)]),
    ],
)
def test_pattern_spans_on_known_inputs(text, spans):
    assert list(pattern_spans(text)) == spans


def test_whole_match_includes_key_but_validates_only_value(tagger):
    texts = pa.array([f'é😀 token = "{HEX}"', "password = abc"])
    assert find_spans(texts, tagger, whole_matches=True)[0] == [
        ("assign", 3, 44),
        ("hex", 12, 44),
    ]
    assert list(pattern_spans(texts[1].as_py(), whole_matches=True)) == []


def test_tagger_detects_unseen_secrets_and_ignores_clean_text(tagger):
    rng = random.Random("unseen")
    templates = [
        "curl -H 'Authorization: Bearer {}'",
        "use {} to log in",
        "MASTER_KEY={}",
        "pin := {}",
    ]
    texts, expected = [], []
    for i in range(200):
        secret = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(28, 44))
        )
        text = f"{generate_text(-i - 1, 300)} {templates[i % 4].format(secret)} {generate_text(i, 30)}"
        texts.append(text)
        expected.append(
            [("tagged", text.index(secret), text.index(secret) + len(secret))]
        )
    detected = find_spans(pa.array(texts), tagger)
    assert (
        np.mean([detected.get(row) == spans for row, spans in enumerate(expected)])
        > 0.9
    )

    non_secret = "Write to jo.smith42@mail.example, call 555-0142 or visit 192.0.2.7 on 2024-03-01."
    clean_texts = [
        f"{generate_text(f'clean {n}', 400)} {non_secret} Keep your password safe."
        for n in range(300)
    ]
    assert find_spans(pa.array(clean_texts), tagger) == {}


def get_expected_and_detected_spans(marked, tagger):
    """Return offsets of expected secrets (between « and »), all detections and tagger detections."""
    matches = enumerate(re.finditer("«.*?»", marked))
    expected = {
        (match.start() - 2 * n, match.end() - 2 * n - 2) for n, match in matches
    }
    spans = find_spans(pa.array([re.sub("[«»]", "", marked)]), tagger).get(0, [])
    return (
        expected,
        {span[1:] for span in spans},
        {s[1:] for s in spans if s.kind == "tagged"},
    )


@pytest.mark.parametrize(
    "marked",
    [
        'password = "«p@ssw0rd!2024»"',
        'password = "«Summer2024$xY&9»"',
        "password: «abcdef@Gh12%34»",
        "The token is Windows10 compatible.",
        "x = Infinity\n# ========\nwritten on 4-Oct-1995, see /TR/xhtml1/DTD/",
    ],
)
def test_detects_full_passwords_with_symbols_and_ignores_lookalikes(tagger, marked):
    for text in (marked, f"{generate_text(1, 80)}\n{marked}\n{generate_text(2, 80)}"):
        expected, _, tagged = get_expected_and_detected_spans(text, tagger)
        assert tagged == expected


@pytest.mark.parametrize(
    "marked",
    [
        'password = "«correct horse battery staple»"',
        "ssh_passphrase: '«my old dog has fleas»'",
        '{"user": "kim", "password": "«Blue Monday 1983!»", "note": "call me later"}',
        'the wifi password is "«purple monkey dishwasher»" for now',
        '"forgot_password": "Forgot your password?",',
        '"wrong_password": "That does not look right.",',
        'title = "correct horse battery staple"',
        'getpass("Password: ") or ask("who is there")',
        "the secret's keeper and the butler's wife",
        'password = "left open\nand closed a line later"',
    ],
)
def test_detects_full_quoted_passphrases_and_ignores_messages(tagger, marked):
    for text in (marked, f"{generate_text(1, 80)}\n{marked}\n{generate_text(2, 80)}"):
        expected, _, tagged = get_expected_and_detected_spans(text, tagger)
        assert tagged == expected


def test_passphrase_crossing_chunk_boundary_is_one_span(tagger, monkeypatch):
    marked = f'{generate_text(3, 60)}\npassphrase = "«seven green bottles on a wall»"\n{generate_text(4, 20)}'
    for chunk_size in range(marked.index("«") - 3, marked.index("»") + 3):
        monkeypatch.setattr(secret_scan, "STRETCH", chunk_size)
        expected, _, tagged = get_expected_and_detected_spans(marked, tagger)
        assert tagged == expected


def test_precision_and_recall_on_handwritten_files(tagger):
    results = [get_expected_and_detected_spans(marked, tagger) for marked in FILES]
    is_detected = [
        secret in spans for expected, spans, _ in results for secret in expected
    ]
    is_true_positive = [
        span in expected for expected, _, tagged in results for span in tagged
    ]
    assert (
        len(is_detected) > 20
        and np.mean(is_detected) >= 0.9
        and np.mean(is_true_positive) >= 0.9
    )


def test_span_confidence_compares_tagged_path_with_all_outside_path():
    rng = np.random.default_rng(2)
    crf = Crf(np.empty(0), rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(5, 3))
    tags = np.array([0, 1, 2, 2, 0])
    odds = np.exp(
        [chain_score(emissions, crf.transitions, path) for path in (tags, 0 * tags)]
    )
    confidences = crf.confidences(
        emissions, tags, *tagged_spans(tags, np.array([0, 5]))
    )
    assert confidences == pytest.approx([odds[0] / odds.sum()])


def test_training_examples_use_file_features_from_full_text():
    example = inject_synthetic_line(
        generate_text(0, 600) + "\nA=(B);" * 900, [], random.Random(1)
    )
    (rows,) = labelled_tokens([example], context=5)
    *_, file_features = Tokens(pa.array([example.text])).features()
    *_, prose_features = Tokens(pa.array([generate_text(0, 600)])).features()
    assert len(rows) < 60 and set(rows[:, -2] + KIND_OFFSETS[-1]) <= set(
        file_features
    ) - set(prose_features)


def test_chunked_scan_detects_every_secret_in_long_text(tagger, monkeypatch):
    monkeypatch.setattr(secret_scan, "STRETCH", 20_011)
    text = "".join(
        f"{generate_text(n % 50, n % 9 + 1)}\npwd = 'Ab#{n}x!Q9z'\n"
        for n in range(20_000)
    )
    tracemalloc.start()
    spans = find_spans(pa.array([text]), tagger)[0]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [text[span.start : span.end] for span in spans] == re.findall("'(.*)'", text)
    assert peak < 12 * len(text)


def test_spans_are_independent_of_adjacent_rows(tagger):
    key = "aZ3kP9qW2xR7mN4vB8cL1dF6gH5j"
    texts = ["pwd =", "Zx81Kq04Lm", "", "Bearer", f" {key}", "-", f"token:{HEX}"]
    batch_spans = find_spans(pa.array(texts), tagger)
    single_row_spans = [find_spans(pa.array([text]), tagger).get(0) for text in texts]
    assert [batch_spans.get(row) for row in range(len(texts))] == single_row_spans


def test_every_row_is_fully_scanned_and_redacted(spark, tagger):
    long_text = generate_text("long", 200_000)
    texts = [*EDGE_CASE_TEXTS, f'{long_text} token = "{HEX}" é {HEX}']
    docs = make_dirty_docs(documents(spark, texts), "spans")
    scanned_rows = docs.select("text", secret_spans(F.col("text"), tagger)).collect()
    assert len(scanned_rows) == 3 * len(texts)
    for text, spans in scanned_rows:
        expected = ["assign", "hex", "hex"] if text == texts[-1] else []
        assert [span.kind for span in spans] == expected
        assert all(text[span.start : span.end] == HEX for span in spans)

    redacted_df = redact_secrets(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected_text = f'{long_text} token = "[SECRET]" é [SECRET]'
    assert {row.text for row in redacted_df.collect()} == {
        *EDGE_CASE_TEXTS,
        expected_text,
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert redact_secrets(docs, fit_secret_tagger(docs, n_examples=100)).collect() == []
