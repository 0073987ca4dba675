"""Tests for case- and accent-insensitive word matching."""

import unicodedata

import pytest

from tests import plain
from tests.support import assert_rows, evaluate, create_df
from wordtide import Collation, Corpus, build_corpus, count, search_documents
from wordtide.functions.collation import strip_accents
from wordtide.operators.counting import count_terms_by_collation

TEXTS = {
    "czech": "Řeka řeka reka Vltava",
    "hungarian": "ERDŐ sűrű erdő",
    "greek": "ΠΟΛΕΜΟΣ ο πόλεμος ὁ πόλεμος",
    "decomposed": unicodedata.normalize("NFD", "café řeka 한국"),
    "others": "Łódź søren कुल कल",
}


@pytest.fixture(scope="module", params=["raw", "stored"])
def corpus(request, spark, tmp_path_factory):
    rows = [(line_no, *entry) for line_no, entry in enumerate(TEXTS.items())]
    texts_df = create_df(spark, "line_no long, filename string, text string", rows)
    if request.param == "raw":
        return Corpus.from_texts(texts_df.drop("text"), texts_df)
    store_dir = str(tmp_path_factory.mktemp("accents"))
    return Corpus.from_store(build_corpus(store_dir, texts_df, [], texts=texts_df))


def test_strip_accents_matches_reference_across_scripts(spark):
    blocks = [
        (0x20, 0x530),
        (0x900, 0x980),
        (0x1E00, 0x2000),
        (0x3041, 0x3097),
        (0xAC00, 0xAC40),
    ]
    words = [f"A{chr(code_point)}" for block in blocks for code_point in range(*block)]
    words += ["", "ΟΔΥΣΣΕΥΣ", "İstanbul", "ẹ́⃗", "́", "𝒳É"]
    expected = [*map(plain.without_accents, words), None]
    assert evaluate(spark, strip_accents("value"), [*words, None]) == expected


def test_any_accent_matches_variants_that_case_insensitive_misses(corpus):
    terms = ["REKA", "erdo", "Πολεμος", "Café", "한국", "lodz", "soren", "कल"]
    counts_df = count_terms_by_collation(
        corpus, terms, [], [Collation.ANY_ACCENT, Collation.INSENSITIVE]
    )
    any_accent = [
        ("REKA", 4, 4),
        ("erdo", 2, 2),
        ("Πολεμος", 3, 2),
        ("Café", 1, 1),
        ("한국", 1, 1),
    ]
    expected = [
        (term, "any_accent", *counts) for term, *counts in [*any_accent, ("कल", 1, 1)]
    ]
    expected += [(term, "Case_Insensitive", 1, 1) for term in ("REKA", "Πολεμος", "कल")]
    assert_rows(counts_df.drop("text_count"), expected)


def test_any_accent_supports_phrases_word_groups_and_document_search(corpus):
    def count_words(limits, groups):
        return count(
            corpus,
            limits=limits,
            groups=groups,
            measures="WordCount",
            collation="any_accent",
        )

    assert_rows(count_words({"word": "Ο πολεμοσ"}, []), [(2,)])
    assert_rows(
        count_words({"filename": "hungarian"}, "unigram"), [("erdo", 2), ("suru", 1)]
    )
    matches_df = search_documents(corpus, {"word": "reka"}, collation="any_accent")
    assert_rows(
        matches_df.select("filename", "hits"), [("czech", 3), ("decomposed", 1)]
    )
