"""Tests for n-grams, vocabularies and id encoding."""

from collections import Counter

from tests import plain, small_library
from tests.support import assert_rows, create_df
from wordtide.operators import encoding, ngrams, vocabulary
from wordtide.operators.matching import expand_terms

VOCABULARY_SCHEMA = "word_id long, word string, freq long"


def create_frequencies_df(spark, **counts):
    return create_df(spark, "word string, freq long", list(counts.items()))


def test_ngrams_overlap_but_never_cross_rows(spark):
    expected = Counter()
    for filename, text in small_library.text_rows():
        tokens = plain.tokens(text) if filename else []
        for size in (1, 2, 4):
            expected.update(
                (filename, size, " ".join(tokens[start : start + size]))
                for start in range(len(tokens) - size + 1)
            )
    result = ngrams.ngram_counts(small_library.texts(spark), [4, 1, 2])
    assert_rows(result, [(*key, freq) for key, freq in expected.items()])


def test_word_ids_break_frequency_ties_by_descending_code_point(spark):
    counts = create_frequencies_df(
        spark, **{"a": 2, "b": 2, "B": 2, "￮": 2, "😀": 2, "rare": 1, "top": 3}
    )
    word_ids_df = vocabulary.assign_word_ids(counts, max_size=6).drop("freq")
    assert_rows(word_ids_df, enumerate(["top", "😀", "￮", "b", "a", "B"], 1))


def test_extend_vocabulary_preserves_ids_and_respects_max_size(spark):
    existing_df = create_df(
        spark, VOCABULARY_SCHEMA, [(3, "seen", 99), (8, "unseen", 99)]
    )
    counts = create_frequencies_df(spark, seen=1, common=5, a=2, b=2)
    retained_rows = [(3, "seen", 1, False), (8, "unseen", 0, False)]
    extended_df = vocabulary.extend_vocabulary(existing_df, counts, max_size=4)
    assert_rows(
        extended_df, [*retained_rows, (9, "common", 5, True), (10, "b", 2, True)]
    )
    assert_rows(
        vocabulary.extend_vocabulary(existing_df, counts, max_size=1), retained_rows
    )
    assert (
        vocabulary.extend_vocabulary(extended_df, counts, max_size=4)
        .filter("is_new")
        .isEmpty()
    )


def test_searchable_word_length_is_measured_in_code_points(spark):
    words = create_df(
        spark, VOCABULARY_SCHEMA, [(1, "É😀", 1), (2, "long", 1), (9, "ok", 1)]
    )
    assert_rows(
        vocabulary.filter_searchable_words(words, max_length=2, max_word_id=8),
        [(1, "É😀", 1, "é😀", "e😀")],
    )


def test_terms_expand_to_all_words_with_same_collation_key(spark):
    words = [
        "Café",
        "cafe",
        "CAFÉS",
        "cafes",
        "café's",
        "o'shea",
        "O'Shea",
        "ohea",
        "a",
        "A's",
        "'s",
        ".",
    ]
    terms = ["Café", "O'shea", "a", "'s"]
    expected = [
        (term, collation, word, 1)
        for term in terms
        for collation, key_func in plain.ALL_COLLATION_KEYS.items()
        for word in words
        if key_func(word) == key_func(term)
    ]
    frequencies_df = create_frequencies_df(spark, **dict.fromkeys(words, 1))
    assert_rows(expand_terms(frequencies_df, terms), expected)
    assert_rows(
        expand_terms(frequencies_df, terms[:2]),
        [row for row in expected if row[0] in terms[:2]],
    )


def test_bigrams_do_not_span_out_of_vocabulary_words(spark):
    codec = encoding.WordCodec(
        create_df(spark, VOCABULARY_SCHEMA, [(1, "a", 0), (2, "b", 0)])
    )
    rows = [("f", "a ? b a"), ("f", "b a"), ("g", None), ("stray", "a b")]
    registry = create_df(spark, "doc_id long, filename string", [(7, "f"), (8, "g")])
    texts = create_df(spark, "filename string, text string", rows)
    encoded = codec.encode_texts(texts, encoding.doc_id_lookup(registry))
    assert_rows(
        encoding.stack_counts(encoded), [(7, 1, None, 3), (7, 2, None, 2), (7, 2, 1, 2)]
    )
    assert_rows(codec.decode(encoded["bigrams"]).select("word1", "word2"), [("b", "a")])
