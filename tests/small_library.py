"""A small synthetic corpus with deliberately dirty data, and test requests to run against it."""

import random

from tests import plain
from tests.support import assert_rows, create_df
from wordtide import CountRequest, Field, answer

FIELDS = [
    Field("searchstring", "searchstring", "text"),
    Field("author"),
    Field("issue"),
    Field("year", "time", "integer"),
    Field("tags", is_unique=False),
]
RECORD_SCHEMA = """line_no long, filename string, searchstring string, author string, issue string,
    year long, tags array<string>"""

_WORDS = "the The cat Cat cats cat's dog dogs saw sawing café Cafe . , ᎾᏍᎩ كَتَبَ 12 \\ \"".split()


def _make_documents():
    rng = random.Random(7)
    documents = []
    for i in range(90):
        lengths = rng.choice([[], [0], [1], [6], [14], [25], [9, 4]])
        documents.append(
            {
                "filename": f"shelf {i % 3}/نص-{i}",
                "searchstring": f"<b>{i}</b>",
                "author": rng.choice(["Ames", "AMES", "Bell", "Cole", "", None]),
                "issue": rng.choice(["5", "007", " 9", "10", "12a", "-3", "7.5", None]),
                "year": rng.choice([1880, 1890, 1900, 1910, None]),
                "tags": rng.choices(
                    ["sea", "Sea", "war", "", None], k=rng.randrange(4)
                ),
                "texts": [
                    " ".join(rng.choices(_WORDS, k=length)) for length in lengths
                ],
            }
        )
    documents[0]["texts"] = [None]
    return documents


DOCUMENTS = _make_documents()


def create_records_df(spark, documents=DOCUMENTS):
    """Build the metadata DataFrame for the documents.

    Appends three records that must be ignored, with a duplicate, an empty and a null filename.
    """
    columns = ["filename", *(field.name for field in FIELDS)]
    rows = [[document[column] for column in columns] for document in documents]
    rows += [
        [filename, "late", "Late", "1", 1, None] for filename in (rows[-1][0], "", None)
    ]
    return create_df(
        spark, RECORD_SCHEMA, [(10 * n, *row) for n, row in enumerate(rows)]
    )


def text_rows(documents=DOCUMENTS):
    """Return `(filename, text)` rows for the documents, plus two rows that match no document."""
    matched_rows = [
        (document["filename"], text)
        for document in documents
        for text in document["texts"]
    ]
    return [*matched_rows, ("stray", "the cat"), (None, "the dog")]


def texts(spark, documents=DOCUMENTS):
    return create_df(spark, "filename string, text string", text_rows(documents))


def _make_request(limits, groups, measures="WordCount TextCount", **options):
    return {
        "search_limits": limits,
        "groups": groups.split(),
        "counttype": measures.split(),
        **options,
    }


_ALL_COUNTS = "WordCount TextCount TotalWords TotalTexts"
_DERIVED_MEASURES = """SumWords SumTexts WordsPerMillion WordsRatio TextPercent TextRatio HitsPerMatch
    TextLength"""
_NESTED_LIMITS = {
    "$AND": [{"year": {"$gte": 1900}}, {"$or": [{"tags": "war"}, {"issue": 7}]}]
}

REQUESTS = {
    "no limits": _make_request({}, "author"),
    "totals": _make_request({}, ""),
    "totals without a match": _make_request(
        {"word": "zzqx"}, "", "WordCount TextPercent"
    ),
    "no rows without a match": _make_request({"word": "zzqx"}, "year"),
    "listed values": _make_request(
        {"author": ["ames", "Cole"], "tags": [], "year": "1890"}, "author"
    ),
    "not equal keeps null": _make_request(
        {"author": {"$ne": ["Ames", "bell"]}}, "author"
    ),
    "numbers against text": _make_request(
        {"issue": {"$gte": 5, "$lt": [8, 10]}}, "issue"
    ),
    "text bounds": _make_request({"author": {"$gt": "b", "$lte": "COLE"}}, "author"),
    "patterns": _make_request(
        {"author": {"$grep": ["^a", "LE$"]}, "year": {"$grep": "9"}}, "author year"
    ),
    "nested limits": _make_request(
        {"$or": [{"author": "Bell"}, _NESTED_LIMITS], "$and": []}, "author year"
    ),
    "contradiction": _make_request(
        {"$and": [{"author": "Bell"}, {"author": "Cole"}]}, "author"
    ),
    "any element": _make_request({"tags": ["sea", "war"]}, ""),
    "another element": _make_request({"tags": {"$ne": "sea"}}, "year"),
    "by element": _make_request({"word": "cat"}, "tags year", _ALL_COUNTS),
    "limit on the grouped list": _make_request({"tags": "sea"}, "tags"),
    "starred list": _make_request({}, "*tags", "TextPercent WordsRatio"),
    "every rate": _make_request(
        {"word": "THE"}, "author", f"{_ALL_COUNTS} {_DERIVED_MEASURES} TFIDF"
    ),
    "overlapping terms": _make_request(
        {"word": ["cat", "Cat", "dog"]}, "year", "TextCount TextPercent WordCount"
    ),
    "exact": _make_request({"word": "Cat"}, "year", words_collation="Case_Sensitive"),
    "accents kept": _make_request(
        {"word": "CAFÉ"}, "year", words_collation="lowercase"
    ),
    "accents folded": _make_request({"unigram": "CAFÉ"}, "unigram"),
    "any accent": _make_request(
        {"word": "ČAFÉ", "hasword": "ţhe"},
        "year",
        _ALL_COUNTS,
        words_collation="any_accent",
    ),
    "pairs in any accent": _make_request(
        {"word1": "thě"}, "bigram2", words_collation="any_accent"
    ),
    "other scripts": _make_request({"word": ["ᎾᏍᎩ", "كَتَبَ", "\\", '"']}, "unigram"),
    "stems": _make_request(
        {"word": ["cats", "saws"]}, "year", _ALL_COUNTS, words_collation="stem"
    ),
    "by stem": _make_request({"year": 1900}, "unigram", words_collation="stem"),
    "stemmed phrase": _make_request(
        {"word": "the dogs"}, "", "WordsPerMillion", words_collation="stem"
    ),
    "phrases do not mix": _make_request(
        {"word": ["the cat", "dog  saw"]}, "year", _ALL_COUNTS
    ),
    "what follows": _make_request(
        {"word1": "the"}, "bigram2", "WordCount TextCount WordsRatio"
    ),
    "both positions": _make_request(
        {"word1": ["the", "cat"], "word2": ["cat", "."]}, "year", "TextPercent"
    ),
    "a word under pair groups": _make_request({"word": "the"}, "bigram1 bigram2"),
    "by first word": _make_request({}, "bigram1"),
    "required terms": _make_request(
        {"hasword": ["dog", "the cat"], "word": "saw"}, "year", _ALL_COUNTS
    ),
    "company of a word": _make_request(
        {"*hasword": "dog"}, "unigram", "TextPercent Dunning"
    ),
    "starred limit": _make_request(
        {"word": "cat", "*author": "Ames"}, "year", _ALL_COUNTS
    ),
    "starred group": _make_request({}, "*author year", f"{_ALL_COUNTS} TextPercent"),
    "starred words": _make_request(
        {"word": ["cat", "dog"]}, "tags *unigram", "WordsPerMillion TFIDF"
    ),
    "every word starred": _make_request({}, "tags *unigram", f"{_ALL_COUNTS} TFIDF"),
    "everything starred": _make_request(
        [{}, {"year": 1900}], "*unigram *author", _ALL_COUNTS
    ),
    "a field starred under words": _make_request({}, "unigram *year", _ALL_COUNTS),
    "a word's share of its parent": _make_request(
        {"word": "cat"}, "*author tags", _ALL_COUNTS
    ),
    "either range": _make_request(
        {
            "$or": [
                {"year": {"$gt": 1880, "$lte": "1900"}},
                {"issue": {"$gte": -3, "$lt": 7.6}},
            ]
        },
        "year issue",
    ),
    "explicit comparison": _make_request(
        {"word": "cat", "year": 1880},
        "issue",
        _DERIVED_MEASURES,
        compare_limits={"word": "dog", "year": 1910},
    ),
    "likelihoods": _make_request(
        {"author": "Ames"},
        "unigram",
        "Dunning DunningTexts",
        compare_limits={"issue": 5},
    ),
    "words only": _make_request(
        {"author": "Ames"}, "unigram", "Dunning", compare_limits={"issue": 5}
    ),
    "series": _make_request(
        [{"word": "cat"}, {"word": "the cat", "author": "Bell"}, {}],
        "year",
        "WordsRatio Dunning",
    ),
}


_OPERANDS = {
    "author": ["ames", "Bell", "", "c"],
    "issue": [5, 7.5, 10, "007", "12a"],
    "year": [1880, 1900, "1910", "x"],
    "tags": ["SEA", "war", ""],
}


def _random_limit(rng, depth):
    if depth and rng.random() < 0.3:
        branches = [_random_limit(rng, depth - 1) for _ in range(rng.randrange(4))]
        return {rng.choice(["$or", "$and"]): branches}
    field = rng.choice(list(_OPERANDS))
    operators = rng.sample(
        ["$eq", "$ne", "$gt", "$gte", "$lt", "$lte"], rng.randint(1, 2)
    )
    return {
        field: {op: rng.sample(_OPERANDS[field], rng.randrange(3)) for op in operators}
    }


def _random_limits(rng, allow_bigrams):
    words = rng.sample(
        ["the", "Cat", "cats", "dog", "CAFÉ", ".", "zzqx"], rng.randrange(4)
    )
    term_limits = [
        {"word": words},
        {"hasword": words[:1], "word": words[1:]},
        {"*hasword": "the cat"},
    ]
    if allow_bigrams:
        term_limits += [{"word": [f"the {word}" for word in words]}, {"word2": words}]
    ((name, limit),) = _random_limit(rng, depth=2).items()
    return {rng.choice(["", "", "*"]) + name: limit, **rng.choice(term_limits)}


def random_request(seed):
    """Generate a valid request with random limits, terms, groups and measures."""
    rng = random.Random(seed)
    word_groups = rng.choice([[], [], ["unigram"], ["bigram2"], ["bigram1", "bigram2"]])
    groups = rng.sample(list(_OPERANDS), rng.randrange(3)) + word_groups
    limit_sets = [_random_limits(rng, "unigram" not in groups) for _ in range(3)]
    return {
        "search_limits": rng.choice([limit_sets[0], limit_sets[:2]]),
        **rng.choice([{}, {}, {"compare_limits": limit_sets[2]}]),
        "groups": [rng.choice(["", "", "*"]) + name for name in groups],
        "counttype": rng.sample(
            f"{_ALL_COUNTS} {_DERIVED_MEASURES} Dunning DunningTexts".split(), 2
        ),
        "words_collation": rng.choice(list(plain.COLLATION_KEYS)),
    }


REQUESTS |= {f"random {seed}": random_request(seed) for seed in range(20)}


def expected_rows(request, documents=DOCUMENTS):
    """Compute the expected `wordtide.answer` rows using the reference implementation."""
    include_series_no = isinstance(request["search_limits"], list)
    return [
        (*[series_no] * include_series_no, *groups, *values)
        for series_no, groups, values in plain.answer(documents, request)
    ]


def assert_corpus_matches(corpus, documents):
    """Assert that the corpus matches the documents on lengths, unigram counts and bigram counts."""
    for name in ("stems", "phrases do not mix"):
        request = REQUESTS[name]
        assert_rows(
            answer(corpus, CountRequest.from_json(request)),
            expected_rows(request, documents),
        )
