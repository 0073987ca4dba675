"""Naive pure-Python reference implementations used to verify the library's results."""

import math
import operator
import unicodedata
from collections import defaultdict
from functools import cache
from itertools import product

import regex

_W = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"
_ABBREVIATION_LIST = (
    "mr ms mrs dr prof rev rep sen st sr jr ft gen adm lt col etc".split()
)
_ABBREVIATION_PATTERN = "|".join(
    "".join(f"[{c}{c.upper()}]" for c in word) for word in _ABBREVIATION_LIST
)
_TOKEN = regex.compile(
    rf"\$?\p{{Nd}}+\.\p{{Nd}}+|[{_W}]+'[sS]|\$?\p{{Nd}}+|(?:{_ABBREVIATION_PATTERN})\.|[a-gjxA-GJX]#"
    rf"|[^{_W}\p{{Z}}\t\n\r]|[{_W}]+"
)
_ACCENTS = str.maketrans("àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy")


def tokens(text):
    return _TOKEN.findall(text or "")


def fold(word):
    return word.lower().translate(_ACCENTS)


def without_accents(word):
    decomposed = unicodedata.normalize("NFD", word.lower())
    return regex.sub("[\u0300-\u036f]", "", decomposed).replace("ς", "σ")


@cache
def stem(word):
    normalized = word.lower().replace("'s", "")
    if not regex.fullmatch("[a-z]+", normalized):
        return fold(word)
    return normalized if len(normalized) < 3 else _porter_stem(normalized)


COLLATION_KEYS = {
    "Case_Sensitive": str,
    "lowercase": str.lower,
    "Case_Insensitive": fold,
    "stem": stem,
}
ALL_COLLATION_KEYS = COLLATION_KEYS | {"any_accent": without_accents}

# Porter stemmer steps 2 to 4, as (measure the stem must exceed, suffix rules).
_SUFFIX_STEPS = [
    (
        0,
        "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e "
        "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
        "aliti>al iviti>ive biliti>ble",
    ),
    (0, "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"),
    (
        1,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> "
        "ive> ize>",
    ),
]
SUFFIXES = [rule.split(">")[0] for _, rules in _SUFFIX_STEPS for rule in rules.split()]


def _consonant_vowel_pattern(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word):
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_short_syllable(word):
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _porter_stem(word):
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    word = _strip_participle(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for threshold, rules in _SUFFIX_STEPS:
        pairs = [rule.split(">") for rule in rules.split()]
        suffix, replacement = max(
            (p for p in pairs if word.endswith(p[0])),
            key=lambda p: len(p[0]),
            default=("", ""),
        )
        base = word.removesuffix(suffix)
        if _measure(base) > threshold and (
            suffix != "ion" or base.endswith(("s", "t"))
        ):
            word = base + replacement
    base = word.removesuffix("e")
    if _measure(base) > 1 or (
        _measure(base) == 1 and not _ends_with_short_syllable(base)
    ):
        word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _strip_participle(word):
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if _consonant_vowel_pattern(base).endswith("cc") and base[-1] == base[-2]:
        return base if base[-1] in "lsz" else base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        _measure(base) == 1 and _ends_with_short_syllable(base)
    ):
        return base + "e"
    return base


_WORD_KEYS = ("word", "unigram", "bigram", "word1", "word2")
_COMPARISONS = {
    "$eq": operator.eq,
    "$ne": operator.eq,
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}


def _as_list(value):
    return value if isinstance(value, list) else [value]


def _evaluate_comparison(value, op, operand):
    if value is None:
        return False
    if op == "$grep":
        return bool(regex.search(operand, str(value), regex.IGNORECASE))
    if isinstance(value, str) and isinstance(operand, str):
        return _COMPARISONS[op](value.lower(), operand.lower())
    if not all(
        regex.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", str(v)) for v in (value, operand)
    ):
        return False
    return _COMPARISONS[op](float(value), float(operand))


def _matches_limits(document, limits):
    def matches_limit(key, limit):
        if key.lower() in ("$or", "$and"):
            combine = any if key.lower() == "$or" and limit else all
            return combine(_matches_limits(document, branch) for branch in limit)
        conditions = limit if isinstance(limit, dict) else {"$eq": limit}
        conditions = {
            op: _as_list(operands)
            for op, operands in conditions.items()
            if operands != []
        }
        values = document[key]
        values = (
            [v for v in values if v is not None]
            if isinstance(values, list)
            else [values]
        )
        return not conditions or any(
            all(
                any(_evaluate_comparison(value, op, operand) for operand in operands)
                != (op == "$ne")
                for op, operands in conditions.items()
            )
            for value in values
        )

    return all(
        matches_limit(k, v)
        for k, v in limits.items()
        if k not in (*_WORD_KEYS, "hasword")
    )


@cache
def _normalize_tokens(text, normalize):
    return [normalize(token) for token in tokens(text)]


def _iter_ngrams(document, ngram_size, normalize):
    for text in document["texts"]:
        words = _normalize_tokens(text, normalize)
        yield from zip(*(words[start:] for start in range(ngram_size)))


def _count_by_group(documents, limits, groups, normalize):
    """Return the matching word count and distinct document count for each group."""
    limits = {name.lstrip("*"): limit for name, limit in limits.items()}

    def parse_terms(*names):
        return [
            tuple(map(normalize, term.split()))
            for n in names
            for term in _as_list(limits.get(n, []))
        ]

    terms = parse_terms("word", "unigram", "bigram")
    first_words = parse_terms("word1")
    second_words = parse_terms("word2")
    fields = [group for group in groups if "gram" not in group]
    use_bigrams = (
        first_words or second_words or any("bigram" in group for group in groups)
    )
    ngram_size = max([2 if use_bigrams else 1, *map(len, terms)])
    word_counts = defaultdict(int)
    filenames = defaultdict(set)
    for document in documents:
        if not all(
            term in _iter_ngrams(document, len(term), normalize)
            for term in parse_terms("hasword")
        ):
            continue
        hits = [
            (ngram, 1)
            for ngram in _iter_ngrams(document, ngram_size, normalize)
            if (not terms or ngram in terms or ngram[:1] in terms)
            and (not first_words or ngram[:1] in first_words)
            and (not second_words or ngram[1:] in second_words)
        ]
        if not (terms or use_bigrams or "unigram" in groups):
            hits.append(((None,), 0))
        values = [document[field] for field in fields]
        distinct_values = [
            set(v) - {None} if isinstance(v, list) else [v] for v in values
        ]
        for combination in product(*distinct_values):
            row = {**document, **dict(zip(fields, combination))}
            for ngram, n in hits if _matches_limits(row, limits) else ():
                row |= {"unigram": ngram[0], "bigram1": ngram[0], "bigram2": ngram[-1]}
                group = tuple(row[name] for name in groups)
                word_counts[group] += n
                filenames[group].add(document["filename"])
    return {
        group: (word_counts[group], len(filenames[group]))
        for group in (word_counts if groups else [()])
    }


def _safe_divide(numerator, denominator):
    return 0.0 if numerator == 0 else numerator / denominator if denominator else None


def dunning(a, b, total_a, total_b):
    pooled_rate = (a + b) / (total_a + total_b)
    score = 2 * (
        a * math.log(a / (total_a * pooled_rate))
        + b * math.log(b / (total_b * pooled_rate))
    )
    return -score if a / total_a < b / total_b else score


def _compute_measure(name, counts, all_counts):
    word_count, text_count, total_words, total_texts = counts
    if name.startswith("Dunning"):
        indices, aggregate = ((0, 2), sum) if name == "Dunning" else ((1, 3), max)
        corpus_sizes = [aggregate(row[i] or 0.1 for row in all_counts) for i in indices]
        return dunning(*(counts[i] or 0.1 for i in indices), *corpus_sizes)
    if name == "TFIDF":
        return (
            word_count / total_words * math.log(total_texts / text_count)
            if word_count
            else 0.0
        )
    return {
        "WordCount": word_count,
        "TextCount": text_count,
        "TotalWords": total_words,
        "TotalTexts": total_texts,
        "SumWords": word_count + total_words,
        "SumTexts": text_count + total_texts,
        "WordsPerMillion": _safe_divide(word_count * 1e6, total_words),
        "WordsRatio": _safe_divide(word_count, total_words),
        "TextPercent": _safe_divide(text_count * 100, total_texts),
        "TextRatio": _safe_divide(text_count, total_texts),
        "HitsPerMatch": _safe_divide(word_count, text_count),
        "TextLength": _safe_divide(total_words, total_texts),
    }[name]


def answer(documents, request):
    """Evaluate a JSON request and return `(series_no, group values, measure values)` rows.

    Each document is a dict with a `texts` key.
    """
    normalize = ALL_COLLATION_KEYS[request.get("words_collation", "Case_Insensitive")]
    groups = [group.lstrip("*") for group in request["groups"]]
    join_keys = [group for group in request["groups"] if group in groups]
    rows = []
    for series_no, limits in enumerate(_as_list(request.get("search_limits", {})), 1):
        search_counts = _count_by_group(documents, limits, groups, normalize)
        totals = {}
        if set(request["counttype"]) - {"WordCount", "TextCount"}:
            excluded_keys = [name for name in limits if name[0] == "*"] or _WORD_KEYS
            default_limits = {
                name: limit
                for name, limit in limits.items()
                if name not in excluded_keys
            }
            totals = _count_by_group(
                documents,
                request.get("compare_limits", default_limits),
                join_keys,
                normalize,
            )
        counts = {
            group: search_counts.get(group, (0, 0))
            + totals.get(tuple(group[groups.index(name)] for name in join_keys), (0, 0))
            for group in {*search_counts, *(totals if join_keys == groups else ())}
        }
        for group, row in counts.items():
            values = [
                _compute_measure(name, row, counts.values())
                for name in request["counttype"]
            ]
            rows.append((series_no, list(group), values))
    return rows


def as_batch_row(row):
    """Convert an `answer` row to the batch output format: string groups and float measures."""
    series_no, groups, values = row
    return (
        series_no,
        [None if group is None else str(group) for group in groups],
        [None if value is None else float(value) for value in values],
    )
