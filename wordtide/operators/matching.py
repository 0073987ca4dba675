"""Translation of search terms into predicates on count tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.errors import RequestError
from wordtide.functions.collation import Collation, may_have_stem, stem
from wordtide.functions.constants import typed_literal, evaluate
from wordtide.functions.logic import any_of
from wordtide.operators.columns import with_computed
from wordtide.operators.lookup import Lookup
from wordtide.operators.vocabulary import with_match_keys
from wordtide.request import Term
from wordtide.session import materialize

# Maximum number of spellings inlined in a query as literals. Above this, a join is used.
MAX_LISTED_SPELLINGS = 2000


class TermMatcher:
    """Prepares a count table for matching `terms` and grouping by word.

    `table` has the word columns `word1` and `word2` (or `word1_id` and `word2_id`), plus the match
    keys `key1` and `key2` for the positions in `group_positions`.

    When keys come from a dictionary, the few spellings that match the terms are looked up first.
    The predicate is then an IN list of ids or words, which is pushed down to Parquet to skip data.
    """

    def __init__(
        self,
        table: DataFrame,
        vocabulary: DataFrame | None,
        collation: Collation,
        terms: Collection[Term],
        group_positions: Collection[int] = (),
    ) -> None:
        self.table = table.withColumnsRenamed({"word": "word1", "word_id": "word1_id"})
        self._encoded = "word1_id" in self.table.columns
        self._collation = collation
        words = {word for term in terms for word in term if word is not None}
        self._keys = compute_term_keys(table.sparkSession, words, collation)

        search_positions = {
            pos for term in terms for pos, word in enumerate(term, 1) if word
        }
        known_words = self._known_words(
            vocabulary, {*search_positions, *group_positions}
        )
        self._spellings = (
            self._look_up(known_words) if known_words is not None and words else None
        )
        self._add_keys(
            {*group_positions, *(search_positions if self._spellings is None else ())},
            known_words,
        )

    def spelling(self, position: int) -> str:
        """Return the name of the column that identifies the exact word at this position."""
        return f"word{position}_id" if self._encoded else f"word{position}"

    def matches(self, terms: Sequence[Term], gram_size: int) -> Column:
        """Build a predicate for n-grams of this size that start with one of `terms`, if any."""
        next_words_by_first = defaultdict(list)
        for first, second, *_ in ((*term, None) for term in terms):
            next_words_by_first[first].append(second)
        prefixes = [
            first
            for first, next_words in next_words_by_first.items()
            if None in next_words
        ]
        clauses = [self._is_one_of(1, prefixes)] if prefixes else []
        for first, next_words in next_words_by_first.items():
            if None not in next_words:
                matches_next = self._is_one_of(2, next_words)
                clauses.append(
                    matches_next
                    if first is None
                    else self._is_one_of(1, [first]) & matches_next
                )
        predicate = any_of(clauses) if terms else F.lit(True)
        return (
            predicate & F.isnotnull(self.spelling(2)) if gram_size == 2 else predicate
        )

    def _is_one_of(self, position: int, words: Iterable[str]) -> Column:
        keys = sorted({self._keys[word] for word in words})
        if self._spellings is None:
            return F.col(f"key{position}").isin(keys)
        spellings = [
            spelling for key in keys for spelling in self._spellings.get(key, ())
        ]
        return (
            F.col(self.spelling(position)).isin(spellings)
            if spellings
            else F.lit(False)
        )

    def _known_words(
        self, vocabulary: DataFrame | None, positions: set[int]
    ) -> DataFrame | None:
        """Return the distinct words, or None if keys are unneeded or cheap to compute per row."""
        if not positions or not (self._encoded or self._collation is Collation.STEM):
            return None
        if not self._encoded:
            word = F.explode(F.array(*[f"word{position}" for position in positions]))
            return self.table.select(word.alias("word")).distinct()
        if vocabulary is None:
            raise RequestError(
                "the corpus has no vocabulary, so its words cannot be searched"
            )
        return vocabulary

    def _dictionary(self, words: DataFrame) -> DataFrame:
        keyed = with_match_keys(words, [self._collation])
        spelling_col = "word_id" if self._encoded else "word"
        return keyed.select(spelling_col, self._collation.column).toDF(
            "spelling", "key"
        )

    def _look_up(self, words: DataFrame) -> dict[str, list] | None:
        matched = self._dictionary(
            filter_by_match_keys(words, self._collation, self._keys.values())
        )
        rows = matched.orderBy("spelling").limit(MAX_LISTED_SPELLINGS + 1).collect()
        if len(rows) > MAX_LISTED_SPELLINGS:
            return None
        spellings = defaultdict(list)
        for spelling, key in rows:
            spellings[key].append(spelling)
        return spellings

    def _add_keys(self, positions: set[int], words: DataFrame | None) -> None:
        source_cols = {
            f"key{position}": self.spelling(position) for position in sorted(positions)
        }
        if words is None:
            keys = {
                key: self._collation.key(F.col(word))
                for key, word in source_cols.items()
            }
            self.table = self.table.withColumns(keys)
        elif source_cols:
            dictionary = self._dictionary(words)
            lookup = Lookup.of(
                dictionary if self._encoded else materialize(dictionary, "stems")
            )
            for key, spelling in source_cols.items():
                self.table = lookup.named(spelling, key).join(
                    self.table, spelling, "left"
                )


def filter_by_match_keys(
    words: DataFrame, collation: Collation, keys: Iterable[str]
) -> DataFrame:
    """Keep rows whose `word` has one of these match keys, adding the collation's key column."""
    keys = sorted(set(keys))
    if collation is Collation.STEM and collation.column not in words.columns:
        words = with_computed(
            words.filter(may_have_stem("word", keys)), stem=stem("word")
        )
    return with_match_keys(words, [collation]).filter(
        F.col(collation.column).isin(keys)
    )


def compute_term_keys(
    spark: SparkSession, words: Collection[str], collation: Collation
) -> dict[str, str]:
    """Map each search word to its match key, using the same expression as the corpus's keys."""
    words = sorted(words)
    if collation is Collation.EXACT or not words:
        return dict(zip(words, words))
    keys = evaluate(
        spark, F.transform(typed_literal(words, "array<string>"), collation.key)
    )
    return dict(zip(words, keys))


def expand_terms(
    vocabulary: DataFrame,
    terms: Collection[str],
    collations: Collection[Collation] = Collation,
) -> DataFrame:
    """Return the vocabulary rows that each `term` matches under each `words_collation`."""
    spark = vocabulary.sparkSession
    keys = {
        c: compute_term_keys(spark, set(terms), c)
        for c in {*collations, Collation.STEM}
    }
    matches = [
        F.when(
            F.col(collation.column) == key,
            F.struct(
                F.lit(term).alias("term"),
                F.lit(collation.value).alias("words_collation"),
            ),
        )
        for collation in collations
        for term, key in keys[collation].items()
    ]
    no_match = F.lit(None).cast("struct<term:string,words_collation:string>")
    exploded_matches = F.inline(F.array_compact(F.array(no_match, *matches)))
    # The prefilter compares folded words, so it also keeps matches for the stricter collations.
    is_candidate = may_have_stem("word", keys[Collation.STEM].values())
    if Collation.ANY_ACCENT in keys:
        is_candidate |= F.lower("word").isin(list(keys[Collation.ANY_ACCENT].values()))
        is_candidate |= F.length("word") != F.octet_length("word")
    candidates = with_match_keys(vocabulary.filter(is_candidate), collations)
    return candidates.select(exploded_matches, *vocabulary.columns)
