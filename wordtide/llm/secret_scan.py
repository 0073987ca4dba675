"""Detect and redact credentials using three regexes, plus a tagger for secrets they miss.

The tagger is a conditional random field (CRF) that assigns BIO (begin, inside, outside) tags to
tokens. Its spans have the kind `tagged` and never replace or modify regex spans.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.crf import Crf, tagged_spans
from wordtide.llm.rows import bounded_sample
from wordtide.llm.secret_features import Tokens
from wordtide.llm.secret_training import (
    labelled_tokens,
    inject_synthetic_line,
    train_tagger,
)
from wordtide.llm.tasks import Batches, Columns, map_partitions, map_text, text_batches

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "tagged")

# Minimum probability for reporting a tagged span, versus there being no secret at that position.
MIN_CONFIDENCE = 0.9

# Longer texts are tagged in chunks of roughly this many characters, ending at whitespace.
STRETCH = 2**19
_CHUNK_OVERLAP = 200
_LINES_PER_EXAMPLE = 3


class Span(NamedTuple):
    """The location of a secret as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def fit_secret_tagger(
    docs: DataFrame, n_examples: int = 6000, context: int = 24
) -> Crf:
    """Train a tagger on synthetic lines injected into the texts of up to `n_examples` documents.

    Each document contributes labelled rows for the injected tokens and for `context` tokens on
    either side, which represent ordinary corpus text. About `3 * n_examples` more lines form small
    synthetic code and config files; these are the only training data if `docs` is empty. Regex
    matches in real text are left unlabelled.
    """

    def build_training_rows(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches, STRETCH):
            examples = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                rng = random.Random(doc_id)
                start, _, end = rng.choice(list(_chunk_bounds(text)))
                regex_spans = [span[1:] for span in pattern_spans(text[start:end])]
                examples.append(
                    inject_synthetic_line(text[start:end], regex_spans, rng)
                )
            yield batch["doc_id"], [
                rows.tobytes() for rows in labelled_tokens(examples, context)
            ]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sampled_ids = F.broadcast(
        bounded_sample(texts.select("doc_id"), "doc_id", n_examples)
    )
    sampled_docs = texts.join(sampled_ids, "doc_id", "left_semi")
    labelled = map_partitions(sampled_docs, build_training_rows, "id long, rows binary")
    serialized_examples = (
        labelled.orderBy("id", "rows").limit(n_examples).toArrow()["rows"]
    )
    return train_tagger(
        serialized_examples.to_pylist(), _LINES_PER_EXAMPLE * n_examples
    )


def secret_spans(
    text: Column,
    tagger: Crf,
    min_confidence: float = MIN_CONFIDENCE,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in `text` as `(kind, start, end)`, sorted by start, then `KINDS` order.

    Spans of different kinds may overlap. Null or empty text returns an empty array. Very long texts
    are tagged in chunks, without truncation. Rows are processed independently, so duplicate rows
    are all reported. An assignment span covers only the value; with `whole_matches` it starts at
    the preceding name.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans(texts, tagger, min_confidence, whole_matches)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(span_type),
        )

    return map_text(
        text, scan, "array<struct<kind:string, start:long, end:long>>", STRETCH
    )


def redact_secrets(
    docs: DataFrame,
    tagger: Crf,
    mask: str = "[SECRET]",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Replace each secret in the `text` column with `mask`, merging overlapping secrets.

    All rows are kept. Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in find_spans(texts, tagger, min_confidence).items():
            redacted[row] = mask.join(_text_between_spans(texts[row].as_py(), spans))
        return pa.array(redacted, pa.string())

    redacted = map_text(F.col("text"), redact, "string", STRETCH)
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def find_spans(
    texts: pa.Array,
    tagger: Crf,
    min_confidence: float = MIN_CONFIDENCE,
    whole_matches: bool = False,
) -> dict[int, list[Span]]:
    """Return sorted secret spans keyed by row index, omitting rows that have none."""
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist()
    regex_spans = {
        row: list(pattern_spans(texts[row].as_py(), whole_matches))
        for row in candidate_rows
    }
    spans_by_row = defaultdict(list, regex_spans)
    is_long = pc.greater(pc.binary_length(texts), STRETCH)
    for row, span in _predict_spans(
        pc.if_else(is_long, "", texts), tagger, min_confidence
    ):
        spans_by_row[row].append(span)
    for row in pc.indices_nonzero(is_long).to_pylist():
        spans_by_row[row] += _predict_spans_in_chunks(
            texts[row].as_py(), tagger, min_confidence
        )
    return {
        row: _deduplicate_spans(spans) for row, spans in spans_by_row.items() if spans
    }


def pattern_spans(text: str, whole_matches: bool = False) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that meet its minimum length."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield Span(kind, match.start() if whole_matches else start, end)


def _chunk_bounds(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the `(overlap_start, start, end)` offsets of each chunk."""
    match_rest_of_word = re.compile(r"\S*", re.ASCII).match
    end = None
    while end != len(text):
        start = end or 0
        end = match_rest_of_word(text, start + STRETCH).end()
        yield max(0, start - _CHUNK_OVERLAP), start, end


def _predict_spans_in_chunks(
    text: str, tagger: Crf, min_confidence: float
) -> Iterator[Span]:
    for overlap_start, start, end in _chunk_bounds(text):
        for _, span in _predict_spans(
            pa.array([text[overlap_start:end]]), tagger, min_confidence
        ):
            if overlap_start + span.end > start:
                yield Span(
                    span.kind, overlap_start + span.start, overlap_start + span.end
                )


def _predict_spans(
    texts: pa.Array, tagger: Crf, min_confidence: float
) -> Iterator[tuple[int, Span]]:
    tokens = Tokens(texts)
    emissions = tagger.emissions(tokens.features())
    tags = tagger.decode(emissions, tokens.offsets)
    spans = tagged_spans(tags, tokens.offsets)
    is_confident = tagger.confidences(emissions, tags, *spans) >= min_confidence
    start_tokens, end_tokens = (indices[is_confident] for indices in spans)
    rows = np.searchsorted(tokens.offsets, start_tokens, "right") - 1
    continuation_offsets = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            tokens.byte_offsets[rows],
            tokens.starts[start_tokens],
            tokens.ends[end_tokens - 1],
        )
    )
    for row, start, end in zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    ):
        yield row, Span("tagged", start, end)


def _deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans and drop tagged spans that an earlier span fully covers."""
    deduplicated, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), -span.end)
    ):
        if span.kind in PATTERNS or span.end > max_end:
            deduplicated.append(span)
            max_end = max(max_end, span.end)
    return deduplicated


def _text_between_spans(text: str, spans: list[Span]) -> Iterator[str]:
    max_end = 0
    for span in spans:
        if span.start >= max_end:
            yield text[max_end : span.start]
        max_end = max(max_end, span.end)
    yield text[max_end:]
