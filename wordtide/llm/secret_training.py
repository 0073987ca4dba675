"""Train the secret tagger on synthetic files and on synthetic lines injected into real text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from wordtide.llm.secret_examples import generate_filler, generate_line
from wordtide.llm.secret_features import KIND_OFFSETS, N_FEATURES, Tokens

_LINES_PER_FILE = 6
_FILES_PER_BATCH = 500

Spans = Sequence[tuple[int, int]]


class TrainingExample(NamedTuple):
    """A text annotated with character spans.

    `secrets` holds the known secrets, `unsure` holds spans whose labels are unknown, and `lesson`
    is the span to train on.
    """

    text: str
    secrets: Spans
    unsure: Spans
    lesson: tuple[int, int]


def inject_synthetic_line(
    text: str, unlabelled_spans: Spans, rng: random.Random
) -> TrainingExample:
    """Build a training example by inserting one synthetic line at a random space in `text`."""
    insert_at = text.find(" ", rng.randint(0, len(text))) % (len(text) + 1)
    prefix, secret, suffix = generate_line(rng)
    line = rng.choice(" \n") + prefix + secret + suffix + rng.choice(["", "\n"])
    secret_start = insert_at + 1 + len(prefix)
    shifted_spans = [
        (start + len(line) * (start >= insert_at), end + len(line) * (end > insert_at))
        for start, end in unlabelled_spans
    ]
    secret_spans = [(secret_start, secret_start + len(secret))] if secret else []
    return TrainingExample(
        text[:insert_at] + line + text[insert_at:],
        secret_spans,
        shifted_spans,
        (insert_at, insert_at + len(line)),
    )


def labelled_tokens(
    examples: Sequence[TrainingExample], context: int = 0
) -> Iterator[np.ndarray]:
    """Yield labelled rows for each example's training span and `context` tokens on either side.

    Each row holds a token's features followed by its tag. Features are computed over the full text.
    Tokens in `unsure` spans have no reliable label and are excluded.
    """
    tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
    features_with_offsets = zip(tokens.features(), KIND_OFFSETS)
    columns = [
        (features - offset).astype(np.uint16)
        for features, offset in features_with_offsets
    ]
    rows = np.column_stack([*columns, np.full(len(tokens.starts), OUTSIDE, np.uint16)])
    is_labelled = np.ones(len(rows), bool)

    def to_token_slice(index: int, span: tuple[int, int]) -> slice:
        text = examples[index].text
        base_offset = tokens.byte_offsets[index]
        start, end = (base_offset + len(text[:bound].encode()) for bound in span)
        return slice(
            tokens.ends.searchsorted(start, "right"), tokens.starts.searchsorted(end)
        )

    for index, example in enumerate(examples):
        for span in example.unsure:
            is_labelled[to_token_slice(index, span)] = False
        for span in example.secrets:
            secret_slice = to_token_slice(index, span)
            rows[secret_slice, -1], rows[secret_slice.start, -1] = INSIDE, BEGIN
        train_slice, (text_start, text_end) = (
            to_token_slice(index, example.lesson),
            tokens.offsets[index : index + 2],
        )
        window = slice(
            max(text_start, train_slice.start - context),
            min(text_end, train_slice.stop + context),
        )
        yield rows[window][is_labelled[window]]


def train_tagger(serialized_examples: Iterable[bytes], n_lines: int) -> Crf:
    """Fit the tagger on serialized `labelled_tokens` output and about `n_lines` synthetic lines."""
    rng = random.Random(0)
    files = (
        _generate_synthetic_file(rng) for _ in range(n_lines // _LINES_PER_FILE + 1)
    )
    parts = [
        rows
        for batch in batched(files, _FILES_PER_BATCH)
        for rows in labelled_tokens(batch)
    ]
    parts += [
        np.frombuffer(buffer, np.uint16).reshape(-1, len(KIND_OFFSETS) + 1)
        for buffer in serialized_examples
    ]
    rows = np.concatenate(parts).T
    return Crf.fit(rows[:-1] + KIND_OFFSETS[:, None], rows[-1], N_FEATURES)


def _generate_synthetic_file(rng: random.Random) -> TrainingExample:
    """Join synthetic lines with newlines (as in code and config) or filler words (as in prose)."""
    text = ""
    secret_spans = []
    is_prose = rng.random() < 0.25
    for _ in range(rng.randint(1, 2 * _LINES_PER_FILE - 1)):
        prefix, secret, suffix = generate_line(rng)
        if secret:
            secret_spans.append((len(text + prefix), len(text + prefix + secret)))
        text += prefix + secret + suffix + (generate_filler(rng) if is_prose else "\n")
    return TrainingExample(text, secret_spans, [], (0, len(text)))
