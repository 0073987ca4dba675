"""Test MinHash fingerprints against a reference implementation and exact Jaccard similarity."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_docs,
    words,
)
from tests.support import create_df
from wordtide.llm.fingerprints import MinHash, to_hex


def jaccard(left, right):
    a, b = (
        {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = create_df(
        spark,
        "no int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    similarity = minhash.similarity(
        *(minhash.fingerprint(F.col(name)) for name in "ab")
    )
    rows = pairs_df.repartition(4).select("no", similarity).collect()
    return np.array([value for _, value in sorted(rows)])


@pytest.mark.parametrize(
    "minhash, spread", [(MinHash(), 0.04), (MinHash(512, bits=1), 0.055)]
)
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, minhash, spread):
    lengths, n_trials = (6, 12, 40, 200, 1500), 60
    pairs = []
    for length in lengths:
        for seed in range(n_trials):
            original = words(f"{length} {seed}", length)
            n_shared = length * (seed % 6) // 6
            pairs.append(
                (
                    original,
                    original[:n_shared] + words(f"other {seed}", length - n_shared),
                )
            )
    estimates = estimate_similarities(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], minhash
    )
    errors = (estimates - [jaccard(*pair) for pair in pairs]).reshape(
        len(lengths), n_trials
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.025
    assert errors.std(axis=1).max() < spread
    assert 0 <= estimates.min() and estimates.max() <= 1


def spark_hash(*values):
    """Compute Spark's `xxhash64`, unsigned, seeding each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(bytes(memoryview(value)), state)
    return state


def reference_fingerprint(text, n_bins, bits):
    hashes = [np.uint64(spark_hash(word)) for word in text.lower().encode().split()]
    seed, minima = np.int32(0), {}
    for start in range(max(1, len(hashes) - 4)):
        shingle_hash = spark_hash(seed, *hashes[start : start + 5]) >> 2
        bin_id = shingle_hash * n_bins >> 62
        minima[bin_id] = min(shingle_hash, minima.get(bin_id, shingle_hash))
    rng = random.Random(0)
    probe_table = [
        [int(rng.random() * n_bins) for _ in range(n_bins)] for _ in range(16)
    ]

    def densify_bin(target_bin):
        def rank(other_bin):
            return (
                spark_hash(seed, np.int32(target_bin), np.int64(other_bin)) ^ 2**63
            ) // n_bins

        probes = [
            *(attempt[target_bin] for attempt in probe_table),
            *sorted(range(n_bins), key=rank),
        ]
        source_bin = next(bin_id for bin_id in probes if bin_id in minima)
        return minima.get(target_bin) or spark_hash(
            np.int64(minima[source_bin]), np.int32(target_bin)
        )

    packed = "".join(
        f"{densify_bin(bin_id) % 2**bits:0{bits}b}" for bin_id in range(n_bins)
    )
    return f"{int(packed, 2):0{len(packed) // 4}x}"


@pytest.mark.parametrize("n_bins, bits", [(64, 1), (128, 8)])
def test_binning_densification_and_bit_packing_match_reference(spark, n_bins, bits):
    texts = ["", "One two", *(generate_text(size, size) for size in (5, 9, 40, 900))]
    hex_fingerprint = to_hex(MinHash(n_bins, bits).fingerprint(F.col("text")))
    actual = dict(documents(spark, texts).select("text", hex_fingerprint).collect())
    assert actual == {text: reference_fingerprint(text, n_bins, bits) for text in texts}


def test_equivalent_texts_match_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 60_000)
    pairs = [
        (None, ""),
        ("", " \n"),
        ("A  b\tC", "a b c"),
        (long_text, long_text),
        ("", "word"),
    ]
    estimates = estimate_similarities(
        spark, [*pairs, (long_text, f"{long_text} {generate_text(2, 60_000)}")]
    )
    assert estimates[:4].tolist() == [1, 1, 1, 1]
    assert estimates[4] < 0.1 and abs(estimates[5] - 0.5) < 0.12


def test_fingerprints_every_row_without_python_udf_or_shuffle(spark):
    docs_df = make_dirty_docs(documents(spark, EDGE_CASE_TEXTS), "fingerprint")
    hex_fingerprint = to_hex(MinHash().fingerprint(F.col("text")))
    rows = docs_df.select("text", hex_fingerprint).collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS) and len(set(rows)) == len(
        EDGE_CASE_TEXTS
    )
    assert {len(value) for _, value in rows} == {256}
    assert docs_df.limit(0).select(hex_fingerprint).collect() == []

    fingerprints_df = (
        spark.range(3).selectExpr("string(id) AS text").select(hex_fingerprint)
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "settings", [{"bits": 3}, {"n_bins": 100}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
