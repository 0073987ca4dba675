"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_dirty_docs, words
from tests.support import assert_rows, create_df
from wordtide.llm import components
from wordtide.llm.components import connected_components
from wordtide.llm.jaccard_join import (
    SegmentIndex,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from wordtide.llm.pigeonhole import SimilarityOptions, rank_steps_by_cost


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_similar_pairs(texts, percent=80, width=5):
    shingle_sets = [shingles(text, width) for text in texts]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (
            union := len(left) + len(right) - overlap
        ):
            yield a, b, overlap / union


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(rng, original, n_edits):
    result = list(original)
    for _ in range(n_edits):
        pos = rng.choice([0, len(result), rng.randrange(len(result) + 1)])
        result[pos : pos + rng.randint(0, 1)] = words(rng.random(), rng.randint(0, 2))
    return result


def generate_near_duplicate_texts():
    """Generate texts of varied length, with variants and edit chains straddling the threshold."""
    rng, texts = random.Random(0), []
    boilerplate = words("boilerplate", 30)
    for size in [*range(1, 30), 40, 52, 66, 85, 130, 400]:
        current = original = words(size, size)
        for _ in range(7):
            texts.append(" ".join(current))
            current = apply_random_edits(
                rng, rng.choice([original, current]), 1 + size // 50
            )
        texts.append(" ".join(boilerplate + original))
    long_doc = words("long", 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:25_000]),
        " ".join(long_doc[:15_000] + words(1, 15_000)),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\ttwo  Three\nfour", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_bands_and_tolerances_cover_every_pair_of_sizes(percent):
    similarity = SimilarityOptions(percent)
    small, large = np.array([(a, b) for b in range(1, 400) for a in range(1, b + 1)]).T
    is_feasible = 100 * small >= percent * large
    small = small[is_feasible]
    large = large[is_feasible]
    distance = small + large - 2 * -(-percent * (small + large) // (100 + percent))
    band_offset = similarity._band(large, 0) - similarity._band(small, 0)
    assert (band_offset <= similarity.is_guest_below(large)).all()
    for sizes, offset in ((small, 0), (large, band_offset)):
        assert (distance <= similarity.tolerance(sizes, offset)).all()
        assert (
            similarity.tolerance(sizes, offset) < similarity.n_segments(small, 0)
        ).all()


def test_allocation_prefers_deletions_over_long_posting_lists():
    exact_costs = np.array([1, 900, 2, 5, 5])
    deletion_costs = np.array([0, 0, 3, 9, 1])
    ranks = rank_steps_by_cost(exact_costs, deletion_costs, n_segments=np.array([3, 2]))
    assert ranks.tolist() == [[0, 1], [4, 5], [2, 3], [2, 3], [0, 1]]


@pytest.mark.parametrize("percent, width", [(80, 5), (60, 2)])
def test_similar_pairs_match_brute_force(spark, many_hops, percent, width):
    texts = generate_near_duplicate_texts()
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), SimilarityOptions(percent, width)
    )
    sizes = [len(shingles(text, width)) for text in texts]
    canonical_ids = [
        texts.index(text) if sizes[n] else n for n, text in enumerate(texts)
    ]
    assert_rows(members_df, zip(itertools.count(), sizes, canonical_ids))
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, percent, width)
        if {*pair[:2]} <= {*canonical_ids}
    ]
    assert_rows(pairs_df, expected)
    assert any(similarity == percent / 100 for *_, similarity in expected)


def test_groups_match_connected_components_of_similar_pairs(spark, nothing_is_small):
    texts = generate_near_duplicate_texts()
    docs_df = make_dirty_docs(
        documents(spark, texts), "component_id", "n_shingles", "key", "block"
    )
    labels = reference_components(
        range(len(texts)), list(brute_force_similar_pairs(texts))
    )
    expected = [(n, len(shingles(text, 5)), labels[n]) for n, text in enumerate(texts)]
    assert_rows(near_duplicate_groups(docs_df), expected)


@pytest.fixture
def n_candidates(monkeypatch):
    """Record the number of candidate pairs in each `SegmentIndex._verify` call."""
    original_verify, counts = SegmentIndex._verify, []

    def spy_verify(index, probes_df, indexed_df):
        counts.append(sum(len(row.partners) for row in probes_df.collect()))
        return original_verify(index, probes_df, indexed_df)

    monkeypatch.setattr(SegmentIndex, "_verify", spy_verify)
    return counts


def test_templated_pages_produce_few_candidate_pairs(spark, n_candidates):
    rng = random.Random(2)
    template = words("template", 300)

    def generate_page():
        positions = rng.sample(range(300), 10)
        return [
            f"{rng.random()}" if n in positions else word
            for n, word in enumerate(template)
        ]

    pages = [generate_page() for _ in range(500)]
    texts = [
        " ".join(page)
        for page in pages + [apply_random_edits(rng, page, 6) for page in pages[:20]]
    ]
    labels = reference_components(
        range(len(texts)), list(brute_force_similar_pairs(texts))
    )
    assert_rows(
        near_duplicate_groups(documents(spark, texts)).drop("n_shingles"),
        labels.items(),
    )
    assert len(set(labels.values())) < len(texts) and n_candidates[-1] < len(texts)


def test_candidate_count_is_linear_in_near_duplicate_cluster_size(spark, n_candidates):
    rng = random.Random(1)
    original = words("crowd", 150)
    cluster = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(500)]
    borderline = [" ".join(apply_random_edits(rng, original, 5)) for _ in range(15)]
    unrelated = [" ".join(words(n, 150)) for n in range(50)]
    texts = [*borderline, *cluster, *[" ".join(original)] * 100, *unrelated]
    docs_df = make_dirty_docs(documents(spark, texts), "representative")
    deduplicated_df = drop_near_duplicates(docs_df)
    labels = reference_components(
        range(len(texts)), list(brute_force_similar_pairs(texts))
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(n, texts[n]) for n in set(labels.values())],
    )
    assert sum(n_candidates) < 20 * len(cluster)


def test_cluster_postings_are_pruned_despite_single_outlier(spark, monkeypatch):
    original_largest_partners = SegmentIndex._largest_partners
    posting_fractions = []

    def spy_largest_partners(index, postings_df):
        posting_fractions.append(postings_df.count() / index.postings.count())
        return original_largest_partners(index, postings_df)

    monkeypatch.setattr(SegmentIndex, "_largest_partners", spy_largest_partners)
    original = words("crowd", 300)
    texts = [" ".join([*original, f"copy{n}"]) for n in range(200)]
    texts.append(" ".join(original[:265] + words("outsider", 35)))
    labels = reference_components(
        range(len(texts)), list(brute_force_similar_pairs(texts))
    )
    assert_rows(
        near_duplicate_groups(documents(spark, texts)).drop("n_shingles"),
        labels.items(),
    )
    assert set(labels.values()) == {0, 200} and posting_fractions[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_finds_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    chain = [(n, n + 1) for n in range(-100, 300)]
    star = [(2**62, n) for n in range(1000, 1200)]
    edges = [*chain, *star, (7000, 7001), (7001, 7000), (8000, 8000)]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    sizes = {
        label: list(labels.values()).count(label) for label in set(labels.values())
    }
    components_df = connected_components(create_df(spark, "a long, b long", edges))
    assert_rows(
        components_df, [(node, label, sizes[label]) for node, label in labels.items()]
    )


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of each DataFrame passed to `F.broadcast`."""
    row_counts, original_broadcast = [], F.broadcast

    def spy_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    return row_counts


def create_duplicate_triplets(spark):
    """Create (original, exact duplicate, near duplicate) triplets with IDs from -300 to 299."""
    texts = {
        n: words(str(n // 3), 30) + ["end"] * (n % 3 // 2) for n in range(-300, 300)
    }
    return create_df(
        spark, "doc_id long, text string", [(n, " ".join(t)) for n, t in texts.items()]
    )


def test_grouping_broadcasts_only_one_bit_per_document(spark, broadcast_rows):
    groups_df = near_duplicate_groups(create_duplicate_triplets(spark)).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(n, n - n % 3) for n in range(-300, 300)])
    assert max(broadcast_rows) <= 10


def test_deduplication_broadcasts_only_one_bit_per_document(spark, broadcast_rows):
    deduplicated_df = drop_near_duplicates(create_duplicate_triplets(spark)).select(
        "doc_id"
    )
    assert_rows(deduplicated_df, [(n,) for n in range(-300, 300, 3)])
    assert max(broadcast_rows) <= 10
