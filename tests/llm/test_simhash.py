import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    reference_components,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm import components, hamming
from tripflow.llm.simhash import drop_near_duplicates, cluster_by_simhash


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    texts = ["One", "one TWO", "ONE\ttwo"]
    for _ in range(8):
        words = random_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = random_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    hashes = [reference_simhash(text) for _, text in corpus]
    edges = [
        (a, b)
        for a, b in combinations(range(len(corpus)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    assert sum(hashes[a] != hashes[b] for a, b in edges) > 50
    ids = [
        {corpus[member][0] for member in cluster} - {None}
        for cluster in reference_components(len(corpus), edges)
    ]
    return [
        (row[0], f"{value:016x}", min(cluster, default=None))
        for row, value, cluster in zip(corpus, hashes, ids)
    ]


def test_clusters_match_all_pairs_comparison(spark, monkeypatch, corpus, expected):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    clusters_df = cluster_by_simhash(with_conflicting_columns(table(spark, corpus)))
    assert_same_rows(
        clusters_df.select("doc_id", "fingerprint", "component_id").collect(), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark, corpus, expected):
    input_df = with_conflicting_columns(table(spark, corpus))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    # Two unrelated documents share doc_id 10001.
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [*{row[2:] for row in expected}, (10_001,)],
    )


@pytest.mark.parametrize(("max_distance", "words"), [(3, 1), (5, 1), (3, 2)])
def test_hamming_edges_preserve_components_for_skewed_fingerprints(
    spark, monkeypatch, max_distance, words
):
    monkeypatch.setattr(hamming, "_words_per_partition", lambda *_: words)
    rng = np.random.default_rng(max_distance)
    skewed = rng.integers(2**26, size=5000, dtype=np.uint64) << np.uint64(38)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(64, size=(4, 1000), dtype=np.uint64)
    )
    fingerprints = np.unique(np.concatenate([skewed, skewed[:1000] ^ flip_masks]))
    expected_edges = np.argwhere(
        [
            np.bitwise_count(fingerprints ^ value) <= max_distance
            for value in fingerprints
        ]
    )
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = hamming.find_hamming_edges(
        table(spark, zip(node_index), "node long"), max_distance, slice_rows=500
    ).collect()

    def label_components(pairs) -> list[int]:
        return components.union_components(
            np.arange(len(fingerprints)), *np.array(pairs).T
        ).tolist()

    assert label_components(
        [(node_index[a], node_index[b]) for a, b in edges]
    ) == label_components(expected_edges)


def test_components_are_labelled_by_minimum_node_id():
    edges = np.random.default_rng(0).integers(300, size=(200, 2))
    assert components.union_components(np.arange(300), *edges.T).tolist() == [
        *map(min, reference_components(300, edges))
    ]


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(4, 5, 50)).cumsum(axis=1) ** 3
    valid_allocations = [
        levels for levels in product(range(-1, 4), repeat=4) if sum(levels) == 3 - 4 + 1
    ]
    for row, actual in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda levels: costs[range(4), np.add(levels, 1), row].sum(),
        )


def test_correlated_bits_are_grouped_into_same_word():
    rng = np.random.default_rng(2)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    words = hamming.group_correlated_bits(bits.T @ bits, len(bits)).reshape(4, 16)
    assert sorted(tuple(set(word % 4)) for word in words) == [(0,), (1,), (2,), (3,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(table(spark, [])).collect() == []
