"""Tests for the prefix filter against a brute-force pairwise comparison of bags of words."""

import random
from itertools import combinations

from pyspark.sql.functions import col

from farmgate.llm import prefix_filter
from tests.build import frame
from tests.compare import collect_tuples

BAG_SCHEMA = "node bigint, component bigint, class_size bigint, words array<bigint>"


def test_no_false_negatives_for_any_common_word_limit(spark, monkeypatch):
    rng, bags = random.Random(0), [(-1, -1, 1, [])]
    for node in range(150):
        passage = range(100 * (node % 2), 100 * (node % 2) + 30)
        extra_words = rng.sample(range(-40, 0), rng.randint(6, 20))
        bags.append((node, node // 3, 3, [*passage, *extra_words, 1000 + node]))
    cross_component_pairs = [(a, b) for a, b in combinations(bags, 2) if a[1] != b[1]]
    expected = {
        (a[0], b[0])
        for a, b in cross_component_pairs
        if 4 * len({*a[3]} & {*b[3]}) >= 3 * max(len(a[3]), len(b[3]))
    }
    results = []
    for n_common in (0, 45, 1000):
        monkeypatch.setattr(prefix_filter, "COMMON_WORDS", n_common)
        results.append(
            set(
                collect_tuples(
                    prefix_filter.find_overlapping_pairs(
                        frame(spark, BAG_SCHEMA, bags), 0.75
                    )
                )
            )
        )
    assert results[0] == results[1] == results[2]
    assert expected and expected <= results[0] <= {
        (a[0], b[0]) for a, b in cross_component_pairs
    }
    assert len(results[0]) < 2 * len(expected)


def test_pairs_are_unaffected_by_block_size_grouping_and_slot_collisions(
    spark, monkeypatch
):
    rng = random.Random(0)
    bags = [(n, n, 1, rng.sample(range(30), rng.randint(14, 22))) for n in range(60)]
    expected = [
        (a[0], b[0])
        for a, b in combinations(bags, 2)
        if 4 * len({*a[3]} & {*b[3]}) >= 3 * max(len(a[3]), len(b[3]))
    ]
    for name, value in {
        "BAGS_PER_BLOCK": 7,
        "COMMON_WORDS": 5,
        "RARE_SLOTS": 4,
    }.items():
        monkeypatch.setattr(prefix_filter, name, value)
    result = prefix_filter.find_overlapping_pairs(
        frame(spark, BAG_SCHEMA, bags), 0.75, family=col("node") % 3
    )
    assert expected and sorted(collect_tuples(result)) == expected


def test_returns_spanning_forest_instead_of_all_pairs(spark):
    """All bags overlap, but only pairs of nodes with the same parity pass verification."""
    bags = [(n, n, 1, [*range(20), 100 + n], [n % 2]) for n in range(200)]
    bags_df = frame(spark, f"{BAG_SCHEMA}, sequence array<bigint>", bags)
    edges = collect_tuples(
        prefix_filter.find_overlapping_pairs(bags_df, 0.8, lambda a, b: a[0] == b[0])
    )
    labels = list(range(200))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    assert len(edges) == 198 and labels == [0, 1] * 100
