"""Tests for per-source targets and for balanced, unbiased sampling with the cube method."""

from collections import Counter

import numpy as np
import pytest

from farmgate.llm import queries
from farmgate.llm.mixing import (
    LANDING_SIZE,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.build import frame
from tests.compare import assert_rows, collect_tuples
from tests.llm.samples import make_documents, split_words


def reference_water_filling(sizes, weights, max_repeats=3):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - max_repeats * sum(
            sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                max_repeats * size
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (over_cap := {s for s in sizes if targets[s] > max_repeats * sizes[s]}):
            return targets
        capped |= over_cap


def test_targets_and_sampled_word_counts_match_reference(spark, corpus_dir, table):
    docs = table("documents", "doc_id", "source", "text")
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_filling(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )

    mix = queries.source_mix(spark, corpus_dir).collect()
    assert_rows(
        [tuple(row[:4]) for row in mix],
        [
            (n, len(split_words(text)), sizes[name], float(targets[name]))
            for n, name, text in docs
        ],
    )
    assert all(0 <= row.taken <= 3 * row.size for row in mix)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_large_source_meets_word_and_document_targets_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(3, 1, 900).astype(int)
    rows = [(n, "w " * size, None, "ab"[n % 9 == 0]) for n, size in enumerate(lengths)]
    docs = make_documents(spark, rows)
    weights = frame(spark, "source string, weight double", [("a", 3.0), ("b", 1.0)])
    plan = plan_mix(docs, weights, lane_size=64).toPandas().sort_values("doc_id")
    for _, group in plan.groupby("source"):
        target = group.target.iloc[0]
        assert (group["size"] * group.copies).sum() == pytest.approx(target, rel=1e-3)
        assert group.copies.sum() == pytest.approx(
            len(group) * target / group["size"].sum(), abs=1
        )
    repartitioned_plan = plan_mix(docs.repartition(5), weights, lane_size=64).orderBy(
        "doc_id"
    )
    assert [row.copies for row in repartitioned_plan.collect()] == plan.copies.tolist()


def test_apply_mix_replicates_whole_rows(spark):
    small_row = (1, "a b", "en", "small")
    duplicate_row = (None, "c", None, None)
    docs = make_documents(
        spark,
        [small_row, duplicate_row, duplicate_row, (2, "d " * 50, "en", "unweighted")],
    )
    weights = frame(
        spark, "source string, weight int", [("small", 1), (None, 1), ("absent", 9)]
    )
    mixed = apply_mix(docs, plan_mix(docs, weights))
    assert mixed.columns == docs.columns
    assert_rows(mixed, 3 * collect_tuples(docs)[:3])


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs, ones = rng.random(60), np.ones(60)
    word_counts = rng.choice([0.0, 5.0, 5.0, 40.0, 900.0], 60)
    samples = np.array(
        [run_flight_phase(probs, word_counts, ones, rng) for _ in range(1500)]
    )
    assert samples @ word_counts == pytest.approx(probs @ word_counts)
    assert samples @ ones == pytest.approx(probs.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_SIZE
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_landing_phase_prioritises_word_count_over_document_count():
    word_counts = np.array([30.0, 10.0, 10.0, 10.0])
    rng = np.random.default_rng(0)
    assert (
        run_landing_phase(np.full(4, 0.5), word_counts, np.ones(4), rng) @ word_counts
        == 30
    )
