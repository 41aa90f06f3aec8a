"""Tests for nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farmgate.llm import queries
from farmgate.llm.collision_shard import CollisionShard, collision_threshold
from farmgate.llm.neighbours import NeighbourIndex
from tests.build import frame
from tests.compare import assert_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    """Return each query's exact top-k (query_id, rank, vec_id, score) from a dict of vectors."""

    def find_top_k(query_id):
        query = vectors[query_id]
        candidates = (
            n for n in vectors if n != query_id and len(vectors[n]) == len(query)
        )
        return sorted((-math.sumprod(query, vectors[n]), n) for n in candidates)[:k]

    return [
        (q, rank, n, -neg_score)
        for q in query_ids
        for rank, (neg_score, n) in enumerate(find_top_k(q), 1)
    ]


def recall(actual, exact):
    return len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(exact)


def make_vectors(spark, rows):
    conflicting_cols = dict.fromkeys(
        ["norm", "tier", "block", "dimension", "score"], lit("extra")
    )
    return frame(spark, VECTOR_SCHEMA, rows).withColumns(conflicting_cols)


def test_recall_and_ranking_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(
        zip(embeddings["vec_id"].to_pylist(), embeddings["embedding"].to_pylist())
    )
    actual = sorted(
        collect_tuples(queries.nearest_embeddings(spark, str(data_root / "sf0.1")))
    )
    exact = brute_force_knn(vectors, sorted(n for n in vectors if n % 20 == 0), 20)

    assert recall(actual, exact) >= 0.95
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert_rows(
        actual,
        [(q, r, n, math.sumprod(vectors[q], vectors[n])) for q, r, n, _ in actual],
    )


def test_recall_with_varying_norms_across_shards_blocks_and_rounds(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors = dict(enumerate(values.tolist()))
    df = make_vectors(spark, vectors.items())
    NeighbourIndex.build(df, values_per_shard=16_000).save(str(tmp_path / "index"))
    index = NeighbourIndex.load(spark, str(tmp_path / "index"))
    query_df = df.where("vec_id < 60")

    measured_recall = recall(
        collect_tuples(index.search(query_df, 10)),
        brute_force_knn(vectors, range(60), 10),
    )
    assert measured_recall >= 0.95 and index.recall(query_df, 10) == pytest.approx(
        measured_recall
    )
    assert index.shards.select("tier").distinct().count() == 12


def test_breaks_ties_by_id_for_duplicate_vectors_across_shards(spark):
    values = np.random.default_rng(1).uniform(-1, 1, (900, 8)).tolist()
    vectors = {n: values[n] if n % 3 else [1.1] * 8 for n in range(900)}
    df = make_vectors(spark, vectors.items())
    index = NeighbourIndex.build(df, values_per_shard=6400)
    result = index.search(df.where("vec_id IN (0, 6, 600)"), 5, values_per_block=64)
    assert_rows(result, brute_force_knn(vectors, [0, 6, 600], 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid = {-20: [1.0, 0.0], 1: [-1.0, 0.0], 2: [3e-200, 1e-200], 3: [2e150, -1e150]}
    valid |= {4: [0.0, 2.0], 5: [1.0], 6: [0.5] * 5000, 7: [-0.25] * 5000}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    duplicate_or_null_id_rows = [(4, [0.0, 2.0]), (4, [0.0, 1.0]), (None, [1.0, 1.0])]
    df = make_vectors(
        spark, [*valid.items(), *enumerate(invalid, 10), *duplicate_or_null_id_rows]
    )
    assert_rows(
        NeighbourIndex.build(df).search(df, 20), brute_force_knn(valid, valid, 20)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors(spark, [])
    single_row_df = make_vectors(spark, [(1, [1.0])])
    assert NeighbourIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert NeighbourIndex.build(single_row_df).search(empty_df, 3).collect() == []


@pytest.mark.parametrize("spread, most_verified", [(100, 0.1), (0.3, 0.03)])
def test_collision_counting_prunes_most_pairs_before_verification(
    spread, most_verified
):
    """A large spread leaves the vectors unclustered, the worst case for any hashing scheme."""
    rng = np.random.default_rng(2)
    ids = np.arange(16_000)
    centroids = rng.standard_normal((50, 64))
    values = centroids[ids % 50] + spread * rng.standard_normal((len(ids), 64))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    shard = CollisionShard.build(ids, values, 240)
    threshold = collision_threshold(240, 0.9)
    result, n_verified = shard.search(
        ids[:100], values[:100], np.full(100, -np.inf), 20, threshold
    )

    exact = np.argsort(-values[:100] @ values.T)[:, 1:21]
    assert (
        np.mean([n in exact[query] for query, n in zip(result.query, result.vec_id)])
        >= 0.95
    )
    assert n_verified <= most_verified * 100 * len(ids)
