"""Approximate nearest neighbour search by inner product, using sharded collision counting.

The index is a table of ``CollisionShard``s, each holding a bounded number of vectors with similar
norms. Each task searches one shard for one bounded block of queries. Shards are processed in waves
of increasing size, largest norms first. A query's results from earlier waves set its search radius
in later ones, prune shards whose norms are too small, and limit the shuffle to a few rows per query
and wave.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from farmgate.llm.collision_shard import (
    CollisionShard,
    SearchResults,
    collision_threshold,
    l2_norms,
)
from farmgate.scaling.scratch import materialize, new_scratch_path, store
from farmgate.session import eager_shuffle_cleanup, without_partition_coalescing
from farmgate.sources.tables import empty_dataframe

_SHARD_SCHEMA = "tier bigint, dimension bigint, shard binary"
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Collision counts only indicate similarity among vectors with similar norms.
_MIN_NORM_RATIO = 0.8
# Including its projections, even a low-dimensional vector uses the space of this many components.
_MIN_VALUES_PER_VECTOR = 64
_WAVE_GROWTH = 8
# Limits the shuffle files on disk at any one time, at roughly 20 MB per task.
_MAX_TASKS_PER_WAVE = 50_000


class NeighbourIndex(NamedTuple):
    """An index of a table's valid vectors, stored in ``shards`` as (tier, dimension, shard).

    A tier is a range of norms holding about one full shard. Lower tiers have larger norms.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_projections: int = 240,
        values_per_shard: int = 1 << 21,
    ) -> NeighbourIndex:
        """Build an index from ``vectors`` (vec_id, embedding), without training or sampling.

        Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a
        null or non-finite component. Duplicate ids keep the lexicographically greatest vector.
        Vectors may have any dimension. Other columns are ignored; empty input gives an empty index.
        """
        if not 1 <= n_projections <= 255:
            raise ValueError(
                "n_projections must be from 1 to 255, so that a count takes one byte"
            )

        def index_tier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _chunk_batches(batches, 2 * values_per_shard):
                for ids, values in _group_by_dimension_and_norm(chunk):
                    packed = _serialize_shard(
                        CollisionShard.build(ids, values, n_projections)
                    )
                    metadata = {
                        "tier": [chunk["tier"][0].as_py()],
                        "dimension": [values.shape[1]],
                    }
                    yield pa.record_batch(metadata | {"shard": [packed]})

        spark = vectors.sparkSession
        n_full_shards = (
            vectors.agg(_total_vector_values()).first()[0] / values_per_shard
        )
        # For small tables, allow shards as little as a quarter full to increase parallelism.
        n_tiers = math.ceil(
            max(
                n_full_shards,
                min(4 * n_full_shards, spark.sparkContext.defaultParallelism),
            )
        )
        norm = aggregate("embedding", lit(0.0), hypot)
        sort_keys = (col("dimension"), desc("norm"), col("vec_id"))
        tiers = (
            _select_valid_vectors(vectors)
            .withColumn("norm", norm)
            .repartitionByRange(n_tiers, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("tier", spark_partition_id())
        )
        with eager_shuffle_cleanup(spark):
            path = new_scratch_path(spark, "neighbours")
            cls(tiers.mapInArrow(index_tier, _SHARD_SCHEMA)).save(path)
        return cls.load(spark, path)

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.9,
        values_per_block: int = 1 << 20,
    ) -> DataFrame:
        """Return each query's approximate k nearest neighbours as (query_id, rank, vec_id, score).

        Queries are validated and deduplicated as in ``build``. A query's candidates are the vectors
        with the same dimension and a different id; all are returned if there are at most k.
        ``score`` is the exact inner product in double precision. Ranks start at 1 and follow
        descending score, with ties broken by the smaller id.

        Each true neighbour is found with probability at least ``target_recall``, regardless of the
        data. A value of 1 verifies every pair, making the search exact.
        """
        spark = queries.sparkSession
        valid_queries = store(
            _select_valid_vectors(queries), n_values=_total_vector_values()
        )
        n_blocks = math.ceil(valid_queries.metrics["n_values"] / values_per_block)
        n_tiers = self.shards.agg(zeroifnull(F.max("tier") + 1)).first()[0]
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        top_k = empty_dataframe(spark, f"{_PAIR_SCHEMA}, rank int")
        for tiers in _plan_waves(n_tiers, max(_MAX_TASKS_PER_WAVE // n_blocks, 1)):
            kth_scores = top_k.where(col("rank") == k).select("query_id", "score")
            bounded_queries = valid_queries.frame.join(
                kth_scores.toDF("vec_id", "to_beat"), "vec_id", "left"
            )
            candidates = self._search_tiers(
                bounded_queries, tiers, n_blocks, k, target_recall
            )
            ranked = candidates.union(top_k.drop("rank")).withColumn("rank", rank)
            with eager_shuffle_cleanup(spark), without_partition_coalescing(spark):
                top_k = materialize(ranked.where(col("rank") <= k))
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, target_recall: float = 0.9) -> float:
        """Return the recall@k of ``search`` on ``queries``, or 1 if they have no neighbours."""
        exact = self.search(queries, k, 1.0)
        approximate = self.search(queries, k, target_recall)
        n_missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti").count()
        return 1 - n_missed / max(exact.count(), 1)

    def save(self, path: str) -> None:
        """Write the index to a new directory, one file per shard so readers buffer only one."""
        self.shards.write.option("maxRecordsPerFile", 1).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load an index written by ``save``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def _search_tiers(
        self,
        queries: DataFrame,
        tiers: range,
        n_blocks: int,
        k: int,
        target_recall: float,
    ) -> DataFrame:
        def search_block(shards: pa.Table, block: pa.Table) -> pa.Table:
            results = []
            for dimension in shards["dimension"].unique().to_pylist():
                dim_queries = block.filter(block["dimension"].to_numpy() == dimension)
                ids = dim_queries["vec_id"].to_numpy()
                values = _to_matrix(dim_queries, dimension).astype(np.float64)
                min_scores = (
                    dim_queries["to_beat"].fill_null(-math.inf).to_numpy().copy()
                )
                packed = shards.filter(shards["dimension"].to_numpy() == dimension)[
                    "shard"
                ]
                for shard in sorted(
                    map(_deserialize_shard, packed),
                    key=CollisionShard.reach,
                    reverse=True,
                ):
                    threshold = collision_threshold(len(shard.lines), target_recall)
                    matches, _ = shard.search(ids, values, min_scores, k, threshold)
                    results.append(matches._replace(query=ids[matches.query]))
            return pa.table(
                SearchResults.joined(results).best(k)[0],
                ["query_id", "vec_id", "score"],
            )

        def explode_range(indices: range) -> Column:
            return explode(sequence(lit(indices[0]).cast("bigint"), lit(indices[-1])))

        shards = self.shards.where(col("tier").between(tiers[0], tiers[-1]))
        shards = shards.withColumn("block", explode_range(range(n_blocks)))
        blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        blocks = blocks.withColumn("tier", explode_range(tiers))
        cogrouped = shards.groupBy("tier", "block").cogroup(
            blocks.groupBy("tier", "block")
        )
        return cogrouped.applyInArrow(search_block, _PAIR_SCHEMA)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid (vec_id, embedding, dimension) per id, preserving float32 to save space."""
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return (
        vectors.select(col("vec_id").cast("bigint"), embedding)
        .where(isnotnull("vec_id") & forall("embedding", lambda x: F.abs(x) < math.inf))
        .where(exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimension", F.size("embedding"))
    )


def _total_vector_values() -> Column:
    values_per_vector = greatest(array_size("embedding"), lit(_MIN_VALUES_PER_VECTOR))
    return coalesce(F.sum(values_per_vector), lit(1))


def _plan_waves(n_tiers: int, max_wave_size: int) -> Iterator[range]:
    start, size = 0, 1
    while start < n_tiers:
        yield range(start, min(start + size, n_tiers))
        start = start + size
        size = min(size * _WAVE_GROWTH, max_wave_size)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_values: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing whenever they reach ``n_values`` vector components."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += np.maximum(batch["dimension"].to_numpy(), _MIN_VALUES_PER_VECTOR).sum()
        if size >= n_values:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _group_by_dimension_and_norm(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, vectors) per dimension and norm band, from rows sorted by dimension and norm."""
    dimensions = table["dimension"].to_numpy()
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(dimensions)) + 1, len(table)]
    ):
        ids = table["vec_id"][start:stop].to_numpy()
        values = _to_matrix(table[start:stop], dimensions[start])
        log_norms = np.log(l2_norms(values))
        bands = (log_norms - log_norms.max()) // math.log(_MIN_NORM_RATIO)
        yield from (
            (ids[bands == band], values[bands == band]) for band in np.unique(bands)
        )


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
    )


def _serialize_shard(shard: CollisionShard) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **shard._asdict())
    return buffer.getvalue()


def _deserialize_shard(packed: pa.BinaryScalar) -> CollisionShard:
    return CollisionShard(**np.load(io.BytesIO(packed.as_py())))
