"""Joins against large tables: size-aware broadcasts and null-safe anti-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from farmgate.scaling.bloom import apply_bloom_filter
from farmgate.scaling.scratch import MaterializedResult, store

# Parquet compresses repetitive rows heavily, so limit both the row count and the size in bytes.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 16 * 1024 * 1024
# Hashes are fixed-width, so this limit corresponds to 32 MB.
BROADCAST_MAX_HASHES = 4_000_000


def is_small(result: MaterializedResult) -> bool:
    """Return whether a materialized result is small enough to broadcast."""
    return result.n_rows <= BROADCAST_MAX_ROWS and result.n_bytes <= BROADCAST_MAX_BYTES


def with_broadcast_hint(result: MaterializedResult) -> DataFrame:
    """Return the result's DataFrame, with a broadcast hint if it is within the size limits."""
    return broadcast(result.frame) if is_small(result) else result.frame


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows.

    Spark estimates an aggregate's size from its input and would shuffle the large side before the
    actual size is known, so the aggregate is materialized and measured first. A small result is
    broadcast. A large one enters the shuffle join as a plain scan, the plan shape that lets
    adaptive query execution split skewed partitions.
    """
    return with_broadcast_hint(store(frame))


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``other``, using null-safe equality.

    Struct comparison is already null-safe. The leading hash column only speeds up sorting.
    """
    join_key = {"_hash": xxhash64(*keys), "_key": struct(*keys)}
    other_keys = (
        _align_key_types(other, rows, keys)
        .withColumns(join_key)
        .select(*join_key)
        .distinct()
    )
    return (
        rows.withColumns(join_key)
        .join(other_keys, list(join_key), "left_anti")
        .drop(*join_key)
    )


def range_pruned_anti_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], along: str
) -> DataFrame:
    """Anti-join a batch against a potentially much larger table.

    The table scan is pruned to the batch's range of the key column ``along``, plus nulls.
    """
    # Collect the bounds as strings because Python dates do not cover Spark's full date range.
    materialized = store(
        batch, low=F.min(along).cast("string"), high=F.max(along).cast("string")
    )
    key_type = batch.schema[along].dataType
    low, high = (
        lit(materialized.metrics[bound]).cast(key_type) for bound in ("low", "high")
    )
    in_range = col(along).between(low, high) | col(along).isNull()
    return prefiltered_anti_join(materialized, table.where(in_range), keys)


def prefiltered_anti_join(
    batch: MaterializedResult, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized batch against a table, shuffling only table rows that may match."""
    candidates = prefilter_by_keys(
        _align_key_types(table, batch.frame, keys), batch, keys
    )
    return anti_join(batch.frame, candidates, keys)


def prefilter_by_keys(
    table: DataFrame, batch: MaterializedResult, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose keys are in ``batch``, plus some false positives.

    Key types must match. The scan is filtered by the batch's key hashes if there are few enough
    to broadcast, and by a Bloom filter otherwise.
    """
    key_hash = xxhash64(*keys)
    if batch.n_rows > BROADCAST_MAX_HASHES:
        return apply_bloom_filter(table, batch, key_hash)
    batch_hashes = broadcast(batch.frame.select(key_hash.alias("_wanted")))
    return table.join(batch_hashes, key_hash == col("_wanted"), "left_semi")


def _align_key_types(
    frame: DataFrame, model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the keys, cast to their types in ``model`` so that equal values have equal hashes."""
    return frame.select(*(col(key).cast(model.schema[key].dataType) for key in keys))
