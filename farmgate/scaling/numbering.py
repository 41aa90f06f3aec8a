"""Row numbering and surrogate id generation without shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import materialize
from farmgate.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 8


def add_row_numbers(
    frame: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number`` over a window.

    Range partitioning splits large groups across partitions that are sorted in parallel. The
    window runs only over the per-partition row counts, to compute each partition's offset. Group
    keys must not be null, and ``order_by`` must have no ties.
    """
    sort_keys = [*group_by, *order_by]
    partitioned = materialize(
        frame.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_by, "_slice"]
    cumulative_window = Window.partitionBy(*group_by).orderBy("_slice")
    rows_before = F.sum("size").over(cumulative_window) - col("size")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(count("*").alias("size"), F.min("_tick").alias("first_tick"))
        .select(*partition_keys, (rows_before + 1 - col("first_tick")).alias("_shift"))
    )
    return partitioned.join(broadcast_if_small(offsets), partition_keys).select(
        *frame.columns, (col("_tick") + col("_shift")).alias(output_col)
    )


def assign_ids(
    frame: DataFrame, keys: Sequence[str], existing: DataFrame | int
) -> DataFrame:
    """Add a surrogate ``id`` to rows with distinct ``keys``.

    New ids start above ``existing``, which is either a table or its maximum id. Rows are bucketed
    by key hash, and the buckets generate interleaved id sequences. The ids are unique by
    construction, nearly dense, and deterministic across task retries and repeated loads.
    """
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(frame.sparkSession)
    max_id = (
        existing
        if isinstance(existing, int)
        else existing.agg(zeroifnull(F.max("id"))).scalar()
    )
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint") - 1
    )
    return (
        frame.withColumn("_lane", pmod(xxhash64(*keys), lit(n_buckets)))
        .withColumn("_offset", row_index * n_buckets + col("_lane") + 1)
        .select((max_id + col("_offset")).alias("id"), *frame.columns)
    )
