"""Streaming deduplication that keeps the first row per key and handles heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch map-side, then apply ``dropDuplicates`` across the stream.

    Otherwise, Spark would shuffle every duplicate to the task that holds the key's state.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indexes = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indexes["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
