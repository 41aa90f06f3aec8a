"""Remove passages that already appear in an earlier document, using a count-min sketch prefilter.

Most word windows occur once, and grouping them all would shuffle several times the corpus size.
Instead, documents are partitioned into blocks of a few megabytes, and each block builds a sketch of
its window counts. The sketches are merged, and only windows with an estimated count of two or more
are grouped exactly. A count-min sketch never underestimates, so no duplicate is missed.

The texts are shuffled once into a bucketed table, and every pass reads the blocks without another
shuffle. Blocks emit only their distinct windows, so a passage found in every document costs one
entry per block, and the exact grouping processes a bounded number of blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from farmgate.llm.corpus import write_bucketed, select_id_and_text
from farmgate.llm.count_min import PART_SCHEMA, CountMin
from farmgate.llm.words import Words, window_hashes
from farmgate.scaling.scratch import materialize
from farmgate.session import eager_shuffle_cleanup, get_shuffle_partitions

# Typical word length plus one space.
_BYTES_PER_WINDOW = 6
_BLOCKS_PER_TASK = 8
_NULL_ID_SENTINEL = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, block_bytes: int = 4 << 20, fan_in: int = 256
) -> DataFrame:
    """Remove every word in a window of ``width`` words that also occurs under a smaller doc_id.

    Windows are matched against the original input and identified by a 96-bit hash. For each row of
    ``docs`` (doc_id, text), returns doc_id, n_words, n_removed and ``text``, the remaining words
    joined by single spaces. Each task holds ``block_bytes`` of text at a time, merges ``fan_in``
    sketches, and compares a window across ``fan_in**2`` blocks. Neither setting affects the result.

    Null text has no words, a text shorter than a window loses none, and a text larger than a block
    is read in full. Repeats within a text or between rows with the same doc_id are not removed. A
    null doc_id sorts last. Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
    n_blocks = max(math.ceil(n_bytes / block_bytes), get_shuffle_partitions(spark))
    sketch = CountMin.sized(n_bytes // _BYTES_PER_WINDOW, n_blocks, fan_in)

    def build_sketch_parts(block: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, width)
        return sketch.block_parts(
            block["block"][0].as_py(), windows.hashes, windows.n_occurrences
        )

    def find_candidates(block: pa.Table, sketch_results: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, width)
        return windows.entries(
            np.flatnonzero(sketch.may_repeat(windows.hashes, sketch_results))
        )

    def deduplicate_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _BlockWindows(block, width).without(duplicates["window"].to_numpy())

    def cogroup_with_blocks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            blocks.groupBy("block")
            .cogroup(df.groupBy("block"))
            .applyInArrow(func, schema)
        )

    with eager_shuffle_cleanup(spark):
        blocks = _assign_blocks(texts, n_blocks)
        sketch_results = sketch.answers(
            blocks.groupBy("block").applyInArrow(build_sketch_parts, PART_SCHEMA)
        )
        sketch_results = materialize(
            sketch_results.withColumnRenamed("source", "block")
        )
    candidates = cogroup_with_blocks(
        sketch_results,
        find_candidates,
        "hash bigint, check int, doc_id bigint, block bigint, window int",
    )
    output_schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, text string, count bigint"
    )
    deduplicated = cogroup_with_blocks(
        _find_cross_block_duplicates(candidates, n_blocks, fan_in**2),
        deduplicate_block,
        output_schema,
    )
    return deduplicated.withColumn("count", explode(sequence(lit(1), "count"))).drop(
        "count"
    )


def _assign_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Return a bucketed table of (block, doc_id, text, count).

    Identical rows are spread across blocks and collapsed into a count within each block.
    """
    block = pmod(xxhash64("doc_id", "text", spark_partition_id()), lit(n_blocks))
    n_tasks = max(
        n_blocks // _BLOCKS_PER_TASK, get_shuffle_partitions(texts.sparkSession)
    )
    partitioned = texts.withColumn("block", block).repartition(n_tasks, "block")
    return write_bucketed(
        partitioned.groupBy("block", "doc_id", "text").count(), "block", n_tasks
    )


def _find_cross_block_duplicates(
    candidates: DataFrame, n_blocks: int, fan_in: int, group_size: int = 1
) -> DataFrame:
    """Return (block, window) for candidates that occur in another block under a smaller doc_id.

    Each group of ``group_size`` consecutive blocks is already deduplicated, and each level of the
    recursion merges ``fan_in`` such groups.
    """
    merged_size = group_size * fan_in
    window_spec = Window.partitionBy("hash", "check")
    if merged_size < n_blocks:
        window_spec = Window.partitionBy(
            "hash", "check", floor(col("block") / merged_size)
        )
    flagged = candidates.withColumn(
        "lost", col("doc_id") > F.min("doc_id").over(window_spec)
    )
    duplicates = flagged.where("lost").select("block", "window")
    if merged_size >= n_blocks:
        return duplicates
    return duplicates.union(
        _find_cross_block_duplicates(
            flagged.where(~col("lost")), n_blocks, fan_in, merged_size
        )
    )


class _BlockWindows:
    """The distinct windows of a block, indexed in hash order.

    The indices depend only on which documents the block contains, so they are stable across passes.
    """

    def __init__(self, block: pa.Table, width: int) -> None:
        self.block = block
        self.width = width
        self.words = Words(block["text"])
        starts = self.words.window_starts(width)
        hashes = window_hashes(self.words.hashes, width)[starts]
        checks = window_hashes(self.words.hashes, width, seed=1)[starts].astype(
            np.int32
        )
        order = np.argsort(hashes)
        hash_changed = np.diff(hashes[order]) != 0
        check_changed = np.diff(checks[order]) != 0
        if (check_changed & ~hash_changed).any():
            order = np.lexsort((checks, hashes))
            check_changed = np.diff(checks[order]) != 0
        group_starts = np.flatnonzero(
            np.concatenate([[len(order) > 0], hash_changed | check_changed])
        )
        doc_ids = block["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        # One entry per occurrence.
        self.starts = starts[order]
        self.doc_ids = doc_ids[self.words.text_of[self.starts]]
        # One entry per distinct window.
        self.hashes = hashes[order[group_starts]]
        self.checks = checks[order[group_starts]]
        self.n_occurrences = np.diff(group_starts, append=len(order))
        self.first_ids = np.minimum.reduceat(self.doc_ids, group_starts)

    def entries(self, indices: np.ndarray) -> pa.Table:
        """Return the windows at ``indices``, each with its smallest doc_id in this block."""
        return pa.table(
            {
                "hash": self.hashes[indices].view(np.int64),
                "check": self.checks[indices],
                "doc_id": self.first_ids[indices],
                "block": pa.repeat(self.block["block"][0], len(indices)),
                "window": indices.astype(np.int32),
            }
        )

    def without(self, cross_block_duplicates: np.ndarray) -> pa.Table:
        """Return the texts with duplicate windows removed.

        A window is a duplicate if an earlier document in this block contains it, or if its index
        is in ``cross_block_duplicates``.
        """
        seen_in_other_block = np.zeros(len(self.hashes), bool)
        seen_in_other_block[cross_block_duplicates] = True
        seen_in_block = self.doc_ids > np.repeat(self.first_ids, self.n_occurrences)
        is_duplicate = seen_in_block | np.repeat(
            seen_in_other_block, self.n_occurrences
        )
        is_removed = self.words.covered(self.starts[is_duplicate], self.width)
        return pa.table(
            {
                "doc_id": self.block["doc_id"],
                "n_words": self.words.counts,
                "n_removed": self.words.per_text(is_removed),
                "text": self.words.joined(~is_removed),
                "count": self.block["count"],
            }
        )
