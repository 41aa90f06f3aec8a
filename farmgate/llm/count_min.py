"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Each corpus block builds a sparse sketch that stores only nonzero counters. A fixed-width sketch
would saturate, and one that grows with the corpus would not fit in a single task. Sketches are
therefore tree-aggregated: each level sums ``fan`` of them and splits the sum into ``fan`` ranges.
No node holds more than a single block did, and each level shuffles ``fan`` rows per block. Each
top-level node has the final counters for one range, and sends one bit per counter back down the tree.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from farmgate.llm.words import odd_multipliers, splitmix64

# Schemas for the counters from ``source`` in the range beginning at ``start``, and their response.
PART_SCHEMA = "source bigint, start bigint, n_counters bigint, counters binary"
_RESPONSE_SCHEMA = "source bigint, start bigint, n_counters bigint, bits binary"

# With these settings, about 1 in 70 keys that occur only once is overestimated.
DEPTH = 2
_CELLS_PER_KEY = 8


class SparseCounters(NamedTuple):
    """A sketch's nonzero ``cells`` in ascending order, with counters that saturate at two."""

    cells: np.ndarray
    is_two: np.ndarray

    @classmethod
    def summed(cls, cells: np.ndarray, is_two: np.ndarray) -> SparseCounters:
        """Sum increments by cell, adding two where ``is_two`` is set and one otherwise."""
        increments = np.sort(cells << 1 | is_two)
        last_idx = np.flatnonzero(np.diff(increments >> 1, append=-1))
        is_repeated = np.diff(last_idx, prepend=-1) > 1
        return cls(
            increments[last_idx] >> 1, is_repeated | (increments[last_idx] % 2 == 1)
        )

    def parts(self, source: int, span: int) -> pa.Table:
        """Serialize the counters as ``PART_SCHEMA`` rows, one per range of ``span`` cells."""
        first_idx = np.flatnonzero(np.diff(self.cells // span, prepend=-1))
        chunks = np.split(self.cells << 1 | self.is_two, first_idx)[1:]
        return pa.table(
            {
                "source": np.full(len(first_idx), source),
                "start": self.cells[first_idx] // span * span,
                "n_counters": np.diff(first_idx, append=len(self.cells)),
                "counters": pa.array(map(_delta_encode, chunks), pa.binary()),
            }
        )

    def after(self, responses: pa.Table) -> SparseCounters:
        """Return corpus-wide counters for these cells, given the responses to their ``parts``."""
        flags = [
            np.unpackbits(
                np.frombuffer(response["bits"], np.uint8), count=response["n_counters"]
            )
            for response in responses.sort_by("start").to_pylist()
        ]
        return SparseCounters(self.cells, np.concatenate(flags or [[]]).astype(bool))


class CountMin(NamedTuple):
    """Sketch dimensions: a merge tree of ``n_levels`` with ``top_span`` cells per top-level node."""

    fan: int
    n_levels: int
    top_span: int

    @classmethod
    def sized(cls, n_keys: int, n_blocks: int, max_fan_in: int) -> CountMin:
        """Size a sketch for approximately ``n_keys`` keys across ``n_blocks`` blocks."""
        n_levels = max(math.ceil(math.log(n_blocks, max_fan_in)), 1)
        fan_in = next(n for n in range(1, max_fan_in + 2) if n**n_levels >= n_blocks)
        return cls(
            fan_in, n_levels, DEPTH * (_CELLS_PER_KEY * n_keys // fan_in**n_levels + 1)
        )

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to one cell per sketch row, returning flat row-major indices."""
        width = self._span(0) // DEPTH
        columns = splitmix64(
            keys + odd_multipliers(DEPTH, seed=2)[:, None]
        ) % np.uint64(width)
        return columns.view(np.int64) + width * np.arange(DEPTH)[:, None]

    def block_parts(self, block: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a block's sketch from its keys and their counts, as ``PART_SCHEMA`` rows."""
        counters = SparseCounters.summed(
            self.cells(keys).ravel(), np.tile(counts > 1, DEPTH)
        )
        return counters.parts(block, self._span(1))

    def answers(self, parts: DataFrame, level: int = 1) -> DataFrame:
        """Merge all sources' parts and return, per source, which of its counters reach two."""

        def merge(group_key: tuple, node_parts: pa.Table) -> pa.Table:
            return _merge_sketches(_decode_sketches(node_parts)).parts(
                group_key[0].as_py(), self._span(level + 1)
            )

        def build_top_responses(node_parts: pa.Table) -> pa.Table:
            sketches = _decode_sketches(node_parts)
            return _build_responses(node_parts, sketches, _merge_sketches(sketches))

        def propagate_responses(node_parts: pa.Table, responses: pa.Table) -> pa.Table:
            sketches = _decode_sketches(node_parts)
            return _build_responses(
                node_parts, sketches, _merge_sketches(sketches).after(responses)
            )

        nodes = parts.withColumn("node", floor(col("source") / self.fan))
        if level == self.n_levels:
            return nodes.groupBy("node", "start").applyInArrow(
                build_top_responses, _RESPONSE_SCHEMA
            )
        parent_responses = self.answers(
            nodes.groupBy("node", "start").applyInArrow(merge, PART_SCHEMA), level + 1
        )
        parent_responses = parent_responses.withColumn(
            "range", col("start") - col("start") % self._span(level)
        )
        cogrouped = nodes.groupBy("node", "start").cogroup(
            parent_responses.groupBy("source", "range")
        )
        return cogrouped.applyInArrow(propagate_responses, _RESPONSE_SCHEMA)

    def may_repeat(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Flag a block's keys whose estimated count is at least two, with no false negatives."""
        cells = self.cells(keys)
        merged = SparseCounters.summed(cells.ravel(), False).after(responses)
        saturated_cells = np.append(merged.cells[merged.is_two], self._span(0))
        return (saturated_cells[saturated_cells.searchsorted(cells)] == cells).all(
            axis=0
        )

    def _span(self, level: int) -> int:
        return self.top_span * self.fan ** (self.n_levels - level)


def _delta_encode(entries: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress the entries to just over one byte each."""
    byte_planes = (
        np.diff(entries, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decode_sketches(parts: pa.Table) -> list[SparseCounters]:
    sketches = []
    for part in parts.to_pylist():
        byte_planes = pa.decompress(part["counters"], 8 * part["n_counters"], "zstd")
        entries = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view("<i8")
            .cumsum()
        )
        sketches.append(SparseCounters(entries >> 1, entries % 2 == 1))
    return sketches


def _merge_sketches(sketches: list[SparseCounters]) -> SparseCounters:
    return SparseCounters.summed(*map(np.concatenate, zip(*sketches)))


def _build_responses(
    parts: pa.Table, sketches: list[SparseCounters], merged: SparseCounters
) -> pa.Table:
    masks = (
        merged.is_two[merged.cells.searchsorted(sketch.cells)] for sketch in sketches
    )
    bits = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return parts.select(["source", "start", "n_counters"]).append_column("bits", bits)
