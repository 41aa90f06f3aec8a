"""Tokenize batches of texts into flat arrays for vectorised processing inside Arrow tasks.

A word is a run of any characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ASCII_WHITESPACE = " \t\n\v\f\r"

# Intermediate arrays use about 20 times as much memory as the input text.
_SLICE_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes uint64 values uniformly."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_multipliers(n: int, seed: int) -> np.ndarray:
    """Generate ``n`` pseudo-random odd 64-bit integers, reproducible across machines."""
    return (
        splitmix64(
            (np.arange(1, n + 1, dtype=np.uint64) + (seed << 32)) * _GOLDEN_RATIO
        )
        | 1
    )


def window_hashes(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` words, indexed by its first word."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    sums = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(odd_multipliers(width, seed)):
        sums += word_hashes[offset : offset + n_windows] * multiplier
    return splitmix64(sums)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_by_offsets(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group the segments at ``offsets`` into chunks of about ``size``, never splitting a segment."""
    splits = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(offsets) - 1])
    )


def chunk_by_bytes(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split the rows into consecutive slices of about ``n_bytes`` of text each."""
    return chunk_by_offsets(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), n_bytes
    )


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.offsets = flatten_to_bytes(texts)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return splitmix64(chunks ^ splitmix64(n_remaining.astype(np.uint64)))

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        window_ends = np.zeros(len(self.starts), np.int64)
        window_ends[window_starts] = window_starts + width
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words in windows that occur more than once in the same text."""
        starts = self.window_starts(width)
        text_salts = odd_multipliers(len(self.counts), seed=1)
        keys = (
            window_hashes(self.hashes, width)[starts] ^ text_salts[self.text_of[starts]]
        )
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        return self.covered(
            starts[order[np.concatenate([duplicates, duplicates + 1])]], width
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into one space-separated string per text."""
        word_offsets = np.column_stack([self.starts[mask], self.ends[mask]]).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(word_offsets, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets), buffers
        )
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.per_text(mask)),
            words_and_gaps.take(np.arange(0, len(word_offsets), 2)),
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def count_words(text: Column) -> Column:
    """Count the words in a text column, returning 0 for nulls."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Words(texts[chunk]).counts for chunk in chunk_by_bytes(texts)]
            )
        )

    return arrow_udf(count, "bigint")(text)
