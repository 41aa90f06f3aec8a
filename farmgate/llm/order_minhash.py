"""Order MinHash text sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence index, so repeated shingles stay distinct. A sketch
selects the few shingles with the smallest hashes and lists them in text order. Two sketches match
only if the texts contain those shingles in the same order. This approximates edit similarity,
whereas standard MinHash ignores order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, greatest
from pyspark.sql.pandas.types import from_arrow_type

from farmgate.llm.alignment import edit_distance_within
from farmgate.llm.words import (
    Words,
    odd_multipliers,
    splitmix64,
    chunk_by_bytes,
    window_hashes,
)

_HASHES_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "buckets": _HASHES_TYPE,
        "signature": pa.binary(),
    }
)
_MAX_CELLS = 1 << 20
_SIGNATURE_BITS_PER_WORD = 3
# Floating-point tolerance, so that a ratio exactly at the threshold still passes.
EPSILON = 1e-9


class OrderMinHash(NamedTuple):
    """Parameters for near-duplicate matching and LSH candidate generation.

    Two texts are near duplicates if and only if the edit similarity of their lowercased words is at
    least ``threshold``. Similarity is 1 - (word edit distance / word count of the longer text).

    Each of the ``n_buckets`` bucket keys is a sketch of ``sketch_length`` shingles. Texts are
    padded at both ends, so short texts also produce several shingles. With the defaults and
    randomly placed edits, a pair shares a bucket with probability above 99.9% at similarity 0.9,
    and about 90% at 0.8. A pair that differs in every fifth word shares no shingles and is missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_length: int = 2
    n_buckets: int = 64

    def sketch(self, text: Column) -> Column:
        """Compute the words' 128-bit ``digest``, count (``size``), ``buckets`` and ``signature``.

        The signature has a few bits per word, and each occurrence-labelled word flips one bit.
        """

        def sketch_batch(texts: pa.Array) -> pa.Array:
            permutations = odd_multipliers(self.n_buckets, seed=3).astype(np.uint32)
            position_multipliers = odd_multipliers(
                self.n_buckets * self.sketch_length, seed=4
            )
            rows = []
            padding = np.zeros(self.shingle_words - 1, np.uint64)
            for words in _word_hashes(texts):
                padded = np.concatenate(
                    [padding, words if len(words) else [np.uint64(0)], padding]
                )
                shingles = _labelled(window_hashes(padded, self.shingle_words))
                sampled = shingles[
                    self._smallest_in_order(shingles, permutations)
                ].ravel()
                buckets = (
                    (sampled * position_multipliers)
                    .reshape(self.n_buckets, -1)
                    .sum(axis=1)
                )
                digest = xxhash.xxh3_128_digest(words.tobytes())
                rows.append(
                    (
                        digest,
                        len(words),
                        buckets.view(np.int64),
                        _compute_signature(words),
                    )
                )
            return pa.array(rows, _SKETCH_TYPE)

        return arrow_udf(sketch_batch, from_arrow_type(_SKETCH_TYPE))(text)

    def may_be_near(self, sketch: Column, other: Column) -> Column:
        """Prefilter a candidate pair by ``size`` and ``signature``, with no false negatives.

        A substitution flips at most two bits. An insertion flips one bit and changes the size.
        """

        def compare_batch(signatures: pa.Array, other_signatures: pa.Array) -> pa.Array:
            distances = map(
                _hamming_distance, signatures.to_pylist(), other_signatures.to_pylist()
            )
            return pa.array(distances, pa.int64())

        n_flipped = arrow_udf(compare_batch, "bigint")(
            sketch["signature"], other["signature"]
        )
        max_edits = floor(
            (1 - self.threshold + EPSILON) * greatest(sketch["size"], other["size"])
        )
        size_diff = F.abs(sketch["size"] - other["size"])
        return (size_diff <= max_edits) & (n_flipped + size_diff <= 2 * max_edits)

    def are_near_copies(self, text: Column, other: Column) -> Column:
        """Check exactly whether two full texts are near duplicates, using banded alignment."""

        def verify_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.aligns, _word_hashes(texts), _word_hashes(other_texts)),
                pa.bool_(),
            )

        return arrow_udf(verify_batch, "boolean")(text, other)

    def aligns(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Check whether two sequences of word hashes meet the edit similarity threshold."""
        max_edits = int(
            (1 - self.threshold + EPSILON) * max(len(words), len(other_words))
        )
        return edit_distance_within(words, other_words, max_edits) is not None

    def _smallest_in_order(
        self, shingles: np.ndarray, permutations: np.ndarray
    ) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked shingles under each permutation."""
        positions = np.zeros((len(permutations), self.sketch_length), np.int64)
        chunk_size = max(_MAX_CELLS // len(shingles), 1)
        for start in range(0, len(permutations), chunk_size):
            ranks = permutations[start : start + chunk_size, None] * shingles.astype(
                np.uint32
            )
            for slot in range(min(self.sketch_length, len(shingles))):
                min_positions = positions[start : start + chunk_size, slot] = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        return np.sort(positions, axis=1)


def word_sequence(text: Column) -> Column:
    """Return the hashes of a text's words, in text order."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [words.view(np.int64) for words in _word_hashes(texts)], _HASHES_TYPE
        )

    return arrow_udf(hash_batch, from_arrow_type(_HASHES_TYPE))(text)


def labelled_words(text: Column) -> Column:
    """Return a text's word hashes, made unique by labelling each with its occurrence index.

    Two texts with edit similarity s share at least a fraction s of the longer text's hashes.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        bags = map(_labelled_bag, _word_hashes(texts))
        return pa.array([bag.view(np.int64) for bag in bags], _HASHES_TYPE)

    return arrow_udf(label_batch, from_arrow_type(_HASHES_TYPE))(text)


def _labelled_bag(hashes: np.ndarray) -> np.ndarray:
    """Sort the hashes and increment each by its zero-based occurrence index."""
    sorted_hashes = np.sort(hashes)
    return sorted_hashes + (
        np.arange(len(sorted_hashes)) - sorted_hashes.searchsorted(sorted_hashes)
    ).view(np.uint64)


def _labelled(hashes: np.ndarray) -> np.ndarray:
    """Return occurrence-labelled hashes in text order, rehashed to decorrelate repeats."""
    labelled = hashes.copy()
    bag = _labelled_bag(hashes)
    if (np.diff(bag) == 1).any():
        labelled[np.argsort(hashes, kind="stable")] = bag
    return splitmix64(labelled)


def _compute_signature(words: np.ndarray) -> bytes:
    n_bits = 1 << (_SIGNATURE_BITS_PER_WORD * len(words) + 32).bit_length()
    bit_indices = (splitmix64(_labelled_bag(words)) % n_bits).view(np.int64)
    return np.packbits(
        np.bincount(bit_indices, minlength=n_bits).astype(np.uint8) & 1
    ).tobytes()


def _hamming_distance(signature: bytes, other: bytes) -> int:
    """Count the differing bits after XOR-folding the longer signature onto the shorter.

    Signature lengths are powers of two, so the shorter length always divides the longer.
    """
    combined = signature + other
    chunk_size = min(len(signature), len(other))
    difference = 0
    for start in range(0, len(combined), chunk_size):
        difference ^= int.from_bytes(combined[start : start + chunk_size])
    return difference.bit_count()


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in chunk_by_bytes(texts):
        words = Words(pc.utf8_lower(texts[chunk]))
        yield from (
            words.hashes[start:stop] for start, stop in pairwise(words.bounds.tolist())
        )
