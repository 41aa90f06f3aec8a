"""Elias-Fano encoding of non-decreasing integers (Elias, 1974; Fano, 1971).

The encoding uses near-minimal space and supports random access. For n values up to u, the low
log2(u / n) bits of each are stored verbatim. The high part h of the i-th value is stored by setting
bit h + i of a bit vector, which takes under three bits per value. A lookup selects the i-th set
bit, starting from the sampled position of every 256th set bit.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

_SAMPLE_INTERVAL = 256
# Value count, low bits per value, and size of the high bit vector in bytes.
_HEADER_FORMAT = "<IBI"


class EliasFano(NamedTuple):
    """An encoded sequence of up to a billion unsigned 64-bit values."""

    n_values: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-decreasing values."""
        values, n = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        low_width = max((int(values[-1]) // n).bit_length() - 1, 0) if n else 0
        low_bits = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1
        bit_positions = (values >> low_width).astype(np.int64) + np.arange(n)
        high_bits = np.zeros(bit_positions[-1] + 1 if n else 0, bool)
        high_bits[bit_positions] = True
        samples = bit_positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(n, low_width, _pack_bits(low_bits), _pack_bits(high_bits), samples)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indexes ``[start, stop)``, decoding only that range."""
        if not 0 <= start <= stop <= self.n_values:
            raise IndexError(f"{start}:{stop} is outside the {self.n_values} values")
        if start == stop:
            return np.empty(0, np.uint64)
        sample_index, offset = divmod(start, _SAMPLE_INTERVAL)
        next_samples = self.samples[(stop - 1) // _SAMPLE_INTERVAL + 1 :]
        start_bit = int(self.samples[sample_index])
        end_bit = int(next_samples[0]) if len(next_samples) else 8 * len(self.highs)
        bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.highs, start_bit, end_bit)
        )
        highs = (
            bit_positions[offset : offset + stop - start] - np.arange(start, stop)
        ).astype(np.uint64)
        low_bits = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        )
        place_values = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return (
            highs << self.low_width | low_bits.reshape(stop - start, -1) @ place_values
        )

    def write(self, file: BinaryIO) -> None:
        """Append the header, the low bits, the high bits and the select samples to a file."""
        file.write(
            struct.pack(_HEADER_FORMAT, self.n_values, self.low_width, len(self.highs))
        )
        for part in (self.lows, self.highs, self.samples):
            file.write(part.tobytes())

    @classmethod
    def read(cls, file: BinaryIO) -> EliasFano:
        """Read a sequence serialized by ``write``."""
        n, low_width, n_high_bytes = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows = np.frombuffer(file.read(-(-n * low_width // 8)), np.uint8)
        highs = np.frombuffer(file.read(n_high_bytes), np.uint8)
        samples = np.frombuffer(file.read(4 * -(-n // _SAMPLE_INTERVAL)), "<u4")
        return cls(n, low_width, lows, highs, samples)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(bool), bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 : start % 8 + stop - start]
