"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) stored as an array column.

Each key is stored as a 15-bit fingerprint in one of two four-slot buckets. Either bucket can be
derived from the other and the fingerprint, so entries can be relocated and deleted. A lookup reads
eight slots, has no false negatives, and has a false positive rate of about 1 in 4,000.

Filters are updated in Python, one shard at a time, and queried in Spark.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftright, size

_BUCKET_SLOTS = 4
_N_FINGERPRINTS = (1 << 15) - 1
_HASH_MULTIPLIER = 0x5BD1E995
_MAX_EVICTIONS = 500
_EMPTY_SLOT = 0


def may_contain(slots: Column, key: Column) -> Column:
    """Return whether the filter stored in ``slots`` may contain the 64-bit ``key``."""
    mask = (size(slots) / _BUCKET_SLOTS).cast("bigint") - 1
    fingerprint = pmod(shiftright(key, 32), lit(_N_FINGERPRINTS)) + 1

    def is_in_bucket(bucket: Column) -> Column:
        first_slot = (bucket.bitwiseAND(mask) * _BUCKET_SLOTS).cast("int")
        return fingerprint.isin(
            *(get(slots, first_slot + i) for i in range(_BUCKET_SLOTS))
        )

    return is_in_bucket(key) | is_in_bucket(
        key.bitwiseXOR(fingerprint * _HASH_MULTIPLIER)
    )


class CuckooFilter:
    """A mutable cuckoo filter backed by ``slots``, whose length is a power of two."""

    def __init__(self, slots: list[int]) -> None:
        self.slots = slots
        self._mask = len(slots) // _BUCKET_SLOTS - 1

    @classmethod
    def holding(cls, keys: Sequence[int]) -> CuckooFilter:
        """Build a filter from ``keys`` with a load factor of at most 0.5."""
        n_slots = max(1 << (2 * len(keys)).bit_length(), _BUCKET_SLOTS)
        while not all(
            map((new_filter := cls([_EMPTY_SLOT] * n_slots)).insert, sorted(keys))
        ):
            n_slots *= 2
        return new_filter

    def insert(self, key: int) -> bool:
        """Insert a key. False means the filter is full, has lost an entry and must be rebuilt."""
        fingerprint, bucket = self._locate(key)
        if self._replace(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
            return True
        randrange = random.Random(key).randrange
        for _ in range(_MAX_EVICTIONS):
            slot = bucket * _BUCKET_SLOTS + randrange(_BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
                return True
        return False

    def delete(self, key: int) -> None:
        """Delete a key. Deleting one that was never inserted may remove another key's entry."""
        fingerprint, bucket = self._locate(key)
        if not self._replace(bucket, fingerprint, fingerprint, _EMPTY_SLOT):
            raise KeyError(key)

    def _locate(self, key: int) -> tuple[int, int]:
        return (key >> 32) % _N_FINGERPRINTS + 1, key & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one ``old`` with ``new`` in either candidate bucket; return False if not found."""
        for first_slot in (
            b * _BUCKET_SLOTS for b in (bucket, self._other(bucket, fingerprint))
        ):
            if old in self.slots[first_slot : first_slot + _BUCKET_SLOTS]:
                self.slots[self.slots.index(old, first_slot)] = new
                return True
        return False
