"""Exact quartiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
computes value counts first and, if many rows remain, aggregates them into narrow buckets. The
bucket totals identify which buckets contain the target ranks, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from farmgate.functions.text import any_of
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import store

QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Up to this many value counts in total, sorting each group in one task is faster than bucketing.
MAX_COUNTS_WITHOUT_BUCKETING = 500_000

# Buckets are about 0.4% wide, so 12,000 of them cover the full decimal(12,2) price range.
_BUCKETS_PER_LOG_UNIT = 256


@dataclass(frozen=True)
class ValueCounts:
    """A materialized table of the frequency (``copies``) of each value in each group."""

    frame: DataFrame
    keys: list[str]
    value: str
    max_rows: int

    @classmethod
    def of(
        cls, frame: DataFrame, keys: Sequence[str], value: str = "price"
    ) -> ValueCounts:
        """Compute value counts in one pass, excluding rows with a null key or value."""
        groups = frame.dropna(subset=[*keys, value]).groupBy(*keys, value)
        counts = store(groups.agg(count("*").alias("copies")))
        return cls(counts.frame, list(keys), value, counts.n_rows)

    def where(self, condition: Column) -> ValueCounts:
        """Return the counts for the groups or values that match ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def quartiles(self) -> DataFrame:
        """Return ``n``, ``q1``, ``median`` and ``q3`` for each group.

        The quantile for probability p is at position p * (n - 1) of the sorted values, with linear
        interpolation. Decimal values give exact decimal quartiles.
        """

        def interpolate_quantile(share: float) -> Column:
            adjacent_value = when(_is_adjacent_to_quantile(share), col(self.value))
            low = F.min(adjacent_value)
            high = F.max(adjacent_value)
            return low + (high - low) * (_quantile_position(share) % 1).cast(
                "decimal(2,2)"
            )

        if self.max_rows <= MAX_COUNTS_WITHOUT_BUCKETING:
            ranked = _rank_within_groups(self.frame, self.keys, self.value)
        else:
            ranked = self._rank_in_wanted_bands()
        return ranked.groupBy(*self.keys, "n").agg(
            *(
                interpolate_quantile(p).alias(name)
                for name, p in QUARTILE_PROBABILITIES.items()
            )
        )

    def _rank_in_wanted_bands(self) -> DataFrame:
        value = col(self.value).cast("double")
        bucket_keys = [*self.keys, "band"]
        bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        bucketed = self.frame.withColumn("band", bucket)
        target_buckets = (
            bucketed.groupBy(bucket_keys)
            .agg(F.sum("copies").alias("copies"))
            .transform(_rank_within_groups, self.keys, "band")
            .where(
                any_of(map(_is_adjacent_to_quantile, QUARTILE_PROBABILITIES.values()))
            )
            .drop("copies")
        )
        first_rank = col("first_rank") + _preceding_count(bucket_keys, self.value)
        candidates = bucketed.join(broadcast_if_small(target_buckets), bucket_keys)
        return candidates.withColumn("first_rank", first_rank)


def _preceding_count(keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("copies").over(window) - col("copies")


def _rank_within_groups(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    group_size = F.sum("copies").over(Window.partitionBy(*keys))
    return counts.withColumns(
        {"first_rank": _preceding_count(keys, order), "n": group_size}
    )


def _quantile_position(share: float) -> Column:
    # Quartile positions are multiples of 0.25, so they are exact in floating point.
    return (col("n") - 1) * share


def _is_adjacent_to_quantile(share: float) -> Column:
    """Check whether a row's rank range includes the floor or ceiling of the quantile position."""
    offset = _quantile_position(share) - col("first_rank")
    return (offset > -1) & (offset < col("copies"))
