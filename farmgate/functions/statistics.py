"""Price means and standard deviations computed from exact sums.

Exact sums make results independent of partitioning. They can also be added and subtracted,
which allows cumulative and rolling statistics to be maintained incrementally.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

from farmgate.functions.money import from_cents, rounded_quotient, to_cents
from farmgate.schemas import MONEY


def exact_mean(price: Column | str) -> Column:
    """Aggregate prices into a decimal mean with scale 18, so equal means compare as equal."""
    return try_divide(F.sum(price), count(price))


def mean(price: Column | str) -> Column:
    """Aggregate prices into an unrounded mean, as a double."""
    return try_divide(F.sum(price).cast("double"), count(price))


def rounded_mean(price: Column | str) -> Column:
    """Aggregate prices into a mean rounded HALF_UP to the cent."""
    return rounded_quotient(F.sum(price), count(price)).cast(MONEY)


class Moments(NamedTuple):
    """The count, sum and sum of squares of prices in cents, with derived statistics."""

    n: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, price: Column, weight: Column | None = None) -> Moments:
        """Aggregate non-null prices, counting each row ``weight`` times (once by default)."""
        cents = to_cents(price).cast("decimal(12,0)")
        if weight is None:
            return cls(count(price), F.sum(cents), F.sum(cents * cents))
        return cls(F.sum(weight), F.sum(cents * weight), F.sum(cents * cents * weight))

    @classmethod
    def from_columns(cls) -> Moments:
        """Build moments from the columns produced by ``as_columns``."""
        return cls(*(col(name) for name in cls._fields))

    def as_columns(self) -> list[Column]:
        """Return the moments as columns aliased ``n``, ``total`` and ``squares``."""
        return [value.alias(name) for name, value in self._asdict().items()]

    @property
    def mean(self) -> Column:
        """The unrounded mean in reais."""
        return self._mean_cents / 100

    @property
    def stddev(self) -> Column:
        """The unrounded sample standard deviation in reais; null for a single price."""
        return self._stddev_cents / 100

    @property
    def rounded_mean(self) -> Column:
        """The mean, rounded HALF_UP to the cent."""
        return rounded_quotient(self.total / 100, self.n).cast(MONEY)

    @property
    def rounded_stddev(self) -> Column:
        """The sample standard deviation, rounded HALF_UP to the cent."""
        return from_cents(self._stddev_cents).cast(MONEY)

    def nearest_cent(self, z_score: float) -> Column:
        """Return ``mean + z_score * stddev`` rounded to whole cents. ``z_score`` may be negative."""
        return rint(self._mean_cents + z_score * self._stddev_cents).cast(
            "decimal(18,0)"
        )

    def last_within(self, z_score: float, bound_cents: Column) -> Column:
        """Return the inclusive price limit for ``z_score``, given the bound from ``nearest_cent``.

        Floating point cannot tell a price on the bound from one just outside it. For z-score k,
        x is outside if (n - 1)(nx - total)² > k²n(n squares - total²). This is evaluated in
        exact integer arithmetic, falling back to floating point if it overflows 38 digits.
        """
        n = self.n
        sign = 1 if z_score > 0 else -1
        k = Fraction(str(z_score))
        offset = try_multiply(bound_cents, n) - self.total
        distance = reduce(try_multiply, (offset, offset, n - 1, lit(k.denominator**2)))
        threshold = reduce(try_multiply, (self._exact_scatter, n, lit(k.numerator**2)))
        is_outside_approx = (
            F.abs(bound_cents - self._mean_cents) > abs(z_score) * self._stddev_cents
        )
        is_outside = (signum(offset) == sign) & coalesce(
            distance > threshold, is_outside_approx
        )
        return from_cents(when(is_outside, bound_cents - sign).otherwise(bound_cents))

    @property
    def _exact_scatter(self) -> Column:
        return try_multiply(self.squares, self.n) - try_multiply(self.total, self.total)

    @property
    def _mean_cents(self) -> Column:
        return try_divide(self.total.cast("double"), self.n)

    @property
    def _stddev_cents(self) -> Column:
        # Subtract as integers to avoid catastrophic cancellation, unless they overflow 38 digits.
        n, total, squares = self
        approx_scatter = squares.cast("double") * n - F.pow(total, 2)
        scatter = coalesce(
            self._exact_scatter.cast("double"), greatest(approx_scatter, lit(0.0))
        )
        return sqrt(try_divide(scatter, n.cast("double") * (n - 1)))
