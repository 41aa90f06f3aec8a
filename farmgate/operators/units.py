"""Normalize prices to a common unit and suggest corrections for the remaining outliers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline_outer,
    least,
    lit,
    log,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from farmgate.operators.distributions import product_price_counts
from farmgate.scaling.joins import broadcast_if_small
from farmgate.schemas import MONEY, SACK_UNIT

# The size of a 60 kg sack expressed in each unit.
UNITS_PER_SACK = {
    "saca": Decimal("1"),
    "kg": Decimal("60"),
    "tonelada": Decimal("0.06"),
}

# Multipliers that correct a decimal separator misplaced by one or two digits.
_DECIMAL_SHIFT_FACTORS = (
    Decimal("0.01"),
    Decimal("0.1"),
    Decimal("10"),
    Decimal("100"),
)


def _sack_price(price: Column, unit: Column) -> Column:
    normalized_unit = coalesce(nullif(lower(trim(unit)), lit("")), lit(SACK_UNIT))
    factors = (
        when(normalized_unit == name, factor) for name, factor in UNITS_PER_SACK.items()
    )
    return price * coalesce(*factors)


def convert_to_sacks(quotes: DataFrame) -> DataFrame:
    """Convert quotes to prices per sack, rounded to the nearest cent.

    A missing unit defaults to sacks. An unknown unit produces a null price.
    """
    price = _sack_price(col("price"), col("unit")).try_cast(MONEY)
    return quotes.withColumns({"price": price, "unit": lit(SACK_UNIT)})


def unconvertible_units(quotes: DataFrame) -> DataFrame:
    """Return (unit, n_quotes) for each unit that ``convert_to_sacks`` does not support."""
    unconvertible = quotes.where(_sack_price(lit(1), col("unit")).isNull())
    return unconvertible.groupBy("unit").agg(count("*").alias("n_quotes"))


def suggest_corrections(
    quotes: DataFrame, threshold: float = 3, tolerance: float = 1.4
) -> DataFrame:
    """Return anomalous quotes with the likely ``cause`` and a suggested price and unit.

    A quote is anomalous if it is not positive, has an unknown unit, or differs from its product's
    median per sack by more than a factor of ``threshold``. Candidate corrections cover a wrong
    sign, a misplaced decimal separator and a wrong unit. The candidate closest to the median is
    suggested if it is within a factor of ``tolerance``. Otherwise all three columns are null.
    """
    quartiles = product_price_counts(convert_to_sacks(quotes)).quartiles()
    medians = quartiles.select(
        "product", col("median").cast("double").alias("typical_price")
    )

    def log_distance(price: Column, unit: Column) -> Column:
        return F.abs(log(_sack_price(price, unit) / col("typical_price")))

    def try_correction(cause: str, price: Column, unit: Column) -> Column:
        correction = struct(
            log_distance(price, unit).alias("distance"),
            lit(cause).alias("cause"),
            price.try_cast(MONEY).alias("suggested_price"),
            unit.alias("suggested_unit"),
        )
        return when(correction["distance"] <= math.log(tolerance), correction)

    price, unit = col("price"), col("unit")
    best = least(
        try_correction("sign", -price, unit),
        *(
            try_correction("decimal_mark", price * shift, unit)
            for shift in _DECIMAL_SHIFT_FACTORS
        ),
        *(try_correction("unit", price, lit(name)) for name in UNITS_PER_SACK),
    )
    return (
        quotes.join(broadcast_if_small(medians), "product", "left")
        .where(coalesce(log_distance(price, unit) > math.log(threshold), lit(True)))
        .select(
            *quotes.columns, "typical_price", inline_outer(array_compact(array(best)))
        )
        .drop("distance")
    )
