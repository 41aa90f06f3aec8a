"""Parse, round and format amounts in Brazilian reais."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    lower,
    regexp_replace,
    rint,
    translate,
    try_divide,
    when,
)

from farmgate.schemas import MONEY, SACK_UNIT

# Maps price suffixes to units, in order of precedence.
UNIT_SUFFIXES = {"/sc": "saca", "/kg": "kg", "/t": "tonelada"}

MISSING_AMOUNT_PLACEHOLDER = "—"

_PLAIN_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_money(text: Column) -> Column:
    """The amount in text such as ``R$ 1.041,20/sc``; null if it is unreadable or too large.

    Only digits, dots and commas count, so a minus sign is lost. A comma is the decimal mark and
    turns the dots into thousands separators; without a comma the dot is the mark.
    """
    numeric_text = regexp_replace(text, "[^0-9.,]+", "")
    normalized = when(text.contains(","), translate(numeric_text, ",.", ".")).otherwise(
        numeric_text
    )
    return normalized.try_cast(MONEY)


def parse_price(number: Column, text: Column) -> Column:
    """Return the price from ``number``, or from ``text`` if null, rounded HALF_UP to the cent."""
    return when(number.isNotNull(), number.try_cast(MONEY)).otherwise(parse_money(text))


def parse_plain_number(text: Column) -> Column:
    """Parse a numeric string (dot as decimal separator) as a double; return null for other text."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def unit_of(price_text: Column) -> Column:
    """Return the unit of the first ``UNIT_SUFFIXES`` entry found in the text, or ``SACK_UNIT``."""
    lowered = lower(price_text)
    unit_matches = (
        when(lowered.contains(suffix), unit) for suffix, unit in UNIT_SUFFIXES.items()
    )
    return coalesce(*unit_matches, lit(SACK_UNIT))


def money_label(amount: Column) -> Column:
    """Format an amount in Brazilian notation (``R$ 1.234,50``), regardless of system locale."""
    formatted = translate(
        format_number(amount.try_cast("decimal(18,2)"), 2), ",.", ".,"
    )
    return coalesce(concat(lit("R$ "), formatted), lit(MISSING_AMOUNT_PLACEHOLDER))


def to_cents(amount: Column) -> Column:
    """Convert a price to integer cents. A twelve-digit price fits within double precision."""
    return rint(amount.cast("double") * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to a decimal amount, rounding fractional cents HALF_UP."""
    return (cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast("decimal(18,2)")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded HALF_UP to two decimals, or null if the divisor is zero.

    ``avg``, and ``/`` on a high-precision decimal, keep a scale of only six, which can shift the
    rounded result by a cent. Casting the dividend to precision 24 leaves enough scale to avoid this.
    """
    return try_divide(dividend.cast("decimal(24,2)"), divisor).cast("decimal(18,2)")


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change to two decimal places, or null if ``old`` is null or zero."""
    return rounded_quotient((new - old) * 100, old)
