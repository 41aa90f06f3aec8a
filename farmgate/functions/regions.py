"""Parse and normalize region names in ``PLACE - ST`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    regexp_replace,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

from farmgate.functions.text import ACCENTED, UNACCENTED, strip

SEPARATOR = " - "


def _after_last_separator(region: Column) -> Column:
    return substring_index(region, SEPARATOR, -1)


def place_of(region: Column) -> Column:
    """Extract the trimmed place name: the text before the last separator, or all of it if absent."""
    length = F.length(region) - F.length(_after_last_separator(region)) - len(SEPARATOR)
    return strip(
        when(region.contains(SEPARATOR), left(region, length)).otherwise(region)
    )


def state_of(region: Column) -> Column:
    """Extract the two-character state code after the last separator, or null with no separator."""
    state_code = substring(strip(_after_last_separator(region)), 1, 2)
    return when(region.contains(SEPARATOR), state_code)


def fold(region: Column) -> Column:
    """Normalize a region by uppercasing it and removing accents and non-alphanumeric characters."""
    return regexp_replace(
        translate(upper(region), ACCENTED, UNACCENTED), "[^A-Z0-9]", ""
    )
