"""Column expressions for string trimming, matching and name normalization."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    replace,
    substring,
    translate,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Portuguese accented uppercase letters and their ASCII equivalents.
ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
UNACCENTED = "AAAAEEIOOOUUC"

# Maps mojibake (UTF-8 decoded as Latin-1) to the intended letter in uppercase.
MOJIBAKE_REPLACEMENTS = {"Ã£": "Ã", "Ã©": "É", "Ã§": "Ç"}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace. Plain ``trim`` would leave tabs and non-breaking spaces."""
    # Fast path: most values start and end with visible ASCII and can skip the expensive trim.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def blank_to_null(text: Column) -> Column:
    """Trim text and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def unaccented(text: Column) -> Column:
    """Lowercase text and remove Portuguese accents for keyword matching."""
    return translate(lower(text), ACCENTED.lower(), UNACCENTED.lower())


def product_name(text: Column) -> Column:
    """Normalize a product name by trimming and lowercasing it."""
    return lower(blank_to_null(text))


def region_name(text: Column) -> Column:
    """Normalize a region name by trimming it, uppercasing it and repairing mojibake."""
    name = upper(blank_to_null(text))
    for mojibake, replacement in MOJIBAKE_REPLACEMENTS.items():
        name = replace(name, lit(mojibake), lit(replacement))
    return name
