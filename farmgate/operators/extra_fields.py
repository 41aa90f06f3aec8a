"""Read and profile raw record fields that are not in the schema, such as a note or a volume.

They are stored with each quote as a JSON object string in the ``extra`` column. This format needs
no predeclared field names, distinguishes names that differ only in case, and reads the same from
CSV and Parquet. ``extra`` is null for records without extra fields.

Plain numbers of up to 38 digits are preserved exactly. Other numbers become the nearest double,
or the string ``Infinity`` on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    lit,
    lower,
    parse_json,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    when,
)

# Variant schema prefixes that map directly to a JSON type. All others are numeric.
_JSON_TYPES = ("STRING", "BOOLEAN", "ARRAY", "OBJECT")


def extra_field(name: str, data_type: str) -> Column:
    """Extract an extra field as a typed column; null if it is missing or cannot be cast."""
    return try_element_at(_fields(), lit(name)).try_cast(data_type).alias(name)


def explode_extra_fields(quotes: DataFrame) -> DataFrame:
    """Explode to one row per quote and extra field; a quote without any keeps one row, with nulls.

    Replaces ``extra`` with ``field_name``, the JSON ``value_type``, and the value: ``text_value``
    for strings and ``json_value`` for all other types.
    """
    value = col("_value")
    type_name = substring_index(schema_of_variant(value), "<", 1)
    value_type = when(type_name.isin(*_JSON_TYPES), lower(type_name)).when(
        type_name.isNotNull(), "number"
    )
    value_cols = {
        "value_type": value_type,
        "text_value": when(type_name == "STRING", value.cast("string")),
        "json_value": when(type_name != "STRING", to_json(value)),
    }
    fields = quotes.select("*", explode_outer(_fields()).alias("field_name", "_value"))
    return fields.withColumns(value_cols).drop("extra", "_value")


def profile_extra_fields(quotes: DataFrame) -> DataFrame:
    """Compute quote and product counts and the collection time range per field name and type.

    This reveals schema drift, such as a publisher adding a field or changing its type.
    """
    fields = explode_extra_fields(quotes.where(isnotnull("extra")))
    return fields.groupBy("field_name", "value_type").agg(
        count("*").alias("n_quotes"),
        count_distinct("product").alias("n_products"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )


def _fields() -> Column:
    return parse_json("extra").cast("map<string, variant>")
