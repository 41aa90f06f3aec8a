"""Fuzzy matching of region spelling variants that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from farmgate.functions.regions import fold
from farmgate.operators.filters import filter_with_region
from farmgate.scaling.graph import connected_components
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import materialize
from farmgate.session import get_shuffle_partitions

# Shorter names produce too many false matches at an edit distance of one.
MIN_NORMALIZED_LENGTH = 6

_LONG_NAME_THRESHOLD = 64


def spelling_groups(quotes: DataFrame) -> DataFrame:
    """Return each region with its canonical (most quoted) spelling and the size of its group.

    Two regions match if their normalized names end in the same two characters (the state) and
    are at most one edit apart. Groups are the connected components of these matches.
    """
    normalized = fold(col("region"))
    regions = materialize(
        filter_with_region(quotes)
        .groupBy("region")
        .agg(count("*").alias("n_quotes"))
        .withColumn(
            "node", when(length(normalized) >= MIN_NORMALIZED_LENGTH, normalized)
        )
    )
    names = regions.select(col("node").alias("form")).dropna()
    # Prefix regions too short to match so their group key cannot collide with a normalized name.
    group_key = coalesce("component", "node", concat(lit("="), "region"))
    members = materialize(
        regions.join(
            connected_components(find_single_edit_edges(names)), "node", "left"
        ).select("region", "n_quotes", group_key.alias("group"))
    )
    groups = members.groupBy("group").agg(
        F.min(struct(-col("n_quotes"), "region"))["region"].alias("canonical_region"),
        count("*").alias("group_size"),
    )
    return members.join(broadcast_if_small(groups), "group").drop("group")


def find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges (a, b) connecting normalized names that share a suffix and are one edit apart.

    Each name is expanded into patterns with one wildcard, substituted or inserted at each position.
    Names share a pattern if and only if they are one edit apart, which avoids pairwise comparison:
    each name is linked to the first name for its pattern in sort order. A pattern matches at most
    37 names, one per letter or digit and one with no character at the wildcard position.
    """
    name = col("form")
    pos = col("cut")
    skip = col("skip")
    pattern = concat(
        right(name, lit(2)), left(name, pos), lit("?"), substr(name, pos + skip + 1)
    )
    # Hash long patterns, or free text in the region field would be shuffled once per character.
    key = when(
        length(name) - skip > _LONG_NAME_THRESHOLD, sha2(pattern, 256)
    ).otherwise(pattern)
    # The input is small but explodes into many patterns, so AQE must not coalesce its partitions.
    n_partitions = get_shuffle_partitions(names.sparkSession)
    return (
        names.repartition(n_partitions, "form")
        .distinct()
        .withColumn("skip", explode(lit([0, 1])))
        .withColumn("cut", explode(sequence(lit(0), length(name) - skip)))
        .select(F.min(name).over(Window.partitionBy(key)).alias("a"), name.alias("b"))
        .where(col("a") != col("b"))
    )
