"""Compare snapshots with each other and with the price history."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from farmgate.functions.dates import month_start, year_month
from farmgate.operators.cleaning import RECORD_ORDER, dedupe_quotes, normalize_records
from farmgate.operators.constraints import (
    fill_quote_defaults,
    trim_texts,
    within_limits,
)
from farmgate.scaling.joins import broadcast_if_small, prefiltered_anti_join
from farmgate.scaling.numbering import assign_ids
from farmgate.scaling.scratch import store
from farmgate.schemas import NATURAL_KEY, QUOTE_FIELDS
from farmgate.sources.history import QuoteStore


def _latest_snapshot_name(lines: DataFrame) -> Column:
    return lines.agg(F.max("snapshot_name")).scalar()


def latest_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of the latest snapshot, as determined by ``snapshot_name``."""
    return lines.where(col("snapshot_name") == _latest_snapshot_name(lines))


def latest_batch(lines: DataFrame) -> DataFrame:
    """Trim the latest snapshot's text fields and keep the lines within the warehouse limits."""
    return within_limits(trim_texts(latest_snapshot_lines(lines)))


def _drop_incomplete_rows(batch: DataFrame) -> DataFrame:
    return batch.dropna(subset=["product", "price"])


def select_new_quotes(
    batch: DataFrame, history: QuoteStore, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the quotes that are not yet in the history, with new ids assigned.

    The batch is deduplicated by natural key, keeping the first row. Only the months present in
    the batch are read from the history.
    """
    deduped = dedupe_quotes(
        _drop_incomplete_rows(batch).select(*QUOTE_FIELDS, *order_by), order_by
    )
    months = collect_set(year_month(col("ref_date")))
    staged = store(deduped.select(*QUOTE_FIELDS), months=to_json(months))
    existing = history.read_months(json.loads(staged.metrics["months"]))
    new_quotes = fill_quote_defaults(
        prefiltered_anti_join(staged, existing, NATURAL_KEY)
    )
    return assign_ids(new_quotes, NATURAL_KEY, history.highest_id())


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between the last two snapshots.

    Only the first line per key in each snapshot is compared. Aggregating both snapshots together
    takes a single shuffle and makes the key comparison null-safe.
    """
    name = col("snapshot_name")
    new_name = _latest_snapshot_name(lines)
    old_name = _latest_snapshot_name(lines.where(name < new_name))
    line = struct("line_id", "unit", "collected_at")
    versions = (
        lines.where(name >= coalesce(old_name, new_name))
        .withColumn("is_new", name == new_name)
        .groupBy(*NATURAL_KEY)
        .agg(
            F.min(when(~col("is_new"), line)).alias("old"),
            F.min(when(col("is_new"), line)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.dropFields("line_id") != new.dropFields("line_id"), "changed")
    )
    return versions.select(
        *NATURAL_KEY,
        change_type.alias("change_type"),
        old["unit"].alias("old_unit"),
        new["unit"].alias("new_unit"),
        old["collected_at"].alias("old_collected_at"),
        new["collected_at"].alias("new_collected_at"),
    ).where(col("change_type").isNotNull())


def reconcile(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Count distinct keys per product and month: snapshot only, history only and in both."""

    def select_keys(quotes: DataFrame, from_batch: bool) -> DataFrame:
        return quotes.select(*NATURAL_KEY, lit(from_batch).alias("from_batch"))

    in_snapshot = col("in_snapshot")
    in_history = col("in_history")
    return (
        select_keys(_drop_incomplete_rows(batch), True)
        .unionByName(select_keys(history, False))
        .groupBy(*NATURAL_KEY)
        .agg(
            bool_or("from_batch").alias("in_snapshot"),
            bool_or(~col("from_batch")).alias("in_history"),
        )
        .groupBy("product", month_start("ref_date").alias("month"))
        .agg(
            count_if(in_snapshot & in_history).alias("n_both"),
            count_if(~in_history).alias("n_only_snapshot"),
            count_if(~in_snapshot).alias("n_only_history"),
        )
    )


def trace_to_raw(quotes: DataFrame, records: DataFrame) -> DataFrame:
    """Return each quote's lineage: raw record and file counts, and the first record's raw values.

    Records are matched on their normalized natural key. They are aggregated by key and file, then
    by key, so duplicates cannot fan out the join.
    """
    raw_fields = struct(
        *RECORD_ORDER, "raw_region", "date_text", "price_number", "price_text"
    )
    normalized = normalize_records(
        records.withColumn("raw_region", col("region")).withColumn(
            "written", raw_fields
        ),
        "written",
    )
    join_key = struct(*NATURAL_KEY).alias("key")
    lineage = (
        normalized.groupBy(join_key, "file_name")
        .agg(count("*").alias("n"), F.min("written").alias("written"))
        .groupBy("key")
        .agg(F.sum("n"), count("*"), F.min("written"))
        .toDF("key", "n_records", "n_files", "written")
    )
    return (
        quotes.select("id", join_key)
        .join(broadcast_if_small(lineage), "key", "left")
        .select("id", "key.*", "n_records", "n_files", "written.*")
        .fillna(0, ["n_records", "n_files"])
    )
