"""Cross-document line deduplication backed by an incrementally updated index.

Exact tables record which documents contain each line and its document count. Sharded cuckoo
filters store the currently common lines in a few bytes each. Deduplication probes the filters
first and verifies only their few hits against the exact counts.

A line is inserted into its filter when its count reaches the threshold and deleted when it drops
below, so only keys present in a filter are ever deleted. A full filter is rebuilt from the counts,
and the index is resharded once the lines per shard have doubled, which bounds shard size. The index
never modifies texts: after a deletion, deduplication gives exactly the same result as if the
deleted documents had never been inserted.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from farmgate.llm.corpus import select_id_and_text
from farmgate.llm.cuckoo import CuckooFilter, may_contain
from farmgate.llm.words import ASCII_WHITESPACE
from farmgate.scaling.joins import broadcast_if_small, with_broadcast_hint
from farmgate.scaling.scratch import materialize, store

# Lines are keyed by a 128-bit hash: the high half selects the shard, the low half is the filter key.
_LINE_KEY = ["high", "low"]
_TABLES = ("references", "counts", "filters")
_FILTER_ARROW_SCHEMA = pa.schema({"shard": pa.int64(), "slots": pa.list_(pa.int16())})
_FILTER_SCHEMA = "shard bigint, slots array<smallint>"
_BROADCAST_MAX_SLOTS = 16_000_000
_LINES_PER_SHARD = 30_000


class LineRule(NamedTuple):
    """Thresholds for treating a line as common.

    A common line has at least ``min_chars`` code points and appears in at least ``min_documents``
    documents. Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    """

    min_chars: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index; ``insert`` and ``delete`` return a new snapshot.

    ``references`` is (high, low, doc_id), ``counts`` is (high, low, n_documents, keeper), and
    ``filters`` is (shard, slots). ``keeper`` is the largest doc_id containing the line, and that
    document retains it. An update writes the affected lines' counts and the filters; ``save``
    compacts the updates into plain tables.

    Rows that share a doc_id count as one document. A row with a null doc_id is not counted and is
    never a ``keeper``. A null text is treated as one empty line, and lines and texts are compared
    without truncation. Duplicate rows get identical results. Other columns are ignored, and empty
    input produces empty output.
    """

    rule: LineRule
    n_shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, rule: LineRule = LineRule()) -> LineIndex:
        """Index ``docs`` (doc_id, text), deriving the shard count from the common line count."""
        references = materialize(_build_references(docs, rule))
        counts = store(
            _count_documents_per_line(references), n_common=count_if(_is_common(rule))
        )
        return cls._sharded(rule, references, counts.frame, counts.metrics["n_common"])

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents idempotently. To replace a document, delete it first."""
        incoming_refs = store(_build_references(docs, self.rule))
        existing_refs = self.references.join(
            with_broadcast_hint(incoming_refs), [*_LINE_KEY, "doc_id"], "left_semi"
        )
        new_refs = materialize(
            incoming_refs.frame.join(existing_refs, [*_LINE_KEY, "doc_id"], "left_anti")
        )
        count_deltas = store(_count_documents_per_line(new_refs))
        old_counts = materialize(
            self.counts.join(with_broadcast_hint(count_deltas), _LINE_KEY, "left_semi")
        )
        new_counts = (
            old_counts.unionByName(count_deltas.frame)
            .groupBy(*_LINE_KEY)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.max("keeper").alias("keeper"),
            )
        )
        return self._changed(
            self.references.unionByName(new_refs), old_counts, new_counts
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``. Unknown ids are ignored."""
        deleted_ids = broadcast_if_small(
            doc_ids.select(col("doc_id").cast("bigint")).distinct()
        )
        deleted_refs = self.references.join(deleted_ids, "doc_id", "left_semi")
        affected_keys = broadcast_if_small(deleted_refs.select(*_LINE_KEY).distinct())
        references = self.references.join(deleted_ids, "doc_id", "left_anti")
        old_counts = materialize(
            self.counts.join(affected_keys, _LINE_KEY, "left_semi")
        )
        new_counts = _count_documents_per_line(
            references.join(affected_keys, _LINE_KEY, "left_semi")
        )
        return self._changed(references, old_counts, new_counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop each common line from ``docs`` (doc_id, text), except in its ``keeper`` document.

        Returns doc_id, the original ``n_lines``, ``n_dropped`` and the remaining lines as ``text``.
        """
        texts = select_id_and_text(docs).withColumn(
            "row", struct("doc_id", xxhash64("text"))
        )
        lines_to_drop = (
            self._common(_extract_long_lines(texts, self.rule, "row"))
            .where(~col("row.doc_id").eqNullSafe(col("keeper")))
            .groupBy("row")
            .agg(collect_set("line").alias("dropped"))
        )
        dropped_indexes = coalesce("dropped", array())
        retained_indexes = array_except(
            sequence(lit(0), size("lines") - 1), dropped_indexes
        )
        return (
            texts.join(broadcast_if_small(lines_to_drop), "row", "left")
            .withColumn("lines", split("text", "\n"))
            .select(
                "doc_id",
                size("lines").cast("bigint").alias("n_lines"),
                size(dropped_indexes).cast("bigint").alias("n_dropped"),
                array_join(
                    transform(retained_indexes, lambda i: col("lines")[i]), "\n"
                ).alias("text"),
            )
        )

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. Settings are written last as a completion marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = {**self.rule._asdict(), "n_shards": self.n_shards}
        settings_df = self.counts.sparkSession.createDataFrame(
            pa.Table.from_pylist([settings])
        )
        settings_df.write.parquet(f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load a snapshot written by ``save``."""
        *rule_values, n_shards = spark.read.parquet(f"{folder}/settings").first()
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(LineRule(*rule_values), n_shards, *tables)

    @classmethod
    def _sharded(
        cls, rule: LineRule, references: DataFrame, counts: DataFrame, n_common: int
    ) -> LineIndex:
        n_shards = max(math.ceil(n_common / _LINES_PER_SHARD), 1)
        filters = materialize(
            _build_filters(counts.withColumn("shard", _shard_id(n_shards)), rule)
        )
        return cls(rule, n_shards, references, counts, filters)

    def _common(self, lines: DataFrame) -> DataFrame:
        """Return the common lines in ``lines``, joined with their ``keeper``.

        Filters too large to broadcast are probed once per distinct line, so a line that appears
        in every document does not cause shard skew.
        """
        (n_slots,) = self.filters.agg(zeroifnull(F.sum(size("slots")))).first()
        filters = self.filters
        counts = self.counts.where(_is_common(self.rule))
        in_shard = _shard_id(self.n_shards) == col("shard")
        is_hit = in_shard & may_contain(col("slots"), col("low"))
        if n_slots <= _BROADCAST_MAX_SLOTS:
            hits = lines.join(broadcast(filters), is_hit, "left_semi")
            return hits.join(broadcast_if_small(counts), _LINE_KEY)
        lines = materialize(lines)
        hits = (
            lines.select(_LINE_KEY)
            .distinct()
            .join(filters.hint("merge"), is_hit, "left_semi")
        )
        return lines.join(
            broadcast_if_small(counts.join(hits, _LINE_KEY, "left_semi")), _LINE_KEY
        )

    def _changed(
        self, references: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> LineIndex:
        """Return a snapshot with ``old_counts`` replaced by ``new_counts`` and filters updated."""
        new_counts = materialize(new_counts)
        is_common = _is_common(self.rule)
        stale_keys = broadcast_if_small(old_counts.select(*_LINE_KEY))
        counts = self.counts.join(stale_keys, _LINE_KEY, "left_anti").unionByName(
            new_counts
        )
        threshold_crossings = (
            old_counts.where(is_common)
            .withColumn("change", lit(-1))
            .unionByName(new_counts.where(is_common).withColumn("change", lit(1)))
            .groupBy(_shard_id(self.n_shards).alias("shard"), *_LINE_KEY)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        updated = store(
            threshold_crossings.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_filter, _FILTER_SCHEMA),
            n_full=count_if(isnull("slots")),
        )
        filters = updated.frame.where(isnotnull("slots"))
        if updated.metrics["n_full"]:
            n_common = counts.where(is_common).count()
            if n_common > 2 * _LINES_PER_SHARD * self.n_shards:
                return self._sharded(self.rule, references, counts, n_common)
            full_shards = broadcast_if_small(
                updated.frame.where(isnull("slots")).select("shard")
            )
            rebuild_counts = counts.withColumn("shard", _shard_id(self.n_shards)).join(
                full_shards, "shard"
            )
            filters = filters.unionByName(
                materialize(_build_filters(rebuild_counts, self.rule))
            )
        return replace(self, references=references, counts=counts, filters=filters)


def _extract_long_lines(texts: DataFrame, rule: LineRule, id_col: str) -> DataFrame:
    """Return (``id_col``, line, high, low) for lines of at least ``rule.min_chars`` code points."""
    lowercased = translate("key", string.ascii_uppercase, string.ascii_lowercase)
    return (
        texts.select(id_col, posexplode(split("text", "\n")).alias("line", "key"))
        .withColumn("key", btrim("key", lit(ASCII_WHITESPACE)))
        .where(length("key") >= rule.min_chars)
        .withColumn("key", lowercased)
        .select(
            id_col,
            "line",
            *(xxhash64(lit(key_col), "key").alias(key_col) for key_col in _LINE_KEY),
        )
    )


def _build_references(docs: DataFrame, rule: LineRule) -> DataFrame:
    docs_with_id = select_id_and_text(docs).where(isnotnull("doc_id"))
    return (
        _extract_long_lines(docs_with_id, rule, "doc_id")
        .select(*_LINE_KEY, "doc_id")
        .distinct()
    )


def _count_documents_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy(*_LINE_KEY).agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))


def _is_common(rule: LineRule) -> Column:
    return col("n_documents") >= rule.min_documents


def _build_filters(counts: DataFrame, rule: LineRule) -> DataFrame:
    def build_shard_filter(lines: pa.Table) -> pa.Table:
        slots = CuckooFilter.holding(lines["low"].to_pylist()).slots
        return pa.table([lines["shard"][:1], [slots]], schema=_FILTER_ARROW_SCHEMA)

    common_lines = counts.where(_is_common(rule)).select("shard", "low")
    return common_lines.groupBy("shard").applyInArrow(
        build_shard_filter, _FILTER_SCHEMA
    )


def _update_filter(shard: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletions and insertions to a shard's filter. Return null slots if it needs a rebuild."""
    slots = stored["slots"][0].as_py() if len(stored) else None
    if slots:
        cuckoo_filter = CuckooFilter(slots)
        changes = zip(crossings["change"].to_pylist(), crossings["low"].to_pylist())
        for change, key in sorted(changes):
            if change < 0:
                cuckoo_filter.delete(key)
            elif not cuckoo_filter.insert(key):
                slots = None
                break
    return pa.table([[shard[0].as_py()], [slots]], schema=_FILTER_ARROW_SCHEMA)
