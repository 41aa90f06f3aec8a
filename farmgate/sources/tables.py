"""File-based tables with atomic, versioned writes.

``mode("overwrite")`` deletes the old files before the new ones exist, and ``mode("append")``
exposes partial output if a commit fails. To avoid both, each write gets its own directory::

    quotes/00000001/replace_/
    quotes/00000002/append_20250701_030509/

Spark marks a committed write with ``_SUCCESS``. A table consists of its latest committed replace
plus all later committed appends. Files are never modified or deleted, so readers never see partial
writes and a table can be overwritten by a query on itself. A single writer is assumed. Write
directories are not Spark partitions, so a plain read of the table root cannot mix versions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from threading import Lock
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, max_by, regexp_extract, struct, url_decode
from pyspark.sql.types import StructType

from farmgate import filesystem
from farmgate.session import batched_listing, without_partition_coalescing
from farmgate.sources.catalog import Catalog, Partitions

SUCCESS_MARKER = "_SUCCESS"

# These options let strings, decimals and microsecond timestamps round-trip losslessly.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "lineSep": "\n"}}
_WRITE_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "encoding": "UTF-8"},
    "csv": {
        **_READ_OPTIONS["csv"],
        **_TIMESTAMP_OPTIONS,
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_WRITE_DIR_PATTERN = r"(\d{8})/(append|replace)_([^/]*)"
_LISTING_LOCK = Lock()


class Source(Protocol):
    """A readable data source that may not exist."""

    def exists(self) -> bool:
        """Return whether the source exists, even if it is empty."""

    def read(self) -> DataFrame:
        """Read the current rows."""


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a schema. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return rows.select(target_schema.names).to(target_schema)


class _Write(NamedTuple):
    number: int
    mode: str
    label: str
    path: str


@dataclass(frozen=True)
class Table:
    """A table that supports atomic append and replace operations.

    A write may carry a label, such as its source snapshot or micro-batch. Jobs use labels
    to detect what an earlier attempt has already committed.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    _seen: dict[int, _Write] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._complete_writes())

    def labels(self) -> set[str]:
        """Return the labels of all committed writes, including superseded ones."""
        return {write.label for write in self._complete_writes() if write.label}

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        return self._scan(self.current_folders())

    def read_with_labels(self) -> DataFrame:
        """Read the current rows, adding the ``label`` of the write each row came from."""
        # Decode twice: the label is URL-encoded in the directory name and again in the file URI.
        label = url_decode(url_decode(_extract_write_metadata(3)))
        return self._scan(self.current_folders(), label=label)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows written under a label, even if they have since been superseded."""
        return self._scan(self.labelled_folders(label))

    def labelled_folders(self, label: str) -> list[str]:
        """Return the write directories containing the rows for a label."""
        return _active_write_paths(
            [write for write in self._complete_writes() if write.label == label]
        )

    def current_folders(self) -> list[str]:
        """Return the write directories that make up the current table version."""
        return _active_write_paths(self._complete_writes())

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows and return the number written."""
        return self._write(rows, "append", label)

    def append_once(self, rows: DataFrame, label: str) -> int:
        """Append idempotently, skipping the write if this label is already committed."""
        return 0 if label in self.labels() else self.append(rows, label)

    def replace(self, rows: DataFrame, label: str = "") -> int:
        """Overwrite the table and return the row count."""
        return self._write(rows, "replace", label)

    def compact(self) -> int:
        """Compact the table into one write of evenly sized files and return the row count."""
        return self.replace(self.read().hint("rebalance"))

    def publish(self, view: str) -> None:
        """Register a Parquet table as a catalog view that is refreshed after every write."""
        if self.file_format != "parquet" or set(self.partition_by) - {
            *self._derived_partitions()
        }:
            raise ValueError(
                "only a table whose Parquet files hold all columns can be published"
            )
        self._catalog().publish(view, self.current_folders())

    def _catalog(self) -> Catalog:
        return Catalog(
            self.spark, self.path, self.schema, self.partition_by, self._partitions
        )

    def _complete_writes(self) -> list[_Write]:
        self._look_for_writes()
        return sorted(self._seen.values())

    def _look_for_writes(self) -> int:
        """Discover newly committed writes and return the next unused version number.

        Versions are contiguous and commits are permanent, so the table is fully listed only
        once. Later calls probe only the versions after the last known write.
        """

        def cache_commits(pattern: str) -> None:
            for path in filesystem.matches(
                self.spark, self.path, f"{pattern}/*/{SUCCESS_MARKER}"
            ):
                if match := re.fullmatch(
                    _WRITE_DIR_PATTERN, "/".join(path.split("/")[-3:-1])
                ):
                    version, label = int(match[1]), unquote(match[3])
                    self._seen[version] = _Write(
                        version, match[2], label, f"{self.path}/{match[0]}"
                    )

        with _LISTING_LOCK:
            if not self._seen:
                cache_commits("[0-9]*")
            next_version = max(self._seen, default=0) + 1
            while filesystem.exists(self.spark, f"{self.path}/{next_version:08d}"):
                cache_commits(f"{next_version:08d}")
                next_version += 1
        return next_version

    def _derived_partitions(self) -> dict[str, Column]:
        """Return integer partition columns derived from data columns and hidden from readers."""
        return {}

    def _partitions(self, write_path: str) -> Partitions:
        return {write_path: ()}

    def _row_order(self) -> Sequence[Column | str]:
        return self.sort_by

    def _write_options(self) -> dict[str, str]:
        return _WRITE_OPTIONS.get(self.file_format, {})

    def _load(self, folders: list[str]) -> DataFrame:
        # Each write is a separate root path, which partition discovery would reject as conflicting.
        options = {
            **_READ_OPTIONS.get(self.file_format, {}),
            "ignoreInvalidPartitionPaths": "true",
        }
        options["recursiveFileLookup"] = bool(self._derived_partitions())
        with batched_listing(self.spark):
            return self.spark.read.load(
                folders, self.file_format, self.schema, **options
            )

    def _scan(self, folders: list[str], **extra_cols: Column) -> DataFrame:
        schema = StructType.fromDDL(
            ", ".join([self.schema, *(f"{name} string" for name in extra_cols)])
        )
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self._load(folders).select(
            *(extra_cols.get(n, col(n)).alias(n) for n in schema.names)
        )

    def _write(self, rows: DataFrame, mode: str, label: str) -> int:
        folder = (
            f"{self.path}/{self._look_for_writes():08d}/{mode}_{quote(label, safe='')}"
        )
        n_rows = self._save(rows, folder, mode)["n_rows"]
        self._catalog().refresh(self.current_folders)
        return n_rows

    def _save(self, rows: DataFrame, folder: str, mode: str, *metrics: Column) -> dict:
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by:
            # Use one task per output partition; adaptive query execution splits skewed ones.
            rows = rows.withColumns(self._derived_partitions())
            rows = rows.hint("rebalance", *self.partition_by)
        observation = Observation()
        rows = rows.observe(observation, count("*").alias("n_rows"), *metrics)
        if sort_keys := self._row_order():
            rows = _sort_within_partitions(rows, [*self.partition_by, *sort_keys])
        writer = rows.write.options(**self._write_options())
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        with (
            without_partition_coalescing(rows.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            writer.partitionBy(*self.partition_by).save(folder, self.file_format)
        return observation.get


def _sort_within_partitions(
    rows: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions, precomputing expressions to avoid evaluating them per comparison."""
    names = [
        key if isinstance(key, str) else f"_order{i}" for i, key in enumerate(sort_keys)
    ]
    temp_cols = {
        name: key for name, key in zip(names, sort_keys) if not isinstance(key, str)
    }
    if not temp_cols:
        return rows.sortWithinPartitions(*names)
    return rows.withColumns(temp_cols).sortWithinPartitions(*names).drop(*temp_cols)


def _extract_write_metadata(group: int) -> Column:
    """Extract the write version (group 1), mode (2) or label (3) from a row's file path."""
    return regexp_extract("_metadata.file_path", f".*/{_WRITE_DIR_PATTERN}/", group)


def _active_write_paths(writes: list[_Write]) -> list[str]:
    replace_indexes = [
        index for index, write in enumerate(writes) if write.mode == "replace"
    ]
    return [write.path for write in writes[max(replace_indexes, default=0) :]]


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, updated by writing only changed rows."""

    key: Sequence[str] = ()
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Return the most recently written row for each key."""
        folders = self.current_folders()
        if len(folders) <= 1:
            return self._scan(folders)
        versions_df = self._scan(folders, write=_extract_write_metadata(1))
        columns = [name for name in versions_df.columns if name != "write"]
        values = struct(*(name for name in columns if name not in self.key))
        latest_df = versions_df.groupBy(*self.key).agg(
            max_by(values, "write").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*").select(columns)

    def upsert(self, rows: DataFrame, label: str = "") -> int:
        """Upsert rows and return the number written. Input keys must be unique."""
        if len(self.current_folders()) >= self.compact_after:
            self.compact()
        return self.append(rows, label)


@dataclass(frozen=True)
class PlainFiles:
    """A read-only ``Source`` for an externally managed Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        """Return whether the path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the Parquet data with the declared schema."""
        return self.spark.read.schema(self.schema).parquet(self.path)
