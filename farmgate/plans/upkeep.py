"""Upkeep job: compact small files from repeated appends and report reclaimable storage.

This job never deletes data. A running query may still be reading a superseded write, and only the
lake's owner knows when deletion is safe. Obsolete folders are listed instead, so that they can be
emptied with the storage system's own tools.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from farmgate import filesystem
from farmgate.plans.lake import Lake
from farmgate.sources.curated import curated_csv
from farmgate.sources.snapshots import Snapshots
from farmgate.sources.tables import SUCCESS_MARKER, Table
from farmgate.sources.warehouse import TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 16

_OBSOLETE_FOLDERS_SCHEMA = (
    "dataset string, folder string, reason string, n_bytes bigint"
)


def run_upkeep(
    spark: SparkSession, lake: Lake, max_writes: int = COMPACTION_THRESHOLD
) -> DataFrame:
    """Compact each warehouse table that has more than ``max_writes`` active write folders.

    Returns the result of ``find_obsolete_folders``. Must not run concurrently with other writers.
    An interruption leaves every table consistent, and a second run writes nothing.
    """
    for table in map(Warehouse(spark, lake.warehouse).table, TABLE_NAMES):
        if len(table.current_folders()) > max(max_writes, 1):
            log.info("upkeep: %d rows of %s compacted", table.compact(), table.path)
    return find_obsolete_folders(spark, lake)


def find_obsolete_folders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Find write folders whose ``part-*`` files are not used by any table or complete snapshot.

    Returns the dataset, folder, size and ``reason`` (``superseded`` or ``unfinished``). The folders
    themselves and their ``_`` marker files must be kept, as they record what has been loaded.
    """
    warehouse = Warehouse(spark, lake.warehouse)
    snapshots = Snapshots(spark, lake.processed)
    tables = {name: warehouse.table(name) for name in TABLE_NAMES}
    tables["curated"] = curated_csv(spark, lake.curated)
    rows = []
    for name, table in tables.items():
        for folder, n_bytes in _iter_unreferenced_folders(
            table, table.current_folders()
        ):
            is_complete = filesystem.exists(spark, f"{folder}/{SUCCESS_MARKER}")
            rows.append(
                (name, folder, "superseded" if is_complete else "unfinished", n_bytes)
            )
    for file_format, table in snapshots.formats.items():
        referenced = [
            folder
            for name in snapshots.names()
            for folder in table.labelled_folders(name)
        ]
        for folder, n_bytes in _iter_unreferenced_folders(table, referenced):
            rows.append((f"{file_format} snapshots", folder, "unfinished", n_bytes))
    return spark.createDataFrame(rows, _OBSOLETE_FOLDERS_SCHEMA)


def _iter_unreferenced_folders(
    table: Table, referenced: list[str]
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each unreferenced write folder, skipping those already emptied."""
    spark = table.spark
    partition_glob = "*/" * len(table.partition_by)
    for path in sorted(filesystem.matches(spark, table.path, "[0-9]*/*")):
        folder = "/".join([table.path, *path.split("/")[-2:]])
        if folder not in referenced and filesystem.matches(
            spark, folder, f"{{{partition_glob}part-*,_temp*}}"
        ):
            yield folder, filesystem.size_in_bytes(spark, folder)
