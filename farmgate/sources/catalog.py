"""Spark catalog views for tables stored as one directory per write.

Each view is backed by an external table in which every write's directories are registered as
partitions. The view selects the active range of writes, so publishing a write takes a constant
number of statements regardless of table history, and no data files are listed or opened.
The view is updated last and atomically, and running queries keep the range they started with.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farmgate import filesystem

# Maps each data directory of a write to its partition column values.
Partitions = Mapping[str, Sequence[int]]

_VIEW_NAMES_PATH = "_views"
_LAST_WRITE_PROPERTY = "farmgate.last_write"


@dataclass(frozen=True)
class Catalog:
    """Manages the catalog views of the Parquet table at ``path``.

    A table with ``partition_columns`` gets a second view, ``<name>_partitioned``, which also
    exposes those columns so that SQL queries can prune partitions before listing files.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_columns: Sequence[str]
    partitions_of: Callable[[str], Partitions]

    def publish(self, name: str, write_dirs: Sequence[str]) -> None:
        """Publish the write directories as a view and record its name for later writers."""
        if not re.fullmatch(r"[A-Za-z]\w*(\.\w+)*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain view name")
        name = name if "." in name else f"{self.spark.catalog.currentDatabase()}.{name}"
        self._show(name, write_dirs)
        filesystem.ensure_directory(
            self.spark, f"{self.path}/{_VIEW_NAMES_PATH}/{name}"
        )

    def refresh(self, get_write_dirs: Callable[[], Sequence[str]]) -> None:
        """Refresh all published views, registering any writes that were missed."""
        for name in filesystem.list_directory(
            self.spark, f"{self.path}/{_VIEW_NAMES_PATH}"
        ):
            self._show(name, get_write_dirs())

    def _show(self, name: str, write_dirs: Sequence[str]) -> None:
        table = self._external_table(name)
        writes = [self._relative(path) for path in write_dirs]
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        last_registered = properties.get(_LAST_WRITE_PROPERTY)
        if pending := writes[
            writes.index(last_registered) + 1 if last_registered in writes else 0 :
        ]:
            if clauses := [
                clause for write in pending for clause in self._partitions(write)
            ]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}"
                )
            property_sql = (
                f"'{_LAST_WRITE_PROPERTY}' = {_sql_string_literal(writes[-1])}"
            )
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({property_sql})")
        first, last = (writes[0], writes[-1]) if writes else ("", "")
        from_clause = f"FROM {table} WHERE write_name BETWEEN {_sql_string_literal(first)} AND {_sql_string_literal(last)}"
        columns = StructType.fromDDL(self.schema).names
        self._point(name, f"SELECT {', '.join(columns)} {from_clause}")
        if self.partition_columns:
            select_list = ", ".join([*columns, *self.partition_columns])
            self._point(f"{name}_partitioned", f"SELECT {select_list} {from_clause}")

    def _external_table(self, name: str) -> str:
        """Create the backing external table if needed and return its name.

        Each data lake gets its own table, so a view can be repointed from one lake to another.
        """
        root = filesystem.absolute_path(self.spark, self.path)
        table = f"{name}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        keys = ", ".join(
            ["write_name string", *(f"{key} int" for key in self.partition_columns)]
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({self.schema}) USING parquet
                PARTITIONED BY ({keys}) LOCATION {_sql_string_literal(root)}"""
        )
        return table

    def _partitions(self, write: str) -> list[str]:
        root = filesystem.absolute_path(self.spark, self.path)
        clauses = []
        for partition_dir, values in self.partitions_of(f"{self.path}/{write}").items():
            keys = {
                "write_name": _sql_string_literal(write),
                **dict(zip(self.partition_columns, values)),
            }
            spec = ", ".join(f"{key} = {value}" for key, value in keys.items())
            location = _sql_string_literal(f"{root}/{self._relative(partition_dir)}")
            clauses.append(f"PARTITION ({spec}) LOCATION {location}")
        return clauses

    def _point(self, view: str, query: str) -> None:
        """Create or alter a view. ``CREATE OR REPLACE`` would briefly drop it, breaking readers."""
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")

    def _relative(self, directory: str) -> str:
        return directory.removeprefix(f"{self.path}/")


def _sql_string_literal(value: str) -> str:
    """Quote a SQL string literal, also escaping braces so Spark does not expand ``${name}``."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
