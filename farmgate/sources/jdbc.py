"""JDBC tables for storing the price history or reports in a relational database."""

from __future__ import annotations

import logging
import tomllib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date
from pyspark.sql.types import StructType

from farmgate import schemas
from farmgate.scaling.scratch import store
from farmgate.sources.history import Lookup
from farmgate.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

# Column name mapping for history tables with a Portuguese schema.
PORTUGUESE_COLUMNS = {
    "product": "produto",
    "region": "regiao",
    "ref_date": "data_referencia",
    "price": "preco",
    "unit": "unidade",
    "collected_at": "data_coleta",
}


@dataclass(frozen=True)
class JdbcTable:
    """A database table with a unique numeric ``id``, read and written over parallel connections.

    ``properties`` holds the user, password and other connection options. ``column_names`` maps
    schema column names to database column names. The JDBC driver must be on Spark's classpath.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def exists(self) -> bool:
        """Return whether the database is reachable and the table exists."""
        try:
            self.spark.read.jdbc(self.url, self.name, properties=self._options())
        except (Py4JJavaError, PySparkException) as error:
            log.warning(
                "database table %s is not available (%s)",
                self.name,
                type(error).__name__,
            )
            return False
        return True

    def read(self) -> DataFrame:
        """Read all rows, partitioned into one id range per connection."""
        partitioning = ("id", *self._id_range(), self.connections)
        df = self.spark.read.jdbc(
            self.url, self.name, *partitioning, properties=self._options()
        )
        rename_map = {db_name: name for name, db_name in self.column_names.items()}
        return conform_to_schema(df.withColumnsRenamed(rename_map), self.schema)

    def append(self, rows: DataFrame) -> int:
        """Insert rows and return the number written. Each connection commits independently."""
        return self._insert(self.name, rows, "append")

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the row count. Existing rows are preserved on failure.

        Rows are written to a staging table in parallel, then copied in a single transaction,
        so the target keeps its indexes and grants and readers never see it empty.
        """
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        field_names = StructType.fromDDL(self.schema).names
        columns = ", ".join(self.column_names.get(name, name) for name in field_names)
        try:
            n_rows = self._insert(staging, rows, "errorifexists")
            with self._transaction() as execute:
                execute(f"DELETE FROM {self.name}")
                # Deduplicate: a task that loses its executor after committing stages rows twice.
                insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT * FROM {staging}"
                if (n_copied := execute(insert_sql)) != n_rows:
                    raise ValueError(
                        f"{n_rows} rows were staged, but {n_copied} are distinct"
                    )
        finally:
            self._drop(staging)
        return n_rows

    def _id_range(self) -> tuple[int, int]:
        query = f"(SELECT MIN(id) AS low, MAX(id) AS high FROM {self.name}) id_range"
        min_id, max_id = self.spark.read.jdbc(
            self.url, query, properties=self._options()
        ).first()
        return int(min_id or 0), int(max_id or 0)

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}

    def _insert(self, table: str, rows: DataFrame, mode: str) -> int:
        # Materialize before writing, because the input may be read from this same table.
        materialized = store(conform_to_schema(rows, self.schema))
        options = {"numPartitions": str(self.connections), **self._options()}
        renamed_df = materialized.frame.withColumnsRenamed(dict(self.column_names))
        renamed_df.write.jdbc(self.url, table, mode, options)
        return materialized.n_rows

    def _drop(self, staging: str) -> None:
        try:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging}")
        except (Py4JJavaError, PySparkException):
            log.warning(
                "staging table %s could not be dropped, if it was ever created", staging
            )

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Open a transaction and yield a function that runs SQL and returns its update count."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)


@dataclass(frozen=True)
class JdbcHistory(JdbcTable):
    """A JDBC-backed price history that jobs can use in place of the warehouse history.

    Load jobs assign new quote ids themselves, so no other writer may use the table's sequence.
    """

    schema: str = schemas.HISTORY

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> JdbcHistory:
        """Create an instance from a TOML config file, keeping passwords off the command line.

        The file sets this class's fields. ``portuguese = true`` presets ``column_names``.
        """
        settings = tomllib.loads(Path(path).read_text("utf-8"))
        if settings.pop("portuguese", False):
            settings["column_names"] = PORTUGUESE_COLUMNS | settings.get(
                "column_names", {}
            )
        return cls(spark, **settings)

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """Read the quotes for the given ``year_month`` values using index-friendly date ranges."""
        ref_date = col("ref_date")
        month_indexes = {
            month // 100 * 12 + month % 100 - 1 for month in months if month
        }
        starts = sorted(
            month for month in month_indexes if month - 1 not in month_indexes
        )
        ends = sorted(
            month + 1 for month in month_indexes if month + 1 not in month_indexes
        )
        ranges = (
            (ref_date >= _month_start_date(a)) & (ref_date < _month_start_date(b))
            for a, b in zip(starts, ends)
        )
        return self.read().where(
            reduce(or_, ranges, ref_date.isNull() & lit(0 in months))
        )

    def lookup(self, criteria: Lookup) -> DataFrame:
        """Return the quotes matching all criteria, pushing the filters down to the database."""
        return self.read().where(criteria.condition())

    def highest_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty."""
        return self._id_range()[1]

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Insert rows and return the number written. ``label`` is ignored."""
        return super().append(rows)


def _month_start_date(months_since_year_zero: int) -> Column:
    year, month = divmod(months_since_year_zero, 12)
    return make_date(lit(year), lit(month + 1), lit(1))
