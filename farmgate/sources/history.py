"""Price history storage, laid out so load cost scales with batch size and lookups scan little data.

Each write is partitioned by ``ref_year=/ref_month=``, with zeros for undated quotes. Partitions
are pruned by directory name before Spark lists any files. Within a file, rows are clustered by
product, price magnitude, region and date, in small row groups and pages. Parquet statistics and
page indexes then enable data skipping on product, price and region. A row group without the
requested region is skipped using its dictionary or, if it has too many regions for one, its Bloom
filter. This replaces database indexes without ever rewriting existing files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import reduce
from itertools import chain
from operator import and_, eq, ge, le
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, zeroifnull

from farmgate import filesystem, schemas
from farmgate.scaling.joins import range_pruned_anti_join
from farmgate.sources.catalog import Partitions
from farmgate.sources.tables import Table

_MAX_ID_MARKER = "_highest_id"
# Also matches the legacy month=YYYYMM layout, which is read without migration.
_MONTH_PARTITION_PATTERN = re.compile(
    r"(?:ref_year=(-?\d+)/ref_month=(\d+)|month=(-?\d+))\Z"
)

_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.row.count.limit": "1000",
    "parquet.bloom.filter.enabled#region": "true",
    "parquet.bloom.filter.expected.ndv#region": "200000",
}


@dataclass(frozen=True)
class Lookup:
    """Quote filter criteria. Names match exactly, ranges are inclusive, and None means no filter.

    A null only fails filters on its own column, so undated quotes match if no date range is set.
    """

    product: str | None = None
    region: str | None = None
    start: date | None = None
    end: date | None = None
    min_price: Decimal | None = None
    max_price: Decimal | None = None

    def condition(self) -> Column:
        """Build a filter predicate that can be pushed down to Parquet or a database."""
        filters = [
            (eq, "product", self.product),
            (eq, "region", self.region),
            (ge, "ref_date", self.start),
            (le, "ref_date", self.end),
            (ge, "price", self.min_price),
            (le, "price", self.max_price),
        ]
        predicates = (
            op(col(name), value) for op, name, value in filters if value is not None
        )
        return reduce(and_, predicates, lit(True))

    def overlaps(self, year: int, month: int) -> bool:
        """Return whether a month partition can contain matches. Month 0 holds undated quotes."""
        if not month:
            return self.start is None and self.end is None
        is_before = self.start is not None and (year, month) < (
            self.start.year,
            self.start.month,
        )
        is_after = self.end is not None and (year, month) > (
            self.end.year,
            self.end.month,
        )
        return not (is_before or is_after)


class QuoteStore(Protocol):
    """Storage-independent interface for loading and querying the price history."""

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """Read the quotes for the given ``year_month`` values."""

    def lookup(self, criteria: Lookup) -> DataFrame:
        """Return the quotes matching all criteria."""

    def highest_id(self) -> int:
        """Return the maximum id, or 0 if the history is empty."""

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows and return the number written."""


@dataclass(frozen=True)
class History(Table):
    """Quotes partitioned by month. Each write also records the table's maximum id so far."""

    schema: str = schemas.HISTORY
    partition_by: Sequence[str] = ("ref_year", "ref_month")
    _listed: dict[str, Partitions] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """Read the quotes for the given ``year_month`` values, listing only those months' files."""
        target_months = set(months)
        return self._read_where(lambda year, month: 100 * year + month in target_months)

    def lookup(self, criteria: Lookup) -> DataFrame:
        """Return the quotes matching all criteria, including those from the latest append."""
        return self._read_where(criteria.overlaps).where(criteria.condition())

    def backfill(self, incoming_df: DataFrame, label: str = "") -> int:
        """Append incoming quotes whose id is not in the table and return the number written.

        New files are added to the affected partitions. Existing files are never rewritten.
        """
        new_df = range_pruned_anti_join(
            incoming_df.dropDuplicates(["id"]), self.read(), ["id"], along="id"
        )
        return self.append(new_df, label)

    def highest_id(self) -> int:
        """Return the maximum id, or 0. Scans only if an interrupted write left no id marker."""
        if not (folders := self.current_folders()):
            return 0
        if markers := filesystem.list_directory(
            self.spark, f"{folders[-1]}/{_MAX_ID_MARKER}"
        ):
            return int(markers[0])
        return self.read().agg(F.max("id")).first()[0] or 0

    def _read_where(self, predicate: Callable[[int, int], bool]) -> DataFrame:
        partitions = (
            self._partitions(write_path).items()
            for write_path in self.current_folders()
        )
        return self._scan(
            [folder for folder, month in chain(*partitions) if predicate(*month)]
        )

    def _partitions(self, write_path: str) -> Partitions:
        """Return a write's month partitions, cached because committed writes are immutable."""
        if write_path not in self._listed:
            paths = filesystem.matches(
                self.spark, write_path, "{ref_year=*/ref_month=*,month=*}"
            )
            self._listed[write_path] = {
                f"{write_path}/{m[0]}": (
                    divmod(int(m[3]), 100) if m[3] else (int(m[1]), int(m[2]))
                )
                for m in map(_MONTH_PARTITION_PATTERN.search, paths)
            }
        return self._listed[write_path]

    def _derived_partitions(self) -> dict[str, Column]:
        partition_exprs = (F.year("ref_date"), F.month("ref_date"))
        return dict(zip(self.partition_by, map(zeroifnull, partition_exprs)))

    def _row_order(self) -> list[Column | str]:
        # Cluster by price magnitude so a few mistyped prices don't widen every page's min/max.
        return ["product", floor(log2("price")), "region", "ref_date"]

    def _write_options(self) -> dict[str, str]:
        return _DATA_SKIPPING_OPTIONS

    def _save(self, rows: DataFrame, folder: str, mode: str) -> dict:
        previous_max_id = self.highest_id() if mode == "append" else 0
        metrics = super()._save(rows, folder, mode, F.max("id").alias("highest"))
        max_id = max(previous_max_id, metrics["highest"] or 0)
        filesystem.ensure_directory(self.spark, f"{folder}/{_MAX_ID_MARKER}/{max_id}")
        return metrics
