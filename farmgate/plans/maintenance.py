"""Warehouse data quality jobs: pre-load validation and post-load repair."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from farmgate.operators import constraints
from farmgate.operators.star import build_fact, find_duplicate_regions, remap_region_ids
from farmgate.scaling.concurrency import run_concurrently
from farmgate.scaling.scratch import materialize, scratch_scope
from farmgate.sources.tables import Table
from farmgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Number of rows written to the target table and to quarantine."""

    n_sound: int
    n_rejected: int


def validate_lines(
    lines: DataFrame, target: Table, quarantine: Table
) -> ValidationResult:
    """Overwrite ``target`` with valid snapshot rows and ``quarantine`` with invalid ones."""
    with scratch_scope(lines.sparkSession):
        checked = materialize(constraints.check_lines(lines))
        valid_rows = constraints.fill_quote_defaults(constraints.sound(checked))
        return _write_target_and_quarantine(
            valid_rows, target, constraints.rejected(checked), quarantine
        )


def validate_facts(
    facts: DataFrame,
    dim_commodity: DataFrame,
    dim_region: DataFrame,
    target: Table,
    quarantine: Table,
) -> ValidationResult:
    """Overwrite ``target`` with valid facts and ``quarantine`` with invalid ones."""
    with scratch_scope(facts.sparkSession):
        checked = materialize(constraints.check_facts(facts, dim_commodity, dim_region))
        valid_rows = constraints.fill_fact_defaults(constraints.sound(checked))
        return _write_target_and_quarantine(
            valid_rows, target, constraints.rejected(checked), quarantine
        )


def rebuild_facts(
    batch: DataFrame,
    dim_commodity: DataFrame,
    dim_region: DataFrame,
    target: Table,
    quarantine: Table,
) -> ValidationResult:
    """Overwrite ``target`` with the batch's facts and ``quarantine`` with its undated rows."""
    undated = batch.where(isnull("ref_date"))
    invalid_rows = undated.select("*", constraints.violations(constraints.line_rules()))
    return _write_target_and_quarantine(
        build_fact(batch, dim_commodity, dim_region), target, invalid_rows, quarantine
    )


def _write_target_and_quarantine(
    valid_rows: DataFrame, target: Table, invalid_rows: DataFrame, quarantine: Table
) -> ValidationResult:
    writes = {
        "n_sound": partial(target.replace, valid_rows),
        "n_rejected": partial(quarantine.replace, invalid_rows),
    }
    result = ValidationResult(**run_concurrently(target.spark, writes))
    log.info(
        "%s: %d rows written, %d set aside in %s", target.path, *result, quarantine.path
    )
    return result


def merge_duplicate_regions(
    dim_region: DataFrame, facts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge duplicate regions and overwrite the region dimension and fact tables.

    Returns the retired ids with the number of facts remapped from each. Facts are written first,
    so an interruption between the writes can leave unreferenced regions but never orphaned facts.
    """
    duplicates = materialize(find_duplicate_regions(dim_region))
    warehouse.fact_price.replace(remap_region_ids(facts, duplicates))
    retired_ids = duplicates.select(col("retired_id").alias("id"))
    warehouse.dim_region.replace(dim_region.join(retired_ids, "id", "left_anti"))
    fact_counts = facts.groupBy("region_id").count().toDF("retired_id", "n_facts_moved")
    return duplicates.join(fact_counts, "retired_id", "left").fillna(0, "n_facts_moved")
