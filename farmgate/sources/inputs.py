"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farmgate import filesystem, schemas
from farmgate.sources.tables import PlainFiles

INPUT_SCHEMAS = {
    "stored_pages": schemas.STORED_PAGE,
    "bulletins": schemas.BULLETIN,
    "partner_bulletins": schemas.BULLETIN,
    "raw_files": schemas.RAW_FILE,
    "raw_quotes": schemas.RAW_RECORD,
    "snapshot_rows": schemas.SNAPSHOT_LINE,
    "quotes": schemas.HISTORY,
    "dim_commodity": schemas.DIM_COMMODITY,
    "dim_region": schemas.DIM_REGION,
    "staged_facts": schemas.FACT,
    "state_codes": schemas.STATE_CODE,
}

# A table with less than this per core has too few row groups to keep every core busy.
_BYTES_PER_CORE = 32 * 1024 * 1024


def input_table(spark: SparkSession, data_dir: str, name: str) -> PlainFiles:
    """Return an input table as a source with its declared schema."""
    return PlainFiles(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return input_table(spark, data_dir, name).read()


def read_input_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *row_key: str
) -> DataFrame:
    """Read an input table with enough parallelism for expensive per-row work, such as parsing.

    A small table is repartitioned by ``row_key`` across all cores. A large one already has enough
    splits and is not shuffled.
    """
    table = input_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if filesystem.size_in_bytes(spark, table.path) < cores * _BYTES_PER_CORE:
        return table.read().repartition(cores, *row_key)
    return table.read()
