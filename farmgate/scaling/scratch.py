"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized result is computed only once, survives executor loss, truncates the lineage of an
iterative job, and has a known size. Results are stored in a directory that this process creates
under ``spark.checkpoint.dir`` and deletes on exit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from farmgate import filesystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class MaterializedResult(NamedTuple):
    """A materialized DataFrame with its size and the metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Local sessions fall back to the SQL warehouse."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    session_dir = f"{parent}/farmgate-{uuid.uuid4().hex}"
    file_system, hadoop_path = filesystem.resolve_hadoop_path(spark, session_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return session_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scope.get() or _get_session_dir(spark, get_shared_dir(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the block on exit. Intended for long-running jobs."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, hadoop_path = filesystem.resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def store(frame: DataFrame, **metrics: Column) -> MaterializedResult:
    """Write a DataFrame to Parquet and read it back, aggregating ``metrics`` during the write."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "result")
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    frame.observe(
        observation, count("*").alias("n_rows"), *metric_columns
    ).write.parquet(path)
    observed = observation.get
    materialized = spark.read.schema(frame.schema).parquet(path)
    return MaterializedResult(
        materialized,
        observed["n_rows"],
        filesystem.size_in_bytes(spark, path),
        observed,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and return a copy backed by the shared directory."""
    return store(frame).frame
