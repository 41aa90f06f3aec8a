"""Spark session setup for the CLI, and temporary config overrides for individual steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and streams run the same stages repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value and the list of active overrides.
_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName("farmgate")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config that has no per-operation option in Spark.

    Overrides may be nested or concurrent. The original value is restored when the last one exits.
    """
    with _OVERRIDES_LOCK:
        original, active = _overrides.setdefault(
            (spark, key), (spark.conf.get(key, None), [])
        )
        spark.conf.set(key, value)
        active.append(value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            active.remove(value)
            if not active:
                del _overrides[spark, key]
            if (effective_value := active[-1] if active else original) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of one task per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def without_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Preserve parallelism after a small shuffle, for stages whose cost is not driven by size."""
    return overridden(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a step's shuffle files when it finishes instead of at the next garbage collection."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def repeated_json_names(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate keys in variants and maps, keeping the last value instead of failing."""
    with (
        overridden(spark, "spark.sql.variant.allowDuplicateKeys", "true"),
        overridden(spark, "spark.sql.mapKeyDedupPolicy", "LAST_WIN"),
    ):
        yield


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in the block so state can exceed the heap."""
    prefix = "spark.sql.streaming.stateStore"
    provider_class = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with (
        overridden(spark, f"{prefix}.providerClass", provider_class),
        overridden(spark, f"{prefix}.rocksdb.changelogCheckpointing.enabled", "true"),
    ):
        yield
