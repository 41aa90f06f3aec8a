"""Helpers for reading corpus tables and applying filtering results to their documents."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.scratch import new_scratch_path
from farmgate.session import overridden


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table such as ``documents``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at 4 MB, since the JVM and Python each buffer a full batch."""
    return overridden(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def write_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` bucketed by ``key`` and read it back, so grouping by ``key`` needs no shuffle.

    Spark only tracks bucketing for named tables. The table is dropped immediately; its files remain.
    """
    spark = df.sparkSession
    name = f"farmgate_{uuid.uuid4().hex}"
    with overridden(spark, "spark.sql.sources.bucketing.maxBuckets", str(2**31 - 1)):
        writer = df.write.bucketBy(n_buckets, key)
        writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "buckets"))
        bucketed = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    return bucketed


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys``.

    The documents are shuffled only if the measured size of the keys is too large to broadcast.
    """
    name = unique_column_name(docs, "unwanted")
    return docs.join(
        broadcast_if_small(excluded_keys.toDF(name)), key == col(name), "left_anti"
    )
