"""Import job: ingest externally produced CSV snapshots into the processed layer."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size, when

from farmgate import filesystem, schemas
from farmgate.plans.lake import Lake
from farmgate.sources.delivered_csv import DeliveredCsv, DeliveryRefused
from farmgate.sources.quarantine import Quarantine
from farmgate.sources.snapshots import Snapshots
from farmgate.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

_IMPORT_RESULT_SCHEMA = f"delivery string, status string, {schemas.QUOTE}"


def run_import(spark: SparkSession, input_dir: str, lake: Lake) -> DataFrame:
    """Publish each file or subfolder of ``input_dir`` as a snapshot.

    Each snapshot is named after its delivery, without the ``.csv`` suffix. Returns every input
    row with status ``accepted`` or ``quarantined``, plus one ``refused`` row for each delivery
    with a missing column. A delivery with no valid rows leaves the snapshots unchanged.
    """
    snapshots = Snapshots(spark, lake.processed)
    quarantine = Quarantine(spark, lake.quarantine)
    status = when(size("violations") == 0, "accepted").otherwise("quarantined")

    def import_delivery(entry: str) -> DataFrame:
        name = entry.removesuffix(".csv")
        nulls = [lit(None)] * len(schemas.QUOTE_FIELDS)
        result = spark.range(1, numPartitions=1).select(
            lit(name), lit("refused"), *nulls
        )
        try:
            lines = DeliveredCsv(spark, f"{input_dir}/{entry}").lines()
            result = lines.select(lit(name), status, *schemas.QUOTE_FIELDS)
            snapshots.publish(quarantine.admit(lines, name), name, ["line_id"])
        except DeliveryRefused as exc:
            log.warning("import: %s", exc)
        return result

    entries = [
        name
        for name in filesystem.list_directory(spark, input_dir)
        if name[0] not in "._"
    ]
    return reduce(
        DataFrame.union,
        map(import_delivery, entries),
        empty_dataframe(spark, _IMPORT_RESULT_SCHEMA),
    )
