"""Three-sigma anomaly alerts for incoming quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farmgate import schemas
from farmgate.operators.outliers import flag_anomalies, sigma_baseline
from farmgate.scaling.joins import broadcast_if_small
from farmgate.sources.tables import Table
from farmgate.streaming.feed import Feed


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the sink table for ``start_sigma_alerts``."""
    schema = (
        f"id bigint, product string, region string, ref_date date, price {schemas.MONEY}, "
        "anomaly_type string, baseline_mean double, baseline_stddev double"
    )
    return Table(spark, path, schema)


def start_sigma_alerts(
    feed: Feed, history_df: DataFrame, sink: Table
) -> StreamingQuery:
    """Append an alert for each incoming price that is negative or an outlier for its product.

    The baseline is computed from ``history_df`` on the first run and persisted with the checkpoint,
    so a restarted stream uses the same thresholds even if the history has grown.
    """
    stats_df = sigma_baseline(history_df)
    baseline = Table(
        feed.spark, f"{feed.checkpoint_dir}/baseline", stats_df.schema.toDDL()
    )
    if not baseline.exists():
        baseline.replace(stats_df)
    anomalies_df = flag_anomalies(
        feed.rows(schemas.HISTORY), broadcast_if_small(baseline.read())
    )
    return feed.start(anomalies_df, sink.append_once)
