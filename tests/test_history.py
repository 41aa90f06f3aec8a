"""Tests for the history table layout: partition pruning, lookup results and data skipping."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, concat, date_add, lit, pmod, when, xxhash64

from farmgate.functions.dates import year_month
from farmgate.operators.history import select_new_quotes
from farmgate.scaling import joins
from farmgate.sources.history import History, Lookup
from tests.build import quotes
from tests.compare import assert_rows, collect_operator_metric, texts, collect_tuples
from tests.test_sources import part_file_mtimes

N_LARGE = 1_000_000


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, str(tmp_path / "the history"))


def make_dated_quotes(spark, *days, first_id=1):
    return quotes(spark, [("soja", "A", day, "1.00") for day in days], first_id)


def n_files_listed(spark):
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_read_months_lists_only_requested_partitions(spark, history):
    days = [f"2024-{month:02d}-15" for month in range(1, 13)]
    for batch_idx in range(3):
        history.append(make_dated_quotes(spark, *days, None, first_id=100 * batch_idx))
    reopened = History(spark, history.path)
    n_listed_before = n_files_listed(spark)
    assert texts(reopened.read_months([202402]), "id") == [("1",), ("101",), ("201",)]
    assert n_files_listed(spark) - n_listed_before == 3
    assert (
        reopened.read_months([0, 199901]).count() == 3
        and reopened.read_months([]).isEmpty()
    )


def test_date_range_lookup_reads_only_overlapping_partitions(spark, history):
    days = ["2022-11-30", "2022-12-01", "2022-12-31", "2023-01-31", "2023-12-01", None]
    history.replace(make_dated_quotes(spark, *days))
    result_df = history.lookup(
        Lookup("soja", start=date(2022, 12, 2), end=date(2023, 1, 31))
    )
    assert_rows(result_df.select("id"), [(3,), (4,)])
    partitions = {"/".join(uri.split("/")[-3:-1]) for uri in result_df.inputFiles()}
    assert partitions == {"ref_year=2022/ref_month=12", "ref_year=2023/ref_month=1"}


def test_lookup_matches_full_scan_filter(spark, history):
    choice = random.Random(0).choice
    days = [None, *(date(2023, 12, 1) + timedelta(n) for n in (0, 30, 31, 45, 62))]
    prices = [Decimal(text) for text in ("-1.00", "0.00", "0.50", "127.99", "128.00")]
    products = ["soja", "Soja", "café"]
    regions = ["A - MT", "A - MT ", None]
    rows = [
        (choice(products), choice(regions), choice(days), choice(prices))
        for _ in range(400)
    ]
    history.append(quotes(spark, rows[:200]))
    history.append(quotes(spark, rows[200:], first_id=201))

    def is_in_range(value, low, high):
        if value is None:
            return low is None and high is None
        return (low is None or low <= value) and (high is None or value <= high)

    for _ in range(25):
        filters = [
            choice([None, choice(values)]) for values in (products, regions, days, days)
        ]
        lookup = Lookup(
            *filters, choice([None, *prices]), choice([None, Decimal("127.995")])
        )
        expected = [
            (quote_id,)
            for quote_id, (product, region, day, price) in enumerate(rows, 1)
            if lookup.product in (None, product) and lookup.region in (None, region)
            if is_in_range(day, lookup.start, lookup.end)
            and is_in_range(price, lookup.min_price, lookup.max_price)
        ]
        assert_rows(history.lookup(lookup).select("id"), expected)


@pytest.fixture(scope="module")
def large_history(spark, tmp_path_factory):
    """Load a month of unsorted quotes: 20 products, 100,000 regions, ~0.5% outlier prices."""

    def hash_bucket(seed, n_buckets):
        return pmod(xxhash64("id", lit(seed)), lit(n_buckets))

    history = History(spark, str(tmp_path_factory.mktemp("large")))
    history.append(
        spark.range(N_LARGE).select(
            "id",
            concat(lit("product "), hash_bucket(1, 20)).alias("product"),
            concat(lit("REGION NUMBER "), hash_bucket(2, 100_000)).alias("region"),
            date_add(lit(date(2024, 1, 1)), hash_bucket(3, 31).cast("int")).alias(
                "ref_date"
            ),
            (
                (100 + hash_bucket(4, 50))
                * when(hash_bucket(5, 200) == 0, 10).otherwise(1)
            ).alias("price"),
            lit("saca").alias("unit"),
            lit(None).alias("collected_at"),
        )
    )
    return history


@pytest.mark.parametrize(
    "wanted, most_read",
    [
        (Lookup(region="REGION NUMBER 54321"), 0.1),
        (Lookup("product 7"), 0.06),
        (Lookup("product 7", min_price=Decimal(1000), max_price=Decimal(2000)), 0.005),
        (Lookup("product 7", start=date(2024, 1, 5), end=date(2024, 1, 6)), 0.06),
    ],
    ids=["region", "product", "product and price", "product and period"],
)
def test_lookup_skips_most_rows(large_history, wanted, most_read):
    result_df = large_history.lookup(wanted)
    (n_scanned,) = collect_operator_metric(result_df, "Scan parquet", "numOutputRows")
    assert 0 < result_df.count() <= n_scanned <= most_read * N_LARGE


def test_bloom_filters_skip_all_rows_for_unknown_region(large_history):
    bloom_filter_sql = f"""SELECT count(bloom_filter_offset) FROM parquet_metadata(
        '{large_history.path}/**/*.parquet') WHERE path_in_schema = 'region'"""
    assert duckdb.sql(bloom_filter_sql).fetchall()[0][0] > 0
    result_df = large_history.lookup(Lookup(region="REGION NUMBER 5 AND A HALF"))
    assert collect_operator_metric(result_df, "Scan parquet", "numOutputRows") == [0]


def test_backfill_inserts_missing_ids_once_without_rewriting_files(spark, history):
    history.replace(make_dated_quotes(spark, "2022-11-30", None, first_id=5))
    before = part_file_mtimes(history.path)
    delivery_df = make_dated_quotes(spark, "2021-05-05", "2021-05-05", first_id=6)
    assert history.backfill(delivery_df.union(delivery_df)) == 1
    assert history.backfill(delivery_df) == 0

    after = part_file_mtimes(history.path)
    assert before.items() <= after.items()
    assert [path.parent.name for path in after.keys() - before.keys()] == [
        "ref_month=5"
    ]


def test_selects_same_new_quotes_when_batch_exceeds_broadcast_limit(
    spark, history, monkeypatch
):
    stored_rows = [("soja", None, None, "1"), ("soja", "A", "2024-01-05", "1")]
    new_rows = [("soja", "A", None, "1"), ("soja", "A", "2024-01-05", "1.01")]
    history.replace(quotes(spark, stored_rows))
    batch_df = quotes(spark, (stored_rows + new_rows) * 2)
    broadcast_result = collect_tuples(select_new_quotes(batch_df, history, ["id"]))
    monkeypatch.setattr(joins, "BROADCAST_MAX_HASHES", 0)
    assert len(broadcast_result) == len(new_rows)
    assert_rows(select_new_quotes(batch_df, history, ["id"]), broadcast_result)


def test_reads_legacy_and_current_partition_layouts_together(spark, history):
    legacy_df = make_dated_quotes(spark, "2024-01-05", None).withColumn(
        "month", year_month(col("ref_date"))
    )
    legacy_df.write.partitionBy("month").parquet(
        str(Path(history.path, "00000001", "replace_"))
    )
    batch_df = make_dated_quotes(spark, "2024-01-05", "2024-01-06", None)
    assert history.append(select_new_quotes(batch_df, history, ["id"])) == 1
    assert history.read().count() == 3 and history.read_months([202401]).count() == 2
