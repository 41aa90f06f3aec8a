"""Tests for sketches, samples and models against exact results, brute force and held-out data."""

import math
import random
import re
import unicodedata
from datetime import date
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    dayofmonth,
    floor,
    isnull,
    lit,
    signum,
    when,
)

from farmgate import schemas
from farmgate.operators import column_roles, models, segments, sketches, spelling
from farmgate.operators.bulletins import select_price_tables
from farmgate.queries import extraction, markets
from farmgate.queries import models as queries
from farmgate.queries.shared_sql import LOCATED_SACK_QUOTES, MONTH, SACK_QUOTES
from farmgate.sources.inputs import read_input
from tests.awkward import FIRST_ID
from tests.build import frame, html_table, quotes
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    run_duckdb,
    texts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 300,000 skewed quotes in 100,000 regions; a third share one region and price."""
    n = col("id")
    region = (
        when(n % 3 == 0, "hot")
        .when(n % 300 == 1, "below")
        .when(n % 198 == 2, "")
        .otherwise(floor(n / 3).cast("string"))
    )
    return spark.range(300_000, numPartitions=6).withColumns(
        {
            "product": lit("soja"),
            "region": region,
            "ref_date": date_add(lit(date(2023, 11, 1)), (n / 2_500).cast("int")),
            "price": when(n % 3 == 0, 1).otherwise(n / 100).cast(schemas.MONEY),
        }
    )


def check_fences(actual, prices_by_product):
    assert sorted(row[0] for row in actual) == sorted(prices_by_product)
    for product, n, q1, median, q3, lower, upper, n_outliers in actual:
        cents = np.sort(np.rint(np.array(prices_by_product[product], float) * 100))
        quartiles = np.rint(np.array([q1, median, q3]) * 100)
        min_rank = np.searchsorted(cents, quartiles) + 1
        max_rank = np.searchsorted(cents, quartiles, "right")
        target_rank = np.array([0.25, 0.5, 0.75]) * n
        tolerance = 0.001 * n + 1
        assert n == len(cents) and all(min_rank <= max_rank)
        assert all(min_rank <= target_rank + tolerance) and all(
            max_rank >= target_rank - tolerance
        )
        low = quartiles[0] - 1.5 * (quartiles[2] - quartiles[0])
        high = quartiles[2] + 1.5 * (quartiles[2] - quartiles[0])
        assert (lower, upper) == pytest.approx((low / 100, high / 100))
        assert n_outliers == ((cents < low) | (cents > high)).sum()


def test_approx_quartiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir, crowd
):
    prices = run_duckdb(
        data_dir, "SELECT product, list(price) FROM quotes WHERE price > 0 GROUP BY ALL"
    )
    check_fences(
        collect_tuples(queries.approx_price_fences(spark, data_dir)),
        dict(collect_tuples(prices)),
    )
    skewed_prices = [
        price for (price,) in collect_tuples(crowd.select(col("price").cast("double")))
    ]
    check_fences(collect_tuples(sketches.approx_fences(crowd)), {"soja": skewed_prices})


def test_approx_distinct_regions_is_within_five_percent(spark, data_dir, crowd):
    sql = """SELECT product, period, count(*), count(DISTINCT region)
             FROM (SELECT *, unnest([ref_date.strftime('%Y-%m'), ref_date.strftime('%Y'), 'all'])
                          AS period FROM quotes)
             WHERE region IS NOT NULL AND ref_date IS NOT NULL AND price > 0 GROUP BY ALL"""
    actual = sorted(collect_tuples(queries.approx_distinct_regions(spark, data_dir)))
    for row, exact in zip(
        actual, sorted(collect_tuples(run_duckdb(data_dir, sql))), strict=True
    ):
        assert row[:3] == exact[:3] and 1 <= row[3] == pytest.approx(
            exact[3], rel=0.05, abs=2
        )

    reach_df = sketches.regional_reach(sketches.monthly_reach_sketches(crowd))
    assert reach_df.where("period = 'all'").first().n_regions == pytest.approx(
        100_000, rel=0.05
    )


def check_frequent(actual, counts):
    total = sum(counts.values())
    estimates = {region: n for region, n, _ in actual}
    assert len(estimates) == len(actual) and all(row[2] == total for row in actual)
    assert {
        region for region, n in counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    for region, estimate in estimates.items():
        assert (
            counts[region] >= 0.004 * total
            and abs(estimate - counts[region]) <= 0.001 * total
        )


def test_finds_frequent_regions_when_cardinality_exceeds_sketch_capacity(
    spark, data_dir, crowd
):
    counts = run_duckdb(
        data_dir,
        "SELECT region, count(*) FROM quotes WHERE region NOTNULL GROUP BY ALL",
    )
    check_frequent(
        collect_tuples(queries.approx_busiest_regions(spark, data_dir)),
        dict(collect_tuples(counts)),
    )
    exact_counts = dict(collect_tuples(crowd.groupBy("region").count()))
    check_frequent(collect_tuples(sketches.frequent_regions(crowd)), exact_counts)
    assert sketches.frequent_regions(crowd.where("id < 0")).count() == 0


def test_sample_is_uniform_and_independent_of_partitioning(spark, data_dir, crowd):
    sample_df = queries.chart_point_sample(spark, data_dir)
    dated_sql = (
        "(SELECT id, product, ref_date, price FROM quotes WHERE ref_date IS NOT NULL)"
    )
    assert set(collect_tuples(sample_df)) <= set(
        collect_tuples(run_duckdb(data_dir, dated_sql))
    )
    sizes = run_duckdb(
        data_dir,
        f"SELECT product, least(count(*), 500) FROM {dated_sql} GROUP BY product",
    )
    assert_rows(
        sample_df.groupBy("product").agg(count_distinct("id")), collect_tuples(sizes)
    )

    sampled_rows = sorted(collect_tuples(sketches.sample_series(crowd)))
    assert sampled_rows == sorted(
        collect_tuples(sketches.sample_series(crowd.repartition(5, "region")))
    )
    quantiles = np.array([row[0] for row in sampled_rows]) / 300_000
    assert np.abs(quantiles - np.linspace(0, 1, 500)).max() < 0.12


def spelling_groups_by_brute_force(counts):
    def normalize(region):
        unaccented = (
            unicodedata.normalize("NFD", c)[0] if c in "ÁÀÂÃÉÊÍÓÔÕÚÜÇ" else c
            for c in region
        )
        return re.sub("[^A-Z0-9]", "", "".join(unaccented))

    def is_fuzzy_match(a, b):
        if min(len(a), len(b)) < 6 or a[-2:] != b[-2:]:
            return False
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] == b[1:] or a == b[1:] or a[1:] == b

    normalized = {region: normalize(region.upper()) for region in counts}
    groups = {region: {region} for region in counts}
    for a, b in combinations(counts, 2):
        if is_fuzzy_match(normalized[a], normalized[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (region, counts[region], min(group, key=lambda r: (-counts[r], r)), len(group))
        for region, group in groups.items()
    ]


def test_spelling_groups_match_brute_force_on_history(spark, data_dir):
    counts = run_duckdb(
        data_dir,
        "SELECT region, count(*) FROM quotes WHERE region NOTNULL GROUP BY ALL",
    )
    expected = spelling_groups_by_brute_force(dict(collect_tuples(counts)))
    assert_rows(markets.region_spelling_groups(spark, data_dir), expected)


def test_spelling_groups_match_brute_force_on_densely_linked_names(spark):
    rng = random.Random(3)
    names = {
        "".join(rng.choices("AãB1-", k=rng.randint(5, 10))) for _ in range(500)
    } | {""}
    names |= {"X" * length for length in range(60, 70)}
    counts = {name: rng.randint(1, 2) for name in sorted(names)}
    df = quotes(
        spark, [("x", name, None, "1") for name, n in counts.items() for _ in range(n)]
    )
    assert_rows(spelling.spelling_groups(df), spelling_groups_by_brute_force(counts))


def test_forecast_beats_naive_baseline(spark, data_dir):
    sql = f"""SELECT product, {MONTH}, median(price::DOUBLE), count(*)
              FROM {SACK_QUOTES} GROUP BY ALL"""
    monthly_stats = {
        row[:2]: row[2:] for row in sorted(collect_tuples(run_duckdb(data_dir, sql)))
    }
    training = {}
    for (product, month), (median, _) in monthly_stats.items():
        if month < queries.FORECAST_START:
            training.setdefault(product, []).append(median)

    forecasts = collect_tuples(queries.forecast_monthly_prices(spark, data_dir))
    assert sorted(row[:3] for row in forecasts) == [
        (product, date(2024, month, 1), len(medians))
        for product, medians in training.items()
        for month in range(1, 13)
        if len(medians) >= 36
    ]
    errors = [
        np.abs(
            np.array([price, training[product][-1]]) / monthly_stats[product, month][0]
            - 1
        )
        for product, month, _, price in forecasts
        if monthly_stats.get((product, month), (0, 0))[1] >= 5
    ]
    model_error, naive_error = np.mean(errors, axis=0)
    assert model_error <= 0.9 * naive_error


def test_forecast_recovers_trend_and_seasonality_ignoring_outlier_and_future_data(
    spark,
):
    def true_price(n):
        return 100 * 1.1 ** (n / 12) * math.exp(0.1 * math.sin(n * math.pi / 6))

    prices = {n: true_price(n) * (100 if n == 45 or n >= 48 else 1) for n in range(55)}
    rows = [
        ("a", None, date(2020 + n // 12, n % 12 + 1, 15), f"{prices[n]:.2f}")
        for n in prices
    ]
    forecast = sorted(
        collect_tuples(models.forecast_prices(quotes(spark, rows), date(2024, 1, 1)))
    )
    expected = [true_price(n) for n in range(48, 60)]
    assert [row[3] for row in forecast] == pytest.approx(expected, rel=0.03)


def test_estimates_beat_median_baseline_without_data_leakage(spark, data_dir):
    estimates_df = queries.estimate_regional_prices(spark, data_dir)
    sql = f"""
        WITH usable AS (SELECT *, {MONTH} AS month FROM {LOCATED_SACK_QUOTES})
        SELECT id, product, region, ref_date, price, baseline_price
        FROM usable JOIN (SELECT product, month, median(price::DOUBLE) AS baseline_price
                          FROM usable WHERE day(ref_date) <= 24 GROUP BY ALL) USING (product, month)
        WHERE day(ref_date) > 24"""
    assert_matches_sql(estimates_df.drop("estimated_price"), data_dir, sql)
    price, baseline, estimate = np.array(
        [row[4:] for row in collect_tuples(estimates_df)], float
    ).T
    assert np.isfinite(np.log(estimate)).all()
    assert np.median(abs(estimate / price - 1)) <= 0.8 * np.median(
        abs(baseline / price - 1)
    )

    masked_price = when(dayofmonth("ref_date") > 24, signum("price")).otherwise(
        col("price")
    )
    masked_df = read_input(spark, data_dir, "quotes").withColumn(
        "price", masked_price.cast(schemas.MONEY)
    )
    rerun_df = models.backtest_estimates(masked_df.repartition(3))
    assert texts(rerun_df, "id", "estimated_price") == texts(
        estimates_df, "id", "estimated_price"
    )


def test_market_clusters_are_compact_converged_ordered_and_reproducible(
    spark, data_dir
):
    clustered_df = queries.cluster_regions_by_price(spark, data_dir)
    sql = f"""
        SELECT region, median(ratio) AS price_level,
               quantile_cont(ratio, 0.75) - quantile_cont(ratio, 0.25) AS price_spread
        FROM (SELECT region, price / median(price::DOUBLE) OVER (PARTITION BY product, {MONTH})
                     AS ratio
              FROM {LOCATED_SACK_QUOTES})
        GROUP BY region HAVING count(*) >= 20"""
    assert_matches_sql(clustered_df.drop("cluster_no"), data_dir, sql)

    rows = np.array([row[1:] for row in collect_tuples(clustered_df)])
    points = rows[:, :2]
    labels = rows[:, 2].astype(int) - 1
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert all(np.diff(centroids[:, 0]) >= 0)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * points.var(
        axis=0
    ).sum() * len(points)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    shuffled_df = clustered_df.drop("cluster_no").repartition(3)
    assert texts(segments.cluster_markets(shuffled_df)) == texts(clustered_df)


@pytest.mark.parametrize(
    "levels, numbers",
    [
        ([], []),
        ([1.0, 1.0, 0.5], [2, 2, 1]),
        ([1.0, 1.0 + 1e-15, 1.0 + 3e-15, 1e9], [1, 2, 3, 4]),
    ],
)
def test_clustering_handles_few_or_nearly_equal_points(spark, levels, numbers):
    schema = "region int, price_level double, price_spread double"
    df = frame(spark, schema, [(n, level, 0.0) for n, level in enumerate(levels)])
    assert_rows(
        segments.cluster_markets(df).select("region", "cluster_no"), enumerate(numbers)
    )


def test_infers_column_roles_in_any_order_without_headers_or_format_hints(spark):
    rng = random.Random(4)
    headers = ("Praça", "Dia", "Valor", "Variação", "Volume")

    def make_page(order, has_hints):
        def make_row():
            price = f"{rng.randint(50, 900)},{rng.randint(10, 99)}"
            has_format_hints = has_hints and rng.random() < 0.7
            cells = (
                "Vila Nova" + " - MT" * has_format_hints,
                f"{rng.randint(1, 28)}/03/" + ("2024" if has_format_hints else "24"),
                f"R$ {price}" if has_format_hints else price,
                f"{rng.randint(0, 3)},5%",
                str(rng.randint(10, 999)),
            )
            return [cells[n] for n in order]

        titles = [headers[n] for n in order] if has_hints else ()
        return html_table(
            *(make_row() for _ in range(8 if has_hints else 3)), headers=titles
        )

    orders = list(permutations(range(5)))
    held_out = [
        (n, "u", make_page(order, False), "soja") for n, order in enumerate(orders)
    ]
    training = [(-n, "u", make_page(range(5), True), "soja") for n in range(1, 20)]
    tables_df = select_price_tables(frame(spark, schemas.BULLETIN, training + held_out))
    roles_df = column_roles.infer_column_roles(tables_df).where("page_id >= 0")
    assert_rows(
        roles_df.select("page_id", "region_col", "date_col", "price_col"),
        [(n, *map(order.index, range(3))) for n, order in enumerate(orders)],
    )


def test_inferred_roles_match_positions_unless_change_column_is_last(spark, data_dir):
    join_keys = ["page_id", "table_idx"]
    roles_df = extraction.infer_price_columns(spark, data_dir).where(
        col("page_id") < FIRST_ID
    )
    changes_df = extraction.expand_table_headers(spark, data_dir).where(
        "header = 'Variação'"
    )
    is_correct = isnull("header") == col("is_positional")
    assert (
        np.mean(
            collect_tuples(
                roles_df.join(changes_df, join_keys, "left").select(is_correct)
            )
        )
        >= 0.98
    )

    positional_df = roles_df.where("is_positional")
    by_role_df = extraction.extract_quotes_by_role(spark, data_dir).join(
        positional_df, join_keys, "left_semi"
    )
    by_position_df = extraction.extract_page_quotes(spark, data_dir).join(
        positional_df, join_keys, "left_semi"
    )
    assert_rows(by_role_df, collect_tuples(by_position_df))
