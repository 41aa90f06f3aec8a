"""Edge-case and boundary tests for the analytic operators."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farmgate import schemas
from farmgate.operators import (
    coverage,
    distributions,
    filters,
    history,
    markets,
    outliers,
    rankings,
    summaries,
    timeseries,
    units,
)
from tests.build import frame, make_price_history, quotes
from tests.compare import assert_rows, texts


def make_soy_quotes(spark, *observations):
    return quotes(spark, [("soja", "A", day, price) for day, price in observations])


def test_monthly_change_uses_rounded_mean_of_previous_observed_month(spark):
    df = make_soy_quotes(
        spark, ("2024-01-09", "1.00"), ("2024-01-31", "1.01"), ("2024-04-01", "2.02")
    )
    assert texts(timeseries.monthly_change(df), "avg_price", "pct_change") == [
        ("1.01", None),
        ("2.02", "100.00"),
    ]
    assert_rows(
        timeseries.moving_average(df).select("moving_avg"), [(1.005,), (1.5125,)]
    )


def test_one_year_lookback_includes_start_date_and_future_dates(spark):
    df = make_soy_quotes(
        spark,
        ("2023-02-27", "1"),
        ("2023-02-28", "2"),
        ("2999-01-01", "4"),
        (None, "8"),
    )
    assert texts(rankings.top_products(df, date(2024, 2, 29)), "avg_price") == [
        ("3.00",)
    ]
    assert texts(rankings.top_products(df), "avg_price") == [("4.00",)]


def test_top_regions_breaks_exact_mean_ties_by_name(spark):
    prices = {
        "B": ["0.10"],
        "A": ["0.10", "0.10", "0.10"],
        "C": ["0.09"],
        None: ["9.00"],
    }
    df = quotes(
        spark, [("x", region, None, p) for region in prices for p in prices[region]]
    )
    assert texts(rankings.top_regions(df, 2), "region", "price_rank") == [
        ("A", "1"),
        ("B", "2"),
    ]


def test_sigma_anomalies_edge_cases(spark):
    df = make_price_history(
        spark,
        high=[100] * 20 + [1000],
        low=[100] * 20 + [1, 0],
        too_few=[100] * 9 + [1000],
        never_positive=[-1, 0],
        single=[5, -5, 0],
    ).union(quotes(spark, [("single", "A", None, None)]))
    assert texts(outliers.sigma_anomalies(df), "product", "price", "anomaly_type") == [
        ("high", "1000.00", "outlier_acima_3sigma"),
        ("low", "0.00", "outlier_abaixo_3sigma"),
        ("low", "1.00", "outlier_abaixo_3sigma"),
        ("single", None, "preco_nulo"),
        ("single", "-5.00", "preco_negativo"),
    ]


def test_price_on_iqr_fence_is_not_an_outlier(spark):
    df = make_price_history(
        spark, a=[1, 2, 3, 10, -50], on_fence=[0.1, 0.4, 0.5, 0.6, 0.9]
    )
    actual = texts(outliers.iqr_outliers(df), "price", "lower_fence", "upper_fence")
    assert actual == [("10.00", "-2.75", "9.25")]


def test_trailing_baseline_window_covers_preceding_1_to_365_days(spark):
    start = date(2023, 1, 1)
    boundary_quotes = [
        (str(start + timedelta(days)), "0.11") for days in (365, 365, 366)
    ]
    df = make_soy_quotes(spark, *[(str(start), "0.10")] * 10, *boundary_quotes)
    alerts_df = outliers.trailing_sigma_alerts(df).drop(
        "product", "region", "ref_date", "price"
    )
    assert_rows(alerts_df, [(11, "above", 10, 0.1, 0.0), (12, "above", 10, 0.1, 0.0)])


def test_sigma_clipping_iteratively_removes_smaller_outliers(spark):
    df = make_price_history(spark, a=[10] * 30 + [20, 1_000, 100_000], single=[7])
    assert texts(outliers.sigma_clipping(df)) == [
        ("a", "3", "30", "3", "10.0", "0.0", "10.00", "10.00"),
        ("single", "0", "1", "0", "7.0", None, "7.00", "7.00"),
    ]


@pytest.mark.parametrize("n_rows, n_bins", [(10, 5), (47, 15), (1_000, 30)])
def test_histogram_bin_count_scales_with_row_count(spark, n_rows, n_bins):
    bins_df = distributions.adaptive_histogram(
        make_price_history(spark, a=range(n_rows))
    )
    assert bins_df.agg(count("*"), F.sum("n_quotes")).first() == (n_bins, n_rows)


def test_histogram_assigns_edge_values_to_upper_bin_and_pads_zero_width_range(spark):
    df = make_price_history(spark, steps=[0.1, 0.2, 0.3, 0.4], flat=[5, 5])
    steps_df = distributions.product_histogram(df, "steps", 3)
    assert_rows(steps_df.select("bin", "n_quotes"), [(1, 1), (2, 1), (3, 2)])
    flat_df = distributions.product_histogram(df, "flat", 2)
    assert_rows(flat_df, [(1, 4.5, 5.0, 0, 5.0, 5.0), (2, 5.0, 5.5, 2, 5.0, 5.0)])
    assert distributions.product_histogram(df, "absent").count() == 0


def test_unset_filters_keep_all_rows_and_search_is_accent_sensitive(spark):
    df = quotes(
        spark, [("x", region, None, "1") for region in ("GOIÁS", "GOIAS", None)]
    )
    assert filters.QuoteFilter(start=date(2030, 1, 1)).apply(df).count() == 3
    assert texts(filters.search_quotes(df, "goiás"), "region") == [("GOIÁS",)]
    assert filters.search_quotes(df, "none|null").count() == 0


def test_headline_metrics_on_empty_input(spark):
    assert_rows(summaries.headline_metrics(quotes(spark, [])), [(0, 0, 0, None)])


def test_soy_corn_ratio_uses_30_day_lookback_without_lookahead(spark):
    corn_quotes = [("milho", "A", "2024-01-01", price) for price in ("40", "60")]
    dates = ("2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01")
    df = quotes(spark, [*(("soja", "A", day, "100") for day in dates), *corn_quotes])
    ratios_df = markets.soy_corn_ratio(df).select("id", "price_ratio")
    assert_rows(ratios_df, [(1, None), (2, 2.0), (3, 2.0), (4, None)])


def test_publication_gap_requires_full_missing_calendar_month(spark):
    dates = ("2023-01-01", "2023-02-28", "2023-03-31", "2023-05-01", "2023-05-02")
    gaps_df = coverage.publication_gaps(
        make_soy_quotes(spark, *((day, "1") for day in dates))
    )
    assert texts(gaps_df) == [("soja", "A", "2023-03-31", "2023-05-01", "1")]


def test_diff_of_single_snapshot_marks_all_rows_added(spark):
    snapshot_df = frame(
        spark, schemas.SNAPSHOT_LINE, [(1, "v"), (2, "v"), (3, "v", "")]
    )
    assert_rows(
        history.diff_snapshots(snapshot_df).select("product", "change_type"),
        [(None, "added"), ("", "added")],
    )


def test_corrections_fix_single_entry_errors_and_give_unexplained_prices_null_cause(
    spark,
):
    valid_quotes = [("120", "saca")] * 9 + [
        ("2", "kg"),
        ("2000", "tonelada"),
        ("250", None),
    ]
    fixable_quotes = [
        ("-121", None),
        ("12200", "saca"),
        ("0.21", "kg"),
        ("2.05", "saca"),
    ]
    unexplained_quotes = [("600", "saca"), ("0", "saca"), ("30", "arroba")]
    df = quotes(
        spark,
        [
            ("soja", "A", None, *quote)
            for quote in valid_quotes + fixable_quotes + unexplained_quotes
        ],
    )
    actual = texts(
        units.suggest_corrections(df), "cause", "suggested_price", "suggested_unit"
    )
    assert actual == [
        *[(None, None, None)] * len(unexplained_quotes),
        ("decimal_mark", "122.00", "saca"),
        ("decimal_mark", "2.10", "kg"),
        ("sign", "121.00", None),
        ("unit", "2.05", "kg"),
    ]
