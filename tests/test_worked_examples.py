"""Tests for market analyses on small synthetic datasets with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from farmgate import schemas
from farmgate.operators import (
    coverage,
    history,
    markets,
    models,
    star,
    timeseries,
    units,
)
from farmgate.operators.distributions import box_by_region
from tests.build import frame, quotes
from tests.compare import assert_rows, texts

JANUARY = date(2024, 1, 1)


@pytest.fixture
def states(spark):
    return frame(
        spark, schemas.STATE_CODE, [("MT", "west"), ("GO", "west"), ("PR", "south")]
    )


def make_soy_quotes(spark, *observations):
    """Build soy quotes dated 2024-01-15 from (region, price[, unit[, time]]) tuples."""
    return quotes(
        spark, [("soja", region, "2024-01-15", *rest) for region, *rest in observations]
    )


def monthly(product, prices, first_month=0):
    monthly_prices = enumerate(prices, first_month)
    return [
        (product, "A", f"{2020 + n // 12}-{n % 12 + 1:02d}-15", str(p))
        for n, p in monthly_prices
    ]


def test_rollup_weights_by_volume_and_keeps_unknown_regions(spark, states):
    rows = [
        (1, 1, 1, "10", "1"),
        (2, 1, 2, "20", "3"),
        (3, 1, None, "60", "0"),
        (4, 9, 1, "5"),
    ]
    facts_df = frame(
        spark, schemas.FACT, [(*r[:3], "2024-01-15", *r[3:]) for r in [*rows, rows[0]]]
    )
    products_df = frame(spark, schemas.DIM_COMMODITY, [(1, "soja")])
    regions_df = frame(spark, schemas.DIM_REGION, [(1, "A", "MT"), (2, "B", "GO")])
    assert_rows(
        star.roll_up_prices(facts_df, products_df, regions_df, states).drop(
            "product", "ref_year"
        ),
        [
            ("state", "west", "MT", 1, 10.0, Decimal("1.00"), 10.0),
            ("state", "west", "GO", 1, 20.0, Decimal("3.00"), 20.0),
            ("state", "unknown", "unknown", 1, 60.0, None, None),
            ("macro_region", "west", None, 2, 15.0, Decimal("4.00"), 17.5),
            ("macro_region", "unknown", None, 1, 60.0, None, None),
            ("country", None, None, 3, 30.0, Decimal("4.00"), 17.5),
        ],
    )


def test_seasonal_index_uses_complete_years_only(spark):
    # January's price is 6.5 times the annual mean of 2 in year one, and equals the mean in year two.
    df = quotes(spark, monthly("soja", [13] + [1] * 11 + [7] * 12 + [999]))
    seasonal_df = timeseries.seasonal_index(df).where("month_of_year < 3")
    assert_rows(
        seasonal_df, [("soja", 1, 2, 3.75, 1.0, 6.5), ("soja", 2, 2, 0.75, 0.5, 1.0)]
    )


def test_lagged_correlation_detects_shifted_series(spark):
    df = quotes(
        spark, monthly("soja", [1, 3] * 6) + monthly("milho", [9, 5] * 6, first_month=2)
    )
    assert_rows(timeseries.lagged_correlation(df), [("soja", "milho", 2, 12, -1.0)])


def test_macro_region_gap_is_relative_to_overall_mean(spark, states):
    df = make_soy_quotes(
        spark, ("A - MT", "10"), ("B - GO", "20"), ("C - PR", "60"), ("D - XX", "99")
    )
    assert_rows(
        markets.macro_region_gap(df, states).drop("product", "month"),
        [("west", 2, 15.0, 30.0, 0.5), ("south", 1, 60.0, 30.0, 2.0)],
    )


def test_spread_rounds_regional_means_then_breaks_ties_by_name(spark):
    df = make_soy_quotes(
        spark, ("B", "8.00"), ("A", "7.99"), ("A", "8.00"), ("D", "9.01"), ("C", "9.01")
    )
    assert texts(markets.arbitrage_spread(df)) == [
        ("soja", "2024-01-15", "4", "A", "8.00", "C", "9.01", "12.63")
    ]


def test_publication_lag_excludes_negative_lags_from_median(spark):
    timestamps = (
        "01-14T23:59:59",
        "01-15T00:00:00",
        "01-18T12:00",
        "02-14T23:00:00",
        "02-15T00:00:00",
    )
    df = make_soy_quotes(spark, *(("A", "1", None, f"2024-{ts}") for ts in timestamps))
    assert_rows(coverage.publication_lag(df), [("soja", JANUARY, 5, 1, 1, 16.5, 31)])


def test_coverage_lists_states_without_quotes(spark, states):
    region_dates = [
        ("A - MT", "2023-01-05"),
        ("A - MT", "2024-01-01"),
        ("B - MT", "2024-01-01"),
    ]
    df = quotes(
        spark,
        [
            ("soja", *region_date, "1")
            for region_date in [*region_dates, ("C - GO", None)]
        ],
    )
    assert_rows(
        coverage.regional_coverage(df, states).drop("product", "macro_region"),
        [("MT", 3, 2, 2, JANUARY), ("GO", 0, 0, 0, None), ("PR", 0, 0, 0, None)],
    )


def test_adjusted_index_is_stable_when_high_price_region_stops_reporting(spark):
    df = quotes(
        spark, [*monthly("soja", [100, 100]), ("soja", "B", "2020-01-15", "400")]
    )
    first, second = models.coverage_adjusted_index(df).orderBy("month").collect()
    assert (first.n_regions, second.n_regions) == (2, 1)
    # The price ratio starts at 2; each of the nine remaining iterations divides its log by 4.
    assert first.adjusted_price / second.adjusted_price == pytest.approx(
        2 ** (0.25**9), rel=1e-9
    )


def test_trend_fits_price_doubling_every_four_years(spark):
    dates = [date(1980, 1, 1) + timedelta(1461 * n) for n in range(12)]
    df = quotes(
        spark, [("soja", "A", str(day), str(2**n)) for n, day in enumerate(dates)]
    )
    assert_rows(models.fit_trends(df), [("soja", "A", 12, JANUARY, 2**0.25, 2048.0)])


def test_reconciliation_counts_distinct_keys_with_null_safe_equality(spark):
    batch_df = make_soy_quotes(spark, (None, "1"), (None, "1"), ("A", "2"))
    existing_df = make_soy_quotes(spark, (None, "1"), ("A", "3"), ("B", "2"))
    assert_rows(history.reconcile(batch_df, existing_df), [("soja", JANUARY, 1, 1, 2)])


def test_unit_conversion_is_case_insensitive_and_reports_unknown_units(spark):
    prices = {
        "saca": "120",
        "Saca": "121",
        "KG": "2",
        "tonelada": "2050",
        "arroba": "30",
    }
    df = make_soy_quotes(spark, *(("A", price, unit) for unit, price in prices.items()))
    monthly_df = timeseries.monthly_change(units.convert_to_sacks(df))
    assert texts(monthly_df, "avg_price", "n_quotes") == [("121.00", "4")]
    assert_rows(units.unconvertible_units(df), [("arroba", 1)])


def test_box_by_region_breaks_ties_at_cutoff_by_name(spark):
    top_region_quotes = [(f"Z{n}", "1") for n in range(14)] * 2
    box_stats_df = box_by_region(
        make_soy_quotes(spark, *top_region_quotes, ("B", "1"), ("A", "1"), ("a", "1"))
    )
    assert texts(box_stats_df.where("n_quotes = 1"), "region") == [("A",)]
