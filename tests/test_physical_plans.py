"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from farmgate.queries import analysis, dashboard, extraction, markets, warehouse
from farmgate.session import overridden
from farmgate.sources import inputs
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(inputs, "_BYTES_PER_CORE", 0)
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_monthly_change_prunes_columns_and_aggregates_before_shuffle(spark, data_dir):
    plan = get_physical_plan(analysis.monthly_price_change(spark, data_dir))
    assert (
        "ReadSchema: struct<product:string,ref_date:date,price:decimal(12,2)>" in plan
    )
    assert "GreaterThan(price,0.00)" in plan
    operators = plan_operators(plan)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )


def test_user_filters_are_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(dashboard.filter_quotes(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert all(
        predicate in pushed_filters
        for predicate in ("In(product", "In(region", "LessThanOrEqual(ref_date")
    )
    assert "Exchange" not in plan_operators(plan)


def test_iqr_outliers_uses_broadcast_join_without_shuffle(spark, data_dir):
    operators = plan_operators(
        get_physical_plan(analysis.iqr_outliers(spark, data_dir))
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "query",
    [
        extraction.discover_bulletin_links,
        extraction.extract_page_quotes,
        extraction.align_cells_to_headers,
    ],
)
def test_pages_are_parsed_once_without_shuffle(spark, data_dir, query):
    operators = plan_operators(get_physical_plan(query(spark, data_dir)))
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


@pytest.mark.parametrize(
    "query",
    [
        extraction.route_bulletin_links,
        dashboard.adaptive_histogram,
        markets.regional_coverage,
        markets.lagged_product_correlation,
        markets.soy_corn_price_ratio,
        warehouse.snapshot_diff,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, data_dir, query):
    operators = plan_operators(get_physical_plan(query(spark, data_dir)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
