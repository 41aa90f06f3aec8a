"""Tests for edge-case job inputs. The corrupted files and pages are synthetic."""

from pathlib import Path

import pytest

from farmgate import schemas
from farmgate.operators import bulletins, column_roles, outliers
from farmgate.operators.history import select_new_quotes
from farmgate.plans.explore import run_exploration
from farmgate.plans.load import run_load
from farmgate.sources.tables import Table
from farmgate.sources.warehouse import Warehouse
from tests.build import (
    frame,
    html_table,
    make_price_history,
    quotes,
    raw_json,
    write_files,
)
from tests.compare import assert_rows, texts

# The mean is 0.32 and three standard deviations are exactly 0.31.
BOUNDARY_PRICES = ["0.32"] * 17 + ["0.63", "0.01"]


def pages(spark, *htmls):
    return frame(
        spark,
        schemas.BULLETIN,
        [(n, "u", html, "soja") for n, html in enumerate(htmls)],
    )


def test_exploration_does_not_round_raw_prices(spark, lake):
    prices = [0.004, 2.675, 2e10]
    write_files(
        lake.raw, {"a.json": raw_json(*(("soja", "A", "", price) for price in prices))}
    )
    exploration = run_exploration(spark, lake)
    stats = exploration.statistics.first()
    assert [stats.n_quotes, stats.min_price, stats.median_price, stats.max_price] == [
        3,
        *prices,
    ]
    assert stats.stddev_price == pytest.approx(2e10 / 3**0.5)
    nonempty_bins_df = exploration.charts["histogram"].where("n_quotes > 0")
    assert_rows(nonempty_bins_df.select("bin", "n_quotes"), [(1, 2), (30, 1)])


def test_price_at_exactly_three_sigma_is_not_an_outlier(spark):
    history_df = make_price_history(spark, soja=BOUNDARY_PRICES)
    assert outliers.sigma_anomalies(history_df).count() == 0
    assert_rows(
        outliers.sigma_clipping(history_df).select("n_rounds", "n_removed"), [(0, 0)]
    )

    later_df = quotes(
        spark, [("soja", "A", "2024-02-01", p) for p in ("0.01", "0.63", "0.64")], 50
    )
    assert texts(
        outliers.trailing_sigma_alerts(history_df.union(later_df)), "price"
    ) == [("0.64",)]
    incoming_df = later_df.union(make_price_history(spark, soja=[0]))
    flagged_df = outliers.flag_anomalies(
        incoming_df, outliers.sigma_baseline(history_df)
    )
    assert texts(flagged_df, "price") == [("0.00",), ("0.64",)]


def test_handles_extreme_colspan_values(spark):
    def make_page(span):
        header_row = f'<tr><th>Praça<th colspan="-99999999999">X<th>Data<th colspan="{span}">Preço'
        return f"<table>{header_row}<tr><td>A<td>1/1/2024<td>1,00</table>"

    wide_df = pages(spark, make_page(2**31 - 1), make_page(10**20))
    assert texts(bulletins.align_cells(wide_df), "header") == [("Preço",)] * 2
    columns_df = bulletins.expand_headers(
        bulletins.select_price_tables(pages(spark, make_page(100_001)))
    )
    spans_df = columns_df.groupBy("header").agg({"col_idx": "max"})
    assert_rows(spans_df, [("Praça", 0), ("Data", 1), ("Preço", 100_002)])


def test_change_column_is_not_inferred_as_price_regardless_of_batch(spark, tmp_path):
    row = ("Vila", "15/01/2024", "121,50", "1,1%")
    headers = ("Praça", "Data", "Preço", "Variação")
    base_htmls = [html_table(row, headers=headers), html_table(row)]
    model_table = Table(spark, str(tmp_path), column_roles.MODEL_SCHEMA)
    for htmls in (
        base_htmls,
        [*base_htmls, html_table(("Vila - MT", "15/01/2024", "R$ 121,50"))],
    ):
        result_df = column_roles.extract_quotes_by_role(
            pages(spark, *htmls), model_table
        )
        assert texts(result_df, "price") == [("121.50",)] * len(htmls)
    assert [path.name for path in tmp_path.iterdir()] == ["00000001"]


def test_load_reads_only_month_partitions_in_batch(spark, lake):
    history = Warehouse(spark, lake.warehouse).quotes
    stored = [
        ("soja", "A", day, "1")
        for day in ("2020-01-05", "2024-06-05", "2022-03-05", None)
    ]
    history.replace(quotes(spark, stored, first_id=100))
    for path in Path(history.path).rglob("*.parquet"):
        if not str(path.parent).endswith(("=2020/ref_month=1", "=2024/ref_month=6")):
            path.write_bytes(b"not parquet")

    batch_df = quotes(spark, [stored[0], ("soja", "A", "2024-06-06", "1")])
    assert history.append(select_new_quotes(batch_df, history, ["id"]), "late") == 1
    assert history.read_labelled("late").first().id == history.highest_id() > 103


def test_table_replacement_is_visible_to_other_sessions(spark, lake):
    Warehouse(spark, lake.warehouse).publish("summary", prefix="shown_")
    reader = spark.newSession()
    table = Warehouse(spark, lake.warehouse).summary
    assert reader.table("shown_summary").count() == 0
    for product in ("soja", "milho"):
        table.replace(frame(spark, table.schema, [(product,)]))
        assert texts(reader.sql("SELECT product FROM shown_summary")) == [(product,)]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)
