"""Unit tests for the column expressions."""

import statistics
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farmgate.functions import dates, money, regions, text
from farmgate.functions.markup import links_in, tables_in
from farmgate.functions.statistics import Moments, rounded_mean
from tests.build import frame
from tests.compare import texts, collect_tuples

TEXT_CASES = {
    money.parse_money: {
        "R$ 1.041,20/sc": "1041.20",
        "87,50": "87.50",
        "132.5": "132.50",
        "1.234": "1.23",
        "1,234.56": "1.23",
        "-5,50": "5.50",
        "12,": "12.00",
        ",005": "0.01",
        "120,00/60kg": "120.01",
        "0" * 50 + "7": "7.00",
        "9999999999,994": "9999999999.99",
        **dict.fromkeys(["9999999999,995", "1,2,3", "1.234.567", "n/d", ".", "", None]),
    },
    money.parse_plain_number: {
        " 87.5\t": "87.5",
        "-.5E1": "-5.0",
        **dict.fromkeys(
            ["87,50", "R$ 87.50", "1f", "0x10", "Infinity", "\u00a01", "", None]
        ),
    },
    money.unit_of: {
        "R$ 100,00/SC": "saca",
        "50,00/Kg": "kg",
        "2.500,00/ton": "tonelada",
        "1/t ou 1/kg": "kg",
        "120,00/60kg": "saca",
        "": "saca",
    },
    money.money_label: {
        "1234.5": "R$ 1.234,50",
        "-0.07": "R$ -0,07",
        "0": "R$ 0,00",
        "9999999999.99": "R$ 9.999.999.999,99",
        "abc": "—",
        None: "—",
    },
    dates.parse_date: {
        **dict.fromkeys(
            ["5/3/2024", "2024-3-5", "05-03-2024", "\u00a005/03/2024\n"], "2024-03-05"
        ),
        "03/2024": "2024-03-01",
        "10/10/1582": "1582-10-10",
        "1/1/0001": "0001-01-01",
        **dict.fromkeys(
            ["30/02/2024", "15/03/24", "15.03.2024", "2024-03-15T00:00:00", "0/2024"]
        ),
        **dict.fromkeys(
            ["5/3-2024", "03-2024", "2024/03/05", "1/1/0000", "١/١/٢٠٢٤", " ", None]
        ),
    },
    dates.parse_time: {
        "2024-01-16T08:30:00": "2024-01-16 08:30:00",
        "2024-01-16T08:30:00.25": "2024-01-16 08:30:00.250000",
        **dict.fromkeys(
            ["2024-01-16 08:30:00", "2024-01-16T08:30:00Z", "2024-01-16T24:00:00"]
        ),
    },
    text.product_name: {
        "SOJA": "soja",
        "\t Café\u00a0": "café",
        " \n": None,
        "": None,
        None: None,
    },
    text.region_name: {
        "mato  grosso ": "MATO  GROSSO",
        # Synthetic mojibake (incorrectly decoded accents).
        "SÃ£o JosÃ© do AÃ§u": "SÃO JOSÉ DO AÇU",
        "ParÃ¡": "PARÃ¡",
        "straße\u3000": "STRASSE",
        "\u200b": "\u200b",
        "\u2028": None,
    },
    regions.place_of: {
        "VILA  - MT": "VILA",
        "A - B - MTX": "A - B",
        "A-B": "A-B",
        None: None,
    },
    regions.state_of: {
        "VILA -  MT": "MT",
        "A - B - MTX": "MT",
        "A - - B": "B",
        "A-B": None,
    },
    regions.fold: {"São João d'Oeste - pr": "SAOJOAODOESTEPR", "Ñ 2": "2"},
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_string_function_returns_expected_values(spark, function):
    cases = TEXT_CASES[function]
    df = frame(spark, "value string", [(value,) for value in cases])
    assert (
        dict(texts(df.select("value", function(col("value")).alias("result")))) == cases
    )


def test_numeric_prices_keep_sign_and_round_to_nearest_cent(spark):
    cases = {
        2.675: "2.68",
        -2.675: "-2.68",
        125.456: "125.46",
        100.0: "100.00",
        1e10: None,
    }
    df = frame(spark, "number double, text string", [(number, "7") for number in cases])
    price = money.parse_price(col("number"), col("text")).cast("string")
    assert dict(collect_tuples(df.select("number", price))) == cases


def test_mean_just_below_half_cent_rounds_down(spark):
    price = when(col("id") < 10_000, "0.01").otherwise("0.00").cast("decimal(12,2)")
    assert spark.range(20_001).agg(rounded_mean(price)).first()[0] == Decimal("0.00")


def test_percent_change_rounds_half_away_from_zero(spark):
    pairs = [
        ("200.01", "200.00"),
        ("199.99", "200.00"),
        ("1.00", "0.00"),
        ("1.00", None),
    ]
    prices_df = frame(spark, "new decimal(12,2), old decimal(12,2)", pairs)
    changes_df = prices_df.select(
        money.percent_change(col("new"), col("old")).cast("string")
    )
    assert collect_tuples(changes_df) == [("0.01",), ("-0.01",), (None,), (None,)]


@pytest.mark.parametrize(
    "prices",
    [
        ["0.10"] * 7,
        ["1.00", "1.00", "1.00", "1.01"],
        ["9999999999.98", "9999999999.99"],
    ],
)
def test_stddev_avoids_catastrophic_cancellation(spark, prices):
    df = frame(spark, "price decimal(12,2)", [(price,) for price in prices])
    expected = float(statistics.stdev(map(Decimal, prices)))
    actual = df.agg(Moments.of(col("price")).stddev).first()[0]
    assert actual == pytest.approx(expected, rel=1e-14, abs=0)


def test_stddev_does_not_overflow_with_large_prices_and_counts(spark):
    rows = [("1000000000", 10**12), ("3000000000", 10**12)]
    counts_df = frame(spark, "price decimal(12,2), copies bigint", rows)
    moments = Moments.of(col("price"), col("copies"))
    assert counts_df.agg(moments.mean, moments.stddev).first() == pytest.approx(
        (2e9, 1e9)
    )


def scan(spark, scanner, html):
    page_df = frame(spark, "html string", [(html,)])
    return collect_tuples(page_df.select(scanner(col("html"))))[0][0]


def test_links_keep_query_strings_and_skip_comments_and_scripts(spark):
    html = """<!-- <a href="a">a</a> --><script>"<a href='b'>"</script><a name="top">top</a>
        <A title="1 > 0" HREF="/p?a=1&regiao=2&amp;c" href="2nd" rel=next> Rio <b>Verde</b></A>"""
    assert scan(spark, links_in, html) == [
        {"href": "/p?a=1&regiao=2&c", "rel": "next", "text": "RioVerde"}
    ]


def test_outer_table_includes_nested_text_but_not_nested_rows(spark):
    html = "<table><tr><th colspan=' 2'>A<tr><td>x<table><caption>c<tr><td>y</table>z<td>w</table>"
    outer, inner = scan(spark, tables_in, html)
    assert outer == {
        "caption": "",
        "th_texts": ["A"],
        "first_row": [{"text": "A", "colspan": " 2"}],
        "rows": [[], ["xcyz", "w"]],
    }
    assert (inner["caption"], inner["rows"]) == ("c", [["y"]])


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<!--", "<script>", '<td a="', "<a b='c' =", "<!["]
)
def test_table_scanner_handles_megabyte_of_unclosed_markup(spark, junk):
    html = "<table><caption>first</caption></table>" + junk * (1_000_000 // len(junk))
    assert [table["caption"] for table in scan(spark, tables_in, html)] == ["first"]


def test_table_scanner_peak_python_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda scan_batch, _: scan_batch)
    cells = [f"{n} reais por saca de sessenta quilos" for n in range(40)]
    page = "<table><tr><td>" + "<td>".join(cells)
    peak_bytes = []
    for n_pages in (10, 300, 1200):
        pages = pa.array([page, None] * n_pages)
        tracemalloc.start()
        result = tables_in(pages)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        rows = [[table["rows"] for table in tables] for tables in result.to_pylist()]
        assert rows == [[[cells]], []] * n_pages
    assert peak_bytes[2] < 1.5 * peak_bytes[1]
