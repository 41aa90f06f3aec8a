"""Tests for partner table extraction using a Python reference, held-out sites and synthetic pages."""

import zlib
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from itertools import permutations
from statistics import mean

import pytest

from farmgate import schemas
from farmgate.operators import partner_tables
from farmgate.operators.partner_tables import (
    infer_column_mappings,
    read_partner_quotes,
    parse_table_rows,
)
from farmgate.plans.partners import MIN_CONFIDENCE
from farmgate.queries import extraction
from farmgate.scaling import joins
from farmgate.sources.inputs import read_input
from tests import brute_force
from tests.build import frame, html_table, quotes
from tests.compare import assert_rows, get_physical_plan, records, texts

COLUMNS = ("region_col", "date_col", "price_col")
DAY = "01/02/2024"
DUE = "20/03/2024"
FETCHED = "2024-02-10"
HEADINGS = ("Teto", "Praça", "Vence", "Valor", "Dia")
KNOWN_QUOTES = [
    ("soja", "VILA - MT", "2024-02-01", "120.00"),
    ("soja", "ALTO - GO", "2024-02-01", "121.00"),
    ("milho", "VILA - MT", "2024-02-01", "60.00"),
    ("milho", "ALTO - GO", "2024-02-01", "61.00"),
    *[
        ("soja", "PORTO - PR", "2024-02-01", f"{price}.00")
        for price in (140, 141, 141, 142)
    ],
]


def make_row(region, price):
    return f"{price + 5},00", region, DUE, f"R$ {price},00", DAY


REPRINTS = [make_row("Vila - MT", 120), make_row("Alto - GO", 121)]


def make_partner_pages(spark, pages):
    rows = [
        (page_id, url, html, "soja", FETCHED)
        for page_id, (url, html) in enumerate(pages)
    ]
    return frame(spark, schemas.BULLETIN, rows)


def parse_date(text):
    for date_format in ("%d/%m/%Y", "%d-%m-%Y", "%m/%Y", "%Y-%m-%d"):
        with suppress(ValueError):
            return datetime.strptime(text, date_format).date()


def brute_force_table_matches(data_dir):
    """Match each table against known quotes by trying every column permutation.

    Return a dict mapping (page_id, table_idx) to (page, rows, columns, product, reprints).
    """
    products_by_quote = defaultdict(set)
    table_matches = {}
    for quote in records(data_dir, "quotes"):
        if quote["ref_date"]:
            products_by_quote[quote["region"], quote["ref_date"], quote["price"]].add(
                quote["product"]
            )
    for page in records(data_dir, "partner_bulletins"):
        for table_idx, table in enumerate(
            brute_force.find_elements(page["html"], "table")
        ):
            rows = [[cell.text for cell in row.find("td")] for row in table.find("tr")]
            candidates = defaultdict(list)
            for cells in rows:
                parsed_cells = [
                    (text.upper(), parse_date(text), brute_force.parse_money(text))
                    for text in cells
                ]
                for columns in permutations(range(len(cells)), 3):
                    key = tuple(
                        parsed_cells[col_idx][field_idx]
                        for field_idx, col_idx in enumerate(columns)
                    )
                    for product in products_by_quote.get(key, ()):
                        candidates[columns, product].append(key)
            region_counts = {
                candidate: len({key[0] for key in keys})
                for candidate, keys in candidates.items()
            }
            top_count, runner_up_count, *_ = [
                *sorted(region_counts.values(), reverse=True),
                0,
                0,
            ]
            if top_count >= max(2, 2 * runner_up_count):
                best = max(region_counts, key=region_counts.get)
                table_matches[page["page_id"], table_idx] = (
                    page,
                    rows,
                    *best,
                    candidates[best],
                )
    return table_matches


def test_reprint_mappings_and_quotes_match_brute_force(spark, data_dir):
    table_matches = brute_force_table_matches(data_dir)
    mappings_df = extraction.learn_partner_columns(spark, data_dir).where(
        "evidence = 'reprints'"
    )
    assert_rows(
        mappings_df.select("page_id", "table_idx", *COLUMNS, "product", "n_reprints"),
        [
            (*key, *columns, product, len(reprints))
            for key, (_, _, columns, product, reprints) in table_matches.items()
        ],
    )
    expected = []
    for key, (page, rows, columns, product, _) in table_matches.items():
        for row_idx, cells in enumerate(rows):
            region, day, price = (
                cells[col_idx] if col_idx < len(cells) else None for col_idx in columns
            )
            if (
                len(cells) >= 3
                and region
                and (amount := brute_force.parse_money(price or "")) is not None
            ):
                fields = (
                    product,
                    region,
                    day,
                    amount,
                    brute_force.parse_unit(price),
                    page["fetched_at"],
                )
                expected.append((*key, row_idx, *fields, "reprints", 1.0))
    extracted_df = extraction.extract_partner_quotes(spark, data_dir)
    assert len(expected) > 50
    assert_rows(extracted_df.where("evidence = 'reprints'"), expected)


def test_model_infers_column_mappings_for_held_out_sites(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    table_matches = brute_force_table_matches(data_dir)
    holdout = {
        key: t
        for key, t in table_matches.items()
        if zlib.crc32(t[0]["url"].encode()) % 3 == 0
    }
    key_schema = f"region string, ref_date date, price {schemas.MONEY}"
    holdout_df = frame(
        spark, key_schema, [quote for table in holdout.values() for quote in table[4]]
    )
    history_df = read_input(spark, data_dir, "quotes").join(
        holdout_df, holdout_df.columns, "left_anti"
    )
    mappings_df = infer_column_mappings(
        parse_table_rows(read_input(spark, data_dir, "partner_bulletins")), history_df
    )
    predictions = [row for row in mappings_df.collect() if row[:2] in holdout]
    is_correct = {
        row: tuple(row[c] for c in COLUMNS) == holdout[row[:2]][2]
        for row in predictions
    }
    confident_results = [
        is_correct[row] for row in predictions if row.confidence >= MIN_CONFIDENCE
    ]
    print(
        f"{sum(is_correct.values())} of {len(holdout)} right, and {sum(confident_results)} of {len(confident_results)} sure ones"
    )
    assert len(predictions) == len(holdout) > 300 and {
        row.evidence for row in predictions
    } == {"model"}
    assert mean(is_correct.values()) >= 0.97
    assert mean(confident_results) >= 0.995 and len(confident_results) >= 0.9 * len(
        predictions
    )


@pytest.mark.parametrize("most_broadcast", [10**6, -1])
def test_infers_column_mappings_for_each_evidence_type(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", most_broadcast)
    monkeypatch.setattr(joins, "BROADCAST_MAX_HASHES", most_broadcast)
    new_row = make_row("Nova - BA", 99)
    corn_rows = [make_row("Vila - MT", 60), make_row("Alto - GO", 61)]
    # The ceiling prices ("Teto") coincidentally match several known quotes for Porto - PR.
    false_match_rows = [make_row("Porto - PR", price) for price in (135, 136, 137)]
    wide_row = (*new_row, *["Outra", "1"] * 200)
    pages = [
        (
            "a",
            html_table(
                *REPRINTS,
                HEADINGS,
                new_row,
                new_row,
                new_row[:3],
                wide_row,
                headers=HEADINGS,
            ),
        ),
        (
            "a",
            html_table(
                new_row, caption="Café do dia", headers=[h.upper() for h in HEADINGS]
            ),
        ),
        ("b", html_table(HEADINGS[::-1], new_row[::-1])),
        ("c", html_table(*false_match_rows, headers=HEADINGS)),
        ("d", html_table(*corn_rows, caption="")),
        ("d", html_table(new_row[::-1])),
        (
            "d",
            html_table(("Manejo do solo", DAY, "40"), caption="Cursos", headers="ABC"),
        ),
        ("e", html_table(("Nova - BA", "s/ negócio", "R$ 2,10/kg"))),
        ("e", None),
        ("e", ""),
    ]
    rows_df = parse_table_rows(make_partner_pages(spark, pages))
    mappings_df = infer_column_mappings(rows_df, quotes(spark, KNOWN_QUOTES)).cache()
    assert_rows(
        mappings_df.select(
            "page_id", "product", "n_rows", "n_reprints", *COLUMNS, "evidence"
        ),
        [
            (0, "soja", 6, 2, 1, 4, 3, "reprints"),
            (1, "cafe", 1, 0, 1, 4, 3, "layout"),
            (2, "soja", 1, 0, 3, 0, 1, "model"),
            (3, "soja", 3, 0, 1, 4, 3, "model"),
            (4, "milho", 2, 2, 1, 4, 3, "reprints"),
            (5, "soja", 1, 0, 3, 0, 1, "model"),
            (7, "soja", 1, 0, 0, None, 2, "model"),
        ],
    )
    extracted_df = read_partner_quotes(rows_df, mappings_df).where(
        "region = 'Nova - BA'"
    )
    assert texts(extracted_df, "page_id", "date_text", "price", "unit") == [
        *[(page_id, DAY, "99.00", "saca") for page_id in "000125"],
        ("7", None, "2.10", "kg"),
    ]
    mappings_df.unpersist()


def test_page_parsing_uses_one_python_worker_per_task(spark, monkeypatch):
    monkeypatch.setattr(partner_tables, "materialize", lambda df: df)
    rows_df = parse_table_rows(
        make_partner_pages(spark, [("a", html_table(*REPRINTS))])
    )
    assert get_physical_plan(rows_df).count(") ArrowEvalPython") == 1
