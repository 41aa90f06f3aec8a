"""Edge-case rows for the sample tables: extreme values, ties, nulls, blanks and corrupted text.

All data is synthetic, including the corrupted text and malformed files.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farmgate.sources.inputs import INPUT_SCHEMAS
from tests.build import arrow_table, html_table, raw_json

HOST = "https://boletins.example"
FIRST_ID = 9_000_000
MAX_PRICE = "9999999999.99"
NOON = "2024-08-01T12:00:00"
# This local time did not exist in São Paulo because daylight saving time began that night.
DST_GAP_TIME = "2018-11-04T00:30:00.000001"

QUOTES = [
    ("soja", "", "2024-03-01", "140.00", "saca", DST_GAP_TIME),
    ("soja", " são x - mt ", "2023-12-31", "141.00", "saca", "2024-07-01T00:00:00"),
    ("soja", "A - - MTX", "2023-12-30", "139.00", "saca", "2024-06-30T23:59:59.999999"),
    ("soja", "A - \u00a0PR", "1890-02-01", "0.01", "saca", None),
    ("Soja ", "LINHA\nDUPLA - SP", None, "0.00", None, None),
    ("", "😀 - GO", "2024-02-29", "-0.07", "", NOON),
    ("", "￮ - GO", "2024-02-29", "5.00", "Saca", NOON),
    ("ouro", "A - MT", "2024-01-10", "0.01", "kg", NOON),
    ("ouro", "A - MT", "2024-02-10", MAX_PRICE, "kg", NOON),
    ("ouro", "B - MT", "2024-02-10", MAX_PRICE, "kg", NOON),
    ("ouro", "B - MT", "2024-02-11", f"-{MAX_PRICE}", "kg", NOON),
    *[
        ("meio", "A - MT", "2024-01-05", price, "saca", NOON)
        for price in ("1.00", "1.01")
    ],
    *[
        ("cerca", "C", "2024-01-05", price, "saca", NOON)
        for price in "0.1 0.4 0.5 0.6 0.9".split()
    ],
    *[
        ("plano", "P - RS", f"2023-{m:02d}-15", "0.10", "saca", NOON)
        for m in range(1, 13)
    ],
    ("plano", "P - RS", "2024-01-15", "0.11", "saca", NOON),
    *[("empate", region, "2024-05-05", "7.00", "saca", NOON) for region in "BAC"],
    ("milho", "JANELA - MT", "2024-01-01", "60.00", "saca", NOON),
    *[
        ("soja", "JANELA - MT", day, "140.00", "saca")
        for day in ("2024-01-31", "2024-02-01")
    ],
    *[("cópia", None, None, "3.00", "saca", NOON)] * 40,
]

LINES = [
    ("cópia", None, None, "3.00", None, None),
    (" novo\u00a0", "\tVILA  -  MTX ", "2024-01-01", "1.00", " ", DST_GAP_TIME),
    ("novo", "VILA  -  MTX", "2024-01-01", "1.00", "kg", NOON),
    ("novo", "VILA - MT", "2024-01-01", "1.00", "kg", NOON),
    ("novo", 'DIZ "OI", \\ E\r\nSAI\r', "0001-01-01", "-1.01", "#", NOON),
    ("#novo", "\\", "9999-12-31", "-1.00", '""', NOON),
    ("product", "region", None, None, "unit", None),
    ("", "", None, None, "", None),
    (None, None, None, None, None, None),
    ("é" * 100, "😀" * 150, "2024-01-01", MAX_PRICE, "u" * 30, NOON),
    ("é" * 101, "R" * 151, "2024-01-01", "1.00", "u" * 31, NOON),
    *[("soja", "SEM ESTADO", "2024-01-01", "2.00", "saca", NOON)] * 30,
]

# Synthetic mojibake and unparseable values.
RAW_QUOTES = [
    (
        "\u2003Café\u0085",
        " sÃ£o josÃ© ",
        "\u00a029/02/2024\n",
        2.675,
        None,
        None,
        DST_GAP_TIME,
    ),
    ("café", "SÃO JOSÉ", "2024-2-29", None, "2,675", "", None),
    ("\t", "", "29/02/2023", float("nan"), "5,00", "kg", NOON),
    (None, None, "1/0001", float("inf"), None, None, None),
    (None, None, "13/2024", -0.004, None, None, None),
    ("a\nb", 'c"d\\', "01/01/0000", 9999999999.995, None, "saca", NOON),
    *[
        ("soja", "X", "1/2/2024", None, text, "kg", NOON)
        for text in (
            ".",
            ",5",
            "1.2.3,4",
            " +1e2\n",
            "1e999",
            "NaN",
            "1d",
            "٣",
            "9" * 60,
            "/T/KG",
        )
    ],
]

# Synthetic files with unusual names and malformed JSON.
RAW_FILES = {
    "_escondido.json": raw_json(("soja", "X - MT", "1/2/2024", 1)),
    "a b+c%20:ç/*.json": raw_json(
        ("soja", "X - MT", "1/2/2024", "1,00", "kg", DST_GAP_TIME)
    ),
    "tipos.json": raw_json(
        (True, ["X"], 2024, True, {}, "2024-02-30T00:00:00"), (), ("", "")
    ),
    "fração.json": raw_json(
        ("soja", "Y", None, 1e2, "u" * 31, "2024-01-01T00:00:00.1234567")
    ),
    "sobra.json": raw_json(("soja", "Z", None, 1)) + " x",
    "misto.json": '[{"preco": 1}, 2]',
    "nulo.json": '[{"preco": 1}, null]',
    "aspas.json": "[{'preco': 1}]",
    "vazio.json": "",
    "MAIÚSCULO.JSON": raw_json(("soja", "W", None, 1)),
}

_ROW = ("Vila - MT", "01/02/2024", "R$ 9,90/kg")
PAGES = [
    "<table><tr><td>sem fim<td>1<td>2<caption>R&#36;",
    "<table><th colspan=-1>Preço<th colspan='2.0'>b<th colspan=+2>c<tr><td>a<!--x--> b<td><td>1",
    '<table title="a>b"><caption>Soja</caption><tr><th>a<td>b<td>c<td>3 < 4</table>',
    f"<table><caption>cafe e soja</caption><tr><td>fora<td>x<td>{html_table(_ROW)}</table>",
    f"<script>'{html_table(_ROW)}'</script><!-- {html_table(_ROW)}",
    html_table(_ROW),
    html_table(_ROW),
    "",
    None,
]


def _stored_pages() -> list[tuple]:
    def make_bulletin(path: str, next_path: str, status: int = 200) -> tuple:
        body = f'{html_table(_ROW)}<a rel="NEXT" href="/x"></a><a href="{next_path}" rel=next>'
        return "bulletin", HOST + path, status, None, body.encode("latin-1")

    links = (
        "<a href=/a.html>so<b>ja</b> e MILHO e soja</a><a name=x>cafe</a><a href>cafe</a>"
        "<a href='/b&#46;php'>cafe<a href='/a.html'>soja</a><a href='sumiu/'>milho</a>"
    )
    return [
        ("index", f"{HOST}/", 200, "text/html; charset=utf-8", links.encode()),
        ("index", f"{HOST}/", 200, None, b""),
        ("index", f"{HOST}/", 200, None, b"\xed\xa0\x80<![ <a"),
        ("index", f"{HOST}/", 200, None, b"\xef\xbb\xbf\x00"),
        make_bulletin("/a.html", "/b.php", status=503),
        make_bulletin("/a.html", "/p?n=0&amp;x"),
        make_bulletin("/a.html", "/b.php"),
        make_bulletin("/b.php", "/b.php"),
        *[
            make_bulletin(f"/p?n={n}&x", f"/p?n={n + 1 if n < 8 else 3}&x")
            for n in range(9)
        ],
    ]


def _edge_case_rows(latest_snapshot: str) -> dict[str, list[tuple]]:
    def add_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, FIRST_ID)]

    fact = (FIRST_ID, 1, FIRST_ID + 1, "2024-01-01", "5.00", "-1.00", "é" * 50, NOON)
    return {
        "quotes": add_ids(QUOTES),
        "snapshot_rows": add_ids([(latest_snapshot, *line) for line in LINES]),
        "raw_quotes": [
            ("😀.json", pos, *record) for pos, record in enumerate(RAW_QUOTES)
        ],
        "raw_files": [(name, content, NOON) for name, content in RAW_FILES.items()],
        "bulletins": add_ids([(f"{HOST}/fixa", html, "soja", NOON) for html in PAGES]),
        "partner_bulletins": add_ids(
            [(f"{HOST}/fixa", html, "soja", NOON) for html in PAGES]
        ),
        "stored_pages": add_ids([(FIRST_ID, *page, NOON) for page in _stored_pages()]),
        "dim_commodity": add_ids([("soja", "kg")]),
        "dim_region": add_ids(
            [("SEM ESTADO", None)] * 3 + [("SEM ESTADO", ""), ("X", "ZZ")]
        ),
        "staged_facts": [fact] * 20
        + [(-1,), (-2, 1, None, "2024-01-01", MAX_PRICE, "999999.99")],
    }


def write_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the input tables from ``source`` to ``target``, appending the edge-case rows."""
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in INPUT_SCHEMAS}
    edge_cases = _edge_case_rows(
        max(tables["snapshot_rows"]["snapshot_name"].to_pylist())
    )
    for name, table in tables.items():
        edge_case_table = arrow_table(INPUT_SCHEMAS[name], edge_cases.get(name, []))
        combined = pa.concat_tables(
            [table.cast(edge_case_table.schema), edge_case_table]
        )
        pq.write_table(combined, target / f"{name}.parquet")
