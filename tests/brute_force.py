"""Pure Python reference implementation of the page queries, using an html.parser element tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser

HOST = "https://boletins.example"
PRODUCTS = ("soja", "milho", "cafe")
SECTIONS = {"thead", "tbody", "tfoot"}
ALLOWED_PARENTS = {
    **dict.fromkeys([*SECTIONS, "caption"], {"table"}),
    "tr": {"table", *SECTIONS},
    **dict.fromkeys(["td", "th"], {"table", "tr", *SECTIONS}),
}


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            c.strip() if isinstance(c, str) else c.text for c in self.children
        )

    def find(self, *tags: str, enter_tables: bool = False) -> list[Element]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (child.tag in tags)
                if enter_tables or child.tag != "table":
                    matches += child.find(*tags, enter_tables=enter_tables)
        return matches


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.handle_endtag("a")
        if tag in ALLOWED_PARENTS and any(
            element.tag == "table" for element in self.path
        ):
            while self.path[-1].tag not in ALLOWED_PARENTS[tag]:
                self.path.pop()
            if tag in ("td", "th") and self.path[-1].tag != "tr":
                self.handle_starttag("tr", [])
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        self.path.append(element)

    def handle_endtag(self, tag):
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag == tag:
                del self.path[depth:]
            if len(self.path) == depth or self.path[depth].tag == "table":
                break

    def parse_marked_section(self, position, report=1):
        return self.parse_bogus_comment(position, report)

    def handle_comment(self, data):
        self.path[-1].children.append(Element("comment"))

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        elif parent.tag not in ("script", "style"):
            parent.children.append(data)


def find_elements(html: str | None, tag: str) -> list[Element]:
    builder = TreeBuilder()
    builder.feed(re.sub(r"(?s)<!--(?!.*-->).*", "", html or ""))
    builder.close()
    return builder.path[0].find(tag, enter_tables=True)


def parse_money(text: str) -> Decimal | None:
    cleaned = "".join(
        c for c in text if c in ("0123456789," if "," in text else "0123456789.")
    )
    if not re.fullmatch(r"\d+[.,]?\d*|[.,]\d+", cleaned):
        return None
    amount = Decimal(cleaned.replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(9999)
    )
    return amount if amount < 10**10 else None


def parse_unit(text: str) -> str:
    suffixes = [("/sc", "saca"), ("/kg", "kg"), ("/t", "tonelada"), ("", "saca")]
    return next(unit for suffix, unit in suffixes if suffix in text.lower())


def price_tables(
    html: str | None, product: str
) -> Iterator[tuple[int, str, str, Element]]:
    keywords = ("preço", "preco", "cotação", "cotacao", "r$", product)
    for index, table in enumerate(find_elements(html, "table")):
        caption = "".join(caption.text for caption in table.find("caption")[:1])
        header_text = " ".join(cell.text for cell in table.find("th"))
        if any(
            keyword in title.lower()
            for keyword in keywords
            for title in (caption, header_text)
        ):
            yield index, caption, header_text, table


def extract_headers(table: Element) -> list[str]:
    def parse_colspan(cell: Element) -> int:
        colspan = cell.attributes.get("colspan", "").strip()
        return int(colspan) if re.fullmatch(r"[+-]?[0-9]+", colspan) else 1

    cells = [cell for row in table.find("tr")[:1] for cell in row.find("td", "th")]
    return [cell.text for cell in cells for _ in range(parse_colspan(cell))]


def extract_data_rows(
    html: str | None, product: str
) -> Iterator[tuple[int, int, list[str], list[str]]]:
    for table_idx, _, _, table in price_tables(html, product):
        headers = extract_headers(table)
        for row_idx, row in enumerate(table.find("tr")):
            cells = [cell.text for cell in row.find("td")]
            if len(cells) >= 3 and cells[0]:
                yield table_idx, row_idx, cells, headers


def extract_page_quotes(html: str | None, product: str) -> list[tuple]:
    """Return quotes as (table_idx, row_idx, product, region, date_text, price, unit) tuples."""
    return [
        (
            table_idx,
            row_idx,
            product,
            *cells[:2],
            parse_money(cells[-1]),
            parse_unit(cells[-1]),
        )
        for table_idx, row_idx, cells, _ in extract_data_rows(html, product)
        if parse_money(cells[-1]) is not None
    ]


class Crawl:
    """Decodes stored HTTP responses and derives their links and routes."""

    def __init__(self, responses: list[dict]):
        self.responses = responses
        self.pages = {
            page["page_id"]: {**page, **self._decode(page)}
            for page in responses
            if page["http_status"] == 200 and page["content"] is not None
        }
        self.fetched = {
            (page["run_id"], page["url"]): page_id
            for page_id, page in sorted(self.pages.items(), reverse=True)
        }
        self.links = [
            (page_id, position, anchor.text.lower(), self._url(anchor))
            for page_id, page in self.pages.items()
            if page["page_kind"] == "index"
            for position, anchor in enumerate(self._anchors(page))
            if any(product in anchor.text.lower() for product in PRODUCTS)
            and re.search(r"(\.html|\.php|/)\Z", anchor.attributes["href"])
        ]
        self.routes = [
            (run_id, page_id, position, product, url, self.fetched.get((run_id, url)))
            for page_id, position, text, url in self.links
            for run_id in [self.pages[page_id]["run_id"]]
            for product in PRODUCTS
            if product in text
        ]

    def quotes(self, page_id: int, product: str) -> list[tuple]:
        page = self.pages[page_id]
        page_quotes = extract_page_quotes(page["html"], product)
        return [
            (page["run_id"], page_id, *quote[2:], page["fetched_at"])
            for quote in page_quotes
        ]

    def collected(self) -> list[tuple]:
        targets = [
            (route[5], route[3]) for route in self.routes if route[5] is not None
        ]
        return [
            quote
            for page_id, product in targets
            for quote in self.quotes(page_id, product)
        ]

    def chain(self, page_id: int | None) -> list[int]:
        visited = []
        while page_id is not None and page_id not in visited:
            visited.append(page_id)
            page = self.pages[page_id]
            next_links = [
                a for a in self._anchors(page) if a.attributes.get("rel") == "next"
            ]
            page_id = (
                self.fetched.get((page["run_id"], self._url(next_links[0])))
                if next_links
                else None
            )
        return visited

    @staticmethod
    def _decode(page: dict) -> dict:
        content = page["content"]
        is_utf_8 = content.decode("utf-8", "replace").encode() == content
        declares_latin_1 = "iso-8859-1" in (page["content_type"] or "").lower()
        encoding = "utf-8" if is_utf_8 and not declares_latin_1 else "iso-8859-1"
        return {"encoding": encoding, "html": content.decode(encoding)}

    @staticmethod
    def _anchors(page: dict) -> list[Element]:
        return [
            anchor
            for anchor in find_elements(page["html"], "a")
            if "href" in anchor.attributes
        ]

    @staticmethod
    def _url(anchor: Element) -> str:
        return re.sub("^(?!http)", HOST, anchor.attributes["href"])
