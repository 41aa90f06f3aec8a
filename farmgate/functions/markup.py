"""Extract links and tables from HTML pages as nested arrays.

Nested tables and omitted end tags require a stack, which column expressions do not support, so
parsing runs in Python Arrow UDFs. The parsers only extract structure. Filtering links and tables
and interpreting their cells is left to the Spark operators.

An element's text is its entity-decoded, trimmed text nodes, concatenated without a separator.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from farmgate.functions.text import WHITE_SPACE

_TEXT = pa.string()
_LINK = pa.struct({"href": _TEXT, "rel": _TEXT, "text": _TEXT})
_TABLE = pa.struct(
    {
        "caption": _TEXT,
        "th_texts": pa.list_(_TEXT),
        "first_row": pa.list_(pa.struct({"text": _TEXT, "colspan": _TEXT})),
        "rows": pa.list_(pa.list_(_TEXT)),
    }
)

# Every alternative can match to the end of the input, so malformed HTML cannot cause backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Require a semicolon on named entities in attributes, or "?a=1&regiao=2" would lose "&reg".
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)", re.ASCII)

_CELL_START_TAGS = {"td", "th", "caption"}
_CELL_END_TAGS = {"/td", "/th", "/caption"}
_ROW_END_TAGS = {
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "colgroup",
}

# Flush to Arrow after this much input. As Python objects, cells take several times the page size.
_CHARS_PER_CHUNK = 256 * 1024


def links_in(html: Column) -> Column:
    """Extract (href, rel, text) for each ``a`` element with an href, in document order."""
    return _apply_html_parser(_parse_links, _LINK, html)


def tables_in(html: Column) -> Column:
    """Extract all tables, including nested ones, in order of their opening tags.

    Each struct holds the first ``caption``, all ``th_texts``, the ``first_row`` cells with
    their raw colspan values, and the td texts of all ``rows``. Captions, rows and cells
    belong only to their innermost enclosing table.
    """
    return _apply_html_parser(_parse_tables, _TABLE, html)


def _apply_html_parser(
    parser: Callable[[str], list], element_type: pa.DataType, html: Column
) -> Column:
    list_type = pa.list_(element_type)

    def parse_batch(pages: pa.Array) -> pa.Array:
        chunks, buffer, n_chars = [], [], 0
        for page in pages:
            text = page.as_py() or ""
            buffer.append(parser(text))
            n_chars += len(text)
            if n_chars >= _CHARS_PER_CHUNK:
                chunks.append(pa.array(buffer, list_type))
                buffer, n_chars = [], 0
        return pa.concat_arrays([*chunks, pa.array(buffer, list_type)])

    return arrow_udf(parse_batch, from_arrow_type(list_type))(html)


def split_markup(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (tag, attributes, following text) tuples, with entities in the text decoded.

    End tags start with a slash. The tag is empty for comments, scripts and the start of the page.
    """
    parts = _MARKUP_PATTERN.split(html)
    yield "", "", unescape(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        yield (tag or "").lower(), attributes, text and unescape(text)


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    return (
        (tag, attributes, text.strip(WHITE_SPACE))
        for tag, attributes, text in split_markup(html)
    )


def get_attribute(attributes: str, attribute_name: str) -> str | None:
    """Return the decoded value of a tag attribute, or None if it is missing."""
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == attribute_name:
            return _ATTRIBUTE_ENTITY_PATTERN.sub(
                lambda entity: unescape(entity[0]), "".join(value_groups)
            )
    return None


def _parse_links(html: str) -> list[tuple]:
    links, texts = [], []
    for tag, attributes, text in _tokenize_html(html):
        if tag in ("a", "/a"):
            texts = []
            if tag == "a" and (href := get_attribute(attributes, "href")) is not None:
                links.append((href, get_attribute(attributes, "rel"), texts))
        texts.append(text)
    return [(href, rel, "".join(texts)) for href, rel, texts in links]


class _TableBuilder:
    """Parser state for one table. The ``texts`` buffer is shared with parent and nested tables."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.captions = []
        self.th_texts = []
        self.first_row = []
        self.rows = []
        self.in_row = False
        self.cell = None

    def take(self, tag: str, attributes: str) -> None:
        if tag in _CELL_START_TAGS:
            self.close_cell()
            if tag != "caption" and not self.in_row:
                self.rows.append([])
            self.in_row = tag != "caption"
            self.cell = (tag, attributes, len(self.texts))
        elif tag in _CELL_END_TAGS:
            self.close_cell()
        elif tag == "tr" or tag in _ROW_END_TAGS:
            self.close_cell()
            self.in_row = tag == "tr"
            if self.in_row:
                self.rows.append([])

    def close_cell(self) -> None:
        if self.cell is None:
            return
        (tag, attributes, start), self.cell = self.cell, None
        text = "".join(self.texts[start:])
        if tag == "caption":
            self.captions.append(text)
            return
        (self.rows[-1] if tag == "td" else self.th_texts).append(text)
        if len(self.rows) == 1:
            self.first_row.append((text, get_attribute(attributes, "colspan")))

    def finish(self) -> tuple:
        self.close_cell()
        return next(iter(self.captions), ""), self.th_texts, self.first_row, self.rows


def _parse_tables(html: str) -> list[tuple]:
    tables, table_stack, texts = [], [], []
    for tag, attributes, text in _tokenize_html(html):
        if tag == "table":
            tables.append(_TableBuilder(texts))
            table_stack.append(tables[-1])
        elif not table_stack:
            continue
        elif tag == "/table":
            table_stack.pop().close_cell()
        else:
            table_stack[-1].take(tag, attributes)
        if text:
            texts.append(text)
    return [table.finish() for table in tables]
