"""Split an HTML page's visible text into blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from farmgate.functions.markup import get_attribute, split_markup

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into text structure and page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption hgroup details summary "
    "table caption thead tbody tfoot tr th td".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside menu form fieldset dialog address "
    "center search".split()
)
# Form controls and elements whose content is not rendered.
_NON_CONTENT_TAGS = frozenset(
    "title noscript template svg iframe object canvas audio video select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as "tag-ads" or "comments-open" describe a topic or state, not the element's purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|is|with|without|no|tag|category)[-_]\S*"
    r"|\S*[-_](?:open|closed|enabled|disabled|free)(?!\S))"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class TagPath(NamedTuple):
    """A DOM path: parent index, tag, class and role tokens (``names``) and id tokens (``anchor``).

    ``variant`` distinguishes layout elements with identical tokens. It is the raw class attribute
    or, if there is none, the tag of the element's first child heading.
    """

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    anchor: frozenset[str] = frozenset()
    variant: str = ""


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``holder`` is the index of the innermost container that also has other paragraphs, and
    ``holder_path`` is its path. ``stays_inside`` is true if the previous block's parent is still
    open.
    """

    path: int
    holder: int
    holder_path: int
    stays_inside: bool
    text: str
    link_chars: int


class PageBlocks:
    """A parsed page: ``blocks`` in document order and distinct ``paths``, parents first."""

    def __init__(self, html: str) -> None:
        # During parsing, each element has its own path and text runs refer to elements by index.
        self._elements, self._runs = [TagPath(0, "")], []
        self._open = [("", 0)] * 2
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0
        self._link_depth = self._unseen_depth = self._holder_depth = 0
        for tag, attributes, text in split_markup(html):
            if tag.startswith("/"):
                self._end(tag[1:])
            elif tag:
                self._start(tag, attributes)
            if text and not self._unseen_depth:
                self._pieces.append(text)
                self._link_chars += len(text.strip()) if self._link_depth else 0
        self._end_block()
        self.paths, path_ids = self._shared_paths()
        container_ids = self._holders()
        self.blocks = [
            Block(
                path_ids[element],
                container_ids[element],
                path_ids[container_ids[element]],
                *run,
            )
            for element, *run in self._runs
        ]

    def _shared_paths(self) -> tuple[list[TagPath], list[int]]:
        path_to_id, path_ids = {self._elements[0]: 0}, [0]
        for parent, *segment in self._elements[1:]:
            path_ids.append(
                path_to_id.setdefault(
                    TagPath(path_ids[parent], *segment), len(path_to_id)
                )
            )
        return list(path_to_id), path_ids

    def _holders(self) -> list[int]:
        n_blocks = Counter(element for element, *_ in self._runs)
        for index in range(len(self._elements) - 1, 0, -1):
            element = self._elements[index]
            if element.tag == "p":
                n_blocks[index] = min(n_blocks[index], 1)
            n_blocks[element.parent] += n_blocks[index]
        container_ids = [0]
        for index, element in enumerate(self._elements[1:], 1):
            container_ids.append(
                index if n_blocks[index] > 1 else container_ids[element.parent]
            )
        return container_ids

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _NON_CONTENT_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self._end_block()
            return
        is_block = _is_block(tag)
        is_hidden = tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag == "a" and get_attribute(attributes, "href") is not None:
            self._link_depth = len(self._open)
        if is_block:
            self._end_block()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_innermost()
        # Also track an inline element nested in a hidden element with the same tag, so that its
        # end tag does not close the outer element.
        if is_block or is_hidden or self._n_open[tag]:
            parent_tag, parent = self._open[-1]
            if (
                tag in HEADINGS
                and parent_tag == "div"
                and not self._elements[parent].variant
            ):
                self._elements[parent] = self._elements[parent]._replace(variant=tag)
            variant = (
                attributes
                and tag not in TEXT_TAGS
                and get_attribute(attributes, "class")
            )
            self._open.append((tag, len(self._elements)))
            self._elements.append(
                TagPath(parent, tag, *_extract_names(tag, attributes), variant or "")
            )
            self._n_open[tag] += 1
            if is_hidden and not self._unseen_depth:
                self._unseen_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._close_innermost()

    def _close_innermost(self) -> None:
        if _is_block(self._open[-1][0]):
            self._end_block()
        self._n_open[self._open.pop()[0]] -= 1
        depths = (self._link_depth, self._unseen_depth, self._holder_depth)
        self._link_depth, self._unseen_depth, self._holder_depth = (
            depth if depth <= len(self._open) else 0 for depth in depths
        )

    def _end_block(self) -> None:
        if self._unseen_depth:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self._runs.append(
                (self._open[-1][1], self._holder_depth > 0, text, link_chars)
            )
            self._holder_depth = len(self._open) - 1
        self._pieces, self._link_chars = [], 0


def _is_block(tag: str) -> bool:
    """Check whether a tag is block-level. Custom elements (hyphenated names) count as blocks."""
    return tag in TEXT_TAGS or tag in _LAYOUT_TAGS or "-" in tag


def _is_hidden(attributes: str) -> bool:
    return bool(attributes) and (
        get_attribute(attributes, "hidden") is not None
        or bool(_HIDDEN_STYLE_PATTERN.search(get_attribute(attributes, "style") or ""))
    )


def _extract_names(tag: str, attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """Return an element's class and role tokens, and its id tokens.

    Digits are dropped so that siblings with numbered ids share a path.
    """
    labels, id_attr = [tag] if "-" in tag else [], ""
    if attributes:
        labels += [get_attribute(attributes, name) or "" for name in ("class", "role")]
        # Ignore heading ids, which only repeat the heading text.
        id_attr = "" if tag in HEADINGS else get_attribute(attributes, "id") or ""
    return _tokenize_labels(" ".join(labels)), _tokenize_labels(id_attr)


def _tokenize_labels(labels: str) -> frozenset[str]:
    return frozenset(
        map(
            str.lower,
            labels and _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", labels)),
        )
    )
