"""Content and boilerplate hints derived from a page's tags, classes and ids.

Semantic HTML elements for menus, footers and sidebars are always treated as boilerplate. Class and
id names are weaker signals, since an article about "side effects" can match them too, so they
reduce a path's weight but never to zero.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from farmgate.llm.page_blocks import PageBlocks, TagPath

BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog search".split())
# Keywords that almost always indicate boilerplate, in English and four other languages.
BOILERPLATE_NAMES = (
    """nav navbar navigation menu breadcrumb crumb pagination pager toolbar topbar
    masthead banner footer contentinfo sidebar aside complementary teaser
    share sharing login signup subscribe newsletter cookie gdpr popup modal dialog overlay
    ad advert advertisement advertising sponsor sponsored promo
    werbung anzeige publicidad publicidade publicite anuncio
    comment reply replies disqus kommentar kommentare comentario commentaire""".split()
)
# Keywords that often indicate boilerplate, but can also refer to a topic or part of the article.
UNLIKELY_CONTENT_NAMES = frozenset(
    """foot copyright legal disclaimer side rail widget related recommended popular trending social
    tags search notice alert consent responses discussion""".split()
)
# Keywords that identify headers and main content, respectively.
HEADER_NAMES = frozenset("header head".split())
CONTENT_NAMES = frozenset("article main content post story entry".split())

FURNITURE_WEIGHT, DOUBTFUL_WEIGHT = 0.02, 0.4

_BOILERPLATE_WORD_PATTERN = re.compile(
    rf"(?:{'|'.join(BOILERPLATE_NAMES)})s?(?:box|bar|list|slot|unit|area)?"
)


class MarkupHints(NamedTuple):
    """A path's weight (0 to 1), whether it is inside content, and its article path (0 if none)."""

    weight: float
    is_content: bool
    article: int


def get_markup_hints(page: PageBlocks) -> list[MarkupHints]:
    """Return the hints for each path, based on its own markup and that of its ancestors.

    An element that contains the headline and most of the text is a page wrapper, so it is not
    penalized for having a boilerplate name or being a form.
    """
    n_chars = [0] * len(page.paths)
    has_h1_or_main = [path.tag in ("h1", "main") for path in page.paths]
    for block in page.blocks:
        n_chars[block.path] += len(block.text)
    for path_id in range(len(page.paths) - 1, 0, -1):
        n_chars[page.paths[path_id].parent] += n_chars[path_id]
        has_h1_or_main[page.paths[path_id].parent] |= has_h1_or_main[path_id]
    hints = [MarkupHints(1.0, False, 0)]
    for path_id, path in enumerate(page.paths[1:], 1):
        parent_hints = hints[path.parent]
        tokens = path.names | path.anchor
        is_content = path.tag in ("article", "main") or bool(tokens & CONTENT_NAMES)
        is_content |= parent_hints.is_content
        is_page_wrapper = has_h1_or_main[path_id] and 2 * n_chars[path_id] > n_chars[0]
        if path.tag in BOILERPLATE_TAGS or (path.tag == "header" and not is_content):
            weight = 0.0
        else:
            weight = (
                1.0
                if is_page_wrapper
                else _compute_name_weight(path, parent_hints, is_content)
            )
        article = path_id if path.tag == "article" else parent_hints.article
        hints.append(MarkupHints(min(weight, parent_hints.weight), is_content, article))
    return hints


def _compute_name_weight(
    path: TagPath, parent_hints: MarkupHints, is_content: bool
) -> float:
    tokens = path.names | path.anchor
    if path.tag == "form":
        return 0.0
    if any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, tokens)) or (
        tokens & HEADER_NAMES and not is_content
    ):
        return FURNITURE_WEIGHT
    # Ignore the ids of article sections here: they are link anchors derived from heading text.
    is_article_section = parent_hints.article or (
        parent_hints.is_content and path.tag != "div"
    )
    return (
        DOUBTFUL_WEIGHT
        if (path.names if is_article_section else tokens) & UNLIKELY_CONTENT_NAMES
        else 1.0
    )
