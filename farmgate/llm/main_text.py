"""Extract the main text of web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path with high text and punctuation density per node. Each
page's blocks are therefore grouped by path, and the totals and ratios are fused into one score.
Scores are smoothed over the path tree to boost the headings, lists and quotes between paragraphs,
then thresholded to select the content.

Text features alone cannot distinguish a short article from a long advert or comment, so scores are
also weighted by markup hints. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from farmgate.llm.corpus import text_or_empty
from farmgate.llm.page_blocks import HEADINGS, TEXT_TAGS, Block, PageBlocks
from farmgate.llm.page_names import FURNITURE_WEIGHT, get_markup_hints

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。、，；：！？،؟।]")
_MAX_LINK_DENSITY = 0.5
_DECLARED_CONTENT_WEIGHT = 2.0
_HEADLINE_WEIGHT = 4.0
# A heading should be the top-scoring path only if the page has almost no other text.
_HEADING_WEIGHT = 0.1
# Fraction of a path's score that propagates across each layout element.
_DECAY = 0.5
# How strongly a path's own score boosts the score propagated from the best path.
_OWN_SCORE_WEIGHT = 2.0
# The fused ratio of two or three sentences, enough for a full score inside an article.
_FULL_PARAGRAPH_LENGTH = 25.0


def extract_main_text(pages: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return page_id, url and the main ``text`` for each row of ``pages`` (page_id, url, html).

    A path is content if its proximity to the best path, boosted by its own score, reaches
    ``threshold``. Tables, code, figures and lists between content blocks are kept.

    Character references are decoded and whitespace is collapsed to a single space. Blocks are
    joined with newlines, and ``<br>`` also becomes a newline. Null html and pages without an
    article yield an empty string. Malformed markup is parsed on a best-effort basis, with no limit
    on page length or depth. Each input row yields one output row, regardless of its id or any
    duplicates. Other columns are ignored.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), threshold) for html in html_batch], pa.string()
        )

    text = arrow_udf(extract_batch, "string")(text_or_empty("html"))
    return pages.select("page_id", "url", text.alias("text"))


def main_text(html: str, threshold: float = 0.9) -> str:
    """Extract the main text of a single HTML page."""
    return "\n".join(block.text for block in _ScoredPage(html).article(threshold))


def _fused_ratios(blocks: list[Block]) -> float:
    """Return the geometric mean of text and punctuation per node, or 0 if mostly link text."""
    n_chars = sum(len(block.text) for block in blocks)
    n_link_chars = sum(block.link_chars for block in blocks)
    if n_link_chars > _MAX_LINK_DENSITY * n_chars:
        return 0.0
    n_punctuation = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    return ((n_chars - n_link_chars) * n_punctuation) ** 0.5 / len(blocks)


class _ScoredPage(PageBlocks):
    """A parsed page with per-path ratios. A path's *box* is its innermost layout element."""

    def __init__(self, html: str) -> None:
        super().__init__(html)
        self._declared = get_markup_hints(self)
        self._by_path = defaultdict(list)
        for block in self.blocks:
            self._by_path[block.path].append(block)
        self._ratios = {
            path: ratio
            for path, blocks in self._by_path.items()
            if self._declared[path].weight and (ratio := _fused_ratios(blocks))
        }
        self._boxes = []
        for path_id, path in enumerate(self.paths):
            is_text = path.tag in TEXT_TAGS and path.tag != "td"
            self._boxes.append(self._boxes[path.parent] if is_text else path_id)

    def article(self, threshold: float) -> list[Block]:
        """Return the blocks on content paths, plus their embedded blocks and headings."""
        if not self._ratios:
            return []
        scores = self._scores()
        best_path = max(scores, key=scores.get)
        # A markup hint on an ancestor of the best path says nothing about its other descendants.
        weights = [
            min(h.weight / self._declared[best_path].weight, 1) for h in self._declared
        ]
        proximity = self._nearness(best_path)
        smoothed = self._smoothed(scores, best_path, proximity)
        content_paths = {
            p for p, score in smoothed.items() if weights[p] * score >= threshold
        }
        indices = [
            index
            for index, block in enumerate(self.blocks)
            if block.path in content_paths
        ]
        if indices:
            indices = self._with_insets(indices, best_path, proximity, weights)
            indices = self._with_own_headings(indices, proximity, weights)
        has_title = any(self._tag_at(index) in ("h1", "h2") for index in indices)
        if self._declared[best_path].weight == FURNITURE_WEIGHT and not has_title:
            candidates = (
                p for p in self._ratios if self._declared[p].weight > FURNITURE_WEIGHT
            )
            self._ratios = {path: self._ratios[path] for path in candidates}
            return self.article(threshold)
        return [self.blocks[index] for index in indices]

    def _scores(self) -> dict[int, float]:
        """Score each path by its ratio, weighted by markup hints, nodes per parent and position.

        Comments and teasers each have a separate parent. An article is close to its headline in
        the tree, and follows the headline (or the top of the page) ahead of any comments.
        """
        scored_blocks = [block for block in self.blocks if block.path in self._ratios]
        sizes = (
            len(block.text) * self._declared[block.path].weight
            for block in scored_blocks
        )
        offsets = {}
        for block, offset in zip(scored_blocks, accumulate(sizes, initial=0)):
            offsets.setdefault(block.path, offset)

        def get_base_score(path: int) -> float:
            blocks, (weight, is_content, _) = self._by_path[path], self._declared[path]
            nodes_per_parent = len(blocks) / len({block.holder for block in blocks})
            weight *= _DECLARED_CONTENT_WEIGHT if is_content else 1
            weight *= _HEADING_WEIGHT if self.paths[path].tag in HEADINGS else 1
            return weight * self._ratios[path] * nodes_per_parent**0.5

        headline_offset, proximity = 0, [0.0] * len(self.paths)
        if headlines := [path for path in self._ratios if self.paths[path].tag == "h1"]:
            headline = max(headlines, key=get_base_score)
            headline_offset, proximity = offsets[headline], self._nearness(headline)

        def get_position_weight(path: int) -> float:
            n_chars = sum(len(block.text) for block in self._by_path[path])
            tree_weight = max(_HEADLINE_WEIGHT * proximity[self._container(path)], 1)
            return (
                tree_weight
                * (n_chars / (n_chars + abs(offsets[path] - headline_offset))) ** 0.5
            )

        return {
            path: get_base_score(path) * get_position_weight(path)
            for path in self._ratios
        }

    def _smoothed(
        self, scores: dict[int, float], best_path: int, proximity: list[float]
    ) -> dict[int, float]:
        """Return each path's proximity to the best path, boosted by the top score in its box.

        Within the best path's ``article`` only the ratios are compared, since the paragraph count
        is irrelevant there. Up to its last paragraph, nested wrappers count as one decay step.
        """
        article = self._declared[best_path].article or None
        box_scores = defaultdict(float)
        ratio_cap = min(self._ratios[best_path], _FULL_PARAGRAPH_LENGTH)
        for path, score in scores.items():
            in_article = self._declared[path].article == article
            normalized = (
                self._ratios[path] / ratio_cap
                if in_article
                else score / scores[best_path]
            )
            box_scores[self._boxes[path]] = max(
                box_scores[self._boxes[path]], normalized
            )
        end = max(
            index for index, block in enumerate(self.blocks) if block.path == best_path
        )
        preceding = {
            b.path
            for b in self.blocks[:end]
            if self._declared[b.path].article == article
        }
        return {
            path: max(proximity[path], _DECAY * (path in preceding))
            * (1 + _OWN_SCORE_WEIGHT * min(box_scores[self._boxes[path]], 1))
            for path in scores
        }

    def _container(self, path: int) -> int:
        """Return the path of the element containing this path's paragraphs, skipping wrappers."""
        if len(self._by_path[path]) > 1:
            return max(block.holder_path for block in self._by_path[path])
        return self.paths[path].parent if self.paths[path].tag in TEXT_TAGS else path

    def _nearness(self, origin: int) -> list[float]:
        """Compute the smoothing kernel: the fraction of the origin's score each path receives.

        It decays at every layout element, except when ascending to the origin's container or
        article. Exiting a table cell also decays it, as a cell of paragraphs is a layout column.
        """
        factors = [
            1 if self._is_running_text(path) else _DECAY
            for path in range(len(self.paths))
        ]
        boundary = min(
            self._container(origin), self._declared[origin].article or origin
        )
        proximity, current = {origin: 1.0}, origin
        while current:
            parent, tag, *_ = self.paths[current]
            exit_factor = _DECAY if tag == "td" else factors[current]
            proximity[parent] = proximity[current] * (
                1 if current > boundary else exit_factor
            )
            current = parent
        for path_id, path in enumerate(self.paths):
            proximity.setdefault(path_id, proximity[path.parent] * factors[path_id])
        return [proximity[path_id] for path_id in range(len(self.paths))]

    def _is_running_text(self, path_id: int) -> bool:
        """Check if a path is a text element, or a section of an article or declared content."""
        path = self.paths[path_id]
        parent_hints = self._declared[path.parent]
        if parent_hints.article and (
            path.tag in ("section", "header") or path.variant in HEADINGS
        ):
            return True
        is_plain_section = path.tag == "section" and not path.variant
        return path.tag in TEXT_TAGS or (parent_hints.is_content and is_plain_section)

    def _with_insets(
        self,
        indices: list[int],
        best_path: int,
        proximity: list[float],
        weights: list[float],
    ) -> list[int]:
        """Add non-prose blocks, such as tables and code, that are embedded in the content.

        Links must be part of the body text, since a box of links is navigation wherever it appears.
        """
        article = self._declared[best_path].article or None
        selected = set(indices)

        def is_embedded(index: int, path: int) -> bool:
            is_between = indices[0] < index < indices[-1]
            is_inside = is_between or self._declared[path].article == article
            is_structured = self.paths[path].tag in TEXT_TAGS - {"p", "li"} - HEADINGS
            is_structured |= (
                is_between and self.paths[self.paths[path].parent].tag in TEXT_TAGS
            )
            is_eligible = proximity[path] == 1 or (
                path in self._ratios and is_structured
            )
            return is_inside and is_eligible and weights[path] == 1

        return [
            i
            for i, b in enumerate(self.blocks)
            if i in selected or is_embedded(i, b.path)
        ]

    def _with_own_headings(
        self, indices: list[int], proximity: list[float], weights: list[float]
    ) -> list[int]:
        """Add headings directly above content, and drop a trailing one that heads boilerplate."""

        def is_near_content(index: int) -> bool:
            path = self.blocks[index].path
            hints = self._declared[path]
            first_hints = self._declared[self.blocks[indices[0]].path]
            score = proximity[path] * (
                _DECLARED_CONTENT_WEIGHT if hints.is_content else 1
            )
            in_content = (hints.article or None) == first_hints.article or indices[
                0
            ] < index
            if index + 1 == indices[0] and self._tag_at(index) == "h1":
                in_content |= self._tag_at(indices[0]) not in HEADINGS
            return weights[path] * max(score, in_content) >= _DECAY

        following = self.blocks[indices[-1] + 1 : indices[-1] + 2]
        precedes_boilerplate = following and following[0].stays_inside
        if precedes_boilerplate and self._tag_at(indices[-1]) in HEADINGS - {"h1"}:
            indices = indices[:-1]
        preceding = [index - 1 for index in indices[1:]]
        if indices and all(self._tag_at(index) != "h1" for index in indices):
            headlines = [
                i
                for i in range(indices[0])
                if self._tag_at(i) == "h1" and is_near_content(i)
            ]
            preceding += headlines[-1:] or [indices[0] - 1]
        headings = (
            i
            for i in preceding
            if i >= 0 and self._tag_at(i) in HEADINGS and is_near_content(i)
        )
        return sorted({*indices, *headings})

    def _tag_at(self, index: int) -> str:
        return self.paths[self.blocks[index].path].tag
