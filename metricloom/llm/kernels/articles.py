"""Extract the main article from a parsed HTML tree by scoring its paragraphs."""

from collections import Counter

from metricloom.llm.kernels.captions import find_captioned_nodes
from metricloom.llm.kernels.markup import (
    CONTAINERS,
    HEADINGS,
    LISTS,
    Node,
    subtree_sums,
)

# Fraction of a paragraph's score propagated to each ancestor container, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# A paragraph scores up to one point for reaching SHORT_PARAGRAPH characters, plus one per
# CHARACTERS_PER_POINT characters and one per comma.
SHORT_PARAGRAPH, CHARACTERS_PER_POINT = 25, 100
COMMAS = ",،、，"
# Bonuses for containers whose tag or name suggests an article (split among those with identical
# hints), and for the container in which paragraphs follow the page title.
STORY_POINTS, TITLE_POINTS = 25, 10
ARTICLE_WEIGHT, HEADLINE_WEIGHT = 3, 1.5
# A sibling needs this fraction of the best container's score, and a minimum score that is higher
# if their element hints differ.
SIBLING_SHARE = 0.2
ALIKE_POINTS = 3
UNLIKE_POINTS = 10
LONG_PARAGRAPH = 80
MENU_LINK_DENSITY = 0.5


class ScoredPage:
    """Content scores and link densities for the nodes left after boilerplate removal."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.live = _remove_boilerplate(nodes)
        self.length = subtree_sums(
            nodes, {idx: len(nodes[idx].text) for idx in self.live}
        )
        self.linked = subtree_sums(nodes, {idx: nodes[idx].linked for idx in self.live})
        h1_lengths = {
            idx: self.length[idx] for idx in self.live if nodes[idx].look.tag == "h1"
        }
        title_lengths = {
            idx: self.length[idx] for idx in self.live if nodes[idx].is_titled
        }
        self.headline = subtree_sums(nodes, title_lengths or h1_lengths)
        self.blocks = subtree_sums(
            nodes, {idx: 1 for idx in self.live if nodes[idx].text}
        )
        self.looks = Counter(
            nodes[idx].look for idx in self.live if nodes[idx].look.is_story
        )
        self.points = Counter()
        self.own_points = Counter()
        self.title_points = Counter()
        self._pass_points()

    def main_blocks(self) -> list[str]:
        """Return the text of the best container and siblings that continue it, excluding menus."""
        if not self.points:
            return []
        best = self._enclosing_article(max(self.points, key=self._score))
        selected, parent = {best}, self.nodes[best].parent
        for idx in self.live[1:]:
            if self.nodes[idx].parent in selected:
                is_selected = not self._is_menu(idx)
            else:
                is_selected = self.nodes[idx].parent == parent and self._continues(
                    best, idx
                )
            if is_selected:
                selected.add(idx)
        blocks = [idx for idx in sorted(selected) if self.nodes[idx].text]
        has_prose = any(self._link_density(idx) <= MENU_LINK_DENSITY for idx in blocks)
        return [self.nodes[idx].text for idx in blocks if has_prose]

    def _pass_points(self) -> None:
        containers_by_node = {0: (0,)}
        title_container = None
        for idx in self.live[1:]:
            node = self.nodes[idx]
            containers = containers_by_node[node.parent]
            if node.text:
                score = _score_paragraph(node.text) * (1 - self._link_density(idx))
                self.own_points[containers[0]] += score
                if containers[0] == title_container and score >= 1:
                    self.title_points[title_container] = TITLE_POINTS
                if node.is_titled and containers[0]:
                    title_container = containers[0]
                for container, weight in zip(containers, ANCESTOR_WEIGHTS):
                    self.points[container] += weight * score
            elif node.look.tag in CONTAINERS:
                containers = (idx, *containers[: len(ANCESTOR_WEIGHTS) - 1])
            containers_by_node[idx] = containers

    def _score(self, idx: int) -> float:
        weight = ARTICLE_WEIGHT if self.nodes[idx].look.tag == "article" else 1
        density = self._link_density(idx)
        if idx and self.headline[idx]:
            # Cap the link density so a short article followed by teasers is not scored as a menu.
            weight = weight * HEADLINE_WEIGHT
            density = min(density, MENU_LINK_DENSITY)
        score = self.points[idx] + self._story_points(idx) + self.title_points[idx]
        return score * weight * (1 - density)

    def _story_points(self, idx: int) -> float:
        hints = self.nodes[idx].look
        return STORY_POINTS / self.looks[hints] if hints.is_story else 0

    def _link_density(self, idx: int) -> float:
        return self.linked[idx] / max(self.length[idx], 1)

    def _is_menu(self, idx: int) -> bool:
        tag = self.nodes[idx].look.tag
        is_candidate = tag in LISTS or (tag in CONTAINERS and tag != "article")
        return is_candidate and self._link_density(idx) > MENU_LINK_DENSITY

    def _enclosing_article(self, best: int) -> int:
        """Return the nearest enclosing article element, or ``best`` if there is none.

        A single long section can outscore the article that contains it.
        """
        idx = best
        while idx and self.nodes[idx].look.tag != "article":
            idx = self.nodes[idx].parent
        return idx or best

    def _continues(self, best: int, idx: int) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        hints = self.nodes[idx].look
        best_hints = self.nodes[best].look
        if self._link_density(idx) > MENU_LINK_DENSITY:
            return False
        if (
            idx < best
            and not self.headline[best]
            and 2 * self.headline[idx] > self.length[idx]
        ):
            return True
        is_full_article = best_hints.tag in ("article", "main")
        if is_full_article and hints != best_hints:
            return False
        if hints.tag not in CONTAINERS:
            return bool(self.nodes[idx].parent) or self.length[idx] > LONG_PARAGRAPH
        # Parts of the same article share a class, are both sections, or are both single paragraphs.
        are_paragraphs = (
            self.nodes[idx].parent and self.blocks[idx] == self.blocks[best] == 1
        )
        is_part = hints.classes or hints.tag == "section" or are_paragraphs
        if hints == best_hints and is_part and not is_full_article:
            return True
        min_score = ALIKE_POINTS if hints == best_hints else UNLIKE_POINTS
        score = self.own_points[idx] * (1 - self._link_density(idx))
        return score >= max(min_score, SIBLING_SHARE * self.points[best])


def _score_paragraph(text: str) -> float:
    commas = sum(map(text.count, COMMAS))
    return (
        min(len(text) / SHORT_PARAGRAPH, 1) + len(text) / CHARACTERS_PER_POINT + commas
    )


def _remove_boilerplate(nodes: list[Node]) -> list[int]:
    """Return the indices of non-boilerplate nodes, keeping headings in an article's header."""
    captioned = find_captioned_nodes(nodes)
    wrappers = _find_content_wrappers(nodes, captioned)
    retained = {0}
    in_article = set()
    in_header = set()
    for idx, node in enumerate(nodes):
        hints, parent = node.look, node.parent
        if (
            parent not in retained
            or idx in captioned
            or (node.text and parent in in_header)
        ):
            continue
        if hints.is_story or parent in in_article:
            in_article.add(idx)
        if hints.is_furniture and idx not in wrappers:
            if not (hints.is_header and idx in in_article):
                continue
            in_header.add(idx)
        elif parent in in_header:
            in_header.add(idx)
        if hints.tag in HEADINGS:
            in_header.discard(idx)
        retained.add(idx)
    return sorted(retained)


def _find_content_wrappers(nodes: list[Node], captioned: set[int]) -> set[int]:
    """Return the elements that contain an article marker and most of the page's prose.

    These are never boilerplate, whatever their name (e.g. a page-wide form or an unclosed menu).
    Comments, teasers and ``captioned`` nodes are excluded, as they may be longer than the article.
    """
    markers, non_article = {}, set()
    for idx, node in enumerate(nodes):
        if (
            node.look.lists_other_texts
            or idx in captioned
            or node.parent in non_article
        ):
            non_article.add(idx)
        if node.look.tag == "article":
            markers[idx] = int(idx not in non_article)
        else:
            markers[idx] = int(node.is_titled or node.look.tag in ("h1", "main"))
    markers, prose_lengths, excluded = subtree_sums(nodes, markers), {}, set()
    for idx, node in enumerate(nodes):
        if (
            (node.look.lists_other_texts and not markers[idx])
            or idx in captioned
            or node.parent in excluded
        ):
            excluded.add(idx)
        elif nodes[node.parent].look.tag not in HEADINGS:
            prose_lengths[idx] = len(node.text) - node.linked
    prose_lengths = subtree_sums(nodes, prose_lengths)
    return {
        idx
        for idx, count in enumerate(markers)
        if count and 2 * prose_lengths[idx] > prose_lengths[0]
    }
