"""Detect comments, teasers and ads by their caption when no tag or class identifies them."""

import re

from metricloom.llm.kernels.markup import HEADINGS, Node, subtree_sums

# Captions that introduce comments, related content and ads, in English, German, French and Spanish.
_NON_ARTICLE_CAPTION = re.compile(
    r"""(?:(?:\d+|no|one|all|readers?'?|user)\ )? comments? | \d+\ (?:replies|responses)
      | (?:\d+|one)\ (?:comment|response|thought)s?\ (?:on|to)\ ["“‘'].*
      | (?:add|leave|post|write)\ a\ (?:comment|reply) | related\ (?:articles|posts|stories)
      | you\ (?:may|might)\ also\ like
      | (?:\d+\ )? (?:(?:leser)?kommentare|commentaires|comentarios)""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT = re.compile(
    r"advertisements?|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)
_CAPTION_STRIP_CHARS = " ()0123456789:-"
# In headlines, code, list items and table cells, matching text is content rather than a caption.
_NON_CAPTION_TAGS = {"h1", "pre", "dd", "dt", "li", "td", "th"}
# Ad slots are often empty, so an ad caption may be the first text in the article's container.
# The length limit keeps that container from being flagged.
MAX_BOX_LENGTH = 300


def find_captioned_nodes(nodes: list[Node]) -> set[int]:
    """Return the indices of boilerplate captions and the elements they introduce.

    A caption flags the small element that starts with it. A heading for comments or related content
    flags an element of any size, or else all following siblings, unless the article resumes under
    a heading of the same or a higher level.
    """
    lengths = subtree_sums(
        nodes, {idx: len(node.text) for idx, node in enumerate(nodes)}
    )
    markers = {
        idx: 1
        for idx, node in enumerate(nodes)
        if node.is_titled or node.look.tag == "h1"
    }
    headline_counts = subtree_sums(nodes, markers)
    captioned = set()
    open_sections = {}
    prev_text_idx = 0
    for idx, node in enumerate(nodes):
        if not node.text:
            continue
        element = nodes[node.parent]
        caption = node.text.rstrip(_CAPTION_STRIP_CHARS).lstrip("- ")
        tag = element.look.tag
        non_article_match = _NON_ARTICLE_CAPTION.fullmatch(caption)
        if (non_article_match or _ADVERT.fullmatch(caption)) and not (
            node.is_titled or tag in _NON_CAPTION_TAGS
        ):
            starts_section = (
                non_article_match
                and tag in HEADINGS
                and prev_text_idx
                and not node.linked
            )
            max_length = (
                lengths[0] if starts_section else min(MAX_BOX_LENGTH, lengths[0] / 2)
            )
            subtree_root = idx
            while (ancestor := nodes[subtree_root].parent) > prev_text_idx and lengths[
                ancestor
            ] <= max_length:
                if headline_counts[ancestor] or nodes[ancestor].look.tag in (
                    "article",
                    "main",
                ):
                    break
                subtree_root = ancestor
            captioned.add(subtree_root)
            if starts_section and subtree_root == node.parent:
                open_sections.setdefault(element.parent, (subtree_root, tag))
        elif (
            tag in HEADINGS
            and element.parent in open_sections
            and tag <= open_sections[element.parent][1]
        ):
            captioned.discard(open_sections.pop(element.parent)[0])
        prev_text_idx = idx
    for idx, node in enumerate(nodes):
        if (
            node.parent in open_sections
            and idx > open_sections[node.parent][0]
            and not headline_counts[idx]
        ):
            captioned.add(idx)
    return captioned
