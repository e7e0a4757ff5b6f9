"""Split an HTML page into leaf-level DOM text blocks and compute features for each block."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML element categories: block-level elements, void elements (no end tag), and elements whose
# content is not rendered as text.
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr"
)

# Page regions, each with the tags and the class, id or role keywords that identify it.
_PAGE_REGIONS = {
    "article": ("article", "article post entry story"),
    "main": ("main", "main content"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toc",
    ),
    "header": ("header", "header masthead topbar banner"),
    "footer": ("footer address", "footer foot contentinfo copyright colophon legal"),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget complementary related recommended teaser",
    ),
    "form": ("form fieldset", "form search login signup newsletter subscribe"),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert dialog modal popup overlay disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
        "werbung anzeige publicite publicidad",
    ),
    "comments": (
        "",
        "comment comments reply replies responses discussion disqus reviews feedback "
        "kommentare commentaires comentarios",
    ),
    "extras": ("", "share sharing social tags byline meta author"),
}
_BLOCK_TYPES = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "td th caption",
    "blockquote pre figure",
)

_TAG_TO_BIT = {
    tag: 1 << bit
    for bit, tags in enumerate(
        [*(tags for tags, _ in _PAGE_REGIONS.values()), *_BLOCK_TYPES]
    )
    for tag in tags.split()
}
_WORD_TO_BIT = {
    word: 1 << bit
    for bit, (_, words) in enumerate(_PAGE_REGIONS.values())
    for word in words.split()
}
_FLAG_COUNT = len(_PAGE_REGIONS) + len(_BLOCK_TYPES)
_CONTENT_MASK = _TAG_TO_BIT["article"] | _TAG_TO_BIT["main"]
_BOILERPLATE_MASK = (1 << len(_PAGE_REGIONS)) - 1 - _CONTENT_MASK
_SIDE_REGION_MASK = _BOILERPLATE_MASK & ~_TAG_TO_BIT["header"]
_HEADLINE_MASK = _TAG_TO_BIT["h1"]
_TEXT_TAGS = set(" ".join([*_BLOCK_TYPES, "ul ol dl figcaption"]).split()) - {"td"}

# Class names such as "has-sidebar" and "tag-social" describe a state or a topic, not a region.
_NON_REGION_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)-\S*|\S*-(?:enabled|disabled|layout|free)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Prefixes and suffixes attached to the region keyword in names such as "topnav" and "commentlist".
_AFFIXES = re.compile(
    r"^(?:top|sub|site|page|user)|(?:box|bar|list|slot|area|block|wrap|wrapper)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Phrases typical of page boilerplate.
_BOILERPLATE_TEXT = re.compile(
    r"©| \| |cookie|all rights|privacy|subscribe|sign (?:in|up)|log in|advertis|sponsored|read more"
    r"|share (?:on|this)|\bcomments?\b|\breply\b|posted by|says:|wrote:"
)
_SHORT_BLOCK_CHARS = 200

# Headings that start a comments section or a list of related links.
_HEADINGS = re.compile(
    r"(?:(?P<comments>(?:\d+ |readers?'? |user |leave a )?"
    r"(?:comments?|responses|reply|replies|kommentare|commentaires|comentarios)"
    r"|what (?:our )?readers (?:say|think)|join the (?:discussion|conversation))"
    r"|(?P<related>(?:related|more|similar|popular|recommended) (?:stories|articles|posts|news)"
    r"|related|you (?:may|might) also like|read (?:next|more)|most (?:read|popular)))[ :(\d)]*",
    re.IGNORECASE,
)

# Maximum number of ancestor containers tracked per block.
_CONTAINER_DEPTH = 6

FEATURE_COUNT = _FLAG_COUNT + 19


@dataclass(eq=False, slots=True)
class _Element:
    """An open element. ``marks`` is a bitmask of its own and inherited region and block type flags.

    ``containers`` holds the ids of the nearest elements that can contain paragraphs, innermost
    first, and ``article`` is the id of the nearest article element.
    """

    tag: str
    block_tag: str = ""
    marks: int = 0
    containers: tuple[int, ...] = (0,)
    article: int = 0
    unseen: bool = False
    linked: bool = False


class Block(NamedTuple):
    """A run of text between two block tags, with the element in which it starts."""

    text: str
    link_chars: int
    element: _Element


class _BlockParser(HTMLParser):
    """HTML parser that collects a page's text blocks and implicitly closes unclosed elements."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._containers = 0
        self._texts = []
        self._link_chars = 0
        self._first = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
        if tag in _BLOCK_TAGS:
            while self._stack[-1].block_tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self.handle_endtag(self._stack[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._stack.append(self._child(self._stack[-1], tag, attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._texts.append(data)
            self._link_chars += element.linked * len(data.strip())
            if self._first is None and not data.isspace():
                self._first = element

    def end_block(self) -> None:
        if self._first and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(Block(text, self._link_chars, self._first))
            if self._stack[-1].marks & _TAG_TO_BIT["h2"] and (
                match := _HEADINGS.fullmatch(text)
            ):
                # The heading sets the region for the rest of its parent, as a class name would.
                for element in (self._first, self._stack[-2]):
                    element.marks |= _WORD_TO_BIT[match.lastgroup]
        self._texts, self._link_chars, self._first = [], 0, None

    def _child(
        self, parent: _Element, tag: str, attrs: list[tuple[str, str | None]]
    ) -> _Element:
        flags = _TAG_TO_BIT.get(tag, 0)
        hidden = tag in _NON_TEXT_TAGS
        in_link = parent.linked
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and tag not in (
                "html",
                "body",
            ):
                for word in map(
                    str.lower,
                    _NAME_WORD.findall(_NON_REGION_CLASS.sub("", value or "")),
                ):
                    flags |= _WORD_TO_BIT.get(word) or _WORD_TO_BIT.get(
                        _AFFIXES.sub("", word), 0
                    )
            in_link |= name == "href"
            hidden |= name == "hidden"
            hidden |= name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
        # Skip inline ads, because they cannot be labelled separately from the surrounding block.
        hidden |= bool(
            self._first and tag in ("span", "ins") and flags & _WORD_TO_BIT["advert"]
        )
        # <main> does not inherit boilerplate flags from wrappers such as a page-wide form.
        flags |= parent.marks & ~_BOILERPLATE_MASK if tag == "main" else parent.marks
        containers = parent.containers
        if tag in _BLOCK_TAGS and tag not in _TEXT_TAGS:
            self._containers += 1
            containers = (self._containers, *containers)[:_CONTAINER_DEPTH]
        article_id = containers[0] if tag == "article" else parent.article
        block_tag = (
            tag if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else parent.block_tag
        )
        return _Element(
            tag,
            block_tag,
            flags,
            containers,
            article_id,
            hidden or parent.unseen,
            in_link,
        )


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some HTMLParser versions raise on it.
    html = html.removeprefix("\ufeff").replace("<![", "<! [")
    # Truncate numeric references: eight digits already exceed the Unicode range, and thousands
    # would exceed Python's integer conversion limit.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


def _clear_wrapper_flags(flags: np.ndarray) -> np.ndarray:
    """Clear boilerplate flags set by wrappers of the whole page or all content and its headline."""
    is_content = flags & _CONTENT_MASK > 0
    is_headline = flags & _HEADLINE_MASK > 0
    if (is_content | is_headline).any():
        flags = flags & ~(np.bitwise_and.reduce(flags) & _BOILERPLATE_MASK)
    if (is_content & is_headline).any():
        wrapper_flags = np.bitwise_and.reduce(flags[is_content]) & _SIDE_REGION_MASK
        flags = flags & ~(wrapper_flags * is_content)
    return flags


def _find_headline_blocks(
    blocks: list[Block], flags: np.ndarray, non_link_chars: np.ndarray
) -> tuple[np.ndarray, int]:
    """Find the nearest container that holds both the headline and its body text.

    Returns a mask of its blocks and its spurious side region flags. These flags are spurious if the
    container holds the only headline and more text than all non-boilerplate blocks combined.
    """
    non_boilerplate = flags & _BOILERPLATE_MASK == 0
    in_page_header = (flags & _TAG_TO_BIT["header"] > 0) & (flags & _CONTENT_MASK == 0)
    candidates = np.flatnonzero((flags & _HEADLINE_MASK > 0) & ~in_page_header)
    if len(candidates):
        scores = 2 * (flags[candidates] & _SIDE_REGION_MASK == 0) + (
            flags[candidates] & _CONTENT_MASK > 0
        )
        headline_idx = max(zip(scores, non_link_chars[candidates], candidates))[-1]
        spurious_flags = flags[headline_idx] & _SIDE_REGION_MASK
        body_chars = non_link_chars * (flags & _BOILERPLATE_MASK & ~spurious_flags == 0)
        body_chars[: headline_idx + 1] = 0
        for container_id in blocks[headline_idx].element.containers:
            in_container = np.array(
                [container_id in block.element.containers for block in blocks]
            )
            if (total_chars := body_chars[in_container].sum()) > non_link_chars[
                headline_idx
            ]:
                if (
                    spurious_flags
                    and total_chars <= non_link_chars[non_boilerplate].sum()
                ):
                    break
                return in_container, spurious_flags
    return np.zeros(len(blocks), bool), 0


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Return one feature row per block: inherited flags, text statistics and page structure."""
    if not blocks:
        return np.empty((0, FEATURE_COUNT))
    (
        chars,
        link_chars,
        flags,
        container_ids,
        article_ids,
        ends_sentence,
        has_boilerplate_text,
    ) = np.array(
        [
            (
                len(text),
                link_chars,
                element.marks,
                element.containers[0],
                element.article,
                text[-1] in ".!?。",
                len(text) < _SHORT_BLOCK_CHARS
                and bool(_BOILERPLATE_TEXT.search(text.lower())),
            )
            for text, link_chars, element in blocks
        ]
    ).T
    flags, non_link_chars = _clear_wrapper_flags(flags), np.maximum(
        chars - link_chars, 0
    )
    under_headline, spurious_flags = _find_headline_blocks(
        blocks, flags, non_link_chars
    )
    flags = flags & ~(spurious_flags * under_headline)
    is_boilerplate, is_content, is_headline = (
        flags & mask > 0 for mask in (_BOILERPLATE_MASK, _CONTENT_MASK, _HEADLINE_MASK)
    )
    in_article = flags & _TAG_TO_BIT["article"] > 0
    body_chars = non_link_chars * ~is_boilerplate
    has_headline = np.bincount(container_ids, is_headline & ~is_boilerplate) > 0
    container_scores = np.bincount(container_ids, body_chars * (1 + 3 * is_content)) * (
        1 + has_headline
    )
    best_container = int(container_scores.argmax())
    columns = [
        np.log(chars) / math.log(100),
        chars < 30,
        np.minimum(link_chars / chars, 1),
        link_chars > 0.7 * chars,
        ends_sentence,
        has_boilerplate_text,
        is_boilerplate,
        flags & _SIDE_REGION_MASK > 0,
        is_content & ~is_boilerplate,
        is_content & is_headline,
        ~is_content & body_chars[is_content].any(),
        ~in_article & body_chars[in_article].any(),
        article_ids != article_ids[(container_ids == best_container).argmax()],
        [best_container in block.element.containers for block in blocks],
        container_scores[container_ids] / (container_scores.sum() + 1),
        has_headline[container_ids],
        under_headline & ~is_boilerplate,
        ~under_headline & under_headline.any(),
        is_boilerplate & ~is_headline,
    ]
    return np.vstack([flags >> np.arange(_FLAG_COUNT)[:, None] & 1, columns]).T
