"""Split an HTML page into leaf text blocks, each with the context inherited from its ancestors."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape

LABEL_ATTRIBUTE = "data-label"

# Inline elements, void elements, and elements whose content is never page text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
}
# Elements that structure text, as opposed to layout containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Maps each page area to the tag names, roles and class name keywords that identify it.
_AREA_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert alertdialog banner consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "social": "follow share sharing social tags",
}
_AREA_BY_KEYWORD = {
    word: area for area, words in _AREA_KEYWORDS.items() for word in words.split()
}
_WEAK_AREAS = frozenset({"content", "header"})
# Limits on the ancestors and ancestor tags tracked per element as features.
_MAX_ANCESTORS, _MAX_TAGS = 8, 32
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Keywords that are also matched inside compound names, such as "topnav".
_COMPOUND_PART = re.compile(
    r"advert|banner|comment(?!ary)|cookie|footer|header|menu|sidebar|\bnav|nav\b"
)
# Class names such as "has-sidebar" describe an element's context rather than the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the input, as in a browser, which
# keeps parsing linear; the standard library's parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""(?s)<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?"""
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An open element that stores its inherited state, so later lookups need no ancestor traversal.

    Elements get sequential ids within the page: ``containers`` holds the nearest layout containers, ``named_by``
    the outermost elements that mark a non-content area, and ``article`` the outermost article.
    """

    tag: str = ""
    block_tag: str = ""
    tags: frozenset = frozenset()
    areas: frozenset = frozenset()
    nearest_area: str = "none"
    containers: tuple = (0,)
    named_by: tuple = ()
    article: int = 0
    unseen: bool = False
    is_main: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element

    @property
    def is_furniture(self) -> bool:
        """Whether an ancestor marks this block as boilerplate. A header inside the content counts as content."""
        return bool(self.element.areas - _WEAK_AREAS) or self.element.areas == {
            "header"
        }


def extract_leaf_blocks(html: str) -> tuple[list[Block], str]:
    """Return the text blocks between block-level tags and the page title, unescaped and whitespace-normalized."""
    parser = _BlockParser(html)
    if wrapper_ids := _find_misclassified_wrappers(parser.blocks):
        parser = _BlockParser(html, wrapper_ids)
    return parser.blocks, " ".join("".join(parser.title).split())


def _areas_from_names(names: str) -> set[str]:
    names = _MODIFIER.sub("", names)
    words = [
        *map(str.lower, _NAME_WORD.findall(names)),
        *_COMPOUND_PART.findall(names.lower()),
    ]
    return {_AREA_BY_KEYWORD[word] for word in words if word in _AREA_BY_KEYWORD}


def _find_misclassified_wrappers(blocks: list[Block]) -> frozenset:
    """If all content looks like boilerplate, find wrappers (e.g. a page-wide form) that contain it and most text."""
    content = [
        block
        for block in blocks
        if "content" in block.element.areas or block.element.block_tag == "h1"
    ]
    if not all(block.is_furniture for block in content):
        return frozenset()
    char_counts = Counter()
    threshold = sum(len(block.text) for block in blocks) / 2
    for block in blocks:
        char_counts.update(dict.fromkeys(block.element.named_by, len(block.text)))
    ancestor_ids = (
        block.element.named_by
        for block in content
        if "comments" not in block.element.areas
    )
    return frozenset(
        element_id
        for ids in ancestor_ids
        for element_id in ids
        if char_counts[element_id] > threshold
    )


class _BlockParser:
    """Tracks open elements roughly as a browser does, tolerating missing, unmatched or out-of-order end tags."""

    def __init__(self, html: str, wrapper_ids: frozenset = frozenset()):
        self.blocks = []
        self.title = []
        self._unnamed = wrapper_ids
        self._stack = [Element()]
        self._open = Counter()
        self._n_elements = 0
        self._pieces = []
        self._link_chars = 0
        self._owner = None

        text_start = search_start = 0
        while markup := _MARKUP.search(html, search_start):
            self._text(html[text_start : markup.start()])
            text_start = search_start = markup.end()
            is_end, tag, attributes = markup[1], (markup[2] or "").lower(), markup[3]
            if tag and not is_end:
                self._start(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in _ATTRIBUTE.findall(attributes)
                    },
                )
            if is_end or (tag and tag != "a" and attributes.endswith("/")):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                search_start = _RAW_TEXT_ENDS[tag].search(html, text_start).start()
        self._text(html[text_start:])
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            if self._stack[-1].block_tag == "p":
                self._end("p")
            while self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._stack[-1].block_tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._stack.append(self._child(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and tag != "br":
            self._end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _text(self, raw_text: str) -> None:
        element = self._stack[-1]
        data = unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
        if element.tag == "title" and not self._open["svg"]:
            self.title.append(data)
        elif not element.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * bool(self._open["a"])
            self._owner = self._owner or (element if data.strip() else None)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1.0), self._owner)
            )
        self._pieces, self._link_chars, self._owner = [], 0, None

    def _child(self, parent: Element, tag: str, attributes: dict) -> Element:
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or is_hidden
        is_main = (
            attributes[LABEL_ATTRIBUTE] == "main"
            if LABEL_ATTRIBUTE in attributes
            else parent.is_main
        )
        if tag in _INLINE_TAGS:
            return replace(parent, tag=tag, unseen=is_ignored, is_main=is_main)

        element_id = self._n_elements = self._n_elements + 1
        names = " ".join(
            filter(
                None, [tag, *map(attributes.get, ("class", "id", "role", "itemprop"))]
            )
        )
        matched_areas = _areas_from_names(names)
        # In names such as "comment-body" or "main-menu", the specific keyword overrides the generic one.
        strong_areas = (
            set() if element_id in self._unnamed else matched_areas - _WEAK_AREAS
        )
        own_areas = strong_areas or matched_areas & _WEAK_AREAS
        return Element(
            tag=tag,
            block_tag=tag,
            tags=parent.tags | {tag} if len(parent.tags) < _MAX_TAGS else parent.tags,
            areas=parent.areas | own_areas,
            nearest_area=min(own_areas, default=parent.nearest_area),
            containers=(
                parent.containers
                if tag in _PROSE_TAGS
                else (element_id, *parent.containers)[:_MAX_ANCESTORS]
            ),
            named_by=(
                (*parent.named_by, element_id)[:_MAX_ANCESTORS]
                if strong_areas
                else parent.named_by
            ),
            article=parent.article or element_id * (tag == "article"),
            unseen=is_ignored,
            is_main=is_main,
        )
