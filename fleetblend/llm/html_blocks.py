"""Split a web page into leaf blocks, with features derived from each block's ancestors and text.

A leaf block is a run of text uninterrupted by block-level tags or line breaks. Tags are matched by a regex
that runs in linear time on any input; ``html.parser`` takes minutes on a few kilobytes of unterminated tags.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache, reduce
from html import unescape
from operator import and_
from typing import NamedTuple

# Matches a comment, start or end tag, or declaration. As in a browser, an unterminated one runs to the end of the page.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)"""
    r"""|<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Capture at most eight digits: that already exceeds the Unicode range, and Python rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}

# Inline elements do not split a block, void elements have no content, and non-content elements show no readable text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords that identify an element's role from its tag, class, id or role attribute. Earlier roles take precedence.
_ROLE_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "links": "popular recommended related share sharing social tags teaser trending",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "sidebar": "aside complementary rail side sidebar widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "byline": "author byline meta",
    "header": "banner header masthead top topbar",
    "content": "article body content entry main post story text",
}
_ROLE_BY_WORD = {
    word: role for role, words in _ROLE_WORDS.items() for word in words.split()
}
# Within a longer name, such as ``border-top``, these words usually refer to styling.
_EXACT_MATCH_WORDS = frozenset({"bottom", "side", "text", "top"})
# Words that describe an element's position or shape and do not affect the role inferred from a name.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn buttons col column container global inner item items js left link links "
    "list outer page panel posts primary right secondary section side site slot stories thread top unit wrap "
    "wrapper".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ANCESTOR_TAGS = "article main section nav header footer aside form ul ol table blockquote figure".split()
_BLOCK_TAGS = "p h1 h2 h3 h4 li td div pre blockquote label figcaption".split()
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_LENGTH_THRESHOLDS = (10, 25, 60, 150, 400)
_LINK_DENSITY_THRESHOLDS = (0.0, 0.3, 0.7)

BOILERPLATE_ROLES = frozenset(_ROLE_WORDS) - {"content"}
FEATURES = [
    "any",
    *(f"in:{tag}" for tag in _ANCESTOR_TAGS),
    *(f"within:{role}" for role in _ROLE_WORDS),
    *(f"nearest:{role}" for role in _ROLE_WORDS),
    *(f"hint:{role}" for role in _ROLE_WORDS),
    *(f"anchor:{role}" for role in _ROLE_WORDS),
    *(f"tag:{tag}" for tag in _BLOCK_TAGS),
    *(f"length:{bucket}" for bucket in range(len(_LENGTH_THRESHOLDS) + 1)),
    *(f"links:{bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    *"full_stop copyright is_title before_headline under_headline".split(),
    *"boilerplate hinted only_content declared outside_declared in_densest densest_alike".split(),
]
_FEATURE_BITS = {name: 1 << position for position, name in enumerate(FEATURES)}
_WRAPPER_MASK = (
    _FEATURE_BITS["in:form"]
    | _FEATURE_BITS["within:form"]
    | _FEATURE_BITS["within:sidebar"]
    | _FEATURE_BITS["within:header"]
)
_COMMENTS_MASK = _FEATURE_BITS["within:comments"] | _FEATURE_BITS["hint:comments"]
_HINT_BITS = [_FEATURE_BITS[f"hint:{role}"] for role in BOILERPLATE_ROLES]
_BOILERPLATE_MASK = sum(_HINT_BITS) | sum(
    _FEATURE_BITS[f"within:{role}"] for role in BOILERPLATE_ROLES
)


class Block(NamedTuple):
    """A block's whitespace-normalized text and feature bitmask. Bit ``i`` of ``features`` is ``FEATURES[i]``."""

    text: str
    features: int

    def has(self, feature: str) -> bool:
        """Return whether the named feature is set."""
        return bool(self.features & _FEATURE_BITS[feature])


class _Element(NamedTuple):
    """An open element and the state its descendants inherit. Containers are indexed in document order."""

    tag: str
    block_tag: str = ""
    ancestry: int = 0
    role: str = ""
    container: int = 0
    is_declared: bool = False
    is_link: bool = False
    is_unseen: bool = False


class _Leaf(NamedTuple):
    text: str
    link_share: float
    parent: _Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return all blocks with visible text, in document order."""
    page = _Page(html)
    if not page.leaves:
        return []
    densest = page.densest_container()
    title = " ".join("".join(page.title).split())
    headline_index = _find_headline(page.leaves, title)
    headline_subtree = (
        range(0)
        if headline_index is None
        else page.surroundings(page.leaves[headline_index].parent)
    )
    any_declared = any(leaf.parent.is_declared for leaf in page.leaves)
    # A role shared by every block, such as a form wrapping the whole page, carries no signal.
    common_ancestry = reduce(and_, (leaf.parent.ancestry for leaf in page.leaves))
    # Neither does a hint that covers most of the text in the densest container.
    ignored_mask = common_ancestry & _WRAPPER_MASK | page.hints_of_the_bulk(densest)
    informative_hints = sum(_HINT_BITS) & ~ignored_mask
    blocks = []
    for index, (text, link_density, parent) in enumerate(page.leaves):
        role = (
            ""
            if _FEATURE_BITS.get(f"within:{parent.role}", 0)
            & common_ancestry
            & _WRAPPER_MASK
            else parent.role
        )
        flags = {
            "any": True,
            f"nearest:{role}": True,
            "boilerplate": role in BOILERPLATE_ROLES and parent.block_tag != "h1",
            "hinted": parent.ancestry & informative_hints and parent.block_tag != "h1",
            "only_content": role == "content"
            and not parent.ancestry & ~ignored_mask & _BOILERPLATE_MASK,
            f"tag:{parent.block_tag}": True,
            f"length:{bisect_left(_LENGTH_THRESHOLDS, len(text))}": True,
            f"links:{bisect_left(_LINK_DENSITY_THRESHOLDS, link_density)}": True,
            "full_stop": text[-1] in ".!?…。！？",
            "copyright": "©" in text,
            "is_title": _is_title(text, title),
            "before_headline": index < (headline_index or 0),
            "under_headline": parent.container in headline_subtree
            and index >= headline_index,
            "declared": parent.is_declared,
            "outside_declared": any_declared and not parent.is_declared,
            "in_densest": parent.container in densest
            and parent.role == page.containers[densest.start].role,
            "densest_alike": page.paths[densest.start]
            in page.paths_of(parent.container),
        }
        block_bits = sum(_FEATURE_BITS.get(name, 0) for name in flags if flags[name])
        blocks.append(Block(text, parent.ancestry & ~ignored_mask | block_bits))
    return blocks


class _Page:
    """A page parsed into leaves. Containers share an id in ``paths`` if their tags and classes match up to the root."""

    def __init__(self, html: str):
        self.open, self.n_open = [_Element("")], Counter()
        self.containers = [self.open[0]]
        self.parents = [0]
        self.paths = [0]
        self.ends = {}
        self.leaves: list[_Leaf] = []
        self.title: list[str] = []
        self._parts: list[str] = []
        self._linked, self._path_numbers = 0, {}
        self._read(html)
        self._alike = Counter(self.paths)

    def densest_container(self) -> range:
        """Return the subtree of the container with the most direct non-link text. Boilerplate is down-weighted.

        Text in a container that shares its path with siblings, like an article's sections, counts toward its parent.
        """
        scores = Counter()
        for text, link_density, parent in self.leaves:
            is_boilerplate = (
                parent.role in BOILERPLATE_ROLES or parent.ancestry & _COMMENTS_MASK
            )
            scores[self._holder(parent.container)] += (
                len(text) * (1 - link_density) * (0.01 if is_boilerplate else 1)
            )
        return self._with_descendants(max(scores, key=scores.get))

    def hints_of_the_bulk(self, containers: range) -> int:
        """Return a bitmask of the hints that cover more than 80% of the text in ``containers``."""
        lengths = Counter()
        for text, _, parent in self.leaves:
            lengths[parent.ancestry] += len(text) * (parent.container in containers)
        return sum(
            hint
            for hint in _HINT_BITS
            if sum(lengths[mask] for mask in lengths if mask & hint)
            > 0.8 * lengths.total()
        )

    def surroundings(self, element: _Element) -> range:
        """Return the subtree of an element's container, or of that container's parent if the container is a header."""
        is_header = self.containers[element.container].role == "header"
        return self._with_descendants(
            self.parents[element.container] if is_header else element.container
        )

    def paths_of(self, container: int) -> tuple[int, int]:
        """Return the path ids of a container and of the container that its text counts toward."""
        return self.paths[container], self.paths[self._holder(container)]

    def _holder(self, container: int) -> int:
        return (
            self.parents[container]
            if self._alike[self.paths[container]] > 1
            else container
        )

    def _with_descendants(self, container: int) -> range:
        return range(container, self.ends.get(container, len(self.containers)))

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, tag, attributes = (
                markup.end(),
                (markup["tag"] or "").lower(),
                markup["attributes"],
            )
            if markup["slash"]:
                self._end_tag(tag)
            elif tag:
                self._start_tag(
                    tag,
                    {
                        name.lower(): "".join(value)
                        for name, *value in _ATTRIBUTE.findall(attributes)
                    },
                )
                if attributes.endswith("/") and tag in _NON_CONTENT_TAGS:
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_END:
                    pos = _RAW_TEXT_END[tag].search(html, pos).start()
                    self._add_text(html[markup.end() : pos])
        self._add_text(html[pos:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict) -> None:
        if self._interrupts(tag):
            self._end_block()
            if tag != "br" and self.open[-1].block_tag == "p":
                self._close("p")
            while self.open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.open[-1].block_tag)
        if tag not in _VOID_TAGS:
            self.open.append(self._child(tag, attributes))
            self.n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._interrupts(tag):
            self._end_block()
        if self.n_open[tag]:
            self._close(tag)

    def _add_text(self, text: str) -> None:
        parent = self.open[-1]
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        if not parent.is_unseen:
            self._parts.append(text)
            self._linked += len(text.strip()) if parent.is_link else 0
        elif parent.tag == "title":
            self.title.append(text)

    def _interrupts(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _NON_CONTENT_TAGS
            and not self.open[-1].is_unseen
        )

    def _child(self, tag: str, attributes: dict) -> _Element:
        parent = self.open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_invisible = parent.is_unseen or is_hidden or tag in _NON_CONTENT_TAGS
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if tag in _INLINE_TAGS or is_invisible:
            return parent._replace(tag=tag, is_link=is_link, is_unseen=is_invisible)

        role, hints = _classify_element(tag, attributes)
        ancestry = (
            parent.ancestry
            | hints
            | _FEATURE_BITS.get(f"in:{tag}", 0)
            | _FEATURE_BITS.get(f"within:{role}", 0)
        )
        starts_article = tag == "article" and parent.role not in BOILERPLATE_ROLES
        is_declared = (
            parent.is_declared or starts_article
        ) and role not in BOILERPLATE_ROLES
        container = len(self.containers) if tag in _CONTAINER_TAGS else parent.container
        element = _Element(
            tag, tag, ancestry, role or parent.role, container, is_declared, is_link
        )
        if tag in _CONTAINER_TAGS:
            class_key = attributes.get("class") or (
                "" if tag == "section" or parent.role == "content" else container
            )
            path = (self.paths[parent.container], tag, class_key)
            self.paths.append(
                self._path_numbers.setdefault(path, len(self._path_numbers) + 1)
            )
            self.containers.append(element)
            self.parents.append(parent.container)
        return element

    def _close(self, tag: str) -> None:
        while True:
            if self._interrupts(self.open[-1].tag):
                self._end_block()
            element = self.open.pop()
            self.n_open[element.tag] -= 1
            if self.containers[element.container] is element:
                self.ends[element.container] = len(self.containers)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.leaves.append(
                    _Leaf(text, min(self._linked / len(text), 1), self.open[-1])
                )
            self._parts, self._linked = [], 0


def _find_headline(leaves: list[_Leaf], title: str) -> int | None:
    """Return the index of the most likely headline, preferring a title match, then a leaf outside boilerplate."""
    candidates = [
        (
            not _is_title(text, title),
            parent.role in BOILERPLATE_ROLES
            and not parent.ancestry & _FEATURE_BITS["within:content"],
            index,
        )
        for index, (text, link_density, parent) in enumerate(leaves)
        if not link_density and (parent.block_tag == "h1" or _is_title(text, title))
    ]
    return min(candidates)[-1] if candidates else None


def _is_title(text: str, title: str) -> bool:
    return len(text) > _LENGTH_THRESHOLDS[0] and title.startswith(text)


def _classify_element(tag: str, attributes: dict) -> tuple[str, int]:
    """Return an element's high-confidence role and the feature bits of its low-confidence roles (hints).

    A name with an unrecognized word, such as ``author-jane``, is only a hint. So is one that conflicts with
    another name marking the element as content. A section's id is usually an *anchor* generated from its heading.
    """
    if tag in ("html", "body"):
        return "", 0
    roles, hints = {_ROLE_BY_WORD.get(tag)}, 0
    for attribute in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for role, is_confident in map(_classify_name, attributes[attribute].split()):
            if is_confident:
                roles.add(role)
            elif role:
                hints |= _FEATURE_BITS[
                    (
                        f"anchor:{role}"
                        if (tag, attribute) == ("section", "id")
                        else f"hint:{role}"
                    )
                ]
    if "content" in roles:
        conflicting = roles & BOILERPLATE_ROLES - {
            _ROLE_BY_WORD.get(tag),
            "comments",
            "advert",
        }
        roles, hints = roles - conflicting, hints | sum(
            _FEATURE_BITS[f"hint:{role}"] for role in conflicting
        )
    return next((role for role in _ROLE_WORDS if role in roles), ""), hints


@lru_cache(maxsize=4_096)
def _classify_name(name: str) -> tuple[str, bool]:
    """Return the role implied by a class name or id, and whether all its words are recognized."""
    # Classes such as ``has-sidebar`` and ``tag-cookies`` describe the context or topic, not the element itself.
    if name.startswith(("has-", "with-", "no-", "tag-", "category-")):
        return "", False
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    roles = set(map(_ROLE_BY_WORD.get, [name, *words - _EXACT_MATCH_WORDS]))
    return (
        next((role for role in _ROLE_WORDS if role in roles), ""),
        not words - _ROLE_BY_WORD.keys() - _LAYOUT_WORDS,
    )
