"""Generate synthetic labelled pages for a content extractor that has no labelled data yet.

Each page embeds a synthetic article in synthetic boilerplate, using one of three markup styles:
semantic tags, descriptive class names, or no hints at all. Some names get a site-specific suffix,
and some articles and their sections get misleading, boilerplate-like names. The extractor never
inspects the words of the text, so placeholder text works for any language.
"""

from __future__ import annotations

import random
from itertools import batched

# Maps each page component to its semantic HTML tag and common class names.
_PARTS = {
    "header": ("header", ["site-header", "masthead", "top"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "notice": ("div", ["cookie-banner", "notice", "consent"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "sidebar": ("aside", ["sidebar", "widget-area", "side"]),
    "links": ("div", ["related-posts", "share", "tags"]),
    "form": ("form", ["newsletter", "search", "subscribe"]),
    "comments": ("section", ["comments", "discussion", "comment-list"]),
    "comment": ("article", ["comment", "reply", "item"]),
    "byline": ("div", ["byline", "post-meta"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "article": (
        "article",
        ["post", "entry-content", "story", "article-body", "content"],
    ),
    "main": ("main", ["main", "content", "container", "page"]),
}
# Boilerplate keywords that also appear in article class names and in section ids derived from headings.
_MISLEADING_NAMES = "author header legal meta modal navigation paywall related search social widget".split()
_SEMANTIC, _NAMED, _BARE = range(3)


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and ground-truth main text."""
    generator = _PageGenerator(random.Random(seed))
    return generator.html(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.style = rng.choice([_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _BARE])
        self.title = self.words(2, 10) + rng.choice(["", "", "."])
        self.box = rng.choice(["div"] * 4 + ["section", "td"])
        self.main_text: list[str] = []

    def html(self) -> str:
        top_html = self.some(
            self.notice, self.header, self.menu, self.advert, share=0.7
        )
        column = self.article() + self.some(
            self.links, self.advert, self.form, self.comments
        )
        columns = [
            self.part("main", column) if self.often(0.6) else column,
            self.some(self.sidebar, share=0.6),
        ]
        self.chance.shuffle(columns)
        body = (
            top_html
            + "".join(columns)
            + self.some(self.footer, share=0.9)
            + self.some(self.notice, share=0.2)
        )
        wrapper = self.chance.choice(
            ["div"] * 9 + ['div class="layout-sidebar"', "form"]
        )
        title = self.title if self.often(0.6) else self.words(1, 4)
        return f"<html><head><title>{title}</title></head><body><{wrapper}>{body}</body></html>"

    def article(self) -> str:
        heading = (
            self.main(self.chance.choice(["h1"] * 9 + ["h2"]), self.title)
            if self.often(0.85)
            else ""
        )
        heading += self.some(self.byline, share=0.3) if self.style != _BARE else ""
        heading = (
            self.part("header", heading)
            if self.style != _BARE and self.often(0.25)
            else heading
        )
        tag = self.chance.choice(["p"] * 4 + ["div", "span"])
        passages = [
            self.passage(tag)
            for _ in range(self.chance.choice([1, 2, 3, 5, 8, 13, 20]))
        ]
        boilerplate_builders = [self.links] + (
            []
            if self.style == _BARE
            else [self.advert, self.form, self.sidebar, self.notice]
        )
        for _ in range(self.chance.choice([0, 1, 2, 3])):
            passages.insert(
                self.chance.randint(0, len(passages)),
                self.chance.choice(boilerplate_builders)(),
            )
        if self.often(0.4):
            container_tag = self.chance.choice(["div", "section"])
            group_size = self.chance.choice([1, 2, 4, len(passages)])
            passages = [
                self.misnamed(container_tag, "".join(group), 0.3)
                for group in batched(passages, group_size)
            ]
        body = (
            self.misnamed("div", "".join(passages), 1)
            if self.often(0.15)
            else "".join(passages)
        )
        body += (
            self.some(self.footer, self.comments, share=0.15)
            if self.style != _BARE
            else ""
        )
        name = self.chance.choice(["article"] * 4 + ["main"])
        return (
            heading + self.part(name, body)
            if self.often(0.1)
            else self.part(name, heading + body)
        )

    def passage(self, tag: str) -> str:
        kind = self.chance.choices(
            ["prose", "heading", "list", "quote", "code", "table"], [30, 3, 2, 1, 1, 1]
        )[0]
        if kind == "heading":
            return self.main(
                self.chance.choice(["h2", "h3", "h4"]), self.words(1, 8)
            ) + self.main(tag, self.prose())
        if kind in ("list", "table"):
            outer_tag, item_tag = (
                ("table", "td")
                if kind == "table"
                else (self.chance.choice(["ul", "ol"]), "li")
            )
            return f"<{outer_tag}>{self.several(lambda: self.main(item_tag, self.words(1, 14)))}</{outer_tag}>"
        return self.main(
            {"quote": "blockquote", "code": "pre"}.get(kind, tag), self.prose()
        )

    def main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        words = text.split(" ")
        if len(words) > 2 and self.often(0.2):
            words[1] = f'<a href="#">{words[1]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>" + ("<br>" if tag == "span" else "")

    def header(self) -> str:
        tag = self.chance.choice(["div", "div", "h1", "p"])
        site_name = self.link(1, 3) if self.often(0.6) else self.words(1, 3)
        return self.part(
            "header",
            f"<{tag}>{site_name}</{tag}>" + self.some(self.blurb, self.menu, self.form),
        )

    def menu(self) -> str:
        return self.part("menu", self.link_list(2))

    def notice(self) -> str:
        return self.part("notice", self.blurb() + "<button>OK</button>")

    def advert(self) -> str:
        return self.part(
            "advert", self.link(3, 12) if self.often(0.4) else self.blurb()
        )

    def sidebar(self) -> str:
        teaser = (
            self.part("article", f"<h3>{self.link(3, 8)}</h3>{self.blurb()}")
            if self.often(0.2)
            else ""
        )
        widgets = self.some(
            self.caption, self.blurb, self.link_list, self.advert, share=0.6
        )
        return self.part("sidebar", widgets + teaser)

    def links(self) -> str:
        return self.part("links", self.some(self.caption) + self.link_list())

    def form(self) -> str:
        return self.part(
            "form",
            self.some(self.caption, self.blurb)
            + f"<label>{self.words(1, 4)}</label><input>",
        )

    def comments(self) -> str:
        def build_comment() -> str:
            text = f"<p>{self.prose()}</p>"
            text = (
                f'<div class="content">{text}</div>'
                if self.style != _BARE and self.often(0.3)
                else text
            )
            return self.part("comment", self.some(self.byline, share=0.7) + text)

        return self.part(
            "comments", self.some(self.caption, share=0.7) + self.several(build_comment)
        )

    def byline(self) -> str:
        return self.part(
            "byline",
            (
                f"{self.link(1, 2)} {self.words(1, 3)}"
                if self.often(0.5)
                else self.words(2, 5)
            ),
        )

    def footer(self) -> str:
        copyright_html = (
            f"<div>&copy; {self.words(2, 20)}.</div>" if self.often(0.7) else ""
        )
        return self.part(
            "footer", self.some(self.link_list, self.blurb) + copyright_html
        )

    def part(self, name: str, content: str) -> str:
        tag, classes = _PARTS[name]
        if (
            self.style == _SEMANTIC
            and tag not in ("div", "section")
            and self.often(0.7)
        ):
            return f"<{tag}>{content}</{tag}>"
        tag = tag if self.style == _SEMANTIC else self.box
        css_class = (
            f"c{self.chance.randrange(1000)}"
            if self.style == _BARE
            else self.chance.choice(classes)
        )
        css_class += "-own" if self.often(0.5 if name == "advert" else 0.15) else ""
        css_class += (
            f" {self.chance.choice(_MISLEADING_NAMES)}-own"
            if name == "article" and self.often(0.3)
            else ""
        )
        element = f'<{tag} class="{css_class}">{content}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def misnamed(self, tag: str, content: str, share: float) -> str:
        """Wrap article content, sometimes with a misleading name: a heading-style section id or, less often, a class."""
        attribute, share = ("id", share) if tag == "section" else ("class", share**3)
        attribute_html = (
            f' {attribute}="{self.chance.choice(_MISLEADING_NAMES)}-own"'
            if self.often(share)
            else ""
        )
        return f"<{tag}{attribute_html}>{content}</{tag}>"

    def link_list(self, max_words: int = 9) -> str:
        if self.often(0.3):
            return f"<div>{self.several(lambda: self.link(1, max_words) + ' | ')}</div>"
        tag = self.chance.choice(["ul", "ul", "ol"])
        return (
            f"<{tag}>{self.several(lambda: '<li>' + self.link(1, max_words))}</{tag}>"
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="#">{self.words(min_words, max_words)}</a>'

    def caption(self) -> str:
        tag = self.chance.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.words(1, 3)}</{tag}>"

    def blurb(self) -> str:
        tag = self.chance.choice(["p", "div"])
        return f"<{tag}>{self.prose() if self.often(0.2) else self.words(3, 25) + '.'}</{tag}>"

    def prose(self) -> str:
        return self.words(1, self.chance.choice([4, 25, 60, 60, 200])) + (
            "." if self.often(0.85) else ""
        )

    def words(self, min_words: int, max_words: int) -> str:
        return self.chance.randbytes(3 * self.chance.randint(min_words, max_words)).hex(
            " ", 3
        )

    def some(self, *builders, share: float = 0.45) -> str:
        return "".join(build() for build in builders if self.often(share))

    def several(self, build) -> str:
        return "".join(build() for _ in range(self.chance.randint(1, 6)))

    def often(self, share: float) -> bool:
        return self.chance.random() < share
