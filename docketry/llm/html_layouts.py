"""Synthetic training pages for the HTML block classifier: known text in randomized layouts.

Crawled pages are unlabelled and have too few templates to train on. Synthetic pages have known
labels by construction. Markup hints (semantic tags and class names) are dropped at random, so the
model also learns to use links, text length, wording and block order.
"""

import random
import string
from collections.abc import Sequence
from html import escape

from docketry.llm.html_blocks import ROLE_WORDS

_SEMANTIC_TAGS = {
    "content": ("article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}

# Typical phrases for each type of boilerplate.
_BOILERPLATE_PHRASES = {
    "header": ("Skip to content", "Welcome to our site", "Sign in"),
    "footer": (
        "© 2021 All rights reserved.",
        "Privacy policy and terms of use",
        "Contact us",
    ),
    "sidebar": ("Related articles", "Most popular", "Read more", "You may also like"),
    "notice": (
        "We use cookies to improve your experience. By using this site you accept our cookies.",
        "This website uses cookies. See our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20% today!"),
    "comments": ("Comments", "3 comments", "Leave a reply", "Reader comments"),
    "byline": ("Share this", "Posted by admin", "Follow us"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search"),
}


class SyntheticPage:
    """A random page, with its markup in ``html`` and its article text blocks in ``main_texts``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._words = (
            words if len(words) > 500 and self._chance(0.6) else self._invented_words()
        )
        self._hint_rate = self._random.choice((1, 1, 1, 1, 0.6, 0))
        self.main_texts: set[str] = set()
        self.html = self._page()

    def _page(self) -> str:
        rate = self._random.choice((0, 0.3, 0.6, 0.6, 0.8, 0.9))
        top = self._some(rate, "notice", "header", "menu", "advert", "form", "sidebar")
        below_article = self._some(rate, "byline", "comments", "advert")
        bottom = self._some(rate, "sidebar", "form", "menu", "footer", "notice")
        middle = (
            self._article(rate) if rate == 0 or self._chance(0.93) else ""
        ) + below_article
        if self._hint_rate == 1 and self._chance(0.3):
            middle = self._box(
                "content", self._some(rate / 2, "menu", "sidebar") + middle
            )
        page = top + middle + bottom
        if self._chance(0.1):
            return f"<table><tr><td>{top}<td>{middle}<td>{bottom}</table>"
        if self._hint_rate == 1 and "<article" in middle and self._chance(0.15):
            return self._box(self._random.choice(("form", "sidebar")), page)
        return f"<div>{page}</div>" if self._chance(0.4) else page

    def _article(self, boilerplate_rate: float) -> str:
        title = self._tag(self._random.choice(("h1", "h1", "h2")), self._main(1, 12))
        if is_marked := self._chance(0.85 * self._hint_rate):
            title = (
                self._box("header", title, marked=True) if self._chance(0.2) else title
            )
        paragraph_tag = self._random.choice(("p", "p", "p", "div"))
        parts = []
        for _ in range(self._random.choice((1, 2, 3, 5, 8, 12, 25))):
            parts.append(self._passage(paragraph_tag))
            if self._chance(boilerplate_rate / 6):
                inline_roles = ("advert", "sidebar", "byline", "form", "notice", "menu")
                parts.append(
                    self._boilerplate(
                        self._random.choice(inline_roles), marked=is_marked
                    )
                )
        if is_marked:
            end_roles = (
                role
                for role in ("footer", "comments")
                if self._chance(boilerplate_rate / 3)
            )
            parts += (self._boilerplate(role, marked=True) for role in end_roles)
        body = "".join(parts)
        body = self._box("content", body, is_marked) if self._chance(0.3) else body
        if self._chance(0.12):
            return title * ("<h1" in title[:3]) + self._box("content", body, is_marked)
        return self._box("content", title * self._chance(0.85) + body, is_marked)

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            ("long", "short", "heading", "list", "other"), (10, 3, 2, 1, 1)
        )
        match kind[0]:
            case "long":
                return self._tag(
                    paragraph_tag, self._main(12, self._random.choice((40, 90, 250)))
                )
            case "short":
                return self._tag(
                    paragraph_tag, self._main(1, self._random.choice((2, 12)))
                )
            case "heading":
                return self._tag("h2", self._main(1, 8)) + self._tag(
                    paragraph_tag, self._main(8, 60)
                )
            case "list":
                list_tag, item_tag = self._random.choice(
                    (("ul", "li"), ("ul", "li"), ("table", "td"))
                )
                items = (
                    self._tag(item_tag, self._main(1, 14)) for _ in self._times(2, 6)
                )
                return self._tag(list_tag, "".join(items))
        return self._tag(
            self._random.choice(("blockquote", "pre", "figure")), self._main(3, 40)
        )

    def _some(self, probability: float, *roles: str) -> str:
        sampled_roles = [role for role in roles if self._chance(probability)]
        if self._chance(0.3):
            self._random.shuffle(sampled_roles)
        return "".join(map(self._boilerplate, sampled_roles))

    def _boilerplate(self, role: str, marked: bool = False) -> str:
        marked = marked or self._chance(self._hint_rate)
        tag = self._random.choice(("p", "div", "span"))
        match role:
            case "menu":
                inner_html = self._links(2)
            case "header":
                site_name = self._tag(
                    self._random.choice(("h1", "div")), self._text(1, 4)
                )
                inner_html = site_name + self._tag(
                    tag, self._phrase(role, 10)
                ) * self._chance(0.4)
                inner_html += self._boilerplate("menu") * self._chance(
                    0.6 if marked else 1
                )
            case "sidebar":
                inner_html = self._tag("h2", self._phrase(role, 3)) * self._chance(0.7)
                variants = [self._links(8), self._posts(role, marked)]
                variants.append(self._tag(tag, self._text(5, 50)))
                inner_html += self._random.choice(variants if marked else variants[:2])
            case "comments":
                inner_html = self._tag("h2", self._phrase(role, 2)) * self._chance(0.7)
                inner_html += self._posts(role, marked)
            case "form":
                inner_html = self._tag(
                    self._random.choice(("label", tag)), self._phrase(role, 8)
                )
            case _:
                text = self._phrase(
                    role, self._random.choice((12, 60)) if marked else 14
                )
                inner_html = self._tag(
                    tag, self._tag("a", text) if self._chance(0.25) else text
                )
                inner_html += self._links(2) * self._chance(0.3)
        return self._box(role, inner_html, marked)

    def _posts(self, role: str, marked: bool) -> str:
        """Generate comments or teasers: an author name or link followed by article-like text."""
        posts = []
        wrapper_role = (
            self._random.choice((role, "content", "content", None)) if marked else None
        )
        has_header = not marked or self._chance(0.7)
        has_link = role == "sidebar" or self._chance(0.5)
        for _ in self._times(1, 5):
            header = (
                self._tag("a", self._text(1, 5))
                if has_link
                else f"{self._text(1, 2)} says:"
            )
            post = self._tag("div", header) * has_header + self._tag(
                "p", self._text(4, 50)
            )
            posts.append(self._box(wrapper_role, post, marked=wrapper_role is not None))
        return "".join(posts)

    def _links(self, max_words: int) -> str:
        links = [self._tag("a", self._text(1, max_words)) for _ in self._times(2, 8)]
        if self._chance(0.35):
            return self._tag("div", self._random.choice((" ", " | ")).join(links))
        item_tag = self._random.choice(("li", "li", "div", "p"))
        return "".join(self._tag(item_tag, link) for link in links)

    def _box(self, role: str | None, inner_html: str, marked: bool = True) -> str:
        tag = self._random.choice(("div", "div", "section"))
        if not marked:
            return self._tag(tag, inner_html)
        if role in _SEMANTIC_TAGS and self._chance(0.55):
            return self._tag(self._random.choice(_SEMANTIC_TAGS[role]), inner_html)
        return f'<{tag} class="{self._random.choice(ROLE_WORDS[role])}">{inner_html}</{tag}>'

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate article text, occasionally with a link, and record it in ``main_texts``."""
        words = self._draw_words(min_words, max_words)
        self.main_texts.add(" ".join(words))
        link_end = self._random.randrange(len(words)) // 2 if self._chance(0.2) else 0
        return f"<a>{escape(' '.join(words[:link_end]))}</a> {escape(' '.join(words[link_end:]))}"

    def _phrase(self, role: str, max_words: int) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES[role])
            if self._chance(0.5)
            else self._text(1, max_words)
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._draw_words(min_words, max_words)))

    def _draw_words(self, min_words: int, max_words: int) -> list[str]:
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - count)
        *words, last_word = self._words[start : start + count]
        return [*words, last_word + "." * self._chance(0.85 if count > 8 else 0.2)]

    def _invented_words(self) -> list[str]:
        letters = self._random.choices(string.ascii_lowercase + " " * 6, k=2400)
        return "".join(letters).split()

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tag(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
