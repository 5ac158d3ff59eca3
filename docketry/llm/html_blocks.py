"""Split an HTML page into leaf text blocks and build a feature vector for each block."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not part of the page's body text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
# Optional end tags: start tag -> (open tags it implicitly closes, tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags used as path features. Other tags are mapped through _TAG_ALIASES or ignored.
_PATH_TAGS = (
    "a article blockquote div figure h1 h2 label li main p pre section td".split()
)
_TAG_ALIASES = dict.fromkeys(HEADINGS - {"h1"}, "h2") | {
    "dd": "li",
    "dt": "li",
    "th": "td",
}

# Keywords in tag names, classes, ids and ARIA roles that indicate an element's role.
ROLE_WORDS = {
    "content": "article articlebody content entry main post prose story".split(),
    "header": "header banner logo masthead topbar".split(),
    "menu": (
        "nav breadcrumb breadcrumbs menu navbar navigation pager pagination toc toolbar".split()
    ),
    "footer": "footer colophon contentinfo copyright foot legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser".split(),
    "notice": "dialog alert consent cookie cookies gdpr modal notice overlay paywall popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split(),
    "comments": "comment commentlist comments discussion disqus replies reply respond".split(),
    "byline": "byline meta share sharing social tags".split(),
    "form": "form login newsletter search signup subscribe".split(),
}
_ROLES = list(ROLE_WORDS)
_WORD_TO_ROLE = {word: role for role, words in ROLE_WORDS.items() for word in words}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier names, such as "has-sidebar", describe an element's state or topic rather than its role.
_MODIFIER = re.compile(r"(?:^|[-_])(?:category|tag|has|with|no)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_WORD_BUCKETS = 128
_PATH_SIZE = len(_PATH_TAGS) + 2 * len(_ROLES)
_SHAPE_SIZE = 4
VECTOR_SIZE = _PATH_SIZE + _SHAPE_SIZE + _WORD_BUCKETS


class Path(NamedTuple):
    """The tags and roles on an element's DOM path. ``silent`` marks hidden or skipped content."""

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    nearest_role: str | None = None
    silent: bool = False


class Block(NamedTuple):
    text: str
    path: Path
    link_share: float


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Return one row per block of path features, text statistics and hashed term frequencies."""
    vectors = np.empty((len(blocks), VECTOR_SIZE), np.float32)
    paths, text_stats, term_freqs = np.split(
        vectors, [_PATH_SIZE, _PATH_SIZE + _SHAPE_SIZE], axis=1
    )
    for row, block in enumerate(blocks):
        words = block.text.encode().lower().split()
        buckets = np.fromiter(map(crc32, words), np.uint32, len(words)) % _WORD_BUCKETS
        paths[row] = _path_vector(block.path)
        text_stats[row] = (
            len(words),
            len(block.text),
            block.link_share,
            block.text[-1] in ".!?。",
        )
        term_freqs[row] = np.bincount(buckets, minlength=_WORD_BUCKETS)
    term_freqs /= text_stats[:, :1]
    text_stats[:, :2] = np.log(np.minimum(text_stats[:, :2], [200, 1500])) / 4
    return vectors


class _BlockParser(HTMLParser):
    """Collects text blocks, tracking open elements like a browser in O(1) per tag at any depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Path]] = [("", Path())]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[tuple[str, int, Path]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close(
                {"p"}, unless_inside=_SKIPPED_TAGS if self._open[-1][1].silent else ()
            )
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if self._open[-1][0] in HEADINGS:
                self._close(HEADINGS)
            self._end_block()
        elif tag == "a":
            self._close({"a"})
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                (
                    tag,
                    _extend_path(
                        self._open[-1][1], tag, *_classify_element(tag, dict(attrs))
                    ),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag})
            self._end_block()
        else:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        path = self._open[-1][1]
        if not path.silent:
            self._pieces.append((data, len(self._open), path))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some Python versions raise otherwise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        del self._open[1:]
        self._end_block()

    def _close(self, tags, unless_inside=()) -> None:
        """Close the innermost open element in ``tags`` and any unclosed descendants."""
        depth = self._innermost(tags)
        if depth > self._innermost(unless_inside):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags) -> int:
        return max(
            [0, *(depths[-1] for tag in tags if (depths := self._depths.get(tag)))]
        )

    def _end_block(self) -> None:
        if not self._pieces or self._open[-1][1].silent:
            return
        text_nodes, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _, _ in text_nodes).split()):
            non_blank_nodes = [node for node in text_nodes if node[0].strip()]
            char_counts = Counter()
            for data, _, path in non_blank_nodes:
                char_counts["a" in path.tags] += len(data.strip())
            _, _, outermost_path = min(non_blank_nodes, key=lambda node: node[1])
            self.blocks.append(
                Block(text, outermost_path, char_counts[True] / char_counts.total())
            )


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str | None, bool]:
    """Return an element's inferred role and whether its content is hidden or skipped."""
    if tag in ("html", "body"):
        return None, False
    names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return _infer_role(tag, names), tag in _SKIPPED_TAGS or bool(hidden)


@lru_cache(maxsize=4096)
def _infer_role(tag: str, names: str) -> str | None:
    """Return the most specific matching role, such as "menu" over "content" for "main-nav"."""
    filtered_names = " ".join(
        name for name in names.split() if not _MODIFIER.search(name)
    )
    roles = {
        _WORD_TO_ROLE.get(word.lower())
        for word in (tag, *_NAME_PART.findall(filtered_names))
    }
    return max(roles - {None}, key=_ROLES.index, default=None)


@lru_cache(maxsize=4096)
def _extend_path(path: Path, tag: str, role: str | None, silent: bool) -> Path:
    tags = path.tags | {_TAG_ALIASES.get(tag, tag)}.intersection(_PATH_TAGS)
    roles = path.roles | {role} if role else path.roles
    return Path(tags, roles, role or path.nearest_role, path.silent or silent)


@lru_cache(maxsize=4096)
def _path_vector(path: Path) -> np.ndarray:
    multi_hot = [tag in path.tags for tag in _PATH_TAGS] + [
        role in path.roles for role in _ROLES
    ]
    return np.array(
        multi_hot + [role == path.nearest_role for role in _ROLES], np.float32
    )
