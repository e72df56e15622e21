"""Generate labelled block sequences for the main-text labeller without manual annotation.

Pages that mark their article with HTML landmarks are labelled automatically. Their prose is then
reused in many synthetic layouts, some without semantic tags or classes, so that the labeller also
has to learn from text, links and neighbouring blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from random import Random
from typing import NamedTuple

from cytoscore.llm.kernels.html_blocks import LANDMARK_TAGS, OUTER_PREFIX, Block, nested

LabelledBlocks = list[tuple[Block, bool]]


class BoilerplateRegion(NamedTuple):
    tags: str
    names: str
    phrases: str
    link_chance: float
    prose_chance: float


# Boilerplate regions around an article: their typical tags, class names and phrases, and the
# probabilities that a block is a link or free-form prose.
BOILERPLATE_REGIONS = {
    "menu": BoilerplateRegion(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination topbar toolbar",
        "Home|About us|Contact|News|Next page|Skip to content",
        0.95,
        0.0,
    ),
    "header": BoilerplateRegion(
        "header",
        "header masthead banner logo brand",
        "Welcome|Sign in|Log in or register",
        0.4,
        0.3,
    ),
    "footer": BoilerplateRegion(
        "footer",
        "footer foot contentinfo copyright legal colophon",
        "© 2020|All rights reserved.|Privacy policy|Terms of use|Imprint|Copyright ©|Powered by",
        0.3,
        0.4,
    ),
    "sidebar": BoilerplateRegion(
        "aside",
        "sidebar side aside complementary widget related popular recommended share social tags",
        "Related articles|Most read|Share this|Follow us|Read more|You may also like",
        0.6,
        0.4,
    ),
    "notice": BoilerplateRegion(
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal newsletter paywall hidden",
        "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript.",
        0.1,
        0.5,
    ),
    "advert": BoilerplateRegion(
        "",
        "ad ads advert adverts advertisement sponsor sponsored promo promotion",
        "Advertisement|Sponsored|Buy now and save 20%!|Click here for a free trial",
        0.3,
        0.7,
    ),
    "form": BoilerplateRegion(
        "form button select",
        "form search login signup subscribe",
        "Search|Your email address|Submit|Subscribe to our newsletter|Password",
        0.0,
        0.3,
    ),
    "media": BoilerplateRegion(
        "svg video audio canvas object",
        "icon player",
        "Your browser does not support this content.|Play|Close",
        0.0,
        0.5,
    ),
    "comments": BoilerplateRegion(
        "",
        "comments comment commentlist replies reply responses discussion",
        "3 comments|Reply|Leave a comment|Guest wrote:|Posted 2 days ago",
        0.1,
        0.8,
    ),
}
REGIONS_BEFORE_ARTICLE = ("header", "menu", "notice", "advert", "sidebar")
REGIONS_AFTER_ARTICLE = ("comments", "sidebar", "form", "advert", "notice")
LIST_REGIONS = ("menu", "sidebar", "comments")
ARTICLE_NAMES = "article main content post entry story text body".split()
NEUTRAL_NAMES = (
    "wrapper container page row col inner box block item list content text body".split()
)
ARTICLE_BLOCKS = ("p",) * 12 + (
    "div",
    "h2",
    "h3",
    "section p",
    "ul li",
    "ol li",
    "dl dd",
    "blockquote",
    "blockquote p",
    "pre",
    "table tbody tr td",
    "table tr th",
    "figure figcaption",
)
BOILERPLATE_BLOCKS = ("", "", "div", "div p", "p", "p", "ul li", "ol li p", "h3")
# Teasers and comments often have their own <article> elements.
REGIONS_WITH_ARTICLES = ("sidebar", "comments", "advert")
PAGE_WRAPPERS = ("", "", "div", "div main", "table tbody tr td")
# Generic containers that wrap each region on pages without semantic markup.
CONTAINER_PATHS = ("div", "div", "div", "section", "table tr td", "table tbody tr td")
# Probabilities that a page has no semantic markup and that its article has a headline.
PLAIN_PROBABILITY = 0.4
HEADLINE_PROBABILITY = 0.5
# Generate some long articles and lists so the labeller's state does not drift on long pages.
LONG_RUN_PROBABILITY = 0.04
LONG_RUN_LENGTH = 48

EDGE_BLOCKS = 16
BOILERPLATE_MARKERS = frozenset(
    marker
    for region in BOILERPLATE_REGIONS.values()
    for marker in (*region.tags.split(), *(f".{name}" for name in region.names.split()))
) - {"header", ".header"}
# An article inside boilerplate is a teaser or a comment. Only forms can wrap a whole page.
NON_MAIN_MARKERS = BOILERPLATE_MARKERS | {
    OUTER_PREFIX + marker for marker in BOILERPLATE_MARKERS - {"form", ".form"}
}
MAIN_MARKERS = LANDMARK_TAGS | {".main"}


def label_by_landmarks(blocks: Sequence[Block]) -> LabelledBlocks:
    """Label blocks inside a landmark and outside boilerplate as main text.

    The middle of a long page is dropped because it adds no training signal. Returns an empty list
    if no main text is found.
    """
    if len(blocks) > 2 * EDGE_BLOCKS:
        blocks = [*blocks[:EDGE_BLOCKS], *blocks[-EDGE_BLOCKS:]]
    labels = [
        bool(block.path & MAIN_MARKERS) and not block.path & NON_MAIN_MARKERS
        for block in blocks
    ]
    return list(zip(blocks, labels, strict=True)) if any(labels) else []


class SyntheticPageGenerator:
    """Generates labelled block sequences with varied layouts from the given prose."""

    def __init__(self, prose: Sequence[str], seed: int) -> None:
        self._random = Random(seed)
        self._prose = prose

    def page(self) -> LabelledBlocks:
        rng = self._random
        root = rng.choice(["", "body", *["html body"] * 4])
        path = _extend_path(frozenset(), f"{root} {rng.choice(PAGE_WRAPPERS)}").union(
            self._filler()
        )
        container = (
            rng.choice(CONTAINER_PATHS) if rng.random() < PLAIN_PROBABILITY else ""
        )
        boilerplate_density = rng.choice([0.2, 1, 1])
        before = self._regions(
            path, container, 0.5 * boilerplate_density, *REGIONS_BEFORE_ARTICLE
        )
        after = self._regions(
            path, container, 0.4 * boilerplate_density, *REGIONS_AFTER_ARTICLE
        )
        article = self._article(path, container) if rng.random() < 0.95 else []
        return before + article + after + self._regions(path, container, 0.8, "footer")

    def _article(self, parent_path: frozenset[str], container: str) -> LabelledBlocks:
        """Generate the labelled blocks of an article.

        Here and in the region methods, ``container`` is empty for pages with semantic markup.
        """
        rng, is_plain = self._random, bool(container)
        class_names = rng.sample(ARTICLE_NAMES, rng.randint(1, 2))
        div_markers = ["div", *(f".{name}" for name in class_names)]
        markers = rng.choice(
            [["article"], ["main"], ["article", *div_markers], div_markers, ["div"], []]
        )
        if not is_plain and LANDMARK_TAGS.intersection(markers) and rng.random() < 0.15:
            parent_path = parent_path.union(rng.choice([["form"], ["form", ".form"]]))
        path = nested(parent_path, [*(container.split() or markers), *self._filler()])
        # Paragraphs may also appear directly in the container, separated by line breaks.
        paragraph_tags = container if is_plain and rng.random() < 0.4 else "p"
        blocks = []
        if rng.random() < HEADLINE_PROBABILITY:
            tags = "header h1" if "article" in path and rng.random() < 0.3 else "h1"
            blocks.append((_make_block(self._words(1, 12), path, tags), True))
        is_long = rng.random() < LONG_RUN_PROBABILITY
        for _ in range(
            LONG_RUN_LENGTH if is_long else rng.choice([1, 1, 2, 3, 5, 8, 12])
        ):
            tags = "p" if is_long else rng.choice(ARTICLE_BLOCKS)
            is_short = rng.random() < (0.15 if tags.endswith("p") else 0.6)
            tags = paragraph_tags if tags == "p" else tags
            text = self._words(1, 10) if is_short else self._paragraph()
            # When markup distinguishes the regions, articles may also contain boilerplate phrases.
            if not is_plain and rng.random() < 0.08:
                text = rng.choice(
                    rng.choice([*BOILERPLATE_REGIONS.values()]).phrases.split("|")
                )
            blocks.append(
                (_make_block(text, path, tags, rng.choice([0, 0, 0, 0, 0, 0.3])), True)
            )
            if not (is_plain or is_long) and rng.random() < 0.4:
                kind = rng.choice(sorted(BOILERPLATE_REGIONS.keys() - {"header"}))
                blocks += [
                    (block, False) for block in self._region(kind, path, "", most=1)
                ]
        return blocks + (
            [] if is_plain else self._regions(path, "", 0.1, "comments", "footer")
        )

    def _regions(
        self,
        parent_path: frozenset[str],
        container: str,
        probability: float,
        *kinds: str,
    ) -> LabelledBlocks:
        selected_kinds = [kind for kind in kinds if self._random.random() < probability]
        self._random.shuffle(selected_kinds)
        return [
            (block, False)
            for kind in selected_kinds
            for block in self._region(
                kind, parent_path, container, 6 if kind in LIST_REGIONS else 2
            )
        ]

    def _region(
        self, kind: str, parent_path: frozenset[str], container: str, most: int
    ) -> list[Block]:
        rng = self._random
        region = BOILERPLATE_REGIONS[kind]
        class_name = f".{rng.choice(region.names.split())}"
        choices = [
            ["div", class_name],
            ["div", class_name],
            ["section", class_name],
            ["p", class_name],
        ]
        choices += [[tag] for tag in region.tags.split()] * 3
        tag, *class_names = [container] if container else rng.choice(choices)
        path = parent_path.union(class_names, self._filler())
        inner_tags = rng.choice(BOILERPLATE_BLOCKS)
        if kind in REGIONS_WITH_ARTICLES and not container and rng.random() < 0.35:
            inner_tags = rng.choice(
                ["article p", "article p", "article h3", "ol li article div p"]
            )
        blocks = []
        is_long = (
            kind in LIST_REGIONS
            and most > 1
            and rng.random() < LONG_RUN_PROBABILITY / 2
        )
        for _ in range(LONG_RUN_LENGTH if is_long else rng.randint(1, most)):
            text, link_density = self._furniture_text(kind, may_be_prose=not container)
            block_tags = (
                "h1"
                if kind == "header" and not blocks and rng.random() < 0.3
                else inner_tags
            )
            blocks.append(_make_block(text, path, f"{tag} {block_tags}", link_density))
        return blocks

    def _furniture_text(self, kind: str, may_be_prose: bool) -> tuple[str, float]:
        """Return boilerplate text (links, prose or stock phrases) and its link density."""
        rng = self._random
        region = BOILERPLATE_REGIONS[kind]
        if rng.random() < region.link_chance:
            if rng.random() < 0.2:
                return (
                    " | ".join(self._words(1, 2) for _ in range(rng.randint(2, 6))),
                    0.7,
                )
            return self._words(1, 2 if kind == "menu" else 8), 1.0
        if may_be_prose and rng.random() < region.prose_chance:
            return rng.choice([self._words(3, 15), self._paragraph()]), 0.0
        parts = rng.sample(region.phrases.split("|"), rng.choice([1, 1, 2, 3]))
        parts.insert(rng.randint(1, len(parts)), self._words(0, 2))
        return " ".join(filter(None, parts)), 0.0

    def _filler(self) -> list[str]:
        """Occasionally return a common, non-semantic class name to add noise."""
        return (
            [f".{self._random.choice(NEUTRAL_NAMES)}"]
            if self._random.random() < 0.3
            else []
        )

    def _paragraph(self) -> str:
        if self._prose:
            return self._random.choice(self._prose)
        n_words = self._random.randint(5, 80)
        return (
            " ".join(f"{self._random.getrandbits(20):x}" for _ in range(n_words)) + "."
        )

    def _words(self, min_words: int, most: int) -> str:
        words = self._paragraph().split(maxsplit=most)[
            : self._random.randint(min_words, most)
        ]
        return " ".join(words) + "." * (bool(words) and self._random.random() < 0.25)


def _extend_path(parent_path: frozenset[str], tags: str) -> frozenset[str]:
    return reduce(nested, ([tag] for tag in tags.split()), parent_path)


def _make_block(
    text: str, parent_path: frozenset[str], tags: str, link_density: float = 0.0
) -> Block:
    return Block(text, tags.split()[-1], _extend_path(parent_path, tags), link_density)
