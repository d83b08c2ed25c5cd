"""Generate labelled training pages for the block classifier without manual annotation.

Pages with semantic markup are labelled automatically: main text is anything inside the article and
outside menus, ads and other boilerplate. A model trained only on those pages would overfit to the
markup, so their text is also rendered in random synthetic layouts. These use semantic tags,
descriptive class names or no informative markup, in which case only length, links and the
neighbouring blocks identify the article.
"""

import random
from collections.abc import Sequence
from functools import reduce
from html import escape
from typing import NamedTuple

from wellbook.llm.html_blocks import Block, split_blocks


class LabelledPage(NamedTuple):
    """A page's blocks, their main-text labels, and the page's training weight."""

    blocks: list[Block]
    is_main: list[bool]
    weight: float = 1.0


class _PageSection(NamedTuple):
    tag: str
    names: str
    phrases: str = ""


# Page sections, each with its semantic tag, common class names and stock phrases.
_ARTICLE = _PageSection(
    "article", "article content post entry story text body main prose"
)
_BOILERPLATE_SECTIONS = {
    "menu": _PageSection(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar links",
        "Home|About us|Contact|News|Next page|Skip to content",
    ),
    "header": _PageSection(
        "header", "header masthead banner logo brand top tagline", "Welcome|Log in"
    ),
    "footer": _PageSection(
        "footer",
        "footer foot bottom copyright legal contentinfo colophon",
        "© All rights reserved|Privacy policy|Terms of use|Impressum|Mentions légales",
    ),
    "sidebar": _PageSection(
        "aside",
        "sidebar side aside complementary widget related recommended popular trending rail teaser"
        " share social",
        "Related articles|Most read|Share this|Follow us|Read more",
    ),
    "notice": _PageSection(
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal dialog disclaimer paywall hidden",
        "We use cookies to improve your experience.|Accept all|Please enable JavaScript.",
    ),
    "advert": _PageSection(
        "aside",
        "ad ads adv advert advertisement sponsor sponsored promo",
        "Advertisement|Sponsored|Buy now|Anzeige|Publicité",
    ),
    "form": _PageSection(
        "form",
        "form newsletter subscribe signup login search",
        "Subscribe to our newsletter|Your email|Search|Send",
    ),
    "comments": _PageSection(
        "section",
        "comment comments reply replies discussion responses respond thread feedback",
        "Comments|Leave a reply|Reply|3 days ago|says:",
    ),
}
# Layout-only class names that say nothing about the content.
_NEUTRAL_CLASS_NAMES = (
    "wrapper wrap container inner row col box page site layout grid block item section"
)

_BOILERPLATE_MARKERS = {"nav", "footer", "aside", "dialog", "form", "button"} | {
    f".{name}"
    for section in _BOILERPLATE_SECTIONS.values()
    for name in section.names.split()
    if name != "header"
}
# Private-use sentinel character that carries the main-text label through HTML parsing.
_MAIN_TEXT_MARKER = "\ue000"


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label a page from its HTML landmarks, or return None if they identify no main text."""
    landmark = "article" if any("article" in block.path for block in blocks) else "main"
    is_main = [
        landmark in b.path and b.path.isdisjoint(_BOILERPLATE_MARKERS) for b in blocks
    ]
    return LabelledPage(blocks, is_main) if any(is_main) else None


def generate_page(paragraphs: Sequence[str], seed: int) -> LabelledPage:
    """Generate a labelled page whose article and boilerplate are sampled from ``paragraphs``."""
    rng = random.Random(seed)
    blocks = split_blocks(_PageGenerator(paragraphs, rng, misleading=0.2).page())
    # Regenerate if a misleading name isn't recognized as a layout wrapper's and ends up marking main
    # text as boilerplate. Such a page would only teach the model to distrust that name.
    if any(
        _MAIN_TEXT_MARKER in b.text and (b.path - {"form"}) & _BOILERPLATE_MARKERS
        for b in blocks
    ):
        blocks = split_blocks(_PageGenerator(paragraphs, rng, misleading=0).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, "") or "-")
        for block in blocks
    ]
    return LabelledPage(
        clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]
    )


class _PageGenerator:
    """Generates one random page. ``misleading`` is the probability of a misleading wrapper name."""

    def __init__(
        self, paragraphs: Sequence[str], rng: random.Random, misleading: float
    ) -> None:
        self._paragraphs = paragraphs
        self._draw = rng
        self._misleading = misleading
        self._styles = rng.sample(
            ["semantic", "named", "silent"], rng.choice([1, 1, 2, 3])
        )
        self._box = rng.choice(["div"] * 6 + ["td", "section"])

    @property
    def _markup(self) -> str:
        """Sample the markup style for the next element; many pages mix several styles."""
        return self._draw.choice(self._styles)

    def page(self) -> str:
        content = self._some(0.15, "sidebar", "advert", "menu") + self._article()
        content += self._some(0.35, "comments", "sidebar", "advert", "form")
        if self._chance(0.5):
            wrapper_tag = "main" if self._markup == "semantic" else "div"
            content = self._element(
                wrapper_tag, content, f"{_NEUTRAL_CLASS_NAMES} main content"
            )
        header = self._some(0.3, "notice", "advert", "form") + self._some(
            0.7, "header", "menu"
        )
        rows = [
            header,
            content,
            self._some(0.8, "footer") + self._some(0.15, "notice", "menu"),
        ]
        page = (
            f"<table><tr>{'<tr>'.join(rows)}</table>"
            if self._box == "td"
            else "".join(rows)
        )
        if self._chance(0.06):
            page = f"<form>{page}</form>"
        return (
            self._misnamed(self._element("div", page, _NEUTRAL_CLASS_NAMES))
            if self._chance(0.3)
            else page
        )

    def _misnamed(self, wrapper_html: str) -> str:
        """Randomly add a misleading id, such as ``category-ads`` or ``has-sidebar``, to an element."""
        if not self._chance(self._misleading):
            return wrapper_html
        prefixes = self._draw.choices(["category", "tag", "has", "with", "no"], k=2)
        sections = self._draw.choices(list(_BOILERPLATE_SECTIONS.values()), k=2)
        names = [
            f"{prefix}-{self._draw.choice(s.names.split())}"
            for prefix, s in zip(prefixes, sections)
        ]
        return wrapper_html.replace(">", f' id="{" ".join(names)}">', 1)

    def _article(self) -> str:
        tags = self._draw.choice([["p"]] * 5 + [["div"]] * 2 + [["p", "div"]])
        num_elements = self._draw.choice([0, 0, 1, 2, 3, 5, 8, 12, 30])
        body = self._paragraph(tags, 200) + "".join(
            self._piece(tags) for _ in range(num_elements)
        )
        if self._chance(0.1):
            body = "<br><br>".join(self._main(200) for _ in self._few(4))
        if self._chance(0.3):
            body = self._element(
                self._draw.choice(["div", "section"]), body, _ARTICLE.names
            )
        heading_tag = self._draw.choice(["h1", "h1", "h1", "h2", "h2", "h3", "div"])
        title = self._element(heading_tag, self._main(10), "title headline heading")
        if self._chance(0.2):
            wrapper_tag = "header" if self._markup == "semantic" else "div"
            title = self._element(wrapper_tag, title, "header")
        article = title * self._chance(0.85) + body
        if self._chance(0.1):
            return article
        article = self._misnamed(self._region(_ARTICLE, article))
        return (
            self._misnamed(self._element("div", article))
            if self._chance(0.2)
            else article
        )

    def _piece(self, paragraph_tags: Sequence[str]) -> str:
        """Generate the next article element, or occasionally inline boilerplate."""
        match self._draw.randrange(20):
            case 0 | 1:
                return self._element(
                    self._draw.choice(["h2", "h3", "h4"]), self._main(7)
                )
            case 2:
                items = "".join(f"<li>{self._main(20)}" for _ in self._few(5))
                return self._element(self._draw.choice(["ul", "ol"]), items)
            case 3:
                quote = self._draw.choice(["", "<p>"]) + self._main(50)
                return self._element(
                    self._draw.choice(["blockquote", "pre", "section"]), quote
                )
            case 4:
                rows = (
                    f"<tr><th>{self._main(3)}<td>{self._main(8)}" for _ in self._few(3)
                )
                figure = f"<figure><img><figcaption>{self._main(12)}</figure>"
                return self._draw.choice(
                    [self._element("table", "".join(rows)), figure]
                )
            case 5:
                return self._boilerplate(
                    self._draw.choice(sorted(_BOILERPLATE_SECTIONS.keys() - {"header"}))
                )
        return self._paragraph(
            paragraph_tags, self._draw.choice([4, 40, 200, 200, 200])
        )

    def _paragraph(self, tags: Sequence[str], max_words: int) -> str:
        return reduce(
            lambda inner_html, tag: self._element(tag, inner_html),
            tags,
            self._main(max_words),
        )

    def _boilerplate(self, section_type: str) -> str:
        section = _BOILERPLATE_SECTIONS[section_type]

        def make_line(max_words: int, *tags: str) -> str:
            stock_phrase = self._draw.choice(section.phrases.split("|"))
            text = stock_phrase if self._chance(0.3) else self._text(max_words)
            tag = self._draw.choice(tags)
            return self._element(tag, text) if tag else text

        def make_links(max_words: int) -> str:
            list_styles = [("ul", "<li>")] * 4 + [
                ("div", " | "),
                ("p", " "),
                ("div", "<p>"),
                ("b", " "),
            ]
            list_tag, item_prefix = self._draw.choice(list_styles)
            items = [item_prefix + make_line(max_words, "a") for _ in self._few(8)]
            return self._element(list_tag, "".join(items))

        def make_comment() -> str:
            author = make_line(3, "div", "h4", "b")
            reply = make_line(1, "a") * self._chance(0.4)
            tag = self._draw.choice(["div", "div", "li", "article"])
            return self._element(
                tag, author + make_line(60, "p", "div") + reply, section.names
            )

        heading = make_line(4, "h2", "h3", "h4", "div") * self._chance(0.5)
        prose = "".join(make_line(60, "p", "p", "div", "") for _ in self._few(3))
        match section_type:
            case "menu":
                inner_html = make_links(3)
            case "header":
                inner_html = make_line(5, "h1", "div", "a") + self._draw.choice(
                    ["", make_line(15, "p"), make_links(2)]
                )
            case "form":
                inner_html = f"{heading}{make_line(25, 'p', 'label')}<input>{make_line(2, 'button')}"
            case "comments":
                inner_html = heading + "".join(make_comment() for _ in self._few(6))
            case "sidebar":
                inner_html = heading + self._draw.choice(
                    [make_links(10), make_links(10) + prose, prose]
                )
            case _:
                inner_html = self._draw.choice(
                    [
                        make_line(30, "", "p", "a"),
                        make_line(30, "p") + make_links(3),
                        prose,
                    ]
                )
        return self._region(section, inner_html)

    def _region(self, section: _PageSection, inner_html: str) -> str:
        """Wrap a section's HTML in a container using one of this page's markup styles."""
        markup_style = self._markup
        while self._chance(0.2):
            inner_html = self._element("div", inner_html)
        if markup_style == "silent":
            tag = "form" if section.tag == "form" else self._box
            return self._element(tag, inner_html, f"{_NEUTRAL_CLASS_NAMES} main")
        if (
            markup_style == "semantic"
            and section.tag != "section"
            and self._chance(0.7)
        ):
            use_main_tag = section is _ARTICLE and self._chance(0.25)
            return self._element(
                "main" if use_main_tag else section.tag, inner_html, section.names
            )
        class_names = [self._draw.choice(section.names.split())]
        class_names += [
            self._draw.choice(f"{_NEUTRAL_CLASS_NAMES} {_ARTICLE.names}".split())
        ] * self._chance(0.2)
        tag = "section" if self._chance(0.2) else self._box
        return f'<{tag} class="{"-".join(class_names)}">{inner_html}</{tag}>'

    def _element(
        self, tag: str, inner_html: str, class_names: str = _NEUTRAL_CLASS_NAMES
    ) -> str:
        has_class = self._markup != "silent" and self._chance(0.25)
        class_attr = (
            f' class="{self._draw.choice(class_names.split())}"' if has_class else ""
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _main(self, max_words: int) -> str:
        text = _MAIN_TEXT_MARKER + self._text(max_words)
        if self._chance(0.1):
            return self._element(
                self._draw.choice("b i em strong span code".split()), text
            )
        if max_words > 100 and self._chance(0.05):
            return "<br><br>".join(
                [text, *(self._text(max_words) for _ in self._few(4))]
            )
        if self._chance(0.03):
            advert_attr = f'class="{self._draw.choice(_BOILERPLATE_SECTIONS["advert"].names.split())}"'
            tag, attr = map(
                self._draw.choice, (["span", "span", "a"], [advert_attr, "hidden"])
            )
            return (
                f"{text} <{tag} {attr}>{self._text(self._draw.choice([3, 30]))}</{tag}>"
            )
        return f"{text} <a>{self._text(3)}</a>" if self._chance(0.1) else text

    def _text(self, max_words: int) -> str:
        num_words = self._draw.randint(1 + max_words // 4, max_words)
        return escape(
            " ".join(
                self._draw.choice(self._paragraphs).split(None, num_words)[:num_words]
            )
        )

    def _some(self, probability: float, *section_types: str) -> str:
        shuffled = self._draw.sample(section_types, len(section_types))
        return "".join(
            self._boilerplate(section_type)
            for section_type in shuffled
            if self._chance(probability)
        )

    def _few(self, max_count: int) -> range:
        return range(self._draw.randint(1, max_count))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
