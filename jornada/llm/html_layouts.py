"""Generate synthetic labelled pages in common site layouts to bootstrap the extractor.

Articles and boilerplate use the same filler text, so a model learns only block position and structure from these
pages, and nothing language-specific. Add labelled pages from your own sites to improve accuracy on them.
"""

import random
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from jornada.llm.html_blocks import LABEL_ATTRIBUTE
from jornada.operators.batches import map_partition_rows

# Maps each page area to its HTML5 tags and common class names.
_MARKUP = {
    "header": (["header"], ["header", "site-header", "masthead", "top-bar", "banner"]),
    "menu": (["nav"], ["menu", "navbar", "main-nav", "breadcrumbs", "pagination"]),
    "notice": (
        ["dialog", "div", "div"],
        ["cookie-banner", "notice", "consent", "alert"],
    ),
    "advert": (
        ["aside", "div", "div"],
        ["ad", "ad-slot", "advertisement", "sponsored", "promo"],
    ),
    "sidebar": (["aside"], ["sidebar", "widget", "related-posts", "right-rail"]),
    "form": (["form"], ["newsletter", "search", "signup"]),
    "social": (["div"], ["share", "social-links", "tags"]),
    "comments": (["section"], ["comments", "comment-list", "discussion", "replies"]),
    "footer": (["footer"], ["footer", "site-footer", "legal", "bottom"]),
    "article": (
        ["article", "article", "main"],
        ["content", "post", "entry-content", "story", "article-body", "main"],
    ),
}
_PROSE_WEIGHTS = {
    "p": 20,
    "h2": 2,
    "h3": 1,
    "ul": 2,
    "blockquote": 1,
    "pre": 1,
    "table": 1,
    "div": 2,
    "figure": 1,
}
_SYLLABLES = "al an be co da el fi go in ka lo ma ne or pu ra si te un vo".split()


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 1200) -> DataFrame:
    """Generate rows of labelled ``html`` for ``train_extractor``. The output is deterministic."""

    def generate_partition(seeds: Iterator[tuple]) -> Iterator[tuple]:
        return ((_SyntheticPage(seed).html(),) for (seed,) in seeds)

    return map_partition_rows(spark.range(n_pages), generate_partition, "html string")


class _SyntheticPage:
    """One page, laid out with HTML5 elements, telling class names, names that say nothing, or table cells."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.style = self.draw.choices(
            ["semantic", "named", "opaque", "table"], [3, 3, 3, 2]
        )[0]
        self.tells_parts = self.style in ("semantic", "named")
        self.paragraph = "div" if self.chance(0.2) else "p"

    def html(self) -> str:
        title = self.words(1, 12)
        top = self.some(0.55, "notice", "header", "menu", "advert") + self.some(
            0.15, "sidebar", "form"
        )
        middle = self.article(title) + self.some(
            0.4, "social", "comments", "sidebar", "advert", "form"
        )
        if self.style == "semantic" and self.chance(0.2):
            middle += self.repeat(
                1,
                3,
                lambda: f"<article><h3>{self.link()}</h3><p>{self.sentences(40)}</article>",
            )
        bottom = self.some(0.85, "footer") + self.some(0.2, "notice")
        if self.style == "table":
            body = f"<table><tr>{top}<tr>{self.some(0.5, 'menu')}{middle}<tr>{bottom}</table>"
        elif self.chance(0.4):
            wrappers = {
                "semantic": ["main", "div"],
                "named": ['div id="main"', 'div class="row"'],
                "opaque": ["div"],
            }
            body = (
                top
                + self.element(self.draw.choice(wrappers[self.style]), middle)
                + bottom
            )
        else:
            body = top + middle + bottom
        page_title = self.draw.choice(
            [title, f"{title} | {self.words(1, 2)}", self.words(1, 4)]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )

    def article(self, title: str) -> str:
        parts = [self.prose() for _ in range(self.draw.choice([1, 1, 2, 3, 5, 8, 14]))]
        if self.chance(0.15):
            parts = [
                self.element("section" if self.style == "semantic" else "div", part)
                for part in parts
            ]
        if self.tells_parts:
            for area in ("advert", "sidebar", "form", "social", "notice"):
                parts.insert(
                    self.draw.randint(0, len(parts)), self.some(0.12, area, told=1)
                )
        body = "".join(parts)
        heading = f'<h1 {LABEL_ATTRIBUTE}="main">{title}</h1>' * self.chance(0.8)
        if self.chance(0.25):
            body = self.element("div", body)
        if self.tells_parts:
            body += self.some(0.12, "footer", "comments", "menu", told=1)
        if self.style == "semantic" and self.chance(0.25):
            heading = self.element("header", heading)
        if self.style != "table" and self.chance(0.1):
            # A span is inline, so this labels the article without giving it a container of its own.
            return self.element(f'span {LABEL_ATTRIBUTE}="main"', heading + body)
        if self.style in ("named", "opaque") and self.chance(0.15):
            return heading + self.marked("article", body, "main")
        return self.marked("article", heading + body, "main")

    def prose(self) -> str:
        tag = self.draw.choices(list(_PROSE_WEIGHTS), _PROSE_WEIGHTS.values())[0]
        if tag in ("h2", "h3"):
            return self.element(tag, self.words(1, 8)) + self.element(
                "p", self.sentences()
            )
        if tag == "ul":
            return self.element(
                self.draw.choice(["ul", "ol"]),
                self.repeat(2, 5, lambda: f"<li>{self.words(1, 15)}"),
            )
        if tag == "table":
            return self.element(
                tag,
                self.repeat(
                    1, 3, lambda: f"<tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}"
                ),
            )
        if tag == "figure":
            caption = self.sentences(15) + " &copy;" * self.chance(0.3)
            return self.element(tag, "<img>" + self.element("figcaption", caption))
        if self.chance(0.05):
            return self.element("p", self.link())
        link = f" {self.link()} {self.sentences()}" * self.chance(0.2)
        text = self.words(1, 6) + "." if self.chance(0.15) else self.sentences()
        return self.element(self.paragraph if tag == "p" else tag, text + link)

    def furniture(self, area: str) -> str:
        wrap_link = self.draw.choice(
            ["<li>{}</li>", "{} | ", "{} ", "<p>{}</p>"]
        ).format
        link_list = self.element(
            "ul" if "li" in wrap_link("") else "div",
            self.repeat(2, 7, lambda: wrap_link(self.link())),
        )
        text = self.draw.choice(["{}", "<p>{}</p>"]).format(self.sentences(30))
        heading = self.element(
            self.draw.choice(["h2", "h3", "h4"]), self.words(1, 3)
        ) * self.chance(0.6)
        if area == "comments":
            tag = self.draw.choice(
                ["div", "li", "article" if self.style == "semantic" else "div"]
            )
            author = self.draw.choice(["", "<b>{}</b> ", "<div>{}</div>"]).format(
                self.words(1, 2)
            )
            return heading + self.repeat(
                1, 5, lambda: self.element(tag, f"{author}<p>{self.sentences()}</p>")
            )
        variants = {
            "header": [
                self.link(),
                self.words(1, 4) + link_list,
                f"<h1>{self.words(1, 3)}</h1>{text}",
                text,
            ],
            "notice": [text, f"{text} {self.link()}"],
            "advert": [text, text, self.link()],
            "sidebar": [
                text,
                heading + link_list,
                heading + text,
                heading + text + link_list,
            ],
            "form": [
                f"<form>{heading}{text}<label>{self.words(1, 3)}</label><input></form>"
            ],
            "footer": [f"&copy; {self.sentences(20)}", text, link_list + text],
        }
        return self.draw.choice(variants.get(area, [link_list]))

    def marked(self, area: str, inner_html: str, label: str, told: bool = True) -> str:
        tag, class_name = (self.draw.choice(options) for options in _MARKUP[area])
        if not (told and self.tells_parts):
            tag = "td" if self.style == "table" else "div"
            class_name = f"x{self.draw.randrange(99)}"
        elif self.style == "named":
            tag = "div"
        class_attr = f' class="{class_name}"' * (
            tag in ("div", "section") or self.chance(0.3)
        )
        return self.element(
            f'{tag}{class_attr} {LABEL_ATTRIBUTE}="{label}"', inner_html
        )

    def some(self, probability: float, *areas: str, told: float = 0.7) -> str:
        """Render a random subset of ``areas``. On pages with descriptive markup, each uses it with probability ``told``."""
        sampled = [area for area in areas if self.chance(probability)]
        self.draw.shuffle(sampled)
        return "".join(
            self.marked(area, self.furniture(area), "other", self.chance(told))
            for area in sampled
        )

    def repeat(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.draw.randint(min_count, max_count))
        )

    def sentences(self, max_words: int = 90) -> str:
        return self.words(4, self.draw.randint(4, max_words)) + "." * self.chance(0.85)

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 4)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.draw.choices(
            range(1, 5), k=self.draw.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.draw.choices(_SYLLABLES, k=length)) for length in lengths
        )

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    @staticmethod
    def element(start_tag: str, inner_html: str) -> str:
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
