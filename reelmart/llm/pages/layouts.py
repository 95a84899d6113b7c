"""Generate synthetic training pages from filler text and common site layouts, for use without labelled data.

Sites vary in how descriptive their markup is. Some use semantic tags, some use meaningful class
names, and some use neither or have misleading names. All of these styles are sampled, so that the
model learns to use names when available and to fall back on structure otherwise.
"""

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.pages.markup import WORDS_BY_CUE

NUM_PAGES = 2_200

_TAG_BY_CUE = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Class names for wrappers around the main text, with or without its boilerplate. Some resemble boilerplate cues.
_WRAPPER_NAMES = (
    "page",
    "wrap",
    "container",
    "row",
    "has-sidebar",
    "nav-closed",
    "comments-open",
    "with-ads",
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = NUM_PAGES, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``num_pages`` synthetic pages with columns (html, main_text)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _SyntheticSite(f"{seed}/{page_id}").page()
                    for page_id in batch["id"].to_pylist()
                ]
            )

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _SyntheticSite(random.Random):
    """Samples a site's markup conventions and generates one page that follows them."""

    def __init__(self, seed: str):
        super().__init__(seed)
        self.is_semantic = self.chance(0.5)
        self.naming_rate = self.choice((1, 1, 1, 0.8, 0))
        self.paragraph_tag = self.choice(("p",) * 10 + ("div", "div", None))
        self.names_blocks = self.chance(0.15 * self.naming_rate)
        self.wordiness = self.choice((2, 8, 20, 40, 40, 80))
        self.busyness = self.choice((0, 0.15, 0.3, 0.5))
        self.main_blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, *builders: Callable[[], str], rate: float | None = None) -> str:
        return "".join(
            builder()
            for builder in builders
            if self.chance(self.busyness if rate is None else rate)
        )

    def several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def words(self, avg_words: float) -> str:
        """Generate about ``avg_words`` words of filler text. The first word is random to keep blocks distinct."""
        first_word = "".join(self.choices(string.ascii_letters, k=self.randint(3, 8)))
        return first_word + " lorem" * int(avg_words * self.lognormvariate(-0.3, 0.7))

    def link(self, avg_words: float = 1) -> str:
        return f'<a href="/">{self.words(avg_words)}</a>'

    def aside(self, avg_words: float, tag: str = "p") -> str:
        return f"<{tag}>{self.words(avg_words)}</{tag}>"

    def box(self, cue: str, inner_html: str, tag: str | None = None) -> str:
        if self.is_semantic and (tag or cue in _TAG_BY_CUE) and self.chance(0.9):
            tag = tag or _TAG_BY_CUE[cue]
            is_named = self.chance(0.3)
        else:
            tag = self.choice(("div", "div", "div", "section"))
            is_named = self.chance(self.naming_rate)
        class_name = self.choice(WORDS_BY_CUE[cue].split()) if is_named else "x1"
        suffix = (
            self.choice(("-content", "-body", "-post"))
            if is_named and self.chance(0.15)
            else ""
        )
        if cue == "content" and is_named and self.chance(0.08):
            suffix = f" {self.choice(_WRAPPER_NAMES)}"
        return f'<{tag} class="{class_name}{suffix}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str, rate: float = 0.25) -> str:
        return (
            self.wrapped(f"<div>{inner_html}</div>", rate)
            if self.chance(rate)
            else inner_html
        )

    def links(self, avg_words: float = 1) -> str:
        if self.chance(0.7):
            return f"<ul>{self.several(lambda: f'<li>{self.link(avg_words)}</li>', 1, 7)}</ul>"
        return self.choice((" ", " | ")).join(
            self.link(avg_words) for _ in range(self.randint(2, 8))
        )

    def blurb(self, avg_words: float) -> str:
        text = self.words(avg_words) + self.some(lambda: f" {self.link(2)}", rate=0.4)
        return (
            text
            if self.chance(0.5)
            else f"<p>{text}</p>{self.some(*[lambda: self.aside(avg_words)] * 3, rate=0.25)}"
        )

    def title(self) -> str:
        return self.some(
            lambda: self.aside(2, self.choice(("h2", "h3", "h4"))), rate=0.65
        )

    def menu(self) -> str:
        return self.box("menu", self.wrapped(self.links()))

    def header(self) -> str:
        tag = self.choice(("div", "div", "p", "h1"))
        logo = f"<{tag}>{self.link() if self.chance(0.7) else self.words(1)}</{tag}>"
        return self.box(
            "header",
            self.wrapped(
                logo + self.some(lambda: self.aside(7), self.menu, self.form, rate=0.4)
            ),
        )

    def footer(self) -> str:
        return self.box(
            "footer", self.wrapped(self.some(self.links, self.links) + self.blurb(14))
        )

    def advert(self) -> str:
        return self.box("advert", self.blurb(12))

    def notice(self) -> str:
        return self.box(
            "notice",
            self.blurb(28) + self.some(lambda: "<button>OK</button>", rate=0.6),
        )

    def form(self) -> str:
        fields = self.several(lambda: f"<label>{self.words(1)}</label><input>", 1, 3)
        return self.box(
            "form",
            self.some(self.title, lambda: self.aside(14), rate=0.5)
            + self.wrapped(fields),
        )

    def teaser(self) -> str:
        tag = "article" if self.is_semantic and self.chance(0.4) else "div"
        return f"<{tag}><h3>{self.link(6)}</h3>{self.aside(20)}</{tag}>"

    def related(self) -> str:
        inner_html = (
            self.links(self.choice((1, 6)))
            if self.chance(0.7)
            else self.several(self.teaser, 2, 4)
        )
        return self.box("related", self.title() + inner_html)

    def sidebar(self) -> str:
        def build_widget() -> str:
            return self.wrapped(
                self.title()
                + self.choice((self.links(3), self.blurb(35), self.teaser())),
                0.45,
            )

        return self.box(
            "sidebar",
            self.several(build_widget, 1, 3) + self.some(self.advert, self.form),
        )

    def comments(self) -> str:
        tag = self.choice(
            ("div", "div", "li", "article" if self.is_semantic else "div")
        )
        byline_tag = (
            self.choice(("div", "header", "footer"))
            if tag == "article"
            else self.choice(("div", "p", "h4"))
        )
        comment_class, text_class = self.choice(
            (("comment", "comment-body"), ("comment", "text"), ("x2", "x3"))
        )
        if not self.chance(self.naming_rate):
            comment_class, text_class = "x2", "x3"
        has_author, has_author_link, has_wrapper, has_reply_link = (
            self.chance(rate) for rate in (0.85, 0.5, 0.4, 0.5)
        )

        def build_comment() -> str:
            author = (
                f"<{byline_tag}>{self.link() if has_author_link else self.words(1)} {self.words(2)}</{byline_tag}>"
                * has_author
            )
            text = self.several(lambda: self.aside(30), 1, 2)
            text = f'<div class="{text_class}">{text}</div>' if has_wrapper else text
            return f'<{tag} class="{comment_class}">{author}{text}{self.link() * has_reply_link}</{tag}>'

        is_flat = self.naming_rate == 1 and self.chance(0.15)
        thread = self.several(
            (lambda: self.aside(30)) if is_flat else build_comment,
            1,
            self.choice((3, 3, 6, 6, 25)),
        )
        thread = f"<ol>{thread}</ol>" if tag == "li" and not is_flat else thread
        return self.box("comments", self.title() + thread + self.some(self.form))

    def text(self, avg_words: float, tag: str | None = None) -> str:
        """Generate a main text block, which may end in a link, and record it in ``main_blocks``."""
        plain_text = self.words(avg_words)
        link_text = self.some(lambda: f" {self.words(3)}", rate=0.15)
        self.main_blocks.append(plain_text + link_text)
        inner_html = (
            f'{plain_text}<a href="/">{link_text}</a>'
            if link_text
            else f"<b>{plain_text}</b>" if self.chance(0.15) else plain_text
        )
        class_name = (
            ("header" if tag in ("h1", "h2", "h3") else "text")
            if self.names_blocks
            else "x0"
        )
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if tag
            else f"{inner_html}<br><br>"
        )

    def paragraph(self) -> str:
        return self.text(
            self.wordiness * self.choice((0.03, 0.2, 1, 1, 1, 1, 1, 4)),
            self.paragraph_tag,
        )

    def feature(self) -> str:
        def build_row() -> str:
            return f"<tr>{self.several(lambda: self.text(2, 'td'), 2, 3)}</tr>"

        builders = (
            lambda: self.text(4, self.choice(("h2", "h3"))) + self.paragraph(),
            lambda: self.text(4, "h2") + self.paragraph(),
            lambda: f"<ul>{self.several(lambda: self.text(self.choice((2, 10)), 'li'), 2, 5)}</ul>",
            lambda: f"<blockquote>{self.text(25, self.choice(('p', None)))}</blockquote>",
            lambda: self.text(20, "pre"),
            lambda: f"<figure><img>{self.text(8, 'figcaption')}</figure>",
            lambda: f"<table>{self.choice(('', '<tbody>'))}{self.several(build_row, 2, 3)}</table>",
            lambda: self.text(self.wordiness) + self.paragraph(),
        )
        return self.choice(builders)()

    def passage(self, max_paragraphs: int) -> str:
        rich_content_rate = self.choice((0, 0.15, 0.35))
        boilerplate_builders = (
            self.related,
            self.form,
            *((self.advert, self.notice, self.sidebar) * (self.naming_rate == 1)),
        )

        def build_segment() -> str:
            rich_content = self.some(self.feature, rate=rich_content_rate)
            return (
                rich_content
                + self.some(self.choice(boilerplate_builders), rate=self.busyness / 4)
                + self.paragraph()
            )

        return (
            self.paragraph()
            + self.several(build_segment, 0, max_paragraphs - 1)
            + self.some(self.feature, rate=rich_content_rate)
        )

    def section(self) -> str:
        inner_html = self.some(lambda: self.text(4, "h2"), rate=0.5) + self.passage(4)
        section = (
            self.box("content", inner_html)
            if self.names_blocks
            else f"<section>{inner_html}</section>"
        )
        return section + self.some(
            self.advert, rate=self.busyness * (self.naming_rate == 1)
        )

    def article(self) -> str:
        heading = self.some(
            lambda: self.text(7, self.choice(("h1",) * 6 + ("h2",))), rate=0.92
        )
        if heading and self.chance(0.2):
            heading = self.box(
                "header", heading + self.some(lambda: self.text(18, "p"), rate=0.3)
            )
        if self.chance(0.2):
            body = self.several(self.section, 2, 4)
        else:
            body = self.passage(self.choice((2, 6, 10, 10, 30)))
        body = self.box("content", self.wrapped(body)) if self.chance(0.35) else body
        trailing_builders = (
            self.related,
            self.comments,
            *(self.footer,) * (self.naming_rate == 1),
        )
        return heading + body + self.some(*trailing_builders, rate=self.busyness / 2)

    def body(self) -> str:
        main_column = (
            self.article() if self.naming_rate < 1 or self.chance(0.95) else ""
        )
        if self.chance(0.9):
            main_column = self.box(
                "content",
                main_column,
                self.choice(("article", "article", "article", "main")),
            )
        main_column = self.some(self.menu, rate=self.busyness / 2) + main_column
        main_column += self.some(self.related, self.comments, self.form)
        main_column = (
            self.box("content", main_column, "main")
            if self.chance(0.35)
            else self.wrapped(main_column)
        )
        columns = [
            main_column,
            self.some(self.sidebar),
            self.some(self.sidebar, rate=self.busyness / 2),
        ]
        self.shuffle(columns)
        if self.chance(0.1):
            rows = (
                self.some(lambda: self.blurb(6), rate=0.5),
                "<td>".join(columns),
                self.some(lambda: self.blurb(9)),
            )
            middle = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        else:
            middle = (
                self.box("content", "".join(columns))
                if self.chance(0.12)
                else self.wrapped("".join(columns))
            )
        middle = (
            f'<div class="{self.choice(_WRAPPER_NAMES)}">{middle}</div>'
            if self.chance(0.1)
            else middle
        )

        header_footer_rate = self.choice((0, 0.6, 0.6, 0.6, 0.9, 0.9))
        top = self.some(self.notice) + self.some(
            self.header, self.menu, rate=header_footer_rate
        )
        bottom = (
            self.some(self.advert)
            + self.some(self.footer, rate=header_footer_rate)
            + self.some(self.notice)
        )
        body = (
            top + self.some(self.advert, rate=header_footer_rate / 2) + middle + bottom
        )
        if self.chance(0.25):
            tag = self.choice(("div",) * 5 + ("form",))
            body = f'<{tag} class="{self.choice(_WRAPPER_NAMES)}">{body}</{tag}>'
        return body

    def page(self) -> dict[str, str]:
        is_minimal_page = self.chance(0.04)
        body = (
            self.wrapped(self.several(self.paragraph, 1, 2), 0.5)
            if is_minimal_page
            else self.body()
        )
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n\n".join(self.main_blocks),
        }
