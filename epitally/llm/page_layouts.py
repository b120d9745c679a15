"""Synthetic labelled pages for bootstrapping the extractor without hand-labelled data.

Each page surrounds a placeholder article with boilerplate from common site layouts. The markup
uses semantic elements or named containers, or is partly or entirely plain ``<div>`` elements. The
extractor has no lexical features, so placeholder text trains it as well as real text would. Add
your own labelled pages with ``union``.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from epitally.llm.page_blocks import NAME_HINTS, leaf_blocks

_FILLER_WORDS = [
    letter * length for letter in string.ascii_letters for length in range(2, 10)
]


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 800) -> DataFrame:
    """Deterministically generate ``html`` and ``main_text`` for ``n_pages`` different layouts."""

    @arrow_udf("html string, main_text string")
    def render_pages(seeds: pa.Array) -> pa.Array:
        pages = [_Layout(seed).page() for seed in seeds.to_pylist()]
        return pa.array(
            pages, pa.struct({"html": pa.string(), "main_text": pa.string()})
        )

    return (
        spark.range(n_pages).select(render_pages("id").alias("page")).select("page.*")
    )


class _Layout:
    """Seeded random generator for a single page."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = self._pick(
            "semantic", "semantic", "semantic", "named", "named", "bare"
        )
        self._bare_share = 1 if self._style == "bare" else self._pick(0, 0, 0.3)
        self._in_article = False

    def page(self) -> tuple[str, str]:
        parts = [self._part() for _ in range(self._pick(1, 1, 2, 3, 5, 8, 12))]
        title = self._maybe(
            0.9, f"<h1>{self._words(1, 12)}{self._pick('', '', '.')}</h1>"
        )
        if self._style == "semantic" and self._random.random() < 0.2:
            title = f"<header>{title}</header>"
        if self._bare_share == 0 and self._random.random() < 0.15:
            parts = [f"<p>{self._words(1, 5)}</p>"]
        if self._random.random() < 0.04:
            title, parts = "", []
        main_text = "\n".join(
            block.text for block in leaf_blocks(title + "".join(parts))
        )

        allow_inserts = self._in_article = self._style != "bare"
        body = "".join(
            part + self._maybe(0.1 * allow_inserts, self._insert()) for part in parts
        )
        body = self._pick(
            body, body, self._box("content", body), f"<section>{body}</section>"
        )
        body += self._maybe(0.2 * allow_inserts, self._comments())
        self._in_article = False
        article = self._box("content", title + body, "article", "article", "main")
        article += self._maybe(0.3, self._comments()) + self._maybe(
            0.2, self._sidebar()
        )
        article = self._pick(article, article, self._box("content", article, "main"))

        before = [self._maybe(0.6, self._header()), self._maybe(0.8, self._menu())]
        before += [self._maybe(0.4, self._insert()) for _ in range(2)]
        after = [self._maybe(0.4, self._sidebar()), self._maybe(0.3, self._insert())]
        after += [self._maybe(0.85, self._footer()), self._maybe(0.15, self._notice())]
        return (
            f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>",
            main_text,
        )

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._random.random() < probability else ""

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self, max_words: int = 90) -> str:
        link = self._maybe(
            0.15, f' <a href="/">{self._words(1, 3)}</a> {self._words(2, 9)}'
        )
        words = (
            self._words(1, 6)
            if self._random.random() < 0.2
            else self._words(6, max_words)
        )
        return words + link + self._maybe(0.8, ".")

    def _each(self, template: str, max_items: int, max_words: int) -> str:
        count = self._random.randint(2, max_items)
        return "".join(template.format(self._words(1, max_words)) for _ in range(count))

    def _links(self, max_words: int) -> str:
        link = '<a href="/">{}' + self._maybe(0.15, ".") + "</a>"
        link_list = f"<ul>{self._each(f'<li>{link}</li>', 6, max_words)}</ul>"
        return self._pick(
            link_list, link_list, f"<p>{self._each(link + ' | ', 6, max_words)}</p>"
        )

    def _box(self, hint: str, content: str, *semantic_tags: str) -> str:
        """Wrap ``content`` in a semantic, named or plain container, depending on the page style."""
        if not self._in_article and self._random.random() < self._bare_share:
            return f"<div>{content}</div>"
        name = self._pick(*NAME_HINTS[hint].split())
        attribute = f' {self._pick("class", "class", "id")}="{name}"'
        if self._style == "semantic" and semantic_tags and self._random.random() < 0.9:
            tag = self._pick(*semantic_tags)
            return f"<{tag}{self._maybe(0.2, attribute)}>{content}</{tag}>"
        tag = self._pick("div", "div", "div", "section")
        return f"<{tag}{attribute}>{content}</{tag}>"

    def _part(self) -> str:
        """Generate an article paragraph, sometimes followed by another content element."""
        extra = self._pick(
            f"<h2>{self._words(1, 8)}</h2><p>{self._prose()}</p>",
            f"<ul>{self._each('<li>{}</li>', 5, 14)}</ul>",
            f"<ol>{self._each('<li>{}.</li>', 4, 20)}</ol>",
            f"<dl><dt>{self._words(1, 3)}</dt><dd>{self._prose(20)}</dd></dl>",
            f"<blockquote>{self._pick('', '<p>')}{self._prose(40)}</blockquote>",
            f"<pre>{self._words(3, 30)}</pre>",
            f"<table><tr>{self._each('<th>{}', 3, 2)}<tr>{self._each('<td>{}', 4, 5)}</table>",
            f"<figure><img><figcaption>{self._prose(12)}</figcaption></figure>",
            f"<div>{self._prose()}<br>{self._prose()}</div>",
        )
        return f"<p>{self._prose()}</p>{self._maybe(0.3, extra)}"

    def _insert(self) -> str:
        return self._pick(
            self._advert, self._advert, self._notice, self._form, self._sidebar
        )()

    def _blurb(self) -> str:
        text = self._prose(25 if self._style == "bare" else 60)
        return self._pick(text, f"<p>{text}</p>")

    def _header(self) -> str:
        title_template = self._pick(
            "<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"
        )
        content = title_template.format(self._words(1, 4)) + self._maybe(
            0.4, f"<p>{self._prose(12)}</p>"
        )
        return self._box("frame", content + self._maybe(0.4, self._menu()), "header")

    def _menu(self) -> str:
        return self._box(
            "menu", self._links(2) + self._maybe(0.1, self._words(1, 8)), "nav"
        )

    def _advert(self) -> str:
        return self._box(
            "advert", self._pick(self._blurb(), self._blurb(), self._links(8))
        )

    def _notice(self) -> str:
        button = self._maybe(0.6, f"<button>{self._words(1, 2)}</button>")
        return self._box("notice", self._blurb() + button)

    def _form(self) -> str:
        dropdown = self._maybe(
            0.3, f"<select>{self._each('<option>{}', 4, 2)}</select>"
        )
        fields = f"<label>{self._words(1, 5)}</label><input>{dropdown}"
        button = self._maybe(0.7, f"<button>{self._words(1, 2)}</button>")
        return f"<form>{self._maybe(0.6, self._blurb())}{self._maybe(0.7, fields)}{button}</form>"

    def _sidebar(self) -> str:
        teaser = f'<h3><a href="/">{self._words(3, 9)}</a></h3><p>{self._prose(25)}</p>'
        content = self._pick(
            self._links(8), self._blurb(), self._box("content", teaser, "article")
        )
        heading = self._maybe(0.6, f"<h3>{self._words(1, 3)}</h3>")
        return self._box(
            "sidebar", heading + content, "aside", "aside", "aside", "nav", "footer"
        )

    def _comments(self) -> str:
        entries = self._maybe(0.7, f"<h3>{self._words(1, 3)}</h3>")
        tag = self._pick(
            "div", "div", "li", "div" if self._style == "bare" else "article"
        )
        author = self._pick("", '<a href="/">{}</a>', "<b>{}</b>")
        for _ in range(self._pick(1, 2, 4)):
            entries += (
                f"<{tag}>{author.format(self._words(1, 2))} {self._blurb()}</{tag}>"
            )
        return self._box("comments", entries + self._maybe(0.3, self._form()))

    def _footer(self) -> str:
        line = self._pick("{}", "<p>{}</p>").format(
            self._maybe(0.7, "&copy; ") + self._prose(25)
        )
        return self._box("frame", self._maybe(0.4, self._links(2)) + line, "footer")
