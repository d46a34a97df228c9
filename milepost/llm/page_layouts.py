"""Generate labelled training pages for the extractor without manual annotation.

Pages whose markup identifies the article provide weak labels, but a model trained only on them won't generalise.
Each article is therefore augmented with random layouts that use semantic tags, descriptive class names or neither.
Boilerplate text is sampled from the page's own words so that vocabulary does not leak the label.
"""

from collections.abc import Iterator
from html import escape
from random import Random

from milepost.llm.html_blocks import HEADINGS, parse_page
from milepost.llm.page_features import ROLE_TAGS, ROLE_WORDS, block_contexts

_TAG_OF_ROLE = {role: tag for tag, role in reversed(ROLE_TAGS.items())}
_MAX_PARAGRAPHS = 12
_HIGH_LINK_DENSITY = 0.7
_BOILERPLATE_WORDS = ("©", "cookies", "newsletter", "comments")


def labelled_variants(html: str, num_layouts: int) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs: the original page if it marks its article, then `num_layouts` synthetic pages."""
    page = parse_page(html)
    text_blocks = [
        (block.text, context.role)
        for block, context in zip(page.blocks, block_contexts(page))
        if block.link_share < _HIGH_LINK_DENSITY
        or any(f"in:{tag}" in context.features for tag in HEADINGS)
    ]
    article = [text for text, role in text_blocks if role == "article"]
    if article:
        yield html, "\n\n".join(article)
    if paragraphs := article or [text for text, role in text_blocks if role == "none"]:
        rng = Random(html)
        for _ in range(num_layouts):
            yield _Layout(rng, paragraphs).render()


class _Layout:
    def __init__(self, rng: Random, paragraphs: list[str]):
        self._random = rng
        self._paragraphs = paragraphs
        self._words = " ".join(paragraphs).split()
        # Probabilities that a page section gets a semantic tag and a descriptive class name, respectively.
        self._tagged, self._named = rng.choice(
            [(1, 1), (0.6, 0.7), (0, 1), (0, 0.6), (0, 0)]
        )
        self._main: list[str] = []

    def render(self) -> tuple[str, str]:
        page_top = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._article() + self._some(self._comments, self._form)
        if self._chance(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if self._chance(self._tagged)
                else f"<div>{main_column}</div>"
            )
        columns = [main_column, self._some(self._sidebar, self._advert)]
        self._random.shuffle(columns)
        if not self._tagged and self._chance(0.25):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = self._wrapped(
            page_top
            + self._wrapped("".join(columns))
            + self._some(self._footer, self._notice)
        )
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main)

    def _article(self) -> str:
        title_tag = self._random.choice(["h1", "h1", "h1", "h2"])
        title = self._kept(title_tag, self._phrase(3, 12)) if self._chance(0.9) else ""
        start = self._random.randrange(len(self._paragraphs))
        tag = "p" if self._chance(0.8) else "div"
        wrapper = self._random.choice(
            ["{}"] * 6 + ["<div>{}</div>", "<section>{}</section>"]
        )
        body = ""
        for text in (self._paragraphs * 2)[
            start : start + self._random.randint(1, _MAX_PARAGRAPHS)
        ]:
            body += wrapper.format(self._kept(tag, text))
            if self._chance(0.3):
                body += self._inset()
        is_tagged = self._chance(self._tagged)
        if is_tagged and self._chance(0.25):
            # Teach the model that semantic markup takes precedence over boilerplate keywords.
            body += self._kept(
                tag,
                f"{self._phrase(0, 12)} {self._random.choice(_BOILERPLATE_WORDS)}.".strip(),
            )
        if is_tagged and self._chance(0.3):
            title = f"<header>{title}</header>"
        content = title + self._wrapped(body)
        if self._named and self._chance(0.3):
            content += self._some(self._footer, self._comments)
        return (
            f"<article>{content}</article>"
            if is_tagged
            else self._part("article", content)
        )

    def _inset(self) -> str:
        """Render a random element to insert between paragraphs, either article content or boilerplate."""
        match self._random.randrange(8):
            case 0 | 1:
                return self._kept(self._random.choice(["h2", "h3"]), self._phrase(2, 8))
            case 2:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{''.join(self._kept('li', self._phrase(2, 20)) for _ in range(3))}</{tag}>"
            case 3:
                return self._kept(
                    self._random.choice(["blockquote", "pre"]), self._phrase(5, 40)
                )
            case 4:
                return f"<table><tr>{''.join(self._kept('td', self._phrase(1, 5)) for _ in range(3))}</tr></table>"
        return self._random.choice(
            [self._advert, self._advert, self._sidebar, self._form, self._notice]
        )()

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        words = escape(text).split()
        if len(words) > 8 and self._chance(0.3):
            words[3:6] = [f'<a href="/">{" ".join(words[3:6])}</a>']
        inline_tag = (
            self._random.choice(["b", "em", "span", "strong"])
            if self._chance(0.1)
            else None
        )
        inner_html = (
            f"<{inline_tag}>{' '.join(words)}</{inline_tag}>"
            if inline_tag
            else " ".join(words)
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _header(self) -> str:
        template = self._random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        return self._part(
            "header",
            template.format(self._filler(1, 3)) + self._some(self._blurb, self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar", self._some(self._heading, self._blurb) + self._links(10)
        )

    def _advert(self) -> str:
        label = "<div>Advertisement</div>" if self._chance(0.3) else ""
        text = (
            f'<a href="/">{self._filler(3, 20)}</a>'
            if self._chance(0.5) or not self._named
            else self._blurb()
        )
        return self._part("advert", label + text)

    def _notice(self) -> str:
        text = (
            f"<p>We use cookies. {self._filler(5, 30)}</p>"
            if self._chance(0.5)
            else self._blurb()
        )
        return self._part("notice", text + self._some(self._button))

    def _form(self) -> str:
        field = f"<label>{self._filler(1, 4)}</label><input>"
        return self._part("form", self._some(self._blurb) + field + self._button())

    def _footer(self) -> str:
        copyright_notice = f"<p>© {self._filler(2, 15)}</p>"
        return self._part(
            "footer", self._some(self._blurb, lambda: self._links(3)) + copyright_notice
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._random.choice(
                ["<div>{}</div>", "<b>{} says:</b>", '<a href="/">{}</a>', ""]
            )
            return f"<{tag}>{author.format(self._filler(1, 2))}<p>{self._filler(4, 70)}.</p></{tag}>"

        tag = self._random.choice(
            ["div", "div", "li", "article" if self._named == 1 else "div"]
        )
        thread = "".join(render_comment() for _ in range(self._random.randint(1, 5)))
        return self._part(
            "comments",
            self._some(self._heading)
            + (f"<ol>{thread}</ol>" if tag == "li" else thread),
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 5))
        ]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p")]
        )
        return f"<{list_tag}>{''.join(f'<{item_tag}>{link}</{item_tag}>' for link in links)}</{list_tag}>"

    def _heading(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), self._filler(1, 3)
        )

    def _blurb(self) -> str:
        return "<{0}>{1}.</{0}>".format(
            self._random.choice(["p", "div"]), self._filler(4, 45)
        )

    def _button(self) -> str:
        return f"<button>{self._filler(1, 2)}</button>"

    def _part(self, role: str, content: str) -> str:
        tag = _TAG_OF_ROLE.get(role, "section") if self._chance(self._tagged) else "div"
        class_name = (
            self._random.choice(ROLE_WORDS[role].split())
            if self._chance(self._named)
            else "box"
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return f"<div>{content}</div>" if self._chance(0.3) else content

    def _some(self, *renderers) -> str:
        return "".join(renderer() for renderer in renderers if self._chance(0.6))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _filler(self, min_words: int, max_words: int) -> str:
        return escape(self._phrase(min_words, max_words))
