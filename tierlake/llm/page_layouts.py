"""Generate synthetic pages with known main text, for training an extractor when no labelled pages are available.

The pages cover common markup styles: semantic elements, containers with descriptive class names, and plain divs.
"""

from __future__ import annotations

import random
import string

from tierlake.llm.dom import ROLES

_TAG_BY_ROLE = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _PageGenerator:
    """Generates one random page, recording the article's text blocks in ``main_text``."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )
        self.names_clutter = self.style != "anonymous" and self._maybe(0.8)
        self.title = self.random.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", "<header><h1>{}</h1></header>", ""]
        )
        # Unmarked boilerplate prose is only distinguishable if the article has a semantic tag or the page's <h1>.
        self.article_stands_out = self.style == "semantic" or "<h1>" in self.title
        self.main_text: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def _times(self, most: int) -> range:
        return range(self.random.randint(1, most))

    def _words(self, most: int, punctuation: str = "") -> str:
        lengths = [self.random.randint(3, 7) for _ in self._times(most)]
        words = (
            "".join(self.random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )
        return (
            " ".join(
                word + self.random.choice([""] * 12 + [*punctuation]) for word in words
            )
            + punctuation[:1]
        )

    def _main(self, most: int, punctuation: str = "") -> str:
        self.main_text.append(self._words(most, punctuation))
        if self._maybe(0.02):
            return f'<a href="/">{self.main_text[-1]}</a>'
        first, space, rest = self.main_text[-1].partition(" ")
        template = self.random.choice(
            ["{}"] * 6
            + ["<b>{}</b>", '<a href="/">{}</a>' if rest.count(" ") > 1 else "{}"]
        )
        return template.format(first) + space + rest

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(max_words)}</a>'
            for _ in range(self.random.randint(3, 6))
        ]
        return (
            " | ".join(links)
            if self._maybe(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _note(self, most: int) -> str:
        return self.random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(most, ".,")
        )

    def _box(self, role: str, inner_html: str, must_be_named: bool = False) -> str:
        if not (self.names_clutter or must_be_named):
            return f"<div>{inner_html}</div>"
        if self.style == "semantic" and role in _TAG_BY_ROLE and self._maybe(0.85):
            return f"<{_TAG_BY_ROLE[role]}>{inner_html}</{_TAG_BY_ROLE[role]}>"
        tag = self.random.choice(
            ["div", "div", "section"]
            if "<" in inner_html
            else ["div", "div", "p", "span"]
        )
        class_parts = [
            self.random.choice(ROLES[role].split()),
            *["post"] * self._maybe(0.15 * (role != "header")),
        ]
        element = f'<{tag} class="{"-".join(class_parts)}">{inner_html}</{tag}>'
        return f"<div>{element}</div>" if tag == "span" else element

    def _clutter(self, role: str, in_article: bool = False) -> str:
        heading = f"<h3>{self._words(3)}</h3>" * self._maybe(0.5)
        if role == "menu":
            inner_html = self._links(2)
        elif role == "header":
            header_template = self.random.choice(
                ['<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<p>{}</p>"]
            )
            header_template = (
                "<h1>{}</h1>"
                if self.names_clutter and self._maybe(0.2)
                else header_template
            )
            inner_html = header_template.format(self._words(4)) + self._clutter(
                "menu"
            ) * self._maybe(0.6)
        elif role == "sidebar":
            has_prose = (
                self.names_clutter or self.article_stands_out and self._maybe(0.5)
            )
            inner_html = (
                heading + self._links(8) * self._maybe(0.7) + self._note(50) * has_prose
            )
        elif role == "footer":
            inner_html = self._links(3) * self._maybe(0.4) + self._note(16)
        elif role == "comments":
            named_templates = [
                '<div class="comment">{}</div>',
                "<article>{}</article>",
                "{}",
            ] * self.names_clutter
            comment_template = self.random.choice(
                ["<div>{}</div>", "<div>{}</div>", "<li>{}</li>", *named_templates]
            )
            author_template = self.random.choice(
                ["", "<b>{}</b>", '<a href="/">{}</a>', "<div>{}</div>"]
            )
            comments = (
                f"{author_template.format(self._words(3))}<p>{self._words(70, '.,')}</p>"
                for _ in self._times(5)
            )
            inner_html = heading + "".join(map(comment_template.format, comments))
        else:
            inner_html = self._note(
                40 if self.names_clutter or self.article_stands_out else 16
            )
        is_ambiguous = (
            in_article
            or role == "hidden"
            or role == "comments"
            and not self.article_stands_out
        )
        return self._box(role, inner_html, is_ambiguous)

    def _some_clutter(
        self, probability: float, roles: str, in_article: bool = False
    ) -> str:
        return "".join(
            self._clutter(role, in_article)
            for role in roles.split()
            if self._maybe(probability)
        )

    def _article(self) -> str:
        has_role_hints = self.style != "anonymous"
        parts = [
            self.title
            and self.title.format(self._main(14, self.random.choice(["", "."])))
        ]
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 5 + ["<p>{}<br>", "<div>{}</div>", "{}<br><br>"]
        )
        max_words = self.random.choice(
            [3, 12, 40, 90, 200] if has_role_hints else [60, 90, 200]
        )
        punctuation = self.random.choice([".,"] * 5 + [""])
        for _ in range(
            self.random.randint(
                1 if has_role_hints else 3, self.random.choice([3, 8, 16])
            )
        ):
            parts.append(
                paragraph_template.format(
                    self._main(2 if self._maybe(0.1) else max_words, punctuation)
                )
            )
            if self._maybe(0.2):
                outer_html, inner_html = self.random.choice(
                    [
                        ("{}", "<h2>{}</h2>"),
                        ("<ul>{}</ul>", "<li>{}"),
                        ("<table><tr>{}</table>", "<td>{}"),
                    ]
                    + [
                        ("<blockquote>{}</blockquote>", "<p>{}</p>"),
                        ("<section>{}</section>", "<p>{}</p>"),
                    ]
                )
                parts.append(
                    outer_html.format(
                        "".join(
                            inner_html.format(self._main(12)) for _ in self._times(3)
                        )
                    )
                )
            parts.append(
                self._some_clutter(0.025, "advert sidebar form notice hidden", True)
            )
        body = self.random.choice(["{}", "{}", "<div>{}</div>"]).format(
            "".join(parts[1:])
        )
        inner_html = (
            parts[0] + body + self._some_clutter(0.1, "menu footer comments", True)
        )
        if self.style == "semantic":
            return self.random.choice(
                ["<article>{}</article>"] * 3 + ["<main>{}</main>"]
            ).format(inner_html)
        is_named = (
            "<header>" in self.title
            or has_role_hints
            and (self._maybe(0.75) or not self.names_clutter)
        )
        return (
            self._box("content", inner_html, must_be_named=True)
            if is_named
            else f"<div>{inner_html}</div>"
        )

    def html(self) -> str:
        """Generate the page's HTML."""
        column = (
            self._some_clutter(0.15, "menu advert")
            + self._article()
            + self._some_clutter(0.3, "sidebar comments")
        )
        content_templates = ["<main>{}</main>", '<div id="content">{}</div>'] * (
            self.style != "anonymous"
        )
        column = self.random.choice(
            ["{}", "{}", "<div>{}</div>", *content_templates]
        ).format(column)
        columns = self.random.sample([column, self._some_clutter(0.4, "sidebar")], 2)
        top = self._some_clutter(0.5, "notice header menu advert")
        bottom = self._some_clutter(0.2, "form advert notice") + self._some_clutter(
            0.8, "footer"
        )
        grid = self.random.choice(
            ["{}{}{}{}"] * 2
            + ["{}<div>{}{}</div>{}", "{}<table><tr><td>{}<td>{}<tr><td>{}"]
        )
        page_template = self.random.choice(
            ["<html><body>{}</body></html>"] * 3 + ["{}", "<html><body><div>{}"]
        )
        return page_template.format(grid.format(top, *columns, bottom))


def generate_page(seed: int) -> tuple[str, str]:
    """Generate a page of random words and return (html, main text)."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.main_text)
