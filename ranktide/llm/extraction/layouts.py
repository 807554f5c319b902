"""Data augmentation: render labelled articles in common page layouts to avoid overfitting to the training sites.

Boilerplate text is sampled from the article itself, so only markup and text shape distinguish the two,
as is the case for reader comments and teasers.
"""

import html
import random
from collections.abc import Sequence

from ranktide.llm.extraction.blocks import (
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
)

# Alternatives to a plain <p>: prose templates apply anywhere on a page, article templates only within an article.
_PROSE_TEMPLATES = (
    "<blockquote>{}</blockquote>",
    "<ul><li>{}</li></ul>",
    "<div>{}</div>",
)
_ARTICLE_TEMPLATES = (
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<pre>{}</pre>",
    "<table><tr><td>{}</td></tr></table>",
    "<section><p>{}</p></section>",
    '<p>{} <a href="/">more on this</a></p>',
    *_PROSE_TEMPLATES,
)
_UNNAMED_CONTAINERS = (("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>"))


class _PageBuilder:
    """Accumulates the markup of a synthetic page and a label for each block."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self.markup: list[str] = []
        self.labels: list[int] = []
        self._paragraphs = paragraphs
        self._chance = rng

    def article(self, container: tuple[str, str]) -> None:
        """Append the heading and paragraphs in varied templates, interleaved with explicitly marked boilerplate."""
        self.markup.append(container[0])
        self._block("<h1>{}</h1>", self._paragraphs[0], 1)
        for paragraph in self._paragraphs[1:]:
            if self._chance.random() < 0.08:
                self.furniture(named=True)
            template = (
                self._chance.choice(_ARTICLE_TEMPLATES)
                if self._chance.random() < 0.25
                else "<p>{}</p>"
            )
            self._block(template, paragraph, 1)
        if self._chance.random() < 0.3:
            self.furniture(named=True)
        self.markup.append(container[1])

    def furniture(self, *, named: bool, prose: bool = True) -> None:
        """Append links, a short notice or (if ``prose``) paragraphs, marked up as boilerplate if ``named``."""
        tag = self._chance.choice(sorted(BOILERPLATE_TAGS))
        word = self._chance.choice(sorted(BOILERPLATE_WORDS))
        containers = [
            (f"<{tag}>", f"</{tag}>"),
            (f'<div class="{word}">', "</div>"),
            (f'<section id="{word}">', "</section>"),
        ]
        opening, closing = self._chance.choice(
            containers if named else _UNNAMED_CONTAINERS
        )
        self.markup.append(opening)
        kind = self._chance.choice(
            ["links", "notice", "prose"] if prose else ["links", "links", "notice"]
        )
        if kind == "links":
            for _ in range(self._chance.randint(1, 7)):
                self._block('<ul><li><a href="/">{}</a></li></ul>', self._phrase(6), 0)
        elif kind == "notice":
            self._block(
                self._chance.choice(["<p>&copy; {}</p>", "&copy; {}"]),
                self._phrase(14),
                0,
            )
        else:
            if self._chance.random() < 0.5:
                self._block(
                    self._chance.choice(["<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>"]),
                    self._phrase(4),
                    0,
                )
            template = self._chance.choice(
                ["<p>{}</p>", "<p>{}</p>", *_PROSE_TEMPLATES]
            )
            for _ in range(self._chance.randint(1, 5)):
                self._block(template, self._chance.choice(self._paragraphs), 0)
        self.markup.append(closing)

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._chance.choice(self._paragraphs).split()[
                : self._chance.randint(1, max_words)
            ]
        )

    def _block(self, template: str, text: str, label: int) -> None:
        self.markup.append(template.format(html.escape(text)))
        self.labels.append(label)


def generate_page(
    paragraphs: Sequence[str], rng: random.Random
) -> tuple[str, list[int]]:
    """Generate a page from one or more non-empty paragraphs and return its HTML and leaf block labels."""
    word = rng.choice(sorted(CONTENT_WORDS))
    landmarks = [
        ("<article>", "</article>"),
        ("<main>", "</main>"),
        (f'<div class="{word}">', "</div>"),
    ]
    container = rng.choice([*landmarks, *_UNNAMED_CONTAINERS, ("", "")])
    wrappers = [
        ("", ""),
        ("<div>", "</div>"),
        *(landmarks[1:] if container == landmarks[0] else []),
    ]
    opening, closing = rng.choice(wrappers)
    page = _PageBuilder(paragraphs, rng)

    def add_boilerplate() -> None:
        for _ in range(rng.randint(0, 3)):
            named = rng.random() < 0.65
            # Unmarked boilerplate prose would be indistinguishable from an unmarked article.
            page.furniture(named=named, prose=named or container in landmarks)

    page.markup.append(f"<html><body>{opening}")
    add_boilerplate()
    page.article(container)
    add_boilerplate()
    page.markup.append(f"{closing}</body></html>")
    return "".join(page.markup), page.labels
