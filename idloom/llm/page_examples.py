"""Synthetic HTML pages for bootstrapping the block labeller.

A crawl sample may cover only a few sites with similar layouts. These pages add variety in the article's
wrapper elements, its content, and the boilerplate around and inside it.
"""

from random import Random

from idloom.llm.html_blocks import (
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
)
from idloom.llm.secret_examples import generate_pseudowords


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages whose markup identifies every block as article content or boilerplate."""
    generator = _PageGenerator(Random(seed))
    return [generator.page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self._chance = rng
        self._vocabulary = generate_pseudowords(rng, 3000)

    def page(self) -> str:
        rng = self._chance
        blocks = [
            self._passage() if rng.random() < 0.9 else self._furniture()
            for _ in range(rng.randrange(12))
        ]
        heading = self._plain(rng.choice(["h1", "h1", "h2"]), self._words(2, 10)) * (
            rng.random() < 0.9
        )
        article = self._marked(
            CONTENT_TAGS, CONTENT_WORDS, heading + self._passage() + "".join(blocks)
        )
        comments = self._comments() * (rng.random() < 0.4)
        columns = [self._some_furniture(1), article + comments, self._some_furniture(1)]
        if rng.random() < 0.15:
            main_html = f"<table><tr>{''.join(self._plain('td', column) for column in columns)}</tr></table>"
        else:
            main_html = "".join(columns)
            for _ in range(rng.randrange(4)):
                main_html = self._plain(
                    rng.choice(["div", "div", "section"]), main_html
                )
        return f"<html><body>{self._some_furniture(3)}{main_html}{self._some_furniture(2)}</body></html>"

    def _passage(self) -> str:
        tag = self._chance.choice(
            ["p"] * 10
            + ["div", "section", "h2", "h3", "blockquote", "pre", "ul", "ol", "table"]
        )
        if tag in ("ul", "ol"):
            return self._plain(
                tag, "".join(f"<li>{self._words(1, 12)}</li>" for _ in range(3))
            )
        if tag == "table":
            return self._plain(
                tag,
                "".join(
                    f"<tr><td>{self._words(1, 3)}<td>{self._words(1, 6)}"
                    for _ in range(2)
                ),
            )
        if tag in ("h2", "h3"):
            return self._plain(tag, self._words(1, 8))
        link = f" {self._link()} " * (self._chance.random() < 0.2)
        words = self._words(1, self._chance.choice([5, 40, 120]))
        return self._plain(tag, words + link + self._chance.choice([*"....?!", ""]))

    def _furniture(self) -> str:
        links = [self._link() for _ in range(self._chance.randint(1, 6))]
        variants = [
            f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>",
            f"<h3>{self._words(1, 3)}</h3>{''.join(self._plain('div', link) for link in links)}",
            " | ".join(links),
            self._words(2, 14) + self._chance.choice(["", "."]),
            self._plain(
                self._chance.choice(["p", "p", "h1", "h2", "label"]),
                f"{self._words(1, 30)}.",
            ),
            f"<p>{self._words(4, 20)}. {links[0]}</p>",
        ]
        return self._marked(
            BOILERPLATE_TAGS, BOILERPLATE_WORDS, self._chance.choice(variants)
        )

    def _some_furniture(self, max_blocks: int) -> str:
        return "".join(
            self._furniture() for _ in range(self._chance.randint(0, max_blocks))
        )

    def _comments(self) -> str:
        posts = (
            f"<div><div>{self._link()}</div><p>{self._words(2, 60)}.</p></div>"
            for _ in range(self._chance.randint(1, 4))
        )
        return (
            f'<div class="comments"><h3>{self._words(1, 2)}</h3>{"".join(posts)}</div>'
        )

    def _marked(
        self, tags: frozenset[str], class_names: frozenset[str], inner_html: str
    ) -> str:
        if self._chance.random() < 0.5:
            return self._plain(self._chance.choice(sorted(tags)), inner_html)
        return f'<div class="{self._chance.choice(sorted(class_names))}">{inner_html}</div>'

    def _plain(self, tag: str, inner_html: str) -> str:
        class_attr = f' class="{self._words(1, 2)}"' * (self._chance.random() < 0.3)
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _link(self) -> str:
        return f"<a>{self._words(1, 4)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._vocabulary, k=self._chance.randint(min_words, max_words)
            )
        )
