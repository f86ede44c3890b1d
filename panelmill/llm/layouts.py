"""A small labelled dataset of synthetic pages, used to train the default main-text extractor.

Each page surrounds an article with randomly chosen boilerplate. Its sections may be marked by semantic tags,
descriptive class names, both or neither. The words are placeholders, since only word counts matter.
"""

import random
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from panelmill.runtime.frames import local_frame

N_PAGES = 500


class _PageBuilder:
    """Generates one page and records its main text in `lines`."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._numbers = count()
        self._has_tags = bool(seed & 1)
        self._has_names = bool(seed & 2)
        self.lines: list[str] = []

    def html(self) -> str:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        middle = (
            self._some(self._sidebar, chance=0.2)
            + self._article()
            + self._some(self._link_list, self._comments)
        )
        if self._random.random() < 0.5:
            middle = self._part("main", "content", middle)
        bottom = self._some(
            self._sidebar, self._advert, self._form, self._footer
        ) + self._some(self._notice, chance=0.2)
        unwrapped = [self._some(self._loose_lines, chance=0.4) for _ in range(2)]
        return f"<html><body>{unwrapped[0]}{top}{middle}{bottom}{unwrapped[1]}</body></html>"

    def _article(self) -> str:
        tag = self._random.choice(["p"] * 5 + ["div"])
        headline = (
            self._kept(self._random.choice(["h1"] * 4 + ["h2"]), 1, 14)
            if self._random.random() < 0.9
            else ""
        )
        if self._random.random() < 0.15:
            sections = (
                self._kept("h3", 1, 8) + self._passage(tag, 30)
                for _ in range(self._random.randint(2, 3))
            )
            body = "".join(
                self._part("section", "chapter", section) for section in sections
            )
        else:
            body = self._passage(tag, 1)
            body = (
                self._part("div", "text", body)
                if self._random.random() < 0.25
                else body
            )
        if self._random.random() < 0.2:
            return headline + body
        return self._part(
            self._random.choice(["article"] * 3 + ["div"]), "post", headline + body
        )

    def _passage(self, tag: str, min_words: int) -> str:
        max_extra = self._random.choice([6, 30, 200, 200])
        blocks = [self._kept(tag, min_words, max_extra + min_words)]
        for _ in range(
            self._random.randint(min_words > 1, self._random.choice([1, 7, 7]))
        ):
            blocks.append(
                self._some(
                    self._random.choice([self._list, self._table, self._subheading]),
                    chance=0.2,
                )
            )
            blocks.append(self._some(self._intrusion, chance=0.3))
            blocks.append(
                self._kept(
                    tag,
                    min_words,
                    self._random.choice([4, max_extra, max_extra]) + min_words,
                )
            )
        return "".join(blocks)

    def _subheading(self) -> str:
        return self._kept("h3", 1, 8)

    def _list(self) -> str:
        return f"<ul>{''.join(self._kept('li', 1, 12) for _ in range(self._random.randint(2, 4)))}</ul>"

    def _table(self) -> str:
        return (
            f"<table><tr>{self._kept('td', 1, 3)}{self._kept('td', 1, 3)}</tr></table>"
        )

    def _intrusion(self) -> str:
        unmarked = [self._link_list, lambda: f"<div>{self._link(2, 10)}</div>"]
        with_class = [
            self._advert,
            self._notice,
            lambda: f"<p><span class='ad'>{self._words(2, 30)}</span></p>",
        ]
        marked = with_class * self._has_names + [self._sidebar] * self._has_tags
        return self._random.choice([*unmarked, *marked, self._form])()

    def _header(self) -> str:
        site_name = self._random.choice(
            [f"<h1>{self._link(1, 3)}</h1>", f"<div>{self._words(1, 3)}</div>"]
        )
        subheader = self._some(lambda: f"<p>{self._words(3, 12)}</p>", self._menu)
        return self._part("header", "site-header", site_name + subheader)

    def _menu(self) -> str:
        links = [self._link(1, 2) for _ in range(self._random.randint(2, 6))]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._part(
            "nav", "menu", self._random.choice([list_html, " | ".join(links)])
        )

    def _loose_lines(self) -> str:
        """Generate short lines and links without a container element."""
        lines = [self._link(1, 5), self._words(1, 10), self._link(1, 5)]
        return "".join(f"<p>{line}</p>" for line in lines[self._random.randint(0, 1) :])

    def _link_list(self) -> str:
        items = "".join(
            f"<li>{self._link(2, 12)}</li>" for _ in range(self._random.randint(2, 4))
        )
        return self._part("div", "related", f"<ul>{items}</ul>")

    def _notice(self) -> str:
        return self._part("div", "cookie-notice", self._aside_text(8, 40))

    def _advert(self) -> str:
        return self._part(
            "div",
            "ad",
            self._random.choice([self._aside_text(2, 30), self._link(2, 12)]),
        )

    def _sidebar(self) -> str:
        blurb = self._some(lambda: f"<p>{self._words(8, self._longest(50))}</p>")
        return self._part(
            "aside",
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{blurb}{self._link_list()}",
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._random.choice([self._words, self._link])(1, 4)
            return self._part(
                "div",
                "comment",
                f"<div>{author}</div><p>{self._words(3, self._longest(70))}</p>",
            )

        thread = "".join(build_comment() for _ in range(self._random.randint(1, 4)))
        return self._part(
            "section", "comments", f"<h3>{self._words(1, 3)}</h3>{thread}"
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 25)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        return self._part(
            "footer", "footer", self._some(self._menu) + self._aside_text(3, 40)
        )

    def _aside_text(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, self._longest(max_words))} {self._some(lambda: self._link(1, 2))}"
        return self._random.choice([text, f"<p>{text}</p>"])

    def _longest(self, default_max: int) -> int:
        """Return the word limit for a boilerplate block, occasionally raising it to article length."""
        return default_max if self._random.random() < 0.85 else 400

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a main-text block. A link may cover up to two thirds, or all of an h1 or a very short paragraph."""
        self.lines.append(self._words(min_words, max_words))
        words = self.lines[-1].split()
        n_linked = self._random.choice(
            [0, 0, 0, self._random.randint(0, min(2 * len(words) // 3, 8))]
        )
        if (
            tag == "h1" or tag == "p" and len(words) < 5
        ) and self._random.random() < 0.25:
            n_linked = len(words)
        return f"<{tag}><a href='/'>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}</{tag}>"

    def _part(self, tag: str, class_name: str, content: str) -> str:
        tag = tag if self._has_tags else "div"
        return f"<{tag} class='{class_name if self._has_names else 'box'}'>{content}</{tag}>"

    def _some(self, *builders, chance: float = 0.6) -> str:
        return "".join(build() for build in builders if self._random.random() < chance)

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._numbers):03d}"] * self._random.randint(min_words, max_words)
        )


def labelled_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page."""
    builder = _PageBuilder(seed)
    return builder.html(), "\n".join(builder.lines)


def generate_labelled_pages(spark: SparkSession, n_pages: int = N_PAGES) -> DataFrame:
    """Return synthetic pages with ``html`` and ``main_text`` columns. Add pages from your own sites before training."""
    return local_frame(
        spark, map(labelled_page, range(n_pages)), "html string, main_text string"
    )
