"""The main text of web pages, found by a conditional random field over their blocks.

A page is cut into its leaf blocks: runs of text without a block element
between them.  Each block has features from the elements around it and from
its text.  A linear-chain conditional random field, which also weighs how
blocks follow each other, labels them as main text or not; the best sequence
of labels is found by the Viterbi algorithm.  The field is trained on labelled
pages, by default on those that ``example_pages`` composes.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tollbook.sources.tables import read_table

UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video map select datalist textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a start tag ends, if they are open: the end tags that authors may leave out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that can stand in a head; any other one, and text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
NEVER_IN_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
LIMITS = frozenset("table ul ol dl div section article body td th li".split())

#: Words in class, id and role attributes, by what they say about an element.
NAMES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager tabs toolbar skip toc",
    "top": "header masthead banner topbar branding logo",
    "bottom": "footer foot colophon copyright legal bottom imprint",
    "side": "sidebar side leftcol rightcol leftcolumn rightcolumn aside rail widget widgets related recommended popular trending tags tagcloud archive teaser more",
    "notice": "cookie cookies consent notice notification alert gdpr popup modal overlay message warning subscribe newsletter signup paywall",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion promoted banner commercial",
    "share": "share sharing social follow tweet facebook twitter",
    "comments": "comment comments reply replies respond discussion disqus thread reader readers",
    "form": "form search login signin contact field",
    "article": "article content post entry story text body main maincontent hentry prose page",
}
KINDS = {word: kind for kind, words in NAMES.items() for word in words.split()}
#: Letters that a word of the list above needs to be recognised at either end of a compound such as "commentlist".
COMPOUND = 5
AROUND = "nav header footer aside form article main section h1 h2 h3 h4 h5 h6 p li table figure figcaption blockquote pre address button dialog fieldset div".split()
FEATURES = ["always", *(f"in {t}" for t in AROUND), *(f"named {k}" for k in NAMES), "boilerplate inside article", "few words", "some words", "many words", "mostly links", "some links", "ends a sentence", "copyright sign", "first block", "last block"]
PLACE = {name: i for i, name in enumerate(FEATURES)}
REJECTED = ("in nav", "in aside", "in form", "in footer", *(f"named {k}" for k in NAMES if k != "article"))

#: Composed pages that the field is trained on.
TRAINING_PAGES = 400
EPOCHS, RATE, DECAY = 60, 0.1, 0.001
SEED = 5


@cache
def kind_of(word: str) -> str | None:
    """What a word of a class, id or role says; in a compound the longest known word at its start or end counts."""
    parts = [part for i in range(COMPOUND, len(word)) for part in (word[:i], word[-i:]) if part in KINDS]
    return KINDS.get(word) or (KINDS[max(parts, key=len)] if parts else None)


class Blocks(HTMLParser):
    """Collects the texts of the leaf blocks of a page and what is around them.

    An open element is kept with all that it and the elements around it say.
    Forms are kept by number, as only the whole page tells whether a form is a
    part of it or the frame around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset]] = []
        self.count: Counter[str] = Counter()
        self.unseen = 0
        self.forms: list[set[str]] = []
        self.found: list[tuple[str, set]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = set(self.open[-1][1]) if self.open else set()
            words, linked = text.count(" ") + 1, self.linked / len(text)
            around |= {"always", "few words" if words < 6 else "some words" if words < 25 else "many words"}
            around |= {"mostly links"} if linked > 0.6 else {"some links"} if linked > 0.2 else set()
            around |= {"ends a sentence"} if text[-1] in ".!?:;\"'”»…。" else set()
            around |= {"copyright sign"} if "©" in text else set()
            self.found.append((text, around))
        self.parts, self.linked = [], 0

    def features(self) -> Iterator[list[int]]:
        """The places of each block's features.

        A form with prose and more than half of the page's text is the frame
        around the page and says nothing about what is in it.
        """
        inside, prose = Counter(), set()
        for text, around in self.found:
            inside.update({x: len(text) for x in around if isinstance(x, int)})
            prose |= around if not around.isdisjoint(("in article", "in main", "many words")) else set()
        half = sum(len(text) for text, _ in self.found) / 2
        for _, around in self.found:
            forms = {x for x in around if isinstance(x, int)}
            around = (around - forms).union(*(self.forms[x] for x in forms if x not in prose or inside[x] <= half))
            if ("in article" in around or "in main" in around) and not around.isdisjoint(REJECTED):
                around.add("boilerplate inside article")
            yield [PLACE[x] for x in around]

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        while self.count[tag]:
            closed, _ = self.open.pop()
            self.count[closed] -= 1
            self.unseen -= closed in UNSEEN
            if closed == tag:
                return

    def end_head(self) -> None:
        """Close a head that what comes next cannot stand in."""
        if self.open and self.open[-1][0] == "head":
            self.leave("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE and tag not in UNSEEN:
            self.end_block()
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag in NEVER_IN_P:
            self.leave("p")
        for ended in (t for t in ENDED_BY.get(tag, ()) if self.count[t]):
            for open_tag, _ in reversed(self.open):
                if open_tag == ended:
                    self.leave(ended)
                if open_tag == ended or open_tag in LIMITS:
                    break
        names = {f"in {tag}"} if f"in {tag}" in PLACE else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in ("body", "html"):
                names |= {f"named {kind_of(w)}" for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()) if kind_of(w)}
        if tag == "form":
            self.forms.append(names)
            names = {len(self.forms) - 1}
        self.open.append((tag, self.open[-1][1] | names if self.open else frozenset(names)))
        self.count[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in NEVER_IN_P:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in UNSEEN:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data.strip())


def blocks_of(html: str | None) -> tuple[list[str], np.ndarray]:
    """The texts of a page's leaf blocks in page order, and their features."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    features = np.zeros((len(parser.found), len(FEATURES)))
    for i, places in enumerate(parser.features()):
        features[i, places] = 1
    if len(features):
        features[0, PLACE["first block"]] = features[-1, PLACE["last block"]] = 1
    return [text for text, _ in parser.found], features


class Field:
    """A linear-chain conditional random field with labels 0 (other) and 1 (main text)."""

    def __init__(self):
        self.weights, self.follow = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> Field:
        """Maximise the likelihood of the labels by gradient steps over single pages."""
        order, step = random.Random(SEED), 0
        for epoch in range(EPOCHS):
            for features, labels in order.sample(pages, len(pages)):
                scores, n = features @ self.weights, len(labels)
                ahead, back = np.empty((n, 2)), np.zeros((n, 2))
                ahead[0] = scores[0]
                for i in range(1, n):
                    ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.follow))
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp(*(self.follow + scores[i + 1] + back[i + 1]).T)
                whole = np.logaddexp(*ahead[-1])
                error = np.eye(2)[labels] - np.exp(ahead + back - whole)
                pairs = np.exp(ahead[:-1, :, None] + self.follow + (scores + back)[1:, None, :] - whole).sum(axis=0)
                np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
                rate = RATE / (1 + epoch / 10)
                self.weights += rate * (features.T @ error / math.sqrt(n) - DECAY * self.weights)
                self.follow -= rate * (pairs / n + DECAY * self.follow)
        return self

    def label(self, features: np.ndarray) -> list[int]:
        """The most probable labels; ties go to main text."""
        if not len(features):
            return []
        (aa, ab), (ba, bb) = self.follow.tolist()
        scores, came = (features @ self.weights).tolist(), []
        a, b = scores[0]
        for other, main in scores[1:]:
            came.append((int(b + ba >= a + aa), int(b + bb >= a + ab)))
            a, b = max(a + aa, b + ba) + other, max(a + ab, b + bb) + main
        labels = [int(b >= a)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def example_pages(count: int = TRAINING_PAGES, seed: int = SEED) -> Iterator[tuple[str, list[str]]]:
    """Labelled pages for training: html and the blocks of its main text.  All text in them is made up."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choice("bcdfglmnprstv") + dice.choice("aeiou") for _ in range(dice.randint(1, 4)))
    say = lambda low, high: " ".join(word() for _ in range(dice.randint(low, high)))
    links = lambda: "<ul>" + "".join(f'<li><a href="/{word()}">{say(1, 3)}</a></li>' for _ in range(dice.randint(2, 7))) + "</ul>"
    prose = lambda: f"<p>{say(1, 60)}{dice.choice(['.', '.', '.', '!', ''])}</p>"

    def box(kind: str, inside: str, tag: str = "div") -> str:
        name = dice.choice([w for w in NAMES[kind].split() if KINDS[w] == kind])
        return f'<{tag} {dice.choice(["class", "id"])}="{name}{dice.choice(["", "-" + word(), " " + word()])}">{inside}</{tag}>'

    def clutter(kind: str) -> str:
        filling = dice.choice([links, prose, lambda: say(1, 12), lambda: f"<h3>{say(1, 4)}</h3>{prose()}", lambda: f"<h4>{say(1, 3)}</h4>{links()}"])()
        plain = {"menu": "nav", "top": "header", "bottom": "footer", "side": "aside", "form": "form"}.get(kind)
        if plain and dice.random() < 0.6:
            return f"<{plain}>{'&copy; ' * (kind == 'bottom')}{filling}</{plain}>"
        return box(kind, filling, dice.choice(["div", "div", "section", plain or "div"]))

    for _ in range(count):
        main = [("h1", say(1, 12))]
        for _ in range(dice.randint(1, 12)):
            tag = dice.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [12, 2, 1, 1, 0.5, 0.5, 0.5])[0]
            main.append((tag, say(1, 6) if tag == "h2" else say(1, 70) + dice.choice([".", ".", ".", "", "!"])))
        wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}
        body = [wrap.get(tag, f"<{tag}>{{}}</{tag}>").format(text) for tag, text in main]
        for kind in dice.sample(["advert", "share", "side", "notice", "form", "comments"], dice.choice([0, 0, 1, 2])):
            body.insert(len(body) if kind == "comments" else dice.randint(1, len(body)), clutter(kind))
        joined = "".join(body)
        inner = dice.choice([f"<article>{joined}</article>", f"<main>{joined}</main>", f"<main><article>{joined}</article></main>", box("article", joined), f"<div>{joined}</div>", joined])
        before = [clutter(k) for k in dice.sample(["menu", "top", "notice", "advert", "form", "side"], dice.randint(0, 4))]
        after = [clutter(k) for k in dice.sample(["bottom", "side", "comments", "advert", "share", "notice", "menu"], dice.randint(0, 5))]
        yield f"<html><head><title>{main[0][1]}</title></head><body>{''.join(before)}{inner}{''.join(after)}</body></html>", [text for _, text in main]


@cache
def trained_field() -> Field:
    """The field trained on the composed pages."""
    pages = []
    for html, main in example_pages():
        texts, features = blocks_of(html)
        left, labels = list(main), []
        for text in texts:
            labels.append(int(bool(left) and text == left[0]))
            del left[: labels[-1]]
        pages.append((features, np.array(labels)))
    return Field().fit(pages)


def main_text(html: str | None, field: Field) -> str:
    """The blocks of the main text, joined by line feeds."""
    texts, features = blocks_of(html)
    return "\n".join(t for t, label in zip(texts, field.label(features)) if label)


def extract_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``pages`` without ``html``, with ``text`` and ``n_chars`` (its code points).

    White space in a block becomes one space.  A null or empty page and one
    without main text have the empty text.  Columns of ``pages`` with these two
    names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    field = field or trained_field()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h if isinstance(h, str) else "", field) for h in batch["html"]]
            yield batch.drop(columns="html").assign(text=texts, n_chars=[len(t) for t in texts])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInPandas(run, f"{fields}text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
