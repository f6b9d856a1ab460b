"""The main text of web pages, found by boosted trees over their elements."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.boosting import BoostedTrees
from moodwire.llm.common import hashed_sample

# Words in class names and ids that tell what a part of a page is for.
PARTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs",
    "frame": "header masthead topbar footer bottom copyright colophon",
    "side": "sidebar aside widget related recommended popular trending rail",
    "notice": "cookie cookies consent gdpr banner notice alert popup modal newsletter subscribe promo",
    "advert": "ad ads advert adverts advertisement adsense sponsor sponsored",
    "comments": "comment comments reply replies respond disqus discussion",
    "form": "form search login signup",
    "share": "share sharing social tools",
    "main": "article content post entry story main text body",
}
PART_OF = {word: at for at, words in enumerate(PARTS.values()) for word in words.split()}
TAG_PART = {tag: list(PARTS).index(part) for tag, part in {
    "nav": "menu", "header": "frame", "footer": "frame", "aside": "side", "form": "form",
    "article": "main", "main": "main"}.items()}
BLOCKS = set("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
             "thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template title textarea select button option svg iframe object audio video "
             "canvas annotation annotation-xml".split())
# Any other tag, or text, ends a head that is still open.
IN_HEAD = set("html head base link meta title style script noscript template".split())
# An opening tag ends an open element of these kinds first, unless a boundary stands between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
TEXT_TAGS = {"p": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "li": 3, "td": 4, "th": 4}
LETTERS = re.compile("[a-z]+")


class Page(HTMLParser):
    """The block elements of a page, in page order, and its visible text.

    ``pieces`` holds (block, text); text of inline elements belongs to the
    block around them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.parts, self.truth, self.pieces = ["html"], [-1], [()], [None], []
        self.inner = [[0, 0, 0]]  # characters, those in links, tags
        # The open elements, and for each tag the places of its own among them.
        self.open, self.places, self.unseen, self.links = [("html", 0)], defaultdict(list), 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD and self.open[-1][0] == "head":
            self.handle_endtag("head")
        if tag in UNSEEN:
            if tag == "head" and self.unseen:
                return
            self.begin(tag, self.open[-1][1])
            self.unseen += 1
            return
        if tag == "body" and self.unseen and self.places["head"]:
            self.handle_endtag("head")
        block = self.open[-1][1]
        if tag in BLOCKS and tag != "html":
            self.end_open(*ENDS.get(tag, ({"p"}, {"table", "td", "div", "article", "section", "li"})))
            block = self.open[-1][1]
            words = [w for name, value in attrs if name in ("class", "id", "role") and value
                     for w in LETTERS.findall(value.lower())]
            self.tags.append(tag)
            self.parent.append(block)
            self.parts.append({PART_OF[w] for w in words if w in PART_OF} | ({TAG_PART[tag]} if tag in TAG_PART else set()))
            self.truth.append(dict(attrs).get("data-part"))
            self.inner.append([0, 0, 0])
            block = len(self.tags) - 1
        elif tag == "br":
            self.pieces.append((block, " "))
        self.inner[block][2] += 1
        if tag not in VOID:
            self.begin(tag, block)
            self.links += tag == "a"

    def begin(self, tag: str, block: int) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, block))

    def end_open(self, kinds: set, boundary: set) -> None:
        last = lambda tags: max((self.places[t][-1], t) if self.places[t] else (0, "") for t in tags)
        place, tag = last(kinds)
        if place > last(boundary)[0]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            done = ""
            while done != tag:
                done, _ = self.open.pop()
                self.places[done].pop()
                self.unseen -= done in UNSEEN
                self.links -= done == "a"

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.unseen:
            block = self.open[-1][1]
            self.pieces.append((block, data))
            inner, n = self.inner[block], len(data.strip())
            inner[0] += n
            inner[1] += n if self.links else 0

    def features(self) -> np.ndarray:
        """One row per block: its size, densities, place among its siblings and
        what its own and its ancestors' names say."""
        n = len(self.tags)
        total = np.array(self.inner, dtype=np.float64)
        depth, named = np.zeros(n), np.zeros((n, len(PARTS)))
        siblings, rank, blocks = np.zeros(n), np.zeros(n), np.ones(n)
        before = np.cumsum(total[:, 0]) - total[:, 0]
        for at in range(n - 1, 0, -1):
            up = self.parent[at]
            total[up] += total[at]
            blocks[up] += blocks[at]
            siblings[up] += 1
        children = siblings.copy()
        siblings[:] = 0
        for at in range(1, n):
            up = self.parent[at]
            depth[at] = depth[up] + 1
            rank[at] = siblings[up]
            siblings[up] += 1
            named[at] = np.minimum(named[up], 0.5)
            for part in self.parts[at]:
                named[at, part] = 1
        up = np.maximum(self.parent, 0)
        chars = total[:, 0]
        return np.column_stack([
            depth, np.log1p(chars), total[:, 1] / (chars + 1), total[:, 2] / (chars + 1),
            np.log1p(chars / blocks), chars / (chars[up] + 1), chars / (chars[0] + 1), before / (chars[0] + 1),
            children, children[up], rank, [TEXT_TAGS.get(t, 0) for t in self.tags], named])

    def chosen(self, odds: np.ndarray, change: float) -> np.ndarray:
        """Whether each block belongs to the article, most likely as a whole.

        Going down the tree, a block is around the article, in it, or apart
        from it.  Nothing apart from it holds parts of it, and every step from
        one state into another costs ``change``.
        """
        inside, outside = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        around, within, apart = outside.copy(), inside.copy(), outside.copy()
        for at in range(len(odds) - 1, 0, -1):
            up = self.parent[at]
            around[up] += max(around[at], within[at] - change, apart[at])
            within[up] += max(within[at], apart[at] - change)
            apart[up] += apart[at]
        state = np.zeros(len(odds), dtype=int)
        state[0] = within[0] - change > around[0]
        for at in range(1, len(odds)):
            above = state[self.parent[at]]
            if above == 0:
                state[at] = int(np.argmax([around[at], within[at] - change, apart[at]]))
            else:
                state[at] = 1 if above == 1 and within[at] >= apart[at] - change else 2
        return state == 1

    def text(self, wanted: np.ndarray) -> str:
        out, last = [], -1
        for block, piece in self.pieces:
            if block != last:
                out.append(" ")
                last = block
            if wanted[block]:
                out.append(piece)
        return " ".join("".join(out).split())


class Composer:
    """Writes pages whose parts are known, in many layouts, around articles of
    real pages.  Each part says in ``data-part`` whether it is the article."""

    tags = {"menu": "nav", "frame": "footer", "side": "aside", "form": "form", "main": "article"}

    def __init__(self, seed: int, articles: list[str]):
        self.rng, self.articles = np.random.default_rng(seed), articles

    def odds(self, p: float) -> bool:
        return self.rng.random() < p

    def pick(self, options):
        return options[self.rng.integers(len(options))]

    def words(self, least: int, most: int) -> str:
        n = self.rng.integers(least, most + 1)
        return " ".join("x" * k for k in self.rng.integers(2, 10, n)).capitalize() + self.pick(["", ".", "."])

    def prose(self, most: int) -> str:
        return " ".join(self.words(3, 16) + "." for _ in range(self.rng.integers(1, most + 1)))

    def text(self) -> str:
        """Mostly sentences, rarely a very long run of words without any marks."""
        return self.words(200, 3_000).replace(".", "") if self.odds(0.03) else self.prose(9)

    def part(self, kind: str, inner: str) -> str:
        tag, name = self.pick(["div", "div", "section"]), ""
        if kind in self.tags and self.odds(0.45):
            tag = "header" if kind == "frame" and self.odds(0.4) else self.tags[kind]
            tag = "main" if kind == "main" and self.odds(0.3) else tag
        # Many sites give the parts around an article telling names, but not the article.
        if tag in ("div", "section") and self.odds(0.4 if kind == "main" else 0.9) or self.odds(0.1 if kind == "main" else 0.3):
            name = self.pick(["", "", "site-", "page-", "js_"]) + self.pick(PARTS[kind].split()) + self.pick(["", "", "-box", "-1"])
            name = f' {self.pick(["class", "class", "id"])}="{name}"'
        return f'<{tag}{name} data-part="{"yes" if kind == "main" else "no"}">{inner}</{tag}>'

    def links(self) -> str:
        links = [f"<a href=x>{self.words(1, 4)}</a>" for _ in range(self.rng.integers(2, 12))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if self.odds(0.6) else " | ".join(links)

    def aside(self, kind: str) -> str:
        if kind == "comments":
            said = [f'<div class="{self.pick(["comment", "reply", "item"])}"><b>{self.words(1, 2)}</b><p>{self.prose(5)}</p></div>'
                    for _ in range(self.rng.integers(1, 7))]
            return self.part(kind, f"<h3>{self.words(1, 3)}</h3>" * self.odds(0.5) + "".join(said))
        if kind == "form":
            return self.part(kind, f"<label>{self.words(1, 3)}</label><input><p>{self.words(2, 9)}</p><button>x</button>")
        if kind in ("menu", "share") or kind in ("side", "frame") and self.odds(0.5):
            return self.part(kind, f"<h2>{self.words(1, 4)}</h2>" * self.odds(0.3) + self.links())
        text = self.prose(4)
        return self.part(kind, f"<p>{text}</p>" if self.odds(0.5) else text)

    def article(self) -> str:
        inner = self.pick(self.articles) if self.articles and self.odds(0.6) else ""
        if not inner:
            blocks = [self.pick(["p", "p", "p", "p", "li", "blockquote", "h2", "div"]) for _ in range(self.rng.integers(1, 14))]
            title = f"<h1>{self.words(2, 12)}</h1>"
            inner = (f"<header>{title}</header>" if self.odds(0.2) else title * self.odds(0.8)) \
                + "".join(f"<{b}>{self.words(1, 8) if b == 'h2' or self.odds(0.3) else self.text()}</{b}>" for b in blocks)
        while self.odds(0.4):
            extra, at = self.aside(self.pick(["advert", "share", "side", "comments", "notice", "form"])), len(inner)
            if self.odds(0.5):
                at = self.pick([m.end() for m in re.finditer("</p>", inner)] or [at])
            inner = inner[:at] + extra + inner[at:]
        return self.part("main", inner)

    def page(self) -> str:
        around = lambda kinds: [self.aside(k) for k in kinds if self.odds(0.5)]
        middle = [*around(["advert", "side"]), self.article(), *around(["share", "comments", "side", "advert"])]
        if self.odds(0.4):
            middle = [f'<div{self.pick(["", " class=wrapper", " id=content", " class=main"])}>{"".join(middle)}</div>']
        parts = [*around(["notice", "frame", "menu", "form", "advert"]), *middle, *around(["side", "form", "frame", "notice"])]
        body = "".join(parts)
        return f"<html><body>{f'<div id=page>{body}</div>' if self.odds(0.3) else body}</body></html>"


def known_blocks(page: Page) -> np.ndarray:
    """Which blocks of a composed page are the article's."""
    out = [False]
    for at in range(1, len(page.tags)):
        out.append(page.truth[at] == "yes" if page.truth[at] else out[page.parent[at]])
    return np.array(out)


@lru_cache(maxsize=2)
def fitted_trees(articles: tuple[str, ...], pages: int = 1_200, seed: int = 20_231) -> BoostedTrees:
    composer = Composer(seed, list(articles))
    composed = [Page(composer.page()) for _ in range(pages)]
    return BoostedTrees(np.concatenate([p.features() for p in composed]),
                        np.concatenate([known_blocks(p) for p in composed]).astype(np.float64))


def main_texts(html: pd.Series, trees: BoostedTrees, change: float) -> list[str]:
    out = []
    for at in range(0, len(html), 256):
        pages = [Page(h or "") for h in html.iloc[at:at + 256]]
        features = [p.features() for p in pages]
        odds = np.split(trees.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        out += [p.text(p.chosen(o, change)) for p, o in zip(pages, odds)]
    return out


def extract_main_text(pages: DataFrame, sample_pages: int = 200, sample_chars: int = 20_000, change: float = 2.0,
                      html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col`` and with text, the article of each page,
    and n_chars, its code points; columns of these names are replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  Character references are
    decoded, white space becomes single spaces and blocks are joined by one.

    Boosted trees judge every block element by its text and link densities,
    depth, siblings and names.  They learn from composed pages with known
    parts, whose articles come from at most ``sample_pages`` pages that mark
    theirs with a tag, up to ``sample_chars`` characters each.  The choice for
    a page is the most likely one in which no left-out element holds kept ones.

    A page that is null, empty or has no article gives an empty text.  Repeated
    rows give equal texts, and an empty table gives an empty one.
    """
    marked = F.regexp_extract(html_col, r"(?is)<article[^>]*>(.*?)</article>", 1)
    sample = hashed_sample(pages.where(F.col(html_col).contains("<article")), html_col, sample_pages) \
        .select(F.substring(marked, 1, sample_chars).alias("article")).collect()
    trees = fitted_trees(tuple(sorted(row.article for row in sample)))

    def read(html: pd.Series) -> pd.Series:
        return pd.Series(main_texts(html, trees, change), dtype=object)

    others = [F.col(c) for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*others, F.pandas_udf(read, "string")(html_col).alias("text")) \
                .withColumn("n_chars", F.char_length("text").cast("long"))
