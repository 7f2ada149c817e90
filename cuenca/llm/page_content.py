"""Extract a web page's main text with a graphical model on its tree of blocks.

Every block element is a hidden variable: part of the article, or not. Its own words,
tag, class names and links give evidence; potentials between parent and child carry that
evidence along the tree: a block without a purpose of its own, such as a paragraph that is
one link, follows the block around it. One pass of sum-product messages up and one down
give each block's exact marginal probability. The weights are learned from labelled pages,
some written out and some put together from parts.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|select|iframe|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>|<[/!?a-zA-Z][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that start a block of their own.
BLOCKS = frozenset(
    "html body article main section div nav header footer aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
    "thead tbody tfoot tr td th caption blockquote pre figure figcaption details summary dialog menu address hr button label".split()
)
_EMPTY = frozenset(("hr",))
# Opening one of these ends an open one of the same group within the nearest container.
_SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

# Evidence by tag: elements of one group share a weight.
_TAGS = {
    "article": "article main", "nav": "nav menu", "header": "header", "footer": "footer", "aside": "aside dialog",
    "form": "form fieldset button label", "text": "p blockquote pre", "title": "h1 h2 h3 h4 h5 h6", "list": "ul ol li dl dt dd",
    "table": "table thead tbody tfoot tr td th caption", "figure": "figure figcaption", "box": "div section details summary address",
}
# Words in class names, ids and roles that tell what a block is for.
_PURPOSES = {
    "content": "article content post entry story text body main prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs toolbar skip",
    "edge": "header masthead banner topbar footer contentinfo copyright colophon sitemap",
    "side": "sidebar aside complementary related recommended recommendations widget trending popular more tags",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay dialog paywall privacy",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner outbrain taboola",
    "form": "form login signup subscribe newsletter search register",
    "talk": "comment comments reply replies disqus discussion respond thread",
    "share": "share sharing social follow byline meta",
}
# Words that say where or what shape a block is; any other word makes a purpose uncertain, as in "page-header-fixed".
_PLAIN_NAMES = frozenset(
    "area articles bar block bottom box button buttons column container group head inner item items left link links list middle module "
    "outer page panel posts right root row section site slot small large stories top title unit wrap wrapper".split()
)
_FEATURES = [
    "always", *(f"tag {t}" for t in _TAGS), *(f"for {p}" for p in _PURPOSES), *(f"perhaps for {p}" for p in _PURPOSES),
    "linked", "long", "top", "bare",
]
_AT = {name: i for i, name in enumerate(_FEATURES)}
_OF_TAG = {tag: _AT[f"tag {group}"] for group, tags in _TAGS.items() for tag in tags.split()}
_OF_NAME = {word: purpose for purpose, words in _PURPOSES.items() for word in words.split()}
# Clues of a block with a purpose of its own, which may differ from that of the block around it.
_OWN_PURPOSE = frozenset(_AT[f"for {p}"] for p in _PURPOSES) | {_AT[f"tag {t}"] for t in "article nav header footer aside form".split()}
# How a block is tied to its parent: directly below the page, with a purpose of its own, or plain.
BELOW_PAGE, OWN_PURPOSE, PLAIN = range(3)


@dataclass(slots=True)
class Block:
    """A block element: its parent's number, its tie to it, evidence, and the length of its own text."""

    tag: str
    parent: int
    clues: frozenset
    tie: int = BELOW_PAGE
    linked: int = 0
    size: int = 0


def _clues(tag: str, attributes: str) -> frozenset:
    clues = {0, _OF_TAG.get(tag, _AT["tag box"])}
    names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)) if "=" in attributes else ""
    for name in names.split():
        words = [word.lower() for word in _PARTS.findall(name)]
        sure = all(word in _OF_NAME or word in _PLAIN_NAMES for word in words)
        clues.update(_AT[("for " if sure else "perhaps for ") + _OF_NAME[word]] for word in words if word in _OF_NAME)
    return frozenset(clues)


def read_blocks(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of a page, parents before children, and its pieces of text with their blocks."""
    blocks, pieces = [Block("html", -1, frozenset((0, _AT["top"])))], []
    open_, links, at = [0], 0, 0

    def say(text: str) -> None:
        block = blocks[open_[-1]]
        pieces.append((open_[-1], text))
        size = len(text.strip())
        block.size += size
        block.linked += size if links else 0

    for match in _TOKEN.finditer(page):
        if match.start() > at:
            say(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if match[2] else 1
        elif tag == "br":
            say(" ")
        elif tag not in BLOCKS or tag in ("html", "body"):
            continue
        elif match[2]:
            for depth in range(len(open_) - 1, 0, -1):
                if blocks[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
        else:
            ends = _SIBLINGS.get(tag, "p").split()
            if blocks[open_[-1]].tag in ends:
                open_.pop()
                if tag == "tr" and blocks[open_[-1]].tag == "tr":
                    open_.pop()
            clues = _clues(tag, match[4])
            tie = BELOW_PAGE if open_[-1] == 0 else PLAIN if clues.isdisjoint(_OWN_PURPOSE) else OWN_PURPOSE
            blocks.append(Block(tag, open_[-1], clues, tie))
            if tag not in _EMPTY:
                open_.append(len(blocks) - 1)
            links = 0
    if at < len(page):
        say(page[at:])
    if blocks[0].size * 2 > sum(block.size for block in blocks):  # most text stands straight in the page
        blocks[0].clues |= {_AT["bare"]}
    return blocks, pieces


def _evidence(block: Block) -> list[int]:
    clues = list(block.clues)
    if block.size:
        if block.linked * 2 > block.size:
            clues.append(_AT["linked"])
        elif block.size > 80:
            clues.append(_AT["long"])
    return clues


@dataclass(frozen=True)
class PageModel:
    """Weight of every clue, and by tie, of parent and child being both inside or both outside the article."""

    weights: tuple[float, ...]
    inside: tuple[float, ...]
    outside: tuple[float, ...]

    @classmethod
    def of(cls, weights: np.ndarray) -> PageModel:
        """A model from one array: the clues' weights, then those inside, then those outside."""
        values = weights.tolist()
        return cls(tuple(values[:-6]), tuple(values[-6:-3]), tuple(values[-3:]))

    def marginals(self, blocks: list[Block]) -> tuple[list[float], list[float]]:
        """Probability of each block being article, and of it and its parent both being so.

        A message about a binary variable is one number: the log of its two values' ratio.
        """
        weights = self.weights
        inside, outside = [math.exp(w) for w in self.inside], [math.exp(w) for w in self.outside]
        own = [sum(weights[c] for c in _evidence(b)) for b in blocks]
        up = [0.0] * len(blocks)
        belief = own[:]
        for i in range(len(blocks) - 1, 0, -1):  # children come after their parents
            odds, together, apart = math.exp(max(-30.0, min(30.0, belief[i]))), inside[blocks[i].tie], outside[blocks[i].tie]
            up[i] = math.log((together * odds + 1) / (odds + apart))
            belief[blocks[i].parent] += up[i]
        both = [0.0] * len(blocks)
        for i in range(1, len(blocks)):
            odds = math.exp(max(-30.0, min(30.0, belief[blocks[i].parent] - up[i])))
            mine, together, apart = math.exp(max(-30.0, min(30.0, belief[i]))), inside[blocks[i].tie], outside[blocks[i].tie]
            total = together * odds * mine + odds + mine + apart
            both[i] = together * odds * mine / total
            belief[i] += math.log((together * odds + 1) / (odds + apart))
        return [1 / (1 + math.exp(max(-30.0, min(30.0, -b)))) for b in belief], both

    def extract(self, page: str | None) -> str:
        """Main text of a page; empty for a null or empty page and for one without an article."""
        if not page:
            return ""
        blocks, pieces = read_blocks(page)
        kept = [p > 0.5 for p in self.marginals(blocks)[0]]
        texts, last = [], -1
        for block, piece in pieces:
            if kept[block]:
                if block != last:
                    texts.append(" ")
                texts.append(html.unescape(piece) if "&" in piece else piece)
                last = block
        return " ".join("".join(texts).split())


# Page layouts written for training: T is a title, S a short and L a long run of prose, W a
# few words. Blocks marked * belong to the article; their children do too, unless marked -.
# A leading * marks the page itself.
LAYOUTS = [
    "<nav><ul><li><a>W</a></li><li><a>W</a></li><li><a>W</a></li></ul></nav><div class=ad>S</div><article *><h1>T</h1><p>L</p><p>S</p><p>W</p></article><footer>W S</footer>",
    "<nav><ul><li><a>W</a></li><li><a>W</a></li></ul></nav><div class=ad>L</div><article *><h1>T</h1><p>W</p></article><footer>W L</footer>",
    "<header><h1>W</h1><nav><a>W</a></nav></header><main *><h1>T</h1><p>L</p><ul><li>S</li><li>W</li></ul><p>L</p></main><aside><h3>W</h3><ul><li><a>T</a></li></ul></aside><footer><p>S</p></footer>",
    "<div class=navbar><a>W</a><a>W</a></div><div class=content *><h2>T</h2><p>L</p><p>L</p><blockquote>S</blockquote><div -class=share><a>W</a></div></div><div class=sidebar><p>S</p></div><div class=footer><p>S</p></div>",
    "<div id=cookie-notice><p>L</p><button>W</button></div><article *><header><h1>T</h1></header><p>L</p><p>S</p><aside - class=related><a>T</a><a>T</a></aside><p>L</p></article><section class=comments><h3>W</h3><div class=comment><p>L</p></div><div class=comment><p>S</p></div></section>",
    "<div class=header><p>W</p></div><div><div class=post *><h1>T</h1><div><p>L</p><p>L</p></div><div - class=advert><p>S</p></div><p>L</p></div></div><form class=newsletter><p>S</p><label>W</label></form><footer><ul><li><a>W</a></li></ul></footer>",
    "<div class=menu><ul><li><a>W</a></li><li><a>W</a></li></ul></div><article *><h1>T</h1><p>L</p><figure><figcaption>S</figcaption></figure><table><tr><td>W</td><td>W</td></tr></table><section - class=comments><p>L</p><p>L</p></section></article><div class=popup><p>S</p></div>",
    "<main><article *><h1>T</h1><p>S</p><p>S</p><form -><p>S</p></form><nav -><a>W</a></nav><p>S</p></article><div id=comments><div><p>L</p></div></div></main><div class=sponsored><p>L</p></div><footer><p>L</p></footer>",
    "<div class=topbar><p>S</p></div><div class=entry *><p>L</p><pre>L</pre><p>W</p><ol><li>S</li><li>S</li></ol><div - class=promo><p>L</p></div></div><div class=widget><h3>W</h3><p>S</p></div><div class=copyright>S</div>",
    "<p *>L</p><p *>L</p><h2 *>T</h2><p *>S</p>",
    "<div *><h1>T</h1><p>L</p><p>L</p><p>S</p></div><div class=links><a>W</a><a>W</a></div><footer>S</footer>",
    "<header>S</header><section *><h2>T</h2><p>L</p><p>L</p><footer -><p>S</p></footer></section><div role=dialog class=consent><p>L</p></div>",
    "*<b>L</b><br><b>L</b>",
    "*<b>L</b><b>L</b><p>L</p><b>S</b>",
    "*<b>W</b>",
    "*<nav -><a>W</a></nav><b>L</b><b>S</b><footer -><p>S</p></footer>",
    "<nav><a>W</a></nav><p *>L</p><ul *><li>S</li><li>S</li></ul><p *>L</p><footer>S</footer>",
]
# Parts of an article, whatever they look like on their own.
_INSIDE = (
    "<p>L</p>", "<p>L</p>", "<p>S</p>", "<p>W</p>", "<h2>T</h2>", "<p><a>S</a></p>", "<p><a>L</a></p>", "<blockquote>L</blockquote>",
    "<ul><li>S</li><li>W</li></ul>", "<ul><li><a>T</a></li><li><a>S</a></li></ul>", "<ol><li><a>T</a></li></ol>", "<pre>L</pre>",
    "<table><tr><td>W</td><td><a>W</a></td></tr></table>", "<div><p>L</p><p>S</p></div>", "<div>L</div>",
    "<section id=form-results><h3>T</h3><p>L</p></section>", "<div class=search-history><p>S</p></div>",
    "<section id=menu-prices><p>S</p></section>", "<div class=comment-culture><p>L</p></div>", "<section id=ad-spending><p>S</p></section>",
    "<figure><figcaption>S</figcaption></figure>", "<header><h1>T</h1></header>", "<div class=entry-header><h1>T</h1></div>",
)
# Other parts of a page, also found between the parts of an article.
_BETWEEN = (
    "<nav -><ul><li><a>W</a></li><li><a>W</a></li></ul></nav>", "<footer -><p>S</p></footer>", "<aside -><h3>W</h3><p>L</p></aside>",
    "<div - class=sidebar-left><h3>W</h3><ul><li><a>T</a></li></ul></div>", "<div - id=cookie-notice><p>L</p><button>W</button></div>",
    "<div - class=ad>S</div>", "<div - class=ad-slot><p>L</p></div>", "<div - class=sponsored><p>L</p></div>", "<form -><p>S</p><label>W</label></form>",
    "<section - class=comments><h3>W</h3><div class=comment><p>L</p></div><div class=comment-body><p>S</p></div></section>",
    "<div - id=comments><ul><li><p>L</p></li><li><p>S</p></li></ul></div>", "<div - class=share-buttons><a>W</a><a>W</a></div>",
    "<div - class=related><a>T</a><a>T</a></div>", "<section - class=newsletter-signup><p>L</p></section>", "<div - role=dialog><p>L</p></div>",
    "<ul - class=breadcrumbs><li><a>W</a></li></ul>", "<div - class=popular-posts><ul><li><a>T</a></li></ul></div>",
)
_AROUND = (
    *_BETWEEN, "<header -><p>W</p><nav><a>W</a></nav></header>", "<header -><h1>W</h1></header>", "<div - class=site-header><p>S</p></div>",
    "<div - class=footer><p>S</p><p><a>W</a></p></div>", "<ul -><li><a>W</a></li><li><a>W</a></li></ul>", "<div - class=copyright>S</div>",
)
_HOLDERS = (
    "article", "article", "main", "section", "div", "div class=content", "div class=entry", "div id=story", "div class=post-body",
    "div class=page-header-fixed", "div class=with-sidebar-open", "div id=nav-collapsed", "div class=no-ads-today",
)
_FILL = {"T": "A plain title of words", "S": "One short sentence of a few words.", "L": "A sentence of prose that runs on. " * 6, "W": "few words"}


def _labelled(layout: str) -> tuple[list[Block], np.ndarray]:
    """Blocks of a layout and whether each belongs to the article."""
    page = re.sub(r">([TSLW ]+)<", lambda m: ">" + " ".join(_FILL[c] for c in m[1].split()) + "<", layout.removeprefix("*"))
    marks = [m[2][1:2] for m in re.finditer(r"<([a-z][a-z0-9]*)[^>]*?( [*-]|>)", page) if m[1] in BLOCKS]
    blocks, _ = read_blocks(re.sub(r" [*-]", " ", page))
    truth = np.full(len(blocks), float(layout.startswith("*")))
    for i, mark in enumerate(marks, 1):
        truth[i] = {"*": 1, "-": 0}.get(mark, truth[blocks[i].parent])
    return blocks, truth


def composed_layouts(n_pages: int = 200, seed: int = 5) -> list[str]:
    """Layouts put together at random from parts of articles and of pages, the same for every call."""
    rng, layouts = np.random.default_rng(seed), []

    def some(parts, least: int, most: int) -> list[str]:
        return [parts[i] for i in rng.integers(0, len(parts), rng.integers(least, most + 1))]

    for at in range(n_pages):
        inside = ["<p>L</p>", *some(_INSIDE, 1, 5), *some(_BETWEEN, 0, 1)]
        holder = _HOLDERS[at % len(_HOLDERS)]
        article = f"<{holder} *>{''.join(inside[i] for i in rng.permutation(len(inside)))}</{holder.split()[0]}>"
        page = "".join([*some(_AROUND, 0, 3), article, *some(_AROUND, 0, 3)])
        layouts.append(f"<div>{page}</div>" if rng.random() < 0.3 else page)
    return layouts


def train_page_model(layouts: list[str] | None = None, steps: int = 150, rate: float = 0.1, decay: float = 0.002) -> PageModel:
    """Weights that make the layouts' labels likeliest: observed minus expected clues, by gradient ascent (Adam)."""
    pages = [_labelled(layout) for layout in layouts or LAYOUTS + composed_layouts()]
    weights = np.zeros(len(_FEATURES) + 6)
    seen = np.zeros(len(weights))
    for blocks, truth in pages:
        for i, block in enumerate(blocks):
            seen[_evidence(block)] += truth[i]
            if i:
                seen[block.tie - 6] += truth[i] * truth[block.parent]
                seen[block.tie - 3] += (1 - truth[i]) * (1 - truth[block.parent])
    mean, square = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        model, expected = PageModel.of(weights), [0.0] * len(weights)
        for blocks, _ in pages:
            share, both = model.marginals(blocks)
            for i, block in enumerate(blocks):
                for clue in _evidence(block):
                    expected[clue] += share[i]
                if i:
                    expected[block.tie - 6] += both[i]
                    expected[block.tie - 3] += 1 - share[i] - share[block.parent] + both[i]
        slope = (seen - expected) / len(pages) - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel.of(weights)


def main_text(page: Column, model: PageModel) -> Column:
    """Main text of an HTML column.

    Character references are decoded, white space becomes single blanks and blocks are
    joined by one. Null, empty and article-free pages give an empty text; unclosed and
    cut-off tags are read as browsers do, as far as blocks are concerned.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.extract)

    return extract(page)
