"""A model of which parts of a web page are its main text.

The page's blocks form a tree.  Each block is content or not; what it looks
like (tag, class names, length, links) speaks for one or the other, and a
potential between parent and child says how likely they are to agree.
Messages passed up the tree and down again (sum-product) give each block's
probability exactly.  The weights are learned from labelled pages.
"""

from __future__ import annotations

import functools
import random
import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# A self-closed svg has no end tag, and <svg-icon> is another element than <svg>.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    # as in browsers, an open svg also ends where page text begins
    r"|<svg(?=[\s/>]|\Z).*?(?:</svg(?:[\s/][^>]*)?>|\Z|(?=<(?:p|div|article|section|main|h[1-6]|[uod]l|li|table"
    r"|blockquote|pre|span|b|i|em|strong|img|br)[\s/>]))"
    r"|<(script|style|noscript|template|title|iframe|textarea)(?=[\s/>]|\Z).*?(?:</\1(?:[\s/][^>]*)?>|\Z)"
    r"|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_BLOCKS = frozenset(
    "html body div section article main nav header footer aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption form fieldset button select option label blockquote pre "
    "figure figcaption address details summary dialog hr".split())
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
# A new one of these ends an open one, as long as no other container is between.
_ENDS_SAME = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAGS = ["article main", "nav", "header", "footer", "aside", "form fieldset button select option label",
         "p blockquote pre figure figcaption", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd",
         "table thead tbody tfoot tr td th caption", "html body"]
_CLASSES = ["content article post entry story main text body", "ad ads advert advertisement sponsor sponsored "
            "promo promotion banner", "comment comments reply replies discussion disqus respond",
            "sidebar widget related recommended popular trending teaser more", "nav navigation navbar menu "
            "breadcrumb breadcrumbs pagination pager tabs toolbar", "footer copyright legal imprint bottom",
            "cookie cookies consent notice alert message newsletter subscribe popup modal overlay dialog",
            "share social login search form signup rating", "header masthead top logo", "complementary contentinfo"]
_TAG_AT = {tag: i for i, group in enumerate(_TAGS) for tag in group.split()}
_CLASS_AT = {name: len(_TAGS) + i for i, group in enumerate(_CLASSES) for name in group.split()}
_WIDTH = len(_TAGS) + len(_CLASSES) + 6


@dataclass
class Tree:
    """Blocks of one page, parents first, and its text in page order."""

    parent: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    signs: list[set[int]] = field(default_factory=lambda: [{_TAG_AT["html"]}])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    label: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Tree:
    """The block tree of a page, however badly its tags are closed."""
    tree, end, links = Tree(), 0, 0
    stack: list[tuple[str, int]] = [("html", 0)]

    def add(text: str) -> None:
        if text:
            node = stack[-1][1]
            if not text.isspace():
                tree.chars[node] += len(text)
                tree.linked[node] += len(text) if links else 0
            tree.texts.append((node, unescape(text) if "&" in text else text))

    for token in _TOKEN.finditer(html):
        add(html[end:token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            tree.texts.append((stack[-1][1], " "))
        if tag not in _BLOCKS:
            continue
        tree.texts.append((stack[-1][1], "\n"))
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
            continue
        if tag in _ENDS_SAME and stack[-1][0] in _ENDS_SAME[tag] or stack[-1][0] == "p":
            stack.pop()
        root = tag == "html" and len(tree.parent) == 1
        node = 0 if root else len(tree.parent)
        above = stack[-1][1]
        signs = {_TAG_AT[tag]} if tag in _TAG_AT else set()
        label = tree.label[above]
        for name, *values in _NAMES.findall(token[4] or ""):
            value = next((v for v in values if v), "")
            if name == "data-main":
                label = int(value)
            else:
                signs |= {_CLASS_AT[p] for p in map(str.lower, _PARTS.findall(value)) if p in _CLASS_AT}
        if root:  # the page itself, which stands for <html> also where that is missing
            tree.signs[0] |= signs
            tree.label[0] = label
            continue
        for column, value in ((tree.parent, above), (tree.depth, tree.depth[above] + 1),
                              (tree.signs, signs), (tree.chars, 0), (tree.linked, 0), (tree.label, label)):
            column.append(value)
        if tag not in _VOID:
            stack.append((tag, node))
    add(html[end:])
    return tree


class Forest:
    """The trees of many pages, side by side."""

    def __init__(self, trees: list[Tree]) -> None:
        sizes = [len(t.parent) for t in trees]
        self.starts = np.cumsum([0, *sizes])
        self.parent = np.concatenate([np.array(t.parent) + s for t, s in
                                      zip(trees, self.starts, strict=False)])
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        signs = [s for t in trees for s in t.signs]
        self.looks = np.zeros((len(depth), _WIDTH))
        self.looks[np.repeat(np.arange(len(signs)), [len(s) for s in signs]),
                   [i for s in signs for i in s]] = 1
        chars = np.concatenate([t.chars for t in trees]).astype(float)
        linked = np.concatenate([t.linked for t in trees]) / np.maximum(chars, 1)
        within = chars.copy()  # text of a block and all below it
        for level in reversed(self.levels):
            np.add.at(within, self.parent[level], within[level])
        # of blocks that only hold others: a short paragraph counts as much as a long one
        share = (chars == 0) * within / np.maximum(np.repeat(within[self.starts[:-1]], sizes), 1)
        self.looks[:, -6:] = np.stack([np.ones_like(chars), (chars == 0) * np.minimum(np.log1p(within), 8) / 8, share,
                                       np.minimum(np.log1p(chars), 6) / 6, linked, chars == 0], axis=1)
        self.label = np.concatenate([t.label for t in trees])

    def beliefs(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of content per block; and, for pairs, those of the block
        without its parent and of its parent without the block.  ``pair`` holds
        the log potentials by label of parent and child."""
        own = self.looks @ weights
        sent = np.zeros_like(own)
        for level in reversed(self.levels):
            x = own[level]
            sent[level] = np.logaddexp(pair[1, 1] + x, pair[1, 0]) - np.logaddexp(pair[0, 1] + x, pair[0, 0])
            np.add.at(own, self.parent[level], sent[level])
        whole, above = own.copy(), np.zeros_like(own)
        for level in self.levels:
            above[level] = whole[self.parent[level]] - sent[level]
            y = above[level]
            whole[level] += (np.logaddexp(pair[1, 1] + y, pair[0, 1])
                             - np.logaddexp(pair[1, 0] + y, pair[0, 0]))
        return whole, own, above


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class PageModel:
    weights: np.ndarray
    pair: np.ndarray

    def main_texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: blocks in order, joined by one space."""
        if not pages:
            return []
        trees = [parse(p) for p in pages]
        forest = Forest(trees)
        content = (forest.beliefs(self.weights, self.pair)[0] > 0).tolist()
        out = []
        for tree, start in zip(trees, forest.starts.tolist(), strict=False):
            out.append(" ".join("".join([text if content[start + node] else "\n"
                                         for node, text in tree.texts]).split()))
        return out


def train(pages: list[str], steps: int = 300, rate: float = 0.1) -> PageModel:
    """Fits the weights to pages whose blocks are labelled by ``data-main``
    (0 or 1, inherited): the gradient is what is seen less what is expected."""
    forest = Forest([parse(p) for p in pages])
    child = np.concatenate(forest.levels)
    parent, label, count = forest.parent[child], forest.label, len(forest.label)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parent], label[child]), 1)
    values = np.zeros(_WIDTH + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, pair = values[:_WIDTH], values[_WIDTH:].reshape(2, 2)
        whole, own, above = forest.beliefs(weights, pair)
        score = np.stack([np.full(len(child), pair[0, 0]), pair[0, 1] + own[child],
                          pair[1, 0] + above[child], pair[1, 1] + own[child] + above[child]])
        share = np.exp(score - score.max(axis=0))
        expected = (share / share.sum(axis=0)).sum(axis=1)
        slope = np.concatenate((forest.looks.T @ (label - _sigmoid(whole)), seen.ravel() - expected))
        slope = slope / count - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return PageModel(values[:_WIDTH], values[_WIDTH:].reshape(2, 2))


def labelled_page(pick: random.Random) -> str:
    """A made-up page in one of many common layouts, with labelled blocks."""

    def prose(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 9)))
                        for _ in range(pick.randint(low, high)))

    def block(tag: str, name: str, inner: str, main: int | None = None) -> str:
        mark = "" if main is None else f' data-main="{main}"'
        return f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}{mark}>{inner}</{tag}>'

    def links(count: int) -> str:
        return block("ul", "", "".join(block("li", "", f'<a href="/x">{prose(1, 3)}</a>')
                                       for _ in range(count)))

    def paragraphs(count: int, longest: int = 90) -> str:
        return "".join(block("p", "", prose(1, longest)) for _ in range(count))

    def noise(kind: str) -> str:
        wrapped = pick.random() < 0.5
        inner = {"menu": links(pick.randint(3, 9)), "links": links(pick.randint(2, 6)),
                 "prose": paragraphs(pick.randint(1, 3), pick.choice([20, 20, 20, 90])) if wrapped else prose(2, 40),
                 "form": f"<label>{prose(1, 4)}</label><input><button>{prose(1, 2)}</button>"}
        tag, names, body = pick.choice({
            "before": [("nav", ["", "menu", "navbar"], "menu"), ("div", ["nav", "menu", "breadcrumbs"], "menu"),
                       ("header", ["", "masthead"], "prose"), ("header", ["", "site-header"], "menu"),
                       ("div", ["ad", "ads", "banner", "promo", "sponsored"], "prose"),
                       ("div", ["cookie-notice", "alert", "notice", "consent"], "prose"),
                       ("form", ["", "search"], "form")],
            "inside": [("div", ["ad", "advert", "promo"], "prose"), ("aside", ["", "related"], "prose"),
                       ("div", ["share", "social"], "links"), ("div", ["related", "more"], "links"),
                       ("form", ["newsletter", ""], "form"),
                       ("section", ["comments", "discussion"], "prose")],
            "after": [("footer", ["", "footer"], "prose"), ("div", ["footer", "copyright"], "prose"),
                      ("aside", ["", "sidebar"], "prose"), ("div", ["sidebar", "widget"], "links"),
                      ("div", ["comments", "comment-list", "replies"], "prose"),
                      ("section", ["comments"], "prose"), ("div", ["ad", "ads"], "prose"),
                      ("form", ["login", ""], "form")]}[kind])
        heading = block(pick.choice(["h2", "h3", "h4"]), "", prose(1, 4)) if pick.random() < 0.3 else ""
        return block(tag, pick.choice(names), heading + inner[body], 0)

    if pick.random() < 0.2:  # nothing but text
        text = pick.choice([prose(20, 200), paragraphs(pick.choice([1, 1, 2, 3]))])
        return f'<html data-main="1">{pick.choice([text, block("body", "", text)])}</html>'
    count = pick.choice([1, 1, 2, 2, 3, 3, 4, 6, 9]) if pick.random() < 0.85 else pick.randint(10, 50)
    parts = [paragraphs(count, 90 if count < 10 else 4)]  # very many are short, as in lyrics
    if pick.random() < 0.6:
        heading = block(pick.choice(["h1", "h1", "h2"]), "", prose(2, 12))
        in_header = pick.random() < 0.3
        parts.insert(0, block("header", pick.choice(["", "entry-header"]), heading) if in_header else heading)
    for extra in (block("ul", "", "".join(block("li", "", prose(2, 20)) for _ in range(3))),
                  block("blockquote", "", prose(5, 40)), block("h2", "", prose(1, 6)), prose(3, 40),
                  block("table", "", block("tr", "", block("td", "", prose(1, 6)) * 2))):
        if pick.random() < 0.25:
            parts.insert(pick.randint(1, len(parts)), extra)
    for _ in range(pick.choice([0, 0, 1, 2])):
        parts.insert(pick.randint(0, len(parts)), noise("inside"))
    tag, name = pick.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"),
                             ("div", "post-body"), ("div", "entry-content"), ("div", "article-text"),
                             ("div", "post-content"), ("section", "story"), ("div", ""), ("div", ""), ("td", "")])
    main = block(tag, name, "".join(parts), 1)
    if count < 4 and pick.random() < 0.2:  # a short text beside menus and footers
        own = re.compile(r"<(p|h1|h2|ul|blockquote|table|header)(?=[\s>])")
        main = "".join(p if 'data-main="0"' in p else own.sub(r'<\1 data-main="1"', p) for p in parts if p[0] == "<")
    body = "".join([*[noise("before") for _ in range(pick.randint(0, 3))], main,
                    *[noise("after") for _ in range(pick.randint(0, 3))]])
    body = block("div", "wrapper", body) if pick.random() < 0.3 else body
    return f"<html><body>{body}</body></html>"


@functools.cache
def default_model(pages: int = 1_200, seed: int = 9) -> PageModel:
    """The model learned from labelled pages in common layouts."""
    pick = random.Random(seed)
    return train([labelled_page(pick) for _ in range(pages)])
