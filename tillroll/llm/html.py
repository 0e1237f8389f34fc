"""Main text of web pages from a tree-structured graphical model.

A page's block elements form a tree.  Each node is content or not, with weights for what
it looks like and for the states of parent and child.  Sum-product messages run from the
leaves to the root and back, for all pages of a batch at once, and leave every node with
its marginal; the text of the nodes that are probably content is the main text.
"""

from __future__ import annotations

import html
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import carried, with_text_result
from tillroll.llm.logistic import sigmoid
from tillroll.llm.text import Texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 1 << 12
#: Pages that the fit reads at most, besides the labelled layouts below.
SAMPLE_PAGES = 300

UNSEEN = ("script", "style", "template", "noscript", "title", "textarea", "select", "svg", "iframe", "object")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same group ends.
ENDS_ITSELF = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
NOT_CONTENT = frozenset("nav header footer aside form button menu dialog".split())
#: Parts of class and id names that mark what is no main text.
SIDE_NAMES = frozenset(
    "ad ads advert banner breadcrumb comment comments consent cookie footer form header menu nav newsletter notice popup promo related share sidebar social sponsor subscribe toolbar widget".split()
)

#: Page layouts labelled by hand: the words "yes" and "no" say whether a block is main text.
LAYOUTS = [
    "<body><nav><ul><li><a>no</a><li><a>no</a></ul></nav><div class=ad>no</div><article><h1>yes</h1><p>yes<p>yes</article><footer>no</footer>",
    "<body><header><h1>no</h1><p>no</p></header><main><h2>yes</h2><p>yes</p><ul><li>yes<li>yes</ul><aside><p>no</p></aside><p>yes</p></main><footer><p>no</p></footer>",
    "<body><div id=header>no</div><div class=menu><a>no</a></div><div id=content><h1>yes</h1><p>yes</p><p>yes</p><div class=share>no</div></div><div class=sidebar><p>no</p><ul><li>no</ul></div><div id=footer>no</div>",
    "<body><div class='cookie notice'><p>no</p></div><article><h1>yes</h1><p>yes</p><blockquote><p>yes</p></blockquote><table><tr><td>yes<td>yes</table></article><section class=comments><h2>no</h2><article><p>no</p></article><p>no</p></section>",
    "<body><article><header><h1>yes</h1></header><p>yes</p><form><p>no</p></form><div class=advert><p>no</p></div><p>yes</p><section id=comments><div class=comment><p>no</p></div></section></article><aside class=related><p>no</p></aside>",
    "<body><div class=banner>no</div><div class=post><h1>yes</h1><div>yes</div><pre>yes</pre><p>yes</p></div><div class=promo>no</div><div class=newsletter><form>no</form></div>",
    "<body><h1>yes</h1><p>yes</p><p>yes</p><ol><li>yes</ol><p>yes</p>",
    "<body><div>yes</div><div><p>yes</p></div>",
    "<body>yes",
    "<p>yes<p>yes",
    "yes",
]

_token = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(" + "|".join(UNSEEN) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_names = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page:
    """Block elements of one page in document order, and their stretches of text."""

    def __init__(self, source: str):
        self.parent, self.tags, self.names = [-1], ["html"], [()]
        self.text: list[tuple[int, str]] = []
        self.linked = [0]
        open_: list[tuple[str, int]] = [("html", 0)]
        pieces: list[str] = []
        in_link = 0

        def flush() -> None:
            if pieces:
                words = html.unescape("".join(pieces)).split()
                if words:
                    node = open_[-1][1]
                    self.text.append((node, " ".join(words)))
                pieces.clear()

        at = 0
        for m in _token.finditer(source):
            if m.start() > at:
                pieces.append(source[at : m.start()])
                self.linked[open_[-1][1]] += in_link and m.start() - at
            at = m.end()
            tag = m[3]
            if tag is None:
                continue
            tag = tag.lower()
            if m[2]:
                if tag == "a":
                    in_link = 0
                if tag in INLINE:
                    continue
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == tag), 0)
                if depth or tag == "p":
                    flush()
                if depth:
                    del open_[depth:]
                continue
            if tag in INLINE:
                in_link = 1 if tag == "a" else in_link
                if tag == "br":
                    pieces.append(" ")
                continue
            flush()
            in_link = 0
            if open_[-1][0] == "p" or open_[-1][0] in ENDS_ITSELF.get(tag, "").split():
                open_.pop()
                if open_[-1][0] in ENDS_ITSELF.get(tag, "").split():
                    open_.pop()
            if tag in VOID:
                continue
            found = {w for x in _names.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(x[1:]).lower()) if w}
            self.parent.append(open_[-1][1])
            self.tags.append(tag)
            self.names.append(tuple(sorted(found)))
            self.linked.append(0)
            open_.append((tag, len(self.tags) - 1))
        if at < len(source):
            pieces.append(source[at:])
        flush()

    def features(self) -> list[list[int]]:
        """Numbers of what each node looks like: tag, names, own text and share of links."""
        length = [0] * len(self.tags)
        for node, text in self.text:
            length[node] += len(text)
        out = []
        for tag, names, size, linked in zip(self.tags, self.names, length, self.linked):
            seen = [f"tag {tag}", f"empty {size == 0}", f"linked {2 * linked > size > 0}"]
            seen += [f"name {n}" for n in names] + ["side"] * bool(SIDE_NAMES.intersection(names))
            out.append([zlib.crc32(s.encode()) % FEATURES for s in seen])
        return out

    def marked(self) -> np.ndarray:
        """Content by the page's own markup: inside article or main, and in nothing that is beside it."""
        state = np.zeros(len(self.tags), np.int64)
        side = np.zeros(len(self.tags), bool)
        for node, (parent, tag, names) in enumerate(zip(self.parent, self.tags, self.names)):
            side[node] = tag in NOT_CONTENT or bool(SIDE_NAMES.intersection(names)) or (node > 0 and side[parent])
            state[node] = not side[node] and (tag in ("article", "main") or (node > 0 and state[parent] == 1))
        return state


class Forest:
    """The nodes of many pages by depth, for messages between all parents and children at once."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(p.tags) for p in pages], np.int64)
        self.offsets = np.cumsum(sizes) - sizes
        parents = [np.array(p.parent, np.int64) + o for p, o in zip(pages, self.offsets)]
        self.parent = np.concatenate(parents) if pages else np.zeros(0, np.int64)
        self.parent[self.offsets] = -1
        depth = np.zeros(len(self.parent), np.int64)
        for p, o in zip(pages, self.offsets):
            level = [0] * len(p.tags)
            for node in range(1, len(level)):
                level[node] = level[p.parent[node]] + 1
            depth[o : o + len(level)] = level
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
        rows = [f for p in pages for f in p.features()]
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.feature = np.array([x for r in rows for x in r], np.int64)

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Content probability of every node, and the joint one of every node with its parent."""
        n = len(self.parent)
        look = np.bincount(self.owner, weights[self.feature], n)
        own = np.stack([np.zeros(n), look], axis=1)
        up, below = np.zeros((n, 2)), own.copy()
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp(below[level, :1] + pair[:, 0], below[level, 1:] + pair[:, 1])
            np.add.at(below, self.parent[level], up[level])
        total = below.copy()
        joint = np.zeros((n, 2, 2))
        for level in self.levels[1:]:
            rest = total[self.parent[level]] - up[level]
            both = rest[:, :, None] + pair + below[level][:, None, :]
            joint[level] = np.exp(both - np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None])
            total[level] = below[level] + np.logaddexp(rest[:, :1] + pair[0], rest[:, 1:] + pair[1])
        return sigmoid(total[:, 1] - total[:, 0]), joint


class ContentModel:
    def __init__(self, weights: np.ndarray, pair: np.ndarray):
        self.weights, self.pair = weights, pair

    def main_texts(self, sources: list[str]) -> list[str]:
        pages = [Page(s) for s in sources]
        forest = Forest(pages)
        content, _ = forest.marginals(self.weights, self.pair)
        return ["\n".join(t for node, t in p.text if content[o + node] >= 0.5) for p, o in zip(pages, forest.offsets)]


def fit_content_model(labelled: list[tuple[Page, np.ndarray]], rounds: int = 200, rate: float = 0.1) -> ContentModel:
    """Maximum likelihood of the labels (-1: unknown, taken from the model), by Adam."""
    forest = Forest([p for p, _ in labelled])
    truth = np.concatenate([t for _, t in labelled])
    known, child = truth >= 0, forest.parent >= 0
    edge = child & known & known[forest.parent]
    wanted = np.zeros((len(truth), 2, 2))
    wanted[np.flatnonzero(edge), truth[forest.parent[edge]], truth[edge]] = 1
    theta, first, second = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, rounds + 1):
        content, joint = forest.marginals(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))
        error = np.where(known, content - truth, 0)
        slope = np.bincount(forest.feature, error[forest.owner], FEATURES)
        slope = np.append(slope, (joint - wanted)[edge].sum(axis=0).ravel()) / len(labelled) + 1e-3 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ContentModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def labelled_layouts() -> list[tuple[Page, np.ndarray]]:
    """The hand-labelled layouts; a block around labelled blocks is content if any of them is."""
    out = []
    for source in LAYOUTS:
        page = Page(source)
        state = np.full(len(page.tags), -1)
        for node, text in page.text:
            state[node] = text.startswith("yes")
        for node in range(len(state) - 1, 0, -1):
            if page.tags[node] != "body":
                state[page.parent[node]] = max(state[page.parent[node]], state[node])
        named = "article" in page.tags or "main" in page.tags
        for node in {k for k, tag in enumerate(page.tags) if tag in ("html", "body")} - {k for k, _ in page.text}:
            state[node] = 0 if named else -1
        out.append((page, state))
    return out


def fit_on_pages(pages: DataFrame, page_id: str = "page_id", source: str = "html", sample: int = SAMPLE_PAGES) -> ContentModel:
    """Fit on the labelled layouts and on a seeded sample of pages that mark their main text themselves."""
    marked = pages.filter(F.lower(F.col(source)).rlike("<(article|main)[\\s>]"))
    chosen = marked.select(page_id).orderBy(F.xxhash64(F.col(page_id), F.lit(5)), page_id).limit(sample)
    rows = sorted(pages.select(page_id, source).join(F.broadcast(chosen), page_id).collect())
    own = [(p, p.marked()) for p in (Page(r[1]) for r in rows)]
    return fit_content_model(labelled_layouts() * max(1, len(own) // 20) + own)


def with_main_text(pages: DataFrame, model: ContentModel, result: str = "main_text", source: str = "html") -> DataFrame:
    """Add ``result``: the blocks of main text, one per line, from each whole page.

    Character references are decoded and white space inside a block becomes one space.
    A null, empty or textless page gives an empty string; text without any markup is
    one block.
    """
    sent = carried(pages, model)

    def compute():
        fitted = sent()

        def values(texts: Texts) -> pa.Array:
            return pa.array(fitted.main_texts([texts.bytes(i).decode() for i in range(len(texts))]), pa.string())

        return values

    return with_text_result(pages, source, result, "string", compute)
