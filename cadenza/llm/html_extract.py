"""Main text of web pages, found by a linear-chain conditional random field.

A page's leaf blocks are its runs of text within one block element.  Each block is
described by the tags it lies in, the words of their class and id attributes, and its text.
The model scores every block as main text or not, and every step from one block to the next,
and Viterbi decoding picks the best labelling of the whole page.  It is trained on pages whose
main text is known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages the model is trained on at most.
TRAIN_PAGES = 2_000
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown.  They are part of the line they stand in, as formulas are.
_HIDDEN = set("script style template noscript textarea select datalist title svg iframe object canvas audio video annotation annotation-xml".split())
_IN_LINE = _INLINE | _HIDDEN | {"math"}
#: Elements with tags of their own, which may close themselves.
_FOREIGN = {"svg", "math"}
#: Elements that a start tag of the same group closes when it is left open.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = set("ul ol dl table div section article main aside nav header footer form body".split())
#: Elements that end a drawing or formula left open before them.
_BREAKS_OUT = set("blockquote dd div dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre table ul".split())


@dataclass
class Block:
    """A leaf block: its text, the elements it lies in, and how many of its characters are links."""

    text: str
    path: tuple[str, ...]
    attributes: frozenset[str]
    link_chars: int


@dataclass
class _Open:
    tag: str
    attributes: frozenset[str] = field(default_factory=frozenset)


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.parts: list[str] = []
        self.link_chars = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            outer = [e for e in self.open if e.tag not in _IN_LINE]
            attributes = frozenset().union(*(e.attributes for e in self.open))
            self.blocks.append(Block(text, tuple(e.tag for e in outer), attributes, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawing = next((i for i, e in enumerate(self.open) if e.tag in _FOREIGN), None)
        if drawing is not None and tag in _BREAKS_OUT and all(e.tag != "foreignobject" for e in self.open):
            del self.open[drawing:]
        within = any(e.tag in _HIDDEN or e.tag in _FOREIGN for e in self.open)
        if tag == "br" and not within:
            self.parts.append(" ")
        if tag not in _IN_LINE and tag != "br" and not within:
            self.flush()
            scope = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag in _SCOPES), -1)
            closed = next((i for i in range(scope + 1, len(self.open)) if self.open[i].tag in self.closes(tag)), None)
            if closed is not None:
                del self.open[closed:]
        if tag not in _VOID:
            words = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.open.append(_Open(tag, frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower()))))

    @staticmethod
    def closes(tag: str) -> set[str]:
        """What a block element closes: an open paragraph at least."""
        return _CLOSES.get(tag, set()) | {"p"}

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _FOREIGN and all(e.tag not in _FOREIGN for e in self.open):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
        if at is None:
            return
        within = any(e.tag in _HIDDEN or e.tag in _FOREIGN for e in self.open[:at])
        if tag not in _IN_LINE and not within:
            self.flush()
        if tag not in _INLINE or within or all(e.tag in _IN_LINE for e in self.open[at:]):
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if any(e.tag in _HIDDEN for e in self.open):
            return
        self.parts.append(data)
        if any(e.tag == "a" for e in self.open):
            self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat every ``<![...`` as a comment up to the next ``>`` or the end, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)


def leaf_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, without hidden elements and markup; none for null or empty html."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """Names of the binary features of each block."""
    rows = []
    for i, block in enumerate(blocks):
        size, text = len(block.text), block.text
        row = [f"tag={block.path[-1] if block.path else ''}", f"length={min(int(np.log2(size)), 9)}"]
        row += [f"in={tag}" for tag in set(block.path)]
        row += [f"attribute={word}" for word in block.attributes]
        row += [f"links={int(4 * block.link_chars / size)}", f"words={min(text.count(' '), 8)}"]
        row += ["sentence"] if text[-1] in ".!?…:\"”" else []
        row += ["copyright"] if "©" in text else []
        row += ["first"] if i == 0 else []
        row += ["last"] if i == len(blocks) - 1 else []
        rows.append(row)
    return rows


@dataclass(frozen=True)
class PageModel:
    """``weights[name]`` are a feature's scores for (other, main); ``steps[a, b]`` scores label b after label a."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def labels(self, blocks: list[Block]) -> list[int]:
        """The best labelling by Viterbi decoding: 1 for main text."""
        none = np.zeros(2)
        best, back = np.zeros(2), []
        for i, row in enumerate(features(blocks)):
            reach = best[:, None] + (self.steps if i else 0.0)
            back.append(reach.argmax(0))
            best = reach.max(0) + sum((self.weights.get(name, none) for name in row), none)
        path = [int(best.argmax())]
        for pointers in reversed(back[1:]):
            path.append(int(pointers[path[-1]]))
        return path[::-1][: len(blocks)]

    def main_text(self, html: str | None) -> str:
        """Main blocks in page order, one per line."""
        blocks = leaf_blocks(html)
        return "\n".join(b.text for b, label in zip(blocks, self.labels(blocks)) if label)


def fit_pages(pages: list[tuple[str, str]], rounds: int = 100, rate: float = 0.3, decay: float = 1e-3) -> PageModel:
    """Train on (html, main text) pairs; a block is main when its text is a line of the main text.

    Maximizes the likelihood of all pages' labellings by AdaGrad steps.  Pages are padded to
    one length, so the forward and backward passes run over all of them at once.
    """
    parsed = [(blocks, set(text.split("\n"))) for html, text in pages if (blocks := leaf_blocks(html))]
    names: dict[str, int] = {}
    length = max((len(b) for b, _ in parsed), default=0)
    truth, cell, feature = np.full((len(parsed), length), -1), [], []
    for p, (blocks, lines) in enumerate(parsed):
        truth[p, : len(blocks)] = [b.text in lines for b in blocks]
        for t, row in enumerate(features(blocks)):
            cell += [p * length + t] * len(row)
            feature += [names.setdefault(name, len(names)) for name in row]
    cell, feature = np.array(cell, int), np.array(feature, int)
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    real = truth >= 0
    gold = np.stack([truth == 0, truth == 1], 2).astype(float)
    seen_w, seen_s = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    log_sum = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for _ in range(rounds if parsed else 0):
        score = np.stack([np.bincount(cell, weights[feature, k], truth.size) for k in (0, 1)], 1).reshape(*truth.shape, 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            step = log_sum(ahead[:, t - 1, :, None] + steps, 1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = log_sum(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - total) * real[:, :, None]
        pair = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[..., None]
        pair = np.where(real[:, 1:, None, None], np.exp(np.minimum(pair, 0)), 0.0)
        off = ((gold - chance) / len(parsed)).reshape(-1, 2)
        slope = np.stack([np.bincount(feature, off[cell, k], len(names)) for k in (0, 1)], 1) - decay * weights
        slope_s = (np.einsum("pta,ptb->ab", gold[:, :-1], gold[:, 1:]) - pair.sum((0, 1))) / len(parsed) - decay * steps
        seen_w += slope**2
        seen_s += slope_s**2
        weights += rate * slope / np.sqrt(seen_w)
        steps += rate * slope_s / np.sqrt(seen_s)
    return PageModel({name: weights[i] for name, i in names.items()}, steps)


def fit(labelled: DataFrame) -> PageModel:
    """Train on a table (html, main_text) of labelled pages, at most ``TRAIN_PAGES`` of them."""
    known = labelled.select("html", "main_text").where("html IS NOT NULL AND main_text IS NOT NULL")
    rows = known.orderBy(F.xxhash64("html", "main_text")).limit(TRAIN_PAGES).collect()
    return fit_pages([tuple(row) for row in rows])


def with_main_text(pages: DataFrame, model: PageModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with a column for the main text: empty where html is null, empty or has none."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(shared.value.main_text)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit(""))))


def main_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, by a model trained on the labelled ones."""
    found = with_main_text(pages.select("page_id", "url", "html"), fit(labelled))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
