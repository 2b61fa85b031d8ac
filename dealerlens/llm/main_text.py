"""The main text of web pages, by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks.  A bidirectional LSTM sees
for each block the tags, classes and ids it lies in, all of its words, once by their
place in the block and once by their shares, and how much of it is links, and
labels it with the whole page as context.

Pages carry no labels, so the network learns from those that mark their parts
with elements such as ``article`` and ``nav``.  While it trains, these marks are
exchanged for the names that other pages use, or left out, and further side
blocks are put in, so that it doesn't depend on the marks of one site.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 200
TRAINING_STEPS = 500
HIDDEN = 16
PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 128, 32, 6
INPUTS = PATH_SIZE + 2 * WORD_SIZE + SHAPE_SIZE

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that do not interrupt a line of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_ITSELF = frozenset("p li dt dd tr td th option".split())

# Names that pages give to their main part and to what surrounds it.
_MAIN = "article main content post body story entry text page blog single field markdown prose column".split()
_AROUND = "wrapper container page row inner layout site app root outer grid center wrap".split()
_SIDE = ["nav", "header", "footer", "aside", "form", "div ad", "div advertisement", "div ads banner", "div advert", "div sponsored", "div sidebar", "div widget", "div menu",
         "ul navbar", "div breadcrumb", "div header", "div site header top", "div footer", "div copyright", "div cookie notice", "div cookie consent",
         "div notice alert", "div popup modal", "div newsletter subscribe", "form search", "form login", "section comments", "div comment list",
         "div comment reply", "ol commentlist", "div disqus thread", "div related posts", "div share social", "div promo", "div recommended", "div tags", "button"]
_SIDE_MARKS = frozenset("nav header footer aside form ad ads advert sidebar menu comments comment cookie notice newsletter related promo".split())


@dataclass(frozen=True)
class Block:
    """A run of text, the names on the way to it, and how many of its characters are links."""

    path: tuple[str, ...]
    text: str
    linked: int


@lru_cache(maxsize=50_000)
def _element(tag: str, attributes: str) -> str:
    names = [next(x for x in found if x is not None) if any(found) else "" for found in (m.groups() for m in _NAMES.finditer(attributes))]
    return " ".join([tag, *re.findall(r"[a-z]+", " ".join(names).lower())])


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append(Block(tuple(name for tag, name in stack if tag not in _INLINE), text, linked))
            parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID:
            if tag in _CLOSED_BY_ITSELF:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                    if stack[depth][0] in ("ul", "ol", "table", "div", "section", "article"):
                        break
            stack.append((tag, _element(tag, token[4])))
    if at < len(page):
        parts.append(page[at:])
    close()
    return blocks


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, dtype=np.float32)
    for element in path:
        for name in element.split():
            out[zlib.crc32(name.encode()) % PATH_SIZE] = 1
    return out


@lru_cache(maxsize=100_000)
def _word_place(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_SIZE


def _inputs(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    for row, block in zip(out, blocks, strict=True):
        row[:PATH_SIZE] = _path_vector(block.path)
        text = block.text
        places = [_word_place(w) for w in text.lower().split()]
        # Words weigh more the nearer they are to either end of the block.
        near = 1 / np.arange(1, len(places) + 1)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(places, 0.4 * (near + near[::-1]), minlength=WORD_SIZE)
        row[PATH_SIZE + WORD_SIZE:-SHAPE_SIZE] = np.bincount(places, minlength=WORD_SIZE) / len(places)
        size = len(text)
        row[-SHAPE_SIZE:] = (size / (size + 500), np.log1p(size) / 8, min(1.0, block.linked / size), text[-1] in ".!?…", text.count(",") > 0, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(x: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The states of one direction over (steps, pages, inputs)."""
    steps, pages, _ = x.shape
    h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
    ready = x @ weights[:INPUTS]
    out = np.empty((steps, pages, HIDDEN), dtype=np.float32)
    for t in range(steps):
        z = ready[t] + h @ weights[INPUTS:]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, c = (h, c), f * c + i * g
        s = np.tanh(c)
        h = o * s
        out[t] = h
        if keep is not None:
            keep.append((before, i, f, o, g, s))
    return out


def _backward(x: np.ndarray, weights: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
    """The gradient of the weights of one direction."""
    out = np.zeros_like(weights)
    dh = dc = np.zeros_like(slope[0])
    for t in range(len(x) - 1, -1, -1):
        (h, c), i, f, o, g, s = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - s * s)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * s * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        out[:INPUTS] += x[t].T @ dz
        out[INPUTS:] += h.T @ dz
        dh, dc = dz @ weights[INPUTS:].T, dc * f
    return out


@dataclass
class Labeller:
    """Weights of both directions and of the label."""

    ahead: np.ndarray
    back: np.ndarray
    label: np.ndarray

    @classmethod
    def fit(cls, pages: list[list[Block]], seed: int = 7) -> Labeller:
        """Train on pages that mark their parts, under changing names."""
        rng = np.random.default_rng(seed)
        shapes = [(INPUTS + HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
        weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, TRAINING_STEPS + 1) if pages else ():
            drawn = [_vary(pages[k], rng) for k in rng.integers(0, len(pages), 24)]
            x, mask = _pad([_inputs(b) for b, _ in drawn])
            y = np.zeros(mask.shape, dtype=np.float32)
            for k, (_, labels) in enumerate(drawn):
                y[:len(labels), k] = labels
            kept: tuple[list, list] = ([], [])
            turn = _turn(mask)
            turned = np.take_along_axis(x, turn, axis=0)
            back = np.take_along_axis(_forward(turned, weights[1], kept[1]), turn, axis=0)
            states = np.concatenate([_forward(x, weights[0], kept[0]), back], axis=2)
            slope = (_sigmoid(states @ weights[2][:-1] + weights[2][-1]) - y) * mask / mask.sum()
            down = slope[:, :, None] * weights[2][:-1]
            grads = [_backward(x, weights[0], kept[0], down[:, :, :HIDDEN]), _backward(turned, weights[1], kept[1], np.take_along_axis(down[:, :, HIDDEN:], turn, axis=0)),
                     np.append(np.einsum("tp,tph->h", slope, states), slope.sum())]
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= (0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return cls(*weights)

    def label_pages(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        start = 0
        while start < len(order):
            # Pages of similar length together, and few at once where they are long.
            stop = start + 1
            while stop < len(order) and stop - start < 256 and (stop - start + 1) * len(pages[order[stop]]) <= 20_000:
                stop += 1
            group = order[start:stop]
            start = stop
            x, mask = _pad([_inputs(pages[k]) for k in group])
            if len(x):
                turn = _turn(mask)
                back = np.take_along_axis(_forward(np.take_along_axis(x, turn, axis=0), self.back), turn, axis=0)
                main = np.concatenate([_forward(x, self.ahead), back], axis=2) @ self.label[:-1] + self.label[-1] > 0
                for k, page in enumerate(group):
                    out[page] = main[:len(pages[page]), k]
        return out


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages), default=0)
    x = np.zeros((steps, len(pages), INPUTS), dtype=np.float32)
    mask = np.zeros((steps, len(pages)), dtype=np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def _turn(mask: np.ndarray) -> np.ndarray:
    """Places that read each page backwards and leave its padding at the end."""
    steps, lengths = np.arange(len(mask))[:, None], mask.sum(axis=0).astype(int)
    return np.where(steps < lengths, lengths - 1 - steps, steps)[:, :, None]


def _is_main(path: tuple[str, ...]) -> bool:
    names = [name for element in path for name in element.split()]
    return any(n in ("article", "main") for n in names) and not any(n in _SIDE_MARKS for n in names)


def _vary(page: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page under other names and with more side blocks, and its labels."""
    bare = rng.random() < 0.1
    named = " ".join(rng.choice(_MAIN, rng.integers(1, 4)))
    main = ["article", "main", f"div {named}", f"div {named}", f"section {named}", f"td {named}"][rng.integers(6)]
    around = tuple("div " + " ".join(rng.choice(_AROUND, rng.integers(1, 3))) for _ in range(rng.integers(0, 3)))
    outside = ("html", "body", *around)
    others: dict[str, str] = {}
    side_texts = [b.text for b in page if not _is_main(b.path)] or ["-"]
    blocks: list[Block] = []
    labels: list[bool] = []

    def side(text: str, inside: tuple[str, ...]) -> None:
        name = _SIDE[rng.integers(len(_SIDE))]
        for _ in range(rng.integers(1, 5)):
            text = text if rng.random() < 0.5 else page[rng.integers(len(page))].text
            blocks.append(Block((*inside, name, ["p", "li", "div", "span"][rng.integers(4)]), text, int(rng.random() < 0.3) * len(text)))
            labels.append(False)

    start = rng.integers(0, max(1, len(page) - 60))
    for block in page[start:start + 60]:
        is_main = _is_main(block.path)
        if rng.random() < 0.08:
            side(side_texts[rng.integers(len(side_texts))], (*outside, main) if is_main and rng.random() < 0.5 else outside)
        last = block.path[-1] if block.path else "div"
        if is_main:
            inner = last if last != "article" and rng.random() < 0.7 else ["p", "p", "li", "h2", "h3", "blockquote", "pre", "td", "div"][rng.integers(9)]
            path = (*outside, *(() if bare else (main,)), inner)
        else:
            key = next((e for e in block.path if _SIDE_MARKS & set(e.split())), "")
            name = others.setdefault(key, key if key and rng.random() < 0.3 else _SIDE[rng.integers(len(_SIDE))])
            path = (*outside[:2 + rng.integers(len(around) + 1)], name, last if last != key else "div")
        blocks.append(Block(path, block.text, block.linked))
        labels.append(is_main)
    if rng.random() < 0.6:
        side(side_texts[rng.integers(len(side_texts))], outside)
    return blocks, labels


def _extract(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                pages = [read_blocks(x or "") for x in batch.column(2).to_pylist()]
                texts = [" ".join(b.text for b, main in zip(page, labels, strict=True) if main)
                         for page, labels in zip(pages, model.value.label_pages(pages), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``,
    ``url``, ``text`` and ``n_chars`` (its code points).  Menus, headers,
    footers, sidebars, notices, adverts, forms and comments are left out.  The
    network learns from 200 pages at most that mark their article.

    A page that is null or empty, or has no main text, gets an empty text.
    Repeated rows are treated alike; other columns are ignored.
    """
    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    sample = (slim.where(F.lower("html").rlike("<(article|main)[ >]")).orderBy(F.xxhash64("page_id"), "page_id", "html").limit(TRAINING_PAGES).select("html").collect())
    model = pages.sparkSession.sparkContext.broadcast(Labeller.fit([b for b in (read_blocks(r[0]) for r in sample) if b]))
    return slim.mapInArrow(_extract(model), "page_id long, url string, text string, n_chars long")
