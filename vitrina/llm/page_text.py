"""The main text of web pages, picked block by block with a conditional random field.

A page is cut into blocks: runs of text that no block-level tag interrupts. Each
block is described by the tags, classes, ids and roles of the elements around it
and by the form of its text (length, share in links, punctuation). A two-state
field trained on labelled pages gives every block a weight and every step from
one block to the next another; the most probable states of the whole page decide
which blocks belong to the article. Names in the markup and the text's form are
all that it reads, so that it works in any language.

Pages that are null or hold no article give an empty text. Every row stays, also
repeated ones; an existing column of the result's name is replaced."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.chains import Layout, fit, likeliest
from vitrina.llm.common import read_table, with_text_columns
from vitrina.llm.page_layouts import labelled_pages

#: Labelled pages that the field is fitted on at most.
SAMPLE_PAGES = 3_000

# Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript iframe svg math title object audio video canvas".split())
# Elements within a line of text; all other ones end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TELLING = frozenset("article aside footer form header main nav".split())
# What an opening tag ends, if it is open within the same container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table select body".split())

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """(text before it, tag name with a slash if it closes, attributes) for every tag."""
    at = text_from = 0
    parts: list[str] = []
    while True:
        at = page.find("<", at)
        if at < 0:
            break
        follows = page[at + 1:at + 2]
        if follows in ("!", "?"):
            end = page.find("-->", at + 2) + 2 if page.startswith("<!--", at) else page.find(">", at)
            parts.append(page[text_from:at])
            if end < 2:
                yield "".join(parts), "", ""
                return
            at = text_from = end + 1
            continue
        if not (follows == "/" or follows.isalpha()):
            at += 1
            continue
        tag = _TAG.match(page, at)
        if tag is None:
            end = page.find(">", at)
            if end < 0:  # cut off within a tag
                parts.append(page[text_from:at])
                yield "".join(parts), "", ""
                return
            name, rest, after = page[at + 1:end].split(None, 1)[0].strip("/") if page[at + 1:end].strip() else "", "", end + 1
        else:
            name, rest, after = tag[1], tag[2], tag.end()
        name = name.lower()
        parts.append(page[text_from:at])
        if name in HIDDEN and follows != "/":
            if not rest.endswith("/") or name in ("script", "style", "title"):
                closing = re.compile(f"</{name}[^>]*>", re.I).search(page, after)
                after = closing.end() if closing else len(page)
        elif name not in HIDDEN and name:
            yield "".join(parts), ("/" if follows == "/" else "") + name, rest
            parts = []
        at = text_from = after
    parts.append(page[text_from:])
    yield "".join(parts), "", ""


def names_in(attributes: str) -> frozenset[str]:
    """Words of an element's class, id, role and itemprop."""
    found = [w for m in _NAMES.findall(attributes) for w in _WORD.findall("".join(m))]
    return frozenset("." + w.lower() for w in found if len(w) > 1)


def blocks(page: str) -> list[tuple[str, int, tuple]]:
    """Text, characters of it within links, and surrounding elements of every block."""
    out: list[tuple[str, int, tuple]] = []
    stack: list[tuple[str, frozenset[str]]] = []
    context: tuple = ()
    parts: list[str] = []
    linked, links = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append((text, linked, context))
        parts.clear()
        linked = 0

    for text, tag, attributes in _pieces(page):
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text)
        name = tag.lstrip("/")
        if name == "a":
            links = int(tag[0] != "/")
            continue
        if name in INLINE:
            continue
        end_block()
        if not name or name in VOID:
            links = links if name else 0
            continue
        if tag[0] == "/":
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is None:
                continue
            del stack[at:]
        else:
            if stack and stack[-1][0] == "p":
                stack.pop()
            ended = ENDED_BY.get(name)
            if ended:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ended:
                        del stack[i:]
                        break
                    if stack[i][0] in CONTAINERS:
                        break
            stack.append((name, names_in(attributes) if "=" in attributes else frozenset()))
        context = tuple(stack)
    return out


def around(context: tuple, has_article: bool) -> list[str]:
    """Features of a block's place in the page."""
    tags = {name for name, _ in context}
    found = {f"<{t}" for t in tags} | {w for _, words in context for w in words}
    if context:
        found.add(f"own <{context[-1][0]}")
    # The innermost element that says what it is.
    near = next(((name, words) for name, words in reversed(context) if words or name in TELLING), None)
    if near:
        found |= {f"near <{near[0]}", *("near " + w for w in near[1])}
    if has_article:
        found.add("in the article" if tags & {"article", "main"} else "beside the article")
    return sorted(found)


def form(text: str, linked: int) -> tuple:
    """The text's length, share of links and punctuation, in a few steps each."""
    words = text.count(" ") + 1
    return (min(words.bit_length(), 6), min(3, 4 * linked // max(len(text), 1)), text[-1] in ".!?:;…。！？\"'”»)",
            min(2, text.count(",") + text.count("，")), "©" in text)


def form_features(key: tuple) -> list[str]:
    words, links, ended, commas, mark = key
    return [*(f"words over {2 ** i - 1}" for i in range(1, words)), f"links {links}", f"ended {ended}", f"commas {commas}", f"mark {mark}",
            f"words {words} links {links} ended {ended}"]


class Blocks:
    """The blocks of many pages, their kinds and the features of each kind."""

    def __init__(self, pages: list[str]) -> None:
        cut = [blocks(p) for p in pages]
        self.texts = [b[0] for page in cut for b in page]
        self.layout = Layout(np.fromiter(map(len, cut), np.int64, len(cut)))
        self.kinds: dict[tuple, int] = {}
        kinds = []
        for page in cut:
            article = any(name in ("article", "main") for _, _, context in page for name, _ in context)
            for text, linked, context in page:
                kinds.append(self.kinds.setdefault((context, article, form(text, linked)), len(self.kinds)))
        self.items = np.array(kinds, np.int64)

    def features(self) -> Iterator[list[str]]:
        for context, article, shape in self.kinds:
            yield around(context, article) + form_features(shape)


@dataclass(frozen=True)
class Extractor:
    """Weights of features and transitions."""

    weights: dict[str, float]
    bias: float
    change: np.ndarray

    def main_texts(self, pages: list[str]) -> list[str]:
        found = Blocks(pages)
        scores = np.array([sum(self.weights.get(f, 0.0) for f in kind) for kind in found.features()] or [0.0]) + self.bias
        chosen = likeliest(found.layout, scores[found.items] if len(found.items) else np.zeros(0), self.change)
        starts = found.layout.starts
        return [" ".join(found.texts[i] for i in range(a, b) if chosen[i]) for a, b in zip(starts, starts[1:])]


def label_blocks(texts: list[str], main: str) -> list[int]:
    """Which blocks make up a known main text, taken in order."""
    main, at, out = " ".join(main.split()), 0, []
    for text in texts:
        here = main.startswith(text, at) and main[at + len(text):at + len(text) + 1] in ("", " ")
        out.append(int(here))
        at += (len(text) + 1) * here
    return out


def train(pages: list[str], main_texts: list[str], steps: int = 250) -> Extractor:
    """Fit the field on pages whose main texts are known."""
    found = Blocks(pages)
    starts = found.layout.starts
    states = np.array([s for a, b, main in zip(starts, starts[1:], main_texts) for s in label_blocks(found.texts[a:b], main)], float)
    numbers: dict[str, int] = {}
    pairs = [(kind, numbers.setdefault(f, len(numbers))) for kind, features in enumerate(found.features()) for f in features]
    if not pairs:
        return Extractor({}, 0.0, np.zeros((2, 2)))
    rows, flat = np.array(pairs).T
    weights, bias, change = fit(found.layout, found.items, rows, flat, len(numbers), states, steps, rate=0.1, penalty=0.03)
    return Extractor(dict(zip(numbers, weights.tolist())), bias, change)


def fit_extractor(pages: DataFrame, html_col: str = "html", main_col: str = "text") -> Extractor:
    """Fit on a bounded sample of labelled pages, chosen by a hash of the page."""
    known = pages.select(F.col(html_col).alias("page"), F.col(main_col).alias("main")).where("page IS NOT NULL AND main IS NOT NULL")
    sample = known.orderBy(F.xxhash64("page"), "main").limit(SAMPLE_PAGES).collect()
    return train([r["page"] for r in sample], [r["main"] for r in sample])


def extract_main_text(pages: DataFrame, extractor: Extractor | None = None, html_col: str = "html",
                      main_col: str = "main_text") -> DataFrame:
    """Append each page's main text. Without an extractor, one is trained on the
    layouts that come with the library."""
    shared = pages.sparkSession.sparkContext.broadcast(extractor or train(*labelled_pages()))

    def start():
        return lambda texts: [pa.array(shared.value.main_texts(texts), pa.string())]

    return with_text_columns(pages, html_col, T.StructType([T.StructField(main_col, T.StringType())]), start)


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
