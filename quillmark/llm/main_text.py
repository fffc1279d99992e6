"""The main text of web pages as their maximum-scoring region.

A page is read once, as a sequence of tags and words. Words score by where they
stand, tags count against the region, and one linear scan finds the contiguous
region with the highest sum. Elements are judged by their tag and by the words in
their class, id and role names: one whose names sum to less than NOISE counts
against the region and is left out even in the middle of it. All weights come
from pages that mark their own article. Well-known names start with a weight as
if they had been seen already, since few sites have them all.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.labels import bounded_sample

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_STOP = re.compile(r"[>\"']")
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
#: Elements whose content is not markup, or is never shown.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_HIDDEN = _RAW | {"head", "svg", "canvas", "object", "select"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same kind, or for "p" any block, closes.
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote", "aside", "nav", "form", "footer", "header"}

#: An element whose names sum to less is left out.
NOISE = -1.0
#: Names that web pages commonly give to what is not the article, to its frame, and to the article; tags in angle brackets.
_APART = """<nav> <aside> <form> <button> <dialog> <menu> <footer> ad ads advert adverts advertisement advertising sponsor sponsored promo cookie
    cookies consent gdpr popup modal overlay comment comments replies disqus respond sidebar complementary menu nav navbar navigation breadcrumb
    breadcrumbs related recommended share sharing social subscribe newsletter signup login search pagination pager copyright contentinfo skip"""
_FRAME = "<header> header footer banner masthead notice notices alert announcement legal"
_ARTICLE = "<article> <main> article post entry story content main"
#: Words and weights seen before any page: (words inside an article, words outside).
_SEEN = {n: seen for names, seen in ((_APART, (1, 150)), (_FRAME, (25, 150)), (_ARTICLE, (150, 20))) for n in names.split()}
_UNSEEN = (150, 150)
#: Parts of names that say how a block looks, not what it holds.
_PLAIN = set("site page box slot block bar area wrapper wrap container inner outer section unit list item link links widget top bottom left right".split())


def name_weight(inside: float, outside: float, name: str) -> float:
    """The weight of a name with so many words inside and outside of marked articles, from -5 to 5."""
    before = _SEEN.get(name, _UNSEEN)
    return float(np.clip(np.log((inside + before[0]) / (outside + before[1])), -5, 5))


def element_names(tag: str, attributes: str, in_article: bool) -> list[list[str]]:
    """What an element is called: its tag, and the parts of each of its class, id and role names."""
    names = [] if tag == "header" and in_article else [[f"<{tag}>"]]
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if key.lower() == "hidden" or (key.lower() == "aria-hidden" and value == "true"):
            names.append(["<script>"])
        elif key.lower() in ("class", "id", "role"):
            for name in value.split():
                parts = [p.lower() for p in _NAME.findall(name)]
                if not {"has", "with", "no", "without"} & set(parts):  # as in "with-sidebar"
                    names.append([p for p in parts if p not in _PLAIN])
    return [parts for parts in names if parts]


class _Open(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str
    place: str  # the innermost block element
    link: bool
    noise: bool
    article: bool
    container: int  # how deep the innermost container is
    names: tuple  # of this element and all around it


def read_page(page: str, weights: dict[str, float] | None = None, keep_names: bool = False) -> Iterator[tuple[str, str, _Open]]:
    """Yield (kind, value, element) for the tags and texts of a page, in time linear in its length.

    ``kind`` is "tag", "break" (a tag that ends a block) or "text". ``weights``
    are those of names. Quotes count in tags until one is left open to the end of the page.
    """
    weights, known = weights or {}, {}
    stack, open_at, at, quotes = [_Open("", "", False, False, False, 0, ())], {}, 0, True

    def score(tag: str, attributes: str, in_article: bool) -> tuple[float, tuple]:
        key = tag, attributes, in_article
        if key not in known:
            names = element_names(*key)
            total = sum(sum(weights.get(p, name_weight(0, 0, p)) for p in parts) / len(parts) for parts in names)
            known[key] = (-5.0 if tag in _HIDDEN or ["<script>"] in names else total), tuple(p for parts in names for p in parts)
        return known[key]

    def cut(depth: int) -> None:
        while len(stack) > depth:
            open_at[stack.pop().tag].pop()

    while at < len(page):
        start = page.find("<", at)
        if start < 0 or page.find(">", start) < 0:  # only text is left
            yield "text", page[at:], stack[-1]
            return
        found = _TAG.match(page, start)
        if not found and page[start + 1:start + 2] not in ("!", "?", "/"):
            yield "text", page[at:start + 1], stack[-1]
            at = start + 1
            continue
        if start > at:
            yield "text", page[at:start], stack[-1]
        if not found:
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + 2)
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        end = found.end()
        while quotes and (stop := _STOP.search(page, end)) and stop[0] != ">":
            end = page.find(stop[0], stop.end()) + 1
            quotes = end > 0
        if quotes and not stop:
            quotes = False
        end = page.find(">", end if quotes else found.end())
        at, tag, before = end + 1, found[2].lower(), stack[-1]
        if found[1]:
            if open_at.get(tag):
                cut(open_at[tag][-1])
            yield "tag" if tag in _INLINE else "break", tag, before
            continue
        attributes = page[found.end():end]
        if tag in _RAW:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = close.start() if close else len(page)
        closes = {tag} & _CLOSES_ITSELF or (set() if tag in _INLINE or tag in _VOID else {"p"})
        if tag in _CLOSES_ITSELF:
            closes.add("p")
        depths = [open_at[t][-1] for t in closes if open_at.get(t) and open_at[t][-1] > stack[-1].container]
        if depths:
            cut(min(depths))
        if tag not in _VOID and not attributes.endswith("/"):
            around = stack[-1]
            article = around.article or tag in ("article", "main")
            total, names = score(tag, attributes, article)
            inline = tag in _INLINE
            open_at.setdefault(tag, []).append(len(stack))
            stack.append(_Open(tag, around.place if inline else tag, tag == "a" or (around.link and inline), around.noise or (total < NOISE and tag not in ("html", "body")), article,
                               len(stack) if tag in _CONTAINERS else around.container, tuple({*around.names, *names}) if keep_names else ()))
        yield "tag" if tag in _INLINE else "break", tag, stack[-1]


def _place(element: _Open) -> str:
    return element.place + ("/a" if element.link else "")


@dataclass(frozen=True)
class RegionWeights:
    """What a word in each place and a tag of each kind add to a region, and what names say of an element."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)
    names: dict[str, float] = field(default_factory=dict)


def fit_region_weights(pages: DataFrame, sample: int = 2000) -> RegionWeights:
    """Learn the weights from at most ``sample`` pages that mark their article
    with an article or main element (chosen by a hash of page_id). Without any,
    every word counts 1, every tag -0.1, and names what they start with."""
    marked = pages.where("page_id is not null").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    chosen = bounded_sample(marked.select("page_id").distinct(), "page_id", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for kind, value, element in read_page(page, keep_names=True):
                    words = len(value.split()) if kind == "text" else 0
                    if words and element.tag not in _HIDDEN:
                        for name in element.names:
                            seen["name", name, element.article] += words
                    if element.noise:  # counts against a region in any case
                        continue
                    if words:
                        seen["word", _place(element), element.article] += words
                    elif kind != "text":
                        seen["tag", value, element.article] += 1
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.string(), pa.bool_()))] + [pa.array([seen[k] for k in keys], pa.int64())], ["kind", "name", "inside", "n"])

    rows = (marked.join(F.broadcast(chosen), "page_id").select("html").mapInArrow(count, "kind string, name string, inside boolean, n long")
            .groupBy("kind", "name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).toPandas())
    outside = rows["n"] - rows["inside"]
    weight = np.where(rows["kind"] == "word", np.clip(np.log((rows["inside"] + 2) / (outside + 1)), -2, 3), -np.clip(np.log1p((outside + 1) / (rows["inside"] + 1)), 0.1, 2))
    names = {n: name_weight(i, o, n) for k, n, i, o in zip(rows["kind"], rows["name"], rows["inside"], outside, strict=True) if k == "name"}
    return RegionWeights(*({n: float(w) for k, n, w in zip(rows["kind"], rows["name"], weight, strict=True) if k == kind} for kind in ("word", "tag")), names)


def main_text(page: str | None, weights: RegionWeights) -> str:
    """The text of the best region: references decoded, white space as single
    spaces, blocks joined by a space; empty if no words score above zero."""
    total, best, start, region = 0.0, 0.0, 0, (0, 0)
    parts: list[str] = []
    for kind, value, element in read_page(page or "", weights.names):
        if kind == "text":
            words = len(value.split())
            score = words * (-0.2 if element.noise else weights.words.get(_place(element), 1.0))
            parts.append("" if element.noise else html.unescape(value))
        else:
            score = weights.tags.get(value, -0.1)
            parts.append(" " if kind == "break" else "")
        if total <= 0:
            total, start = 0.0, len(parts) - 1
        total += score
        if total > best:
            best, region = total, (start, len(parts))
    return " ".join("".join(parts[slice(*region)]).split())


def extract_main_text(pages: DataFrame, weights: RegionWeights) -> DataFrame:
    """``pages`` without html, with text and n_chars (both replaced if they exist). A null page gives an empty text."""
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), weights) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema), "text string, n_chars long"])
    return pages.select(*kept, "html").mapInArrow(extract, schema)
