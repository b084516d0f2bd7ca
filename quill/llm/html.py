"""Main text of web pages, told from the template that a host's pages share.

Each page is read as a stream of tags and texts.  A text is judged by the elements
around it, and by whether it recurs in the same place on most of the host's
pages; every page gives the texts that belong to its article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .urls import host_and_path

_MARK = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)|/)")
_OPEN_QUOTE = re.compile(r"=\s*([\"'])")
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# Elements whose content isn't text of the page.
RAW = {
    tag: re.compile(rf"</{tag}\b", re.IGNORECASE)
    for tag in "script style noscript template textarea title svg iframe".split()
}
# Elements that the structure of a page is made of.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol li dl table tr figure "
    "fieldset menu dialog button select label details".split()
)
# Elements that end a line of text but don't structure the page.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dt dd hr address center caption figcaption tbody thead summary".split())

# Elements, and words in class, id or role names, that mark what isn't the article.
ASIDE_TAGS = frozenset("head nav footer aside form button select menu dialog fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar aside footer masthead toolbar comment comments commentlist "
    "respond reply replies disqus cookie cookies consent gdpr notice notices notification alert popup modal "
    "newsletter subscribe subscription signup login share sharing social related recommended recommendations "
    "widget pagination pager search skip legal copyright disclaimer complementary contentinfo".split()
)
# Words of layout that can stand on the element around the article itself.
LAYOUT_NAMES = frozenset("nav navbar menu sidebar aside footer banner widget".split())
MAIN_NAMES = frozenset("main articlebody".split())

# Outer elements that name the place of a text.  Texts further in share the place of
# the last one; whether they belong to a menu or the like is known at any depth.
DEPTH = 64


def _signature(tag: str, attributes: str) -> str:
    """The tag and the words of its names, digits left out."""
    names = set()
    if "=" in attributes:
        for found in _NAMES.findall(attributes):
            for name in "".join(found).split():
                names |= {w.lower() for w in _NAME_PARTS.findall(name) if not w.isdigit()}
                names.add(re.sub(r"\W|\d", "", name).lower())
    return ".".join([tag, *sorted(quote(n) for n in names if n)])


def tokens(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Texts and tags in order: text, or else tag, whether it closes, attributes.

    Comments and the content of scripts, styles and the like are left out, as is
    a tag that the page's end cuts off.  Time is linear in the page's length.
    """
    at = 0
    while mark := _MARK.search(page, at):
        if mark.start() > at:
            yield page[at : mark.start()], "", False, ""
        if mark[0] == "<!--":
            end = page.find("-->", mark.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        end = page.find(">", mark.end())
        if end < 0:
            return
        attributes = page[mark.end() : end]
        if "=" in attributes and (quote_mark := _OPEN_QUOTE.search(_QUOTED.sub("", attributes))):
            # The tag goes on behind a quoted ">".
            closed = page.find(quote_mark[1], end)
            end = page.find(">", closed) if closed >= 0 else end
            if end < 0:
                return
            attributes = page[mark.end() : end]
        at = end + 1
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if tag in RAW and not mark[1]:
            close = RAW[tag].search(page, at)
            at = close.start() if close else len(page)
        else:
            yield "", tag, bool(mark[1]), attributes
    yield page[at:], "", False, ""


def _is_main(name: str) -> bool:
    tag, *words = name.split(".")
    return tag in ("article", "main") or (
        not MAIN_NAMES.isdisjoint(words) and ASIDE_NAMES.isdisjoint(words)
    )


def _enter(aside: bool, inside_main: bool, name: str) -> tuple[bool, bool]:
    """Whether an element's content is no part of the article, and whether it is the main text.

    The first two arguments say the same of the element around it.
    """
    tag, *words = name.split(".")
    is_main = _is_main(name)
    marks = ASIDE_NAMES.intersection(words) if tag not in ("html", "body") else frozenset()
    aside = (
        aside
        or tag in ASIDE_TAGS
        or (tag == "header" and not inside_main)
        or bool(marks - LAYOUT_NAMES if is_main else marks)
    )
    return aside, inside_main or is_main


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """The texts of a page that may belong to its article, in order.

    Each comes with the elements around it, and whether one of them is made for the main text.

    A text goes on until an element starts or ends that isn't part of a line.
    White space is joined, character references are decoded, empty texts are left
    out.  Elements that are never closed end with the element around them.
    """
    stack: list[str] = []
    states = [(False, False)]
    opened: list[str] = []
    count: Counter[str] = Counter()
    parts: list[str] = []

    def leave() -> str:
        stack.pop()
        states.pop()
        count[opened[-1]] -= 1
        return opened.pop()

    def flush() -> Iterator[tuple[tuple[str, ...], bool, str]]:
        aside, inside_main = states[-1]
        text = "" if aside else " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(stack[:DEPTH]), inside_main, text

    for text, tag, closing, attributes in tokens(page or ""):
        if text:
            parts.append(text)
        elif tag in CONTAINERS:
            yield from flush()
            if not closing:
                if tag in ("li", "tr") and opened and opened[-1] == tag:
                    leave()
                if not attributes.endswith("/"):
                    opened.append(tag)
                    count[tag] += 1
                    stack.append(_signature(tag, attributes))
                    states.append(_enter(*states[-1], stack[-1]))
            elif count[tag]:
                while leave() != tag:
                    pass
        elif tag in BREAKS:
            yield from flush()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
    yield from flush()


# Different pages, and the share of a host's pages, that a text must stand on to count
# as template wherever it is.  On fewer, articles may just share some words.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.9


def _key(path: tuple[str, ...], text: str) -> int:
    """A hash of a text and of the tags around it."""
    tags = "/".join(name.partition(".")[0] for name in path)
    return xxhash.xxh64_intdigest(f"{tags} {text}".encode()) >> 1


def article(page: str | None, recurring: frozenset[int], template: frozenset[int]) -> list[str]:
    """The texts of a page that belong to its article, in order.

    ``recurring`` has the keys of texts that recur on the host's pages, ``template``
    those that do so on nearly all.  Texts of the template are left out if the page's other
    texts are longer; otherwise they are an article that many pages carry.  If the page has
    text in an element made for the main text, that is taken.  Otherwise it is
    every text that doesn't recur, and all inside the element that holds most of them.
    """
    found = list(blocks(page))
    if template:
        others = [block for block in found if _key(block[0], block[2]) not in template]
        if 2 * sum(len(text) for _, _, text in others) > sum(len(text) for _, _, text in found):
            found = others
    if main := [text for _, inside_main, text in found if inside_main]:
        return main
    own = [_key(path, text) not in recurring for path, _, text in found]
    held: Counter[tuple[str, ...]] = Counter()
    for (path, _, text), is_own in zip(found, own, strict=True):
        held[path] += len(text) * is_own
    most = max(held, key=held.__getitem__, default=())
    if not held[most]:
        return [text for _, _, text in found]
    return [
        text for (path, _, text), is_own in zip(found, own, strict=True) if is_own or (most and path[: len(most)] == most)
    ]


def recurring_texts(pages: DataFrame) -> DataFrame:
    """For the ``host`` and ``html`` of pages: ``host``, ``recurring`` and ``template``.

    ``recurring`` has the keys of all texts that stand on more than half of the
    host's different pages, and on two at least; ``template`` those of them that stand on
    ``TEMPLATE_PAGES`` and a share of ``TEMPLATE_SHARE`` at least.  So each has at most twice as many
    entries as a page has texts on average, however many pages the host has.
    """

    def keys(column: pa.Array) -> pa.Array:
        found = [{_key(path, text) for path, _, text in blocks(page.as_py())} for page in column]
        return pa.array([sorted(f) for f in found], pa.list_(pa.int64()))

    texts = pages.select("host", F.arrow_udf(keys, "array<bigint>")("html").alias("texts"))
    different = texts.where(F.size("texts") > 0).distinct()
    # A null stands on every page, so its count is that of the pages.
    each = different.select("host", F.explode(F.concat("texts", F.array(F.lit(None).cast("long")))).alias("text"))
    counts = each.groupBy("host", "text").agg(F.count("*").alias("n")).where("n >= 2").checkpoint()
    totals = counts.where("text is null").select("host", F.col("n").alias("pages"))
    common = counts.where("text is not null").join(totals, "host").where("2 * n > pages")
    template = F.when((F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")), F.col("text"))
    return common.groupBy("host").agg(
        F.collect_list("text").alias("recurring"), F.collect_list(template).alias("template")
    )


def main_text(pages: DataFrame, url: Column | str = "url") -> DataFrame:
    """``pages`` with the column ``text``: the article of the whole ``html``.

    Its blocks are joined by two line breaks, in page order.  A page with text in an
    element made for the main text gives that; another gives what is its own among
    its host's pages.  Texts of the host's template are left out of both.  Null and empty pages give an empty text.  Pages whose URL
    names no host are taken as one host.  A busy host makes no large group: its
    texts are counted one by one, and only a short list of them joins its pages.
    """
    hosted = pages.withColumn("_host", host_and_path(url)[0])
    known = recurring_texts(hosted.select(F.col("_host").alias("host"), "html"))
    known = known.select(
        F.col("host").alias("_host"), F.col("recurring").alias("_recurring"), F.col("template").alias("_template")
    )

    def extract(html: pa.Array, recurring: pa.Array, template: pa.Array) -> pa.Array:
        texts = []
        for page, *known in zip(html, recurring, template, strict=True):
            texts.append("\n\n".join(article(page.as_py(), *(frozenset(k.as_py() or ()) for k in known))))
        return pa.array(texts, pa.string())

    joined = hosted.join(known, "_host", "left")
    text = F.arrow_udf(extract, "string")("html", "_recurring", "_template")
    return joined.withColumn("text", text).drop("_host", "_recurring", "_template")
