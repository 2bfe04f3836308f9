"""The main text of web pages, by tag-path ratios.

Each text node belongs to the path of block tags from the root to it. Per path, text
length and punctuation are summed over its nodes. The two ratios per node are read
in page order, smoothed over neighbouring nodes and multiplied. Paths whose fused
value reaches the threshold are the core of the article, wherever they stand. The
element that holds most of the core's text adds its short paragraphs and headings, as
do the places between core texts. Elements that name themselves as something else
(menus, adverts, comments) do not belong to it, unless they hold most of the text.

Defined results: a null or empty page, and one without text, gives an empty text;
repeated rows get equal results; unclosed and misnested tags are tolerated, in time that
grows with the length of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import utf8

# Quotes only count after an equals sign. A tag that is never closed ends with the page, so
# no part of a page is scanned twice.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
                 r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
MARKS = re.compile(r"[.,;:!?…。、，！？]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var".split())
# Never shown, or shown as something other than text.
RAW = set("script style noscript template textarea title iframe svg math head select datalist option button".split())
# Of these, the ones that take the rest of the page if they are never closed.
ENDLESS = set("script style textarea title iframe".split())
# Where such an element ends besides its end tag.
ALSO_ENDS = {"head": r"|(?=<body\b)", "option": r"|(?=</?(?:option|optgroup|select|datalist)\b)"}
ASIDE = set("nav footer aside form menu dialog fieldset".split())
# Words in class, id or role that say an element is not the article.
OTHER = set("ad ads advert advertisement advertising banner sponsor sponsored promo promotion sidebar aside menu nav "
            "navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent notice notices alert popup "
            "modal newsletter subscribe signup login search comment comments disqus respond reply replies share sharing "
            "social related recommended widget toolbar pagination pager complementary contentinfo".split())
# A paragraph or list item ends where the next one starts.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"},
        "dd": {"dt", "dd"}}
BLOCKS_END_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main nav ol p pre section table ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


def names_other(attributes: str) -> bool:
    return any(OTHER & set(re.split(r"[^a-z]+", "".join(m.groups("")).lower())) for m in NAMES.finditer(attributes))


def text_blocks(page: str) -> list[tuple[tuple[int, ...], tuple[str, ...], str]]:
    """(element numbers, tag path, text) of each block of text outside of skipped
    elements, in page order."""
    blocks, parts = [], []
    named: set[int] = set()  # elements that name themselves as something else
    # Open block elements: tag, number, whether skipped.
    opened: list[tuple[str, int, bool]] = []
    unclosed: set[str] = set()
    count = at = 0

    def close_block() -> None:
        if parts:
            text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text and not (opened and opened[-1][2]):
                blocks.append((tuple(o[1] for o in opened), tuple(o[0] for o in opened), text))
            parts.clear()

    while found := TAG.search(page, at):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close_block()
        if found[1]:
            if any(o[0] == tag for o in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        if tag in RAW and not found[3].endswith("/"):
            end = None if tag in unclosed else re.compile(rf"</{tag}\b[^>]*+>{ALSO_ENDS.get(tag, '')}", re.I).search(page, at)
            if end or tag in ENDLESS:
                at = end.end() if end else len(page)
            else:
                unclosed.add(tag)
            continue
        if tag in VOID:
            continue
        if opened and (opened[-1][0] in ENDS.get(tag, ()) or opened[-1][0] == "p" and tag in BLOCKS_END_P):
            opened.pop()
        count += 1
        inside = {o[0] for o in opened}
        skipped = (bool(opened) and opened[-1][2] or tag in ASIDE
                   or tag == "header" and not inside & {"article", "main"})
        if tag not in ("html", "body", "article", "main") and names_other(found[3]):
            named.add(count)
        opened.append((tag, count, skipped))
    parts.append(page[at:])
    close_block()
    return without_others(blocks, named) if named else blocks


def without_others(blocks: list, named: set[int]) -> list:
    """The blocks outside of the ``named`` elements. An element with most of the text
    of the page's articles, or of the whole page if none is marked, is a wrapper: its
    name tells of something in or beside it."""
    marked = next((tag for tag in ("article", "main") if any(tag in path for _, path, _ in blocks)), None)
    held, total = Counter(), 0
    for numbers, path, text in blocks:
        if marked is None or marked in path:
            total += len(text)
            for number in named.intersection(numbers):
                held[number] += len(text)
    others = {n for n in named if held[n] <= total / 2}
    return [b for b in blocks if others.isdisjoint(b[0])]


def main_text(page: str, threshold: float = 0.5) -> str:
    """The article of a page; ``threshold`` is a share of the mean fused value."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    size, marks, nodes = Counter(), Counter(), Counter()
    for _, path, text in blocks:
        nodes[path] += 1
        size[path] += len(text)
        marks[path] += len(MARKS.findall(text))
    ratios = [(size[p] / nodes[p], (1 + marks[p]) / nodes[p]) for _, p, _ in blocks]

    def smooth(i: int, k: int) -> float:
        near = ((1, i - 1), (2, i), (1, i + 1))
        weights = [(w, ratios[j][k]) for w, j in near if 0 <= j < len(ratios)]
        return sum(w * v for w, v in weights) / sum(w for w, _ in weights)

    # A page that marks its article is only searched there.
    marked = {path for _, path, _ in blocks if {"article", "main"} & set(path)} or set(size)
    by_path = defaultdict(list)
    for i, (_, path, _) in enumerate(blocks):
        if path in marked:
            by_path[path].append(smooth(i, 0) * smooth(i, 1))
    fused = [value for values in by_path.values() for value in values]
    least = threshold * sum(fused) / len(fused)
    core = {p for p, values in by_path.items() if sum(values) / len(values) >= least}
    # The innermost element with most of the core's text.
    held = Counter()
    depth = {}
    for numbers, path, text in blocks:
        if path in core:
            for d, number in enumerate(numbers):
                held[number] += len(text)
                depth[number] = d
    total = sum(len(t) for _, p, t in blocks if p in core)
    holders = [n for n in held if held[n] > total / 2]
    article = max(holders, key=depth.get, default=None)
    for numbers, path, _ in blocks:
        # A single long paragraph stands for its surroundings, and a marked article for itself.
        if article in numbers:
            at = numbers.index(article)
            marked = [i for i in range(at + 1) if path[i] in ("article", "main")]
            at = marked[-1] if marked else at - (path[at] in ("p", "pre", "blockquote", "li", "td") and at > 0)
            article = numbers[at]
            break
    places = [i for i, (_, path, _) in enumerate(blocks) if path in core]
    if article is None or not places:
        return " ".join(text for _, _, text in blocks)
    # Headings and paragraphs between core texts belong to them, as do headings right before the first.
    first, last = places[0], places[-1]
    shared = set.intersection(*(set(blocks[i][0]) for i in places))
    while first and blocks[first - 1][1][-1:] and blocks[first - 1][1][-1] in HEADINGS and shared <= set(blocks[first - 1][0]):
        first -= 1
    return " ".join(text for i, (numbers, path, text) in enumerate(blocks) if path in core or article in numbers
                    or first <= i <= last and path and path[-1] in HEADINGS | {"p"})


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for each row."""
    @F.pandas_udf("string")
    def article(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t.decode()) for t in texts], dtype=object)

    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), article(utf8(pages, html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
