"""Main text of web pages through wrappers inferred per template.

Pages of one host that have their text in the same place share a template.  Some pages of each
template are aligned one after another into a regular expression without alternatives: texts
become slots, what comes again a repeated group, and what only some pages have an optional
group.  A slot knows the texts that every aligned page has there.  Those that no page of the
template lacks belong to the template; the article is what else a page has in its slots.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Pages of each template that are aligned; what they have in common is checked on all others.
SAMPLE_PAGES = 6
# Two pages may share a passage by chance; from this many on, it belongs to the template.
LEAST_PAGES = 3
# Up to this many wrappers are sent to every executor; more are joined by shuffle.
BROADCAST_WRAPPERS = 50_000

_RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-z][^>]*+>",
    re.IGNORECASE | re.DOTALL)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                    "mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold one block of text each; a new block ends an open one.
_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th".split())
# Elements that arrange text within an article, but do not hold a whole one.
_FLOW = _BLOCK | frozenset("ul ol dl table blockquote pre figure details".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("head nav footer aside form menu dialog".split())
# Words in a class, id or role that mark what is not part of the article.
_ASIDE_LABELS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer menu nav navbar navigation newsletter notice popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe widget"
    .split())
# A name that begins so tells how an element is laid out, as in "has-sidebar", not what it is.
_LAYOUT = re.compile(r"(?:has|no|with|without|hide|show)[-_]|.*[a-z0-9][-_](?:with|without|no)[-_]")


def _words_of_labels(attributes: str) -> list[str]:
    """Words of the class, id and role that tell what an element is."""
    names = " ".join(m[1] or m[2] or m[3] or "" for m in _LABEL.finditer(attributes)).lower()
    return [w for name in names.split() if not _LAYOUT.match(name)
            for w in re.split(r"[^a-z]+", name) if w]


@dataclass(frozen=True)
class Piece:
    """A tag or a text of a page, or a group of pieces in a wrapper."""

    sign: str                       # equal signs align
    path: tuple[str, ...] = ()      # the elements around a text
    text: str = ""
    common: frozenset[tuple[str, str]] = frozenset()  # paths and texts that all pages have here
    items: tuple[Piece, ...] = field(default=())


def read_page(html: str) -> Iterator[Piece]:
    """Tags and texts in page order, without the texts of asides.

    An element with the page's ``main`` inside is no aside, whatever its class says.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, its name in paths, whether it is an aside
    opened: Counter[str] = Counter()
    at = 0

    def text(part: str) -> Iterator[Piece]:
        if part and not (stack and stack[-1][2]):
            path = tuple(name for tag, name, _ in stack if tag not in _INLINE)
            yield Piece("#", path, part)

    for token in _TOKEN.finditer(html):
        yield from text(html[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if closing:
            ends = tag
        else:
            ends = "p" if tag not in _INLINE else ""
        if opened[ends]:
            last = ""
            while last != ends:
                last = stack.pop()[0]
                opened[last] -= 1
        if not closing and tag not in _VOID:
            if tag == "main" and not any(opened[t] for t in _ASIDE):
                stack = [(t, name, False) for t, name, _ in stack]
            labels = _words_of_labels(attributes)
            inside = bool(stack) and stack[-1][2]
            in_article = any(opened[t] for t in _ARTICLE)
            aside = (inside or tag in _ASIDE or not _ASIDE_LABELS.isdisjoint(labels)
                     or not in_article and (tag == "header" or "header" in labels)
                     ) and tag not in ("html", "body")
            stack.append((tag, ".".join([tag, *labels]), aside))
            opened[tag] += 1
        yield Piece(f"<{closing}{tag}>")
    yield from text(html[at:])


def read_blocks(html: str) -> list[Piece]:
    """The page without inline tags, each block's text as one piece."""
    found: list[Piece] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    for piece in [*read_page(html), Piece("<end>")]:
        if piece.sign == "#":
            parts.append(piece.text)
            path = piece.path
        elif piece.sign.strip("</>") not in _INLINE:
            text = " ".join(entities.unescape("".join(parts)).split())
            if text:
                found.append(Piece("#", path, text, frozenset([("/".join(path), text)])))
            parts = []
            found.append(piece)
        elif piece.sign == "<br>":
            parts.append(" ")
    return found[:-1]


def main_place(pieces: list[Piece]) -> tuple[str, ...]:
    """The path of the article element, or else of the element, with the most text.

    Lists, tables and the like count for the element around them.
    """
    weight = Counter()
    for piece in pieces:
        if piece.sign == "#":
            tags = [name.split(".")[0] for name in piece.path]
            end = next((i + (t in _ARTICLE) for i, t in enumerate(tags)
                        if t in _ARTICLE or t in _FLOW), len(tags))
            weight[piece.path[:end]] += len(piece.text)
    return max(weight, key=lambda k: (weight[k], k), default=())


def article_blocks(html: str) -> tuple[str, list[tuple[str, str]]]:
    """The page's main place, and path and text of each block that may be of the article.

    These are the blocks of the article element if the main place is one.  Otherwise title,
    lead and body may lie in different elements, so they are all blocks outside asides.
    """
    pieces = read_blocks(html)
    place = main_place(pieces)
    within = place if place and place[-1].split(".")[0] in _ARTICLE else ()
    return "/".join(place), [("/".join(p.path), p.text) for p in pieces
                             if p.sign == "#" and p.path[:len(within)] == within]


def _repeat(a: Piece, b: Piece) -> Piece:
    return replace(a, common=a.common | b.common, items=tuple(map(_repeat, a.items, b.items)))


def _merge(a: Piece, b: Piece) -> Piece:
    return replace(a, common=a.common & b.common, items=tuple(map(_merge, a.items, b.items)))


def _group(items: list[Piece], mark: str) -> Piece:
    return Piece(f"({''.join(i.sign for i in items)}){mark}", items=tuple(items))


def fold_repeats(pieces: list[Piece]) -> list[Piece]:
    """Turn runs of pieces that follow each other twice or more into repeated groups."""
    numbers: dict[str, int] = {}
    width = 1
    signs = np.array([numbers.setdefault(p.sign, len(numbers)) for p in pieces])
    while width <= len(pieces) // 2:
        # Where a run of this width equals the one after it.
        same = np.concatenate([[0], np.cumsum(signs[:-width] == signs[width:])])
        starts = np.flatnonzero(same[width:] - same[:-width] == width)
        if len(starts):
            repeats, out, at = set(starts.tolist()), [], 0
            while at < len(pieces):
                if at not in repeats:
                    out.append(pieces[at])
                    at += 1
                    continue
                run = pieces[at:at + width]
                while at in repeats:
                    at += width
                    run = list(map(_repeat, run, pieces[at:at + width]))
                out.append(_group(run, "+"))
                at += width
            pieces = out
            signs = np.array([numbers.setdefault(p.sign, len(numbers)) for p in pieces])
        width += 1
    return pieces


def align(wrapper: list[Piece], page: list[Piece]) -> list[Piece]:
    """Widen ``wrapper`` so that it also matches ``page``."""
    out: list[Piece] = []
    steps = SequenceMatcher(None, [p.sign for p in wrapper], [p.sign for p in page],
                            autojunk=False).get_opcodes()
    for step, a, b, c, d in steps:
        left, right = wrapper[a:b], page[c:d]
        if step == "equal":
            out += map(_merge, left, right)
            continue
        for group, single in ((left, right), (right, left)):
            if len(group) == 1 and [i.sign for i in group[0].items] == [p.sign for p in single]:
                # One side repeats what the other has once (or leaves out what it has).
                out.append(replace(group[0], items=tuple(map(_merge, group[0].items, single))))
                break
        else:
            out += [_group(side, "?") for side in (left, right) if side]
    return out


def _slots(pieces) -> Iterator[Piece]:
    for piece in pieces:
        if piece.sign == "#":
            yield piece
        yield from _slots(piece.items)


def align_pages(pages: list[str]) -> list[Piece]:
    """The wrapper of some pages of one template."""
    folded = [fold_repeats(read_blocks(p)) for p in pages]
    wrapper = folded[0]
    for page in folded[1:]:
        wrapper = align(wrapper, page)
    return wrapper


def infer_wrapper(pages: list[str]) -> tuple[str, tuple[str, ...]]:
    """The wrapper of some pages as an expression, and the path of its main place."""
    wrapper = align_pages(pages)
    return "".join(p.sign for p in wrapper), main_place(list(_slots(wrapper)))


def host_of(url):
    """The lower-case host of a URL; empty for NULL or anything else."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)",
                                       1), F.lit(""))


def _read(html):
    """``article_blocks`` of a column, read once however often the result is used."""

    @F.pandas_udf("place string, blocks array<struct<path:string,text:string>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            yield pd.DataFrame([article_blocks(p or "") for p in pages],
                               columns=["place", "blocks"])

    return read.asNondeterministic()(html)


def _hashes(blocks):
    return F.transform(blocks, lambda b: F.xxhash64(b["path"], b["text"]))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html",
                   sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``(host, place, wrapper, fixed)`` for each template of each host.

    The wrapper comes from the ``sample_pages`` distinct pages with the lowest hashes.
    ``fixed`` has the hashes of the blocks that it knows and that all pages of the template have.
    """
    rows = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).where(
        "length(html) > 0").withColumn("hash", F.xxhash64("html"))
    seen = rows.withColumn("page", _read(F.col("html"))).select(
        "host", "hash", "page.place", _hashes(F.col("page.blocks")).alias("blocks")).checkpoint()
    lowest = Window.partitionBy("host", "place").orderBy("hash")
    chosen = (seen.select("host", "place", "hash").distinct()
              .withColumn("turn", F.row_number().over(lowest))
              .where(F.col("turn") <= sample_pages).drop("turn"))

    def infer(sample: pd.DataFrame) -> pd.DataFrame:
        texts = sample.sort_values("hash")["html"].drop_duplicates()
        wrapper = align_pages(list(texts))
        common = frozenset().union(*(s.common for s in _slots(wrapper)))
        # Texts that make up most of the main place are an article that all these pages carry.
        held = [b for page in texts for b in article_blocks(page)[1]
                if b[0].startswith(sample["place"].iloc[0])]
        shared = {b for b in held if b in common}
        if 2 * sum(len(b[1]) for b in held if b in shared) > sum(len(b[1]) for b in held):
            common -= shared
        common = sorted(common)
        return pd.DataFrame({"host": sample["host"].iloc[:1], "place": sample["place"].iloc[:1],
                             "wrapper": ["".join(p.sign for p in wrapper)],
                             "common": [common if len(texts) >= LEAST_PAGES else []]})

    wrappers = (rows.join(chosen, ["host", "hash"]).dropDuplicates(["host", "hash"])
                .groupBy("host", "place").applyInPandas(
                    infer, "host string, place string, wrapper string, "
                           "common array<struct<path:string,text:string>>")
                .withColumn("common", _hashes(F.col("common"))).checkpoint())
    lacking = (seen.join(_small(wrappers.select("host", "place", "common")), ["host", "place"])
               .select("host", "place", F.explode(F.array_except("common", "blocks")).alias("block"))
               .groupBy("host", "place").agg(F.collect_set("block").alias("lacking")))
    none = F.array().cast("array<bigint>")
    return wrappers.join(lacking, ["host", "place"], "left").select(
        "host", "place", "wrapper",
        F.array_except("common", F.coalesce("lacking", none)).alias("fixed"))


def _small(wrappers: DataFrame) -> DataFrame:
    return F.broadcast(wrappers) if wrappers.count() <= BROADCAST_WRAPPERS else wrappers


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                      output: str = "text") -> DataFrame:
    """``pages`` with the article's text, one line per block.

    Character references are decoded and white space inside a block becomes one space.
    NULL or empty pages and pages without text give an empty string.  A page with nothing but
    texts of its template keeps them.
    """
    fixed = infer_wrappers(pages, url, html).where(F.size("fixed") > 0).select(
        F.col("host").alias("_host"), F.col("place").alias("_place"),
        F.col("fixed").alias("_fixed")).checkpoint()
    read = pages.withColumn("_page", _read(F.col(html)))
    own = F.filter("_page.blocks", lambda b: ~F.array_contains(
        F.col("_fixed"), F.xxhash64(b["path"], b["text"])))
    return (read.join(_small(fixed), (host_of(F.col(url)) == F.col("_host"))
                      & (F.col("_page.place") == F.col("_place")), "left")
            .withColumn("_own", F.when(F.col("_fixed").isNotNull(), own))
            .withColumn(output, F.array_join(F.when(F.size("_own") > 0, F.col("_own"))
                                             .otherwise(F.col("_page.blocks"))["text"], "\n"))
            .drop("_page", "_host", "_place", "_fixed", "_own"))
