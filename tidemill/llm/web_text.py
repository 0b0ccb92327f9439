"""The main text of web pages, told from menus and other furniture by what the pages of a site share.

The pages of a site are laid over each other as one tree: a node is a path of
block elements with their names.  Where a site repeats itself, the texts of a
node recur from page to page and their markup hardly varies; an article's texts
occur once.  The entropies of both give each node an importance, for its site
and for all sites that have the node, and branches of little importance are left
out of every page.  What an element calls itself (a menu, an advert) counts as
evidence from a few hundred blocks, which decides for pages that have no like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemill.llm.text import computed

#: Branches with less importance, from 0 to 1, are left out.
IMPORTANT = 0.75
#: An element's name counts as much as so many blocks, no telling name as so many unique ones; a node's use on all sites as so many of its blocks on one.
NAMED, UNNAMED, ELSEWHERE = 300, 10, 50
#: Distinct features that a task counts before it passes them on.
COUNTED = 200_000

#: Elements that break no line; all others are blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article, and words in an element's class, id or role that say so.
FURNITURE_TAGS = frozenset("aside button dialog footer form head menu nav object select svg".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice"
    " pagination popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
#: An element that ends by itself where another of the same group starts inside the given containers.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
SIBLINGS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in SIBLINGS.items()}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe|xmp)\b[^>]*+>?.*?(?:</\1\b[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HOST = r"^(?:[^/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class PageReader:
    """Cuts pages into blocks of text, each with the node of the style tree that it stands in."""

    def __init__(self):
        self.nodes: dict[tuple[int, str, str], tuple[int, bool]] = {}

    def _child(self, parent: int, tag: str, attributes: str) -> tuple[int, bool]:
        """Number of a node below ``parent``, and whether its own names call it furniture."""
        key = (parent, tag, attributes)
        if key not in self.nodes:
            if len(self.nodes) >= 50_000:
                self.nodes.clear()
            names = sorted({n for found in NAMES.findall(attributes) for n in re.split(r"[^a-z]+", "".join(found).lower()) if n})
            self.nodes[key] = xxh64_intdigest(f"{parent} {tag} {' '.join(names)}") >> 1, tag in FURNITURE_TAGS or not FURNITURE_NAMES.isdisjoint(names)
        return self.nodes[key]

    def blocks(self, html: str) -> list[tuple[int, bool, str, str]]:
        """node, whether it lies in furniture by name, text, and the inline markup of each block that has text."""
        out: list[tuple[int, bool, str, str]] = []
        stack = [("", 0, False)]  # the open blocks: tag, node, furniture
        opened: Counter[str] = Counter()
        text: list[str] = []
        inline: list[str] = []
        at = 0

        def end_block() -> None:
            if text and (words := " ".join("".join(text).split())):
                out.append((*stack[-1][1:], words, " ".join(inline)))
            text.clear()
            inline.clear()

        def close(tags: frozenset[str] | tuple[str, ...]) -> None:
            while stack[-1][0] not in tags:
                opened[stack.pop()[0]] -= 1
            opened[stack.pop()[0]] -= 1

        for tag in MARKUP.finditer(html):
            if tag.start() > at:
                piece = html[at : tag.start()]
                text.append(unescape(piece) if "&" in piece else piece)
            at = tag.end()
            name = tag[3]
            if name is None:
                continue
            name = name.lower()
            if name in INLINE:
                if not tag[2]:
                    inline.append(name)
                continue
            if name == "br":
                text.append(" ")
                inline.append(name)
                continue
            end_block()
            if name in EMPTY:
                continue
            if tag[2]:
                if opened[name] > 0:
                    close((name,))
                continue
            if name == "body":  # whatever was left open before it
                stack, opened = stack[:1], Counter()
            elif stack[-1][0] in ("p", "head"):  # a block ends both
                close((stack[-1][0],))
            if name in SIBLINGS:
                same, containers = SIBLINGS[name]
                if any(opened[t] > 0 for t in same):
                    nearest = next(t for t, _, _ in reversed(stack) if t in same or t in containers)
                    if nearest in same:
                        close(same)
            node, furniture = self._child(stack[-1][1], name, tag[4] or "")
            # A header is furniture but for that of an article.
            furniture |= stack[-1][2] or name == "header" and not opened["article"] > 0 and not opened["main"] > 0
            stack.append((name, node, furniture))
            opened[name] += 1
        text.append(unescape(html[at:]))
        end_block()
        return out


def _features(pages: DataFrame) -> DataFrame:
    """How often each text and each markup occurs in each node of each site's tree."""
    columns = ["site", "node", "furniture", "is_text", "feature", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = PageReader(), Counter()

        def counted() -> pa.RecordBatch:
            rows = zip(*(k + (n,) for k, n in seen.items()), strict=True) if seen else [[]] * 6
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, t) for c, t in zip(rows, kinds, strict=True)], columns)

        for batch in batches:
            for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist(), strict=True):
                for node, furniture, text, inline in reader.blocks(html or ""):
                    # A site's own name in a text is no difference from other sites.
                    text = text.replace(site, "") if site else text
                    seen[site, node, furniture, True, xxh64_intdigest(text) >> 1] += 1
                    seen[site, node, furniture, False, xxh64_intdigest(inline) >> 1] += 1
                if len(seen) >= COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    schema = "site string, node long, furniture boolean, is_text boolean, feature long, n long"
    return pages.select("site", "html").mapInArrow(count, schema).groupBy(*columns[:-1]).agg(F.sum("n").alias("n"))


def _importance(features: DataFrame, *by: str) -> DataFrame:
    """Blocks and importance of each node: the higher of that of its texts and that of its markup.

    A text found in one of the node's blocks tells most, one found in all of
    them nothing: its importance is 1 less its entropy over the blocks.  That of
    a node's texts is their mean.  That of its markup is the entropy of the kinds of it.
    """
    n, total = F.col("n"), F.sum("n")
    scale = F.log(F.greatest(total, F.lit(2)))
    texts = F.when(total > 1, 1 - F.avg(F.log(n)) / scale).otherwise(1.0)
    kinds = (F.log(total) - F.sum(n * F.log(n)) / total) / scale
    each = features.groupBy(*by, "is_text").agg(total.alias("blocks"), F.when(F.first("is_text"), texts).otherwise(kinds).alias("importance"))
    return each.groupBy(*by).agg(F.max("blocks").alias("blocks"), F.max("importance").alias("importance"))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """For ``pages`` with site and html: site and nodes: the numbers of the nodes that each site's pages are better off without."""
    features = _features(pages)
    everywhere = _importance(features.groupBy("node", "furniture", "is_text", "feature").agg(F.sum("n").alias("n")), "node", "furniture")
    weight, named = F.when(F.col("furniture"), NAMED).otherwise(UNNAMED), F.when(F.col("furniture"), 0.0).otherwise(1.0)
    blocks, importance = F.col("blocks"), F.col("importance")
    everywhere = everywhere.select("node", "furniture", ((blocks * importance + weight * named) / (blocks + weight)).alias("elsewhere"))
    own = _importance(features, "site", "node", "furniture").join(everywhere, ["node", "furniture"])
    here = (blocks * importance + ELSEWHERE * F.col("elsewhere")) / (blocks + ELSEWHERE)
    return own.where(F.least(here, "elsewhere") < IMPORTANT).groupBy("site").agg(F.collect_set("node").alias("nodes"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (code points).

    ``pages`` has page_id, url and html; whole pages are read.  Character
    references are decoded, white space inside a block is one space, and blocks
    are joined by one.  A page of which nothing would be left keeps what isn't
    furniture by name, as where a site shows one article everywhere.  A null or
    empty page has an empty text; pages without a URL are one site; repeated
    rows each get a row.
    """
    site = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), HOST, 1))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), site.alias("site"))
    left_out = computed(unimportant_nodes(pages), 400)
    columns = ["page_id", "url", "text", "n_chars"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            texts = []
            for html, nodes in zip(batch["html"].to_pylist(), batch["nodes"].to_pylist(), strict=True):
                blocks, nodes = reader.blocks(html or ""), set(nodes or ())
                texts.append(" ".join([b[2] for b in blocks if b[0] not in nodes] or [b[2] for b in blocks if not b[1]]))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], columns)

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.join(left_out, "site", "left").select("page_id", "url", "html", "nodes").mapInArrow(extract, schema)
