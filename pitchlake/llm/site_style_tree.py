"""Main text of web pages by a style tree for each site.

All pages of a host are merged by the paths of their elements. A node matters if its content differs from
page to page and its surroundings are built in differing ways: both are entropies over the host's different
pages, which Spark sums up from one small row for each page and node. Texts that nodes of little importance
repeat outside of articles are the site's furniture and go, together with elements whose tag, role or class
says that they aren't the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import checkpoint_root

CONTENT_WEIGHT = 0.8           # of the content's entropy in a node's importance; the rest is its surroundings'
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 8                # pages of a host that a node needs before its importance counts
OFTEN = 0.01                   # of the pages with a node must have a text that goes, which bounds a site's list
SAME_PAGE = 0.75               # of a page's text, longest blocks first, that its copies share
BROADCAST_TEXTS = 1_000_000    # with more repeated texts and sites than this, they aren't broadcast

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>|[^>]*\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
FURNITURE = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "head", "fieldset"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar"}
NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr login menu modal nav navbar navigation newsletter notice notices paywall popup promo promotion recommended related share sharing
sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
# Words that names of furniture are made of besides; any other word, as in "related-work", says that it's something else
PARTS = set("""area article articles bar block bottom box btn button buttons card center col column container content desktop div dropdown entry
footer form global gpt group head header icon icons inner items left link links list main mobile outer page panel post posts primary region
right row secondary section site slot sticky stories the title top unit user users wrap wrapper""".split())
LEAST_STORY = 0.25             # of the story's length has an article beside it that isn't a teaser
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ENDS_AT = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


def names_furniture(value: str) -> bool:
    """Whether a name in a class or id is one of furniture as a whole, like ``share-buttons``."""
    for name in value.split():
        words = [w for w in re.split(r"[^a-z]+", name) if len(w) > 2 or w in NAMES]
        if not NAMES.isdisjoint(words) and all(w in NAMES or w in PARTS for w in words):
            return True
    return False


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says by its tag, role, class or style that it isn't part of the article."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip("/> ") else ():
        name, value = name.lower(), "".join(values).lower()
        if (name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES
                or name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        # The id of a heading is made of its text
        if (name == "class" or name == "id" and tag not in HEADINGS) and tag not in ("body", "html", "main") and names_furniture(value):
            return True
    return False


def page_blocks(html: str) -> list[tuple[str, str, int, int]]:
    """Blocks of text that may belong to the article, in page order: path of elements, text, rank, and container.

    Rank 2 lies in an ``article``, 1 in a ``main``, 0 elsewhere; the container is the number of the innermost
    of these elements. Forms go, but of one that encloses the main text only its controls do. What is dropped inside a
    line of text doesn't break it. Character references are decoded and white space becomes single spaces. Broken markup is read as browsers do, roughly.
    """
    blocks: list[tuple[str, str, int, int]] = []
    # Open elements: tag, path of block elements, rank, whether furniture, container, form
    opened: list[tuple[str, str, int, bool, int, int]] = [("", "", 0, False, 0, 0)]
    containers = forms = 0
    in_form: list[int] = []        # form of each block
    enclosing: set[int] = set()    # forms with an article or main in them
    text: list[str] = []
    place, size = 0, len(html)

    def end_block() -> None:
        if text:
            if words := " ".join(unescape("".join(text)).split()):
                blocks.append((opened[-1][1], words, opened[-1][2], opened[-1][4]))
                in_form.append(opened[-1][5])
            text.clear()

    while place < size:
        found = TAG.search(html, place)
        before = html[place:found.start() if found else size]
        if opened[-1][0] == "head" and before.strip():  # text ends a head, and so does any element of a body
            opened.pop()
        if before and not opened[-1][3]:
            text.append(before)
        if found is None:
            break
        place = found.end()
        closes, tag, rest = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE and tag not in RAW:
            end_block()
        if opened[-1][0] == "head" and not closes and tag not in IN_HEAD:
            opened.pop()
        if closes:
            for k in range(len(opened) - 1, 0, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                    break
            continue
        if tag == "br":
            text.append(" ")
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
            place = end.end() if end else size
            continue
        if tag in VOID or rest.endswith("/>") and tag in INLINE:
            continue
        stops = {"article", "section", "div", "td", "li", "blockquote"} if tag not in ENDS_AT else ENDS_AT[tag]
        ends = "p" if tag not in ENDS_AT and tag not in INLINE else tag
        if tag not in INLINE:
            for k in range(len(opened) - 1, 0, -1):
                if opened[k][0] in stops:
                    break
                if opened[k][0] == ends:
                    del opened[k:]
                    break
        _, path, rank, apart, container, form = opened[-1]
        if tag in INLINE:
            apart = apart or form > 0 and tag == "label" or (len(rest) > 1 and is_furniture(tag, rest, rank == 2))
            opened.append((tag, path, rank, apart, container, form))
        else:
            apart = apart or is_furniture(tag, rest, rank == 2)
            if tag == "form" and not form:
                forms += 1
                form = forms
            elif tag in ("article", "main"):
                containers += 1
                container = containers
                enclosing.add(form)
            opened.append((tag, f"{path}/{tag}", max(rank, {"article": 2, "main": 1}.get(tag, 0)), apart, container, form))
    end_block()
    if any(in_form):
        sizes: Counter[int] = Counter()
        for form, block in zip(in_form, blocks):
            sizes[form] += len(block[1])
        whole = {form for form, size in sizes.items() if not form or form in enclosing or 2 * size > sizes.total()}
        blocks = [block for form, block in zip(in_form, blocks) if form in whole]
    return blocks


def story_blocks(blocks: list[tuple[str, str, int, int]]) -> list[str]:
    """Texts of the container that holds the story.

    That is all articles, or else ``main``, or else the page. If text around them is longer than each of them,
    the story is there, and of several articles the short ones are teasers.
    """
    sizes: Counter[int] = Counter()
    ranks: dict[int, int] = {}
    for _, text, rank, container in blocks:
        sizes[container] += len(text)
        ranks[container] = rank
    best = max(ranks.values(), default=0)
    inner = [c for c in ranks if ranks[c] == best]
    story = max(ranks, key=lambda c: (sizes[c], ranks[c]), default=0)
    if not ranks or ranks[story] == best:
        return [text for _, text, rank, _ in blocks if rank == best]
    chosen = {c for c in ranks if ranks[c] == ranks[story] or ranks[c] > ranks[story]
              and (len(inner) == 1 or ranks[c] < best or sizes[c] >= LEAST_STORY * sizes[story])}
    return [text for _, text, _, container in blocks if container in chosen]


def node_id(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_nodes(html: str) -> tuple[int, list[tuple[int, int, int, list[int]]]]:
    """What the page is known by, and for each path with text outside of articles: its id, hashes of its
    content and of the blocks around it, and the ids of its texts.

    A page is known by its longest blocks, so copies of a page that differ in a date or a teaser are the same.
    """
    blocks = page_blocks(html)
    left, longest = SAME_PAGE * sum(len(text) for _, text, _, _ in blocks), []
    for text in sorted((text for _, text, _, _ in blocks), key=lambda x: (-len(x), x)):
        if left <= 0:
            break
        longest.append(text)
        left -= len(text)
    contents: dict[str, list[str]] = {}
    for path, text, rank, _ in blocks:
        if rank < 2:
            contents.setdefault(path, []).append(text)
    around = {parent: node_id(*(path for path, _ in groupby(p for p, _, _, _ in blocks if p.rpartition("/")[0] == parent)))
              for parent in {path.rpartition("/")[0] for path in contents}}
    return node_id(*longest), [(node_id(path), node_id(*texts), around[path.rpartition("/")[0]], sorted({node_id(path, x) for x in texts}))
                               for path, texts in contents.items()]


def article_text(html: str, furniture: set[int]) -> str:
    """The article's blocks, joined by newlines, without the site's repeated texts (ids of path and text).

    Texts inside an ``article`` all stay, and so does a repeated heading if text of the page's own follows it.
    """
    blocks = page_blocks(html)
    if furniture:
        kept: list[tuple[str, str, int, int]] = []
        follower = ""
        for path, text, rank, container in reversed(blocks):
            parent, _, tag = path.rpartition("/")
            if rank == 2 or node_id(path, text) not in furniture or (
                    tag in HEADINGS and follower.startswith(f"{parent}/") and follower.rpartition("/")[2] not in HEADINGS):
                kept.append((path, text, rank, container))
                follower = path
            else:
                follower = ""
        blocks = kept[::-1]
    return "\n".join(story_blocks(blocks))


def site_nodes(pages: DataFrame) -> DataFrame:
    """Nodes of every different page of each ``site``, from rows of ``site`` and ``html``; copies of a page count once."""
    kind = pa.list_(pa.struct([("node", pa.int64()), ("content", pa.int64()), ("around", pa.int64()), ("texts", pa.list_(pa.int64()))]))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(site, *page_nodes(html or "")) for site, html in zip(*(c.to_pylist() for c in batch.columns))]
            rows = [(site, page, [dict(zip(("node", "content", "around", "texts"), x)) for x in found]) for site, page, found in rows if found]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), kind))],
                                             ["site", "page", "nodes"])

    found = pages.select("site", "html").mapInArrow(
        nodes, "site string, page long, nodes array<struct<node: long, content: long, around: long, texts: array<long>>>")
    return found.groupBy("site", "page").agg(F.min("nodes").alias("nodes")).select("site", F.inline("nodes"))


def style_tree(nodes: DataFrame) -> DataFrame:
    """Importance of every node of every ``site``, from rows of ``site_nodes``.

    Returns ``site``, ``node``, ``n_pages`` and ``importance`` (0: the same on every page, 1: never the same).
    """
    counted = nodes.groupBy("site", "node", "content", "around").agg(F.count(F.lit(1)).alias("n"))

    def entropy(value: str) -> DataFrame:
        """Of a value's distribution over the pages that have the node, as a share of the largest possible."""
        same = counted.groupBy("site", "node", value).agg(F.sum("n").alias("n"))
        spread = same.groupBy("site", "node").agg(F.sum("n").alias("n_pages"), F.sum(F.col("n") * F.log("n")).alias("x"))
        pages = F.col("n_pages")
        return spread.select("site", "node", "n_pages", F.when(pages == 1, 1.0).otherwise(
            1 - F.col("x") / (pages * F.log(F.greatest(pages, F.lit(2))))).alias(f"{value}_entropy"))

    both = entropy("content").join(entropy("around").drop("n_pages"), ["site", "node"])
    importance = CONTENT_WEIGHT * F.col("content_entropy") + (1 - CONTENT_WEIGHT) * F.col("around_entropy")
    return both.select("site", "node", "n_pages", importance.alias("importance"))


def repeated_texts(nodes: DataFrame) -> DataFrame:
    """``site`` and ``text`` (id of path and text) of what unimportant nodes repeat on different pages."""
    low = style_tree(nodes).where((F.col("n_pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    texts = nodes.select("site", "node", F.explode("texts").alias("text")).groupBy("site", "node", "text").agg(F.count(F.lit(1)).alias("n"))
    often = (F.col("n") > 1) & (F.col("n") >= OFTEN * F.col("n_pages"))
    return texts.where("n > 1").join(low, ["site", "node"]).where(often).select("site", "text")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``article`` to pages with ``url`` and ``html``: the main text, one line for each block.

    Null or empty html, and pages without text, give an empty article. Pages without a url share one site.
    Other columns stay as they are; an ``article`` column is replaced.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    own = pages.drop("article")
    sited = own.select(F.struct(*own.columns).alias("page"), site.alias("site"), "html")
    checkpoint_root(pages.sparkSession)
    low = (repeated_texts(site_nodes(sited).checkpoint()).groupBy(F.col("site").alias("low_site"))
           .agg(F.collect_list("text").alias("furniture")).checkpoint())
    few = (low.agg(F.sum(F.size("furniture") + 1)).first()[0] or 0) <= BROADCAST_TEXTS
    joined = sited.join(F.broadcast(low) if few else low, F.col("site") == F.col("low_site"), "left").select("page", "html", "furniture")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html or "", set(low or ())) for html, low in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "article"])

    found = joined.mapInArrow(extract, joined.select("page", F.lit("").alias("article")).schema)
    return found.select("page.*", "article")
