"""Main text of web pages, with boilerplate found by repetition within each host.

Menus, headers, footers, sidebars, adverts, notices, forms and reader comments that
markup names go. Repetition decides on everything else. Outside articles it is judged
by the token streams of all the host's pages there: what stands in a run of
``RUN_WORDS`` words or more that a tenth of the host's distinct pages have, two at
least, is boilerplate and cut out, and the other runs stay. Articles may quote each
other, so in them only whole blocks of as many words go, and only those that stand in
over half of the host's distinct articles, of which there must be ``LEAST_ARTICLES``:
notices and adverts that no markup names.

The suffixes of all streams are cut to their first ``RUN_WORDS`` words and grouped by
them, which finds the same repeats as sorting whole suffixes. A menu that all pages of
a large host share then costs each task one row.
"""

from __future__ import annotations

import hashlib
import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.work import stored
from logcounts.operators.joins import broadcast_if_small

RUN_WORDS = 5
LEAST_PAGES, LEAST_SHARE = 2, 0.1
LEAST_ARTICLES = 10

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)"""
                  r"""|<[A-Za-z][^<>]*\Z""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-hidden|hidden|itemprop)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""",
                    re.IGNORECASE)

# Elements whose content is no text of the page.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
# Elements that are never part of the main text.
SKIPPED = {"nav", "footer", "aside", "form", "head", "noscript", "template", "button", "select", "svg", "object",
           "canvas", "audio", "video", "dialog", "menu"}
# Words in class, id or role that mark an element as boilerplate.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus",
         "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
         "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
         "subscribe", "toolbar", "widget"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements that end without a tag of their own where another one starts: for each tag
# those that it ends, and those that it doesn't look beyond.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"})}
_ENDS |= dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"}))
_ENDS |= dict.fromkeys(["td", "th"], ({"td", "th"}, {"table", "tr"}))
_ENDS |= {"tr": ({"tr"}, {"table"})}
_ENDS |= dict.fromkeys(["tbody", "thead", "tfoot"], ({"tbody", "thead", "tfoot"}, {"table"}))
_ENDS |= dict.fromkeys("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul""".split(),
    ({"p"}, {"table", "td", "th", "caption", "button", "object"}))

ARTICLE, MAIN, OTHER, MARKED = 3, 2, 1, 0


def _role(tag: str, attributes: str, outer: int) -> int:
    """What the content of an element counts as, inside one that counts as ``outer``."""
    if outer == MARKED or tag in SKIPPED or (tag == "header" and outer < MAIN):
        return MARKED
    words: set[str] = set()
    for name, value in _NAMES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return MARKED
        # An id names what a part is about ("search-algorithms"), unless it is just such a word.
        words.update([value] if name == "id" else re.split(r"[^a-z]+", value))
    if words & MARKS and tag not in ("html", "body", "article", "main"):
        return MARKED
    if tag == "article":
        return MARKED if words & {"comment", "comments", "related", "promo"} else ARTICLE
    if tag == "main" or "articlebody" in words:
        return max(outer, MAIN)
    return outer


def page_blocks(html: str) -> list[tuple[int, str]]:
    """Blocks of text in page order, each with ARTICLE, MAIN, OTHER or MARKED.

    Character references are decoded and white space becomes single spaces.
    Unclosed elements end with the element around them, and paragraphs, list items and
    table cells also where the next one starts; a tag cut off at the end of the page is dropped.
    """
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int]] = []
    role, at, end = OTHER, 0, len(html)

    def close_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((role, text))
            parts.clear()

    while at < end:
        tag = _TAG.search(html, at)
        if not tag:
            parts.append(html[at:])
            break
        if tag.start() > at:
            parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE and not (tag[3] and _NAMES.search(tag[3])) and (not tag[1] or not any(
                n == name for n, _ in open_elements)):
            continue
        ended, beyond = ({name}, ()) if tag[1] else _ENDS.get(name, ((), ()))
        for i in range(len(open_elements) - 1, -1, -1) if ended else ():
            if open_elements[i][0] in ended:
                if name not in INLINE or open_elements[i][1] != role:
                    close_block()
                role = open_elements[i][1]
                del open_elements[i:]
                break
            if open_elements[i][0] in beyond:
                break
        else:
            if tag[1]:
                close_block()
        if tag[1]:
            continue
        inner = _role(name, tag[3], role)
        if name not in INLINE or inner != role:
            close_block()
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else end
        elif name not in EMPTY and not tag[3].endswith("/") or name in ("div", "p", "article"):
            open_elements.append((name, role))
            role = inner
    close_block()
    return blocks


def _read(html: str) -> tuple[list[str], list[int], str]:
    """What is kept for now, where each kept block starts among the outside words
    (-1: inside the main text), and the words outside the main text."""
    blocks = page_blocks(html)
    main = ARTICLE if any(r == ARTICLE for r, _ in blocks) else MAIN if any(r == MAIN for r, _ in blocks) else 99
    kept, places, outside, at = [], [], [], 0
    for role, text in blocks:
        if role >= main:
            kept.append(text)
            places.append(-1)
            continue
        if role != MARKED:
            kept.append(text)
            places.append(at)
        outside.append(text)
        at += text.count(" ") + 1
    return kept, places, " ".join(outside)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _parse(column: pa.Array) -> list[pa.Array]:
    read = [_read(html.as_py() or "") for html in column]
    data, offsets = texts.flat(pa.array([words for _, _, words in read], pa.string()))
    blanks = texts.word_table(bytes(b for b in range(128) if b != 32), fold_case=False)
    keys, _, first = texts.hash_words(data, offsets, blanks)
    runs, bounds = texts.hash_shingles(keys, first, RUN_WORDS)
    runs = runs.astype(np.int64)
    inside = [[text for text, place in zip(kept, places) if place < 0] for kept, places, _ in read]
    articles = [_digest("\n".join(blocks)) if blocks else None for blocks in inside]
    return [pa.array([_digest(f"{article} {words}") for article, (_, _, words) in zip(articles, read)], pa.int64()),
            pa.array(articles, pa.int64()),
            pa.array([[_digest(text) for text in blocks if text.count(" ") >= RUN_WORDS - 1] for blocks in inside],
                     pa.list_(pa.int64())),
            pa.array([kept for kept, _, _ in read], pa.list_(pa.string())),
            pa.array([places for _, places, _ in read], pa.list_(pa.int32())),
            pa.array([runs[a:b] for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))]


def _without_repeats(kept: list[str], places: list[int], repeated: list[int] | None, notices: list[int] | None) -> str:
    if not repeated and not notices:
        return " ".join(kept)
    covered = {at + j for at in repeated or () for j in range(RUN_WORDS)}
    out = []
    for text, place in zip(kept, places):
        if place < 0:
            if not notices or _digest(text) not in notices:
                out.append(text)
        else:
            out += [word for i, word in enumerate(text.split(" "), place) if i not in covered]
    return " ".join(out)


def _notices(parsed: DataFrame) -> DataFrame:
    """``host`` and ``notices``, the digests of the blocks that stand in over half of its distinct articles.

    A host has at most twice as many as its average article has blocks.
    """
    articles = (parsed.where("article IS NOT NULL").select("host", "article").distinct()
                .groupBy("host").agg(F.count("*").alias("articles")).where(F.col("articles") >= LEAST_ARTICLES))
    articles = broadcast_if_small(stored(articles, "article-hosts"))
    blocks = parsed.select("host", "article", F.explode("blocks").alias("block")).join(articles, "host").distinct()
    return (blocks.groupBy("host", "block").agg(F.count("*").alias("n"), F.first("articles").alias("articles"))
            .where(2 * F.col("n") > F.col("articles")).groupBy("host").agg(F.collect_list("block").alias("notices")))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of each page and its characters.

    Blocks are joined in page order by one space. A null or empty page, or one
    without main text, gives an empty text. Pages without a usable ``url`` share
    one host. Repeated rows are separate rows; pages with the same text count as one
    where repeats are counted. Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    source = pages.select("page_id", "url", "html").withColumn("row", F.monotonically_increasing_id())
    parsed = stored(texts.map_texts(source, ["row", "page_id", "url"],
                                    "content bigint, article bigint, blocks array<bigint>, kept array<string>, places array<int>, "
                                    "runs array<bigint>", _parse, "html"), "parsed-pages").withColumn("host", host)
    streams = parsed.select("row", "content", "host", F.array_max("places").alias("open"), "runs")
    # Only hosts with text that markup leaves open are searched.
    open_hosts = stored(streams.where("open >= 0").select("host").distinct(), "open-hosts")
    streams = streams.join(broadcast_if_small(open_hosts), "host", "left_semi")
    suffixes = streams.select("row", "content", "host", "open", F.posexplode("runs").alias("place", "run"))
    sizes = streams.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    repeated = (suffixes.select("host", "run", "content").distinct().groupBy("host", "run").agg(F.count("*").alias("n"))
                .where(F.col("n") >= LEAST_PAGES).join(sizes, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
                .select("host", "run"))
    found = (suffixes.where("open >= 0").join(repeated, ["host", "run"], "left_semi")
             .groupBy("row").agg(F.collect_list("place").alias("repeated")))
    parsed = parsed.join(broadcast_if_small(stored(_notices(parsed), "host-notices")), "host", "left")
    # Pages without text outside articles need no join by row, so their text isn't shuffled.
    unsettled = F.coalesce(F.array_max("places"), F.lit(-1)) >= 0
    columns = ["page_id", "url", "kept", "places", "repeated", "notices"]
    together = (parsed.where(~unsettled).withColumn("repeated", F.lit(None).cast("array<int>")).select(columns)
                .union(parsed.where(unsettled).join(found, "row", "left").select(columns)))

    def finish(batches):
        for batch in batches:
            made = [_without_repeats(*row) for row in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(made, pa.string()), pa.array(map(len, made), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return together.mapInArrow(finish, "page_id bigint, url string, text string, n_chars bigint")
