"""Main text of web pages by shallow text features.

A page is cut into a flat list of text blocks at its block-level tags.  Each block is
described by its word count and the share of its words inside links, the same for the
blocks beside it, the text nearby, and whether it is a heading.  A decision tree fitted to
the labelled pages below tells main text from the rest.

One more feature says how the page itself marks the block: as part of an article, or of
something named otherwise (a menu, an advert, reader comments).  Where a page has such marks
they settle what word counts cannot, such as a list of links inside an article or a long
comment; pages without them are judged by their text alone.

Null and empty pages give an empty text.  Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercado.llm.decision_tree import classify, fit_tree
from mercado.sources.tables import read_table, table_path

_OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)(?=[a-zA-Z]))")
_TAG_NAME = re.compile(r"[^\s/>]*")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is no text of the page.
_SILENT = {"script", "style", "title", "noscript", "template", "svg", "textarea", "select", "button", "iframe", "object"}
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PARTS = set("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, and words of class, id and role, that name parts other than the main text.
_OTHER_PARTS = {"nav", "menu", "aside", "footer", "form", "dialog"}
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay cookie cookies consent gdpr notice "
    "notices alert nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar widget footer masthead toolbar comment comments disqus "
    "replies related recommended share sharing social newsletter subscribe signup login search contentinfo complementary copyright legal".split()
)

# Labelled pages, made up after common layouts.  Parts of a page stand between bars, those of
# the main text after a star.  A block is its word count, with the share of its words inside
# links after a colon and an h if it is a heading.
LABELLED_PAGES = """
1:1 1:1 2:1 1:1 1:1 | 8 | * 9h 52 80 3 44:.1 61 7 38 | 14
2:1 1:1 1:1 | 6 | * 12h 9 70 | 11:.1
1:1 1:1 1:1 2:1 | 11 | * 5h 4 | 9
1:1 2:1 1:1 1:1 | 5 | * 7h 33 2 1 6 48 5 | 17
3:1 1:1 1:1 | 9 | * 8h 120 | 12
1:1 1:1 | * 6h 25 90 12 110 4h 60 75 1 | 2h 6:1 8:1 7:1 5:1 | 8:.2
2 1:1 1:1 1:1 | * 10h 3 64 81:.1 5h 40 6 7 5 9 58 | 3:1 4:1 3:1 | 12:.2
4:.5 1:1 2:1 1:1 1:1 | 14 | * 11h 140 95 210 33 | 6
1:1 1:1 1:1 1:1 | * 3h 18 22 5h 30 4 6 3 8 41 | 2:1 2:1 1:1 | 7
2:1 2:1 2:1 | * 8h 45 66 52 70 | 2h 2:1 24 1:1 2:1 31 1:1 2:1 12 1:1 | 10:.1
1:1 1:1 2:1 | * 14h 5 88 47 | 1h 1:1 9 1:1 1:1 40 1:1 1:1 18 1:1 | 3:1 2:1 1:1 5
1:1 1:1 | 22:.1 1:1 | * 7h 37 55 8 62 | 3h 9:1 12:1 8:1 | 5 2:1
2:1 1:1 3:1 | * 6h 10 15:.2 8 50:.3 20 | 4 | 3:1 1:1 2:1
5 | 1:1 1:1 1:1 | * 4h 2 6 5 7 3 8 4 6 2 5 7 | 13
1:1 2:1 1:1 1:1 | 7 | * 13h 16 | 15
* 60 45 80 12 30
* 5h 70 3 40
1:1 1:1 1:1 | * 9h 150 6 3 90 1 2 35 | 10
2:1 1:1 1:1 2:1 1:1 | 3 | * 2h 1 | 12
1:1 1:1 2:1 1:1 | 12 | * 10h 28 19 4 | 8
3 1:1 1:1 | 6:1 9:1 7:1 10:1 8:1 | * 9h 75 50 | 4h 5:1 6:1 | 9
1:1 1:1 1:1 | 10 | * 8h 1 95 2 1 3 | 16
"""

# Pages that only their own marks tell apart: articles with lists of links or little text,
# and long adverts and comments.
MARKED_PAGES = """
1:1 1:1 2:1 | 90 | * 7h 60 3:1 4:1 2:1 5:1 48 6:.8 33 | 60 1:1 45 1:1 | 11
2:1 1:1 | 8 40 | * 6h 2:1 1:1 3:1 2:1 4:1 | 1h 30 55 120 | 70
* 3:1h 30:.7 25:.9 8:1 | 50 | * 9 4 1 | 35 2h 80 | 6
1:1 1:1 1:1 | 70 2h 35 | * 7h 3:1 6 2:1 9 4:1 12 3:1 5 2:1 | 45 3h 60 5 | 31
2:1 1:1 | 3h 50 40 | * 5h 12:1 15 8:1 4 20:1 2 9:1 7 5:1 1 6:1 | 100 6 | * 3 | 9h 33 28
1:1 60 1:1 | * 4 3 6 | 2h 44 52 1 38 | * 8h 4:1 14 4:1 3 6:1 2 | 3:1 2:1 75
"""

# Blocks on each side whose text outside links is counted together.
NEARBY = 4
# Labelled blocks that each answer of the tree rests on, at least.
SMALLEST = 4


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    words: int
    link_share: float
    in_article: bool
    in_other_part: bool
    heading: bool


def _is_other_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _OTHER_PARTS or tag == "header" and not in_article:
        return True
    if tag in ("body", "article", "main"):
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return not _OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


class TagEnds:
    """Where the tags of a page end, known for every place from one pass back over the page.

    A tag ends at the first ``>`` outside quotes, or at the first at all if quotes are left open.
    """

    def __init__(self, html: str) -> None:
        self.places = [m.start() for m in re.finditer("[>\"']", html)]
        self.first: list[int] = [-1] * (len(self.places) + 1)  # the next > from a place on
        self.outside = self.first.copy()  # the next > outside quotes, for one who comes from outside
        following = {'"': -1, "'": -1}
        for i in range(len(self.places) - 1, -1, -1):
            sign = html[self.places[i]]
            if sign == ">":
                self.first[i] = self.outside[i] = self.places[i]
                continue
            self.first[i] = self.first[i + 1]
            closing = following[sign]
            self.outside[i] = self.outside[closing + 1] if closing >= 0 else -1
            following[sign] = i

    def after(self, place: int, quotes: bool) -> int:
        """Where the tag that is open at a place ends; -1 if it never does."""
        i = bisect_left(self.places, place)
        return self.outside[i] if quotes and self.outside[i] >= 0 else self.first[i]


def _markup(html: str, ends: TagEnds, at: int) -> tuple[int, int, bool, str, str] | None:
    """The next tag, comment or declaration: start, end, whether it closes, name and attributes."""
    while found := _OPENING.search(html, at):
        if found[1]:
            end = html.find("-->", found.end())
            return found.start(), end + 3 if end >= 0 else len(html), False, "", ""
        at = found.end()
        if ends.after(at, quotes=False) >= 0:
            name = "" if found[2] else _TAG_NAME.match(html, at)[0]
            end = ends.after(at + len(name), quotes=not found[2])
            return found.start(), end + 1, bool(found[3]), name.lower(), html[at + len(name) : end]
    return None


def text_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page, in page order."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool, bool]] = [("", False, False)]  # open parts: tag, in an article, in another part
    open_tags: Counter[str] = Counter()
    pieces: list[tuple[str, bool]] = []
    linked, heading, at = False, False, 0
    ends = TagEnds(html)

    def close() -> None:
        words = unescape("".join(text for text, _ in pieces)).split()
        if words:
            in_links = sum(len(unescape(text).split()) for text, link in pieces if link)
            blocks.append(Block(" ".join(words), len(words), min(1.0, in_links / len(words)), parts[-1][1], parts[-1][2], heading))
        pieces.clear()

    while found := _markup(html, ends, at):
        start, after, closes, tag, attributes = found
        pieces.append((html[at:start], linked))
        at = after
        if not tag:
            continue
        if tag in _SILENT:
            if not closes and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in _INLINE:
            if tag == "a":
                linked = not closes
            elif tag == "br":
                pieces.append((" ", linked))
            continue
        close()
        if tag in _HEADINGS:
            heading = not closes
        elif tag in _PARTS:
            heading = linked = False
            if not closes:
                _, in_article, in_other = parts[-1]
                in_other = in_other or _is_other_part(tag, attributes, in_article)
                parts.append((tag, in_article or tag in ("article", "main"), in_other))
                open_tags[tag] += 1
            elif open_tags[tag]:
                while (left := parts.pop()[0]) != tag:
                    open_tags[left] -= 1
                open_tags[tag] -= 1
    pieces.append((html[at:], linked))
    close()
    return blocks


def block_rows(blocks: list[Block]) -> list[tuple[float, ...]]:
    """What the tree is asked about each block of a page.

    Words and link share of the block, the one before and the one after, the words outside
    links of the blocks nearby on each side, and how the page marks the block.
    """
    edge = Block("", 0, 0.0, False, False, False)
    plain = list(accumulate((b.words * (1 - b.link_share) for b in blocks), initial=0.0))
    rows = []
    for i, (before, block, after) in enumerate(zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False)):
        rows.append((
            block.words, block.link_share, before.words, before.link_share, after.words, after.link_share,
            plain[i] - plain[max(i - NEARBY, 0)], plain[min(i + 1 + NEARBY, len(blocks))] - plain[i + 1],
            block.heading, -1 if block.in_other_part else int(block.in_article),
        ))
    return rows


def labelled_rows() -> tuple[np.ndarray, np.ndarray]:
    """The blocks of the labelled pages, without marks and with them, and those of the marked pages."""
    rows, labels = [], []
    for pages, markings in ((LABELLED_PAGES, ((False, False), (True, False), (False, True), (True, True))), (MARKED_PAGES, ((True, True),))):
        for page in pages.strip().splitlines():
            parts = [(part.strip().startswith("*"), part.strip("* ").split()) for part in page.split("|")]
            for article, others in markings:
                blocks = []
                for main, sizes in parts:
                    for size in sizes:
                        words, _, share = size.rstrip("h").partition(":")
                        blocks.append(Block("", int(words), float(share or 0), article and main, others and not main, size.endswith("h")))
                        labels.append(int(main))
                rows += block_rows(blocks)
    return np.array(rows, dtype=float), np.array(labels)


_TREE = fit_tree(*labelled_rows(), depth=10, smallest=SMALLEST)


def main_text(html: str | None) -> str:
    """The blocks that the tree takes for main text, each on a paragraph of its own."""
    blocks = text_blocks(html or "")
    return "\n\n".join(block.text for block, row in zip(blocks, block_rows(blocks), strict=True) if classify(_TREE, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, table_path(sf_dir, "pages")))
