"""Extract the main text of web pages by classifying their blocks in two passes.

A block is the text between two block-level tags. The first pass decides blocks by
what they are alone: markup that names a menu, form, advert or the like, and a large
share of linked text, make one boilerplate; enough text with enough stop words makes
one content. Short blocks, and long ones without stop words, stay undecided. The
second pass gives them the label of their nearest decided neighbours. Where a page
marks its article (``article`` or ``main``), only blocks inside count, and the edges
of the article are neighbours that hold content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import slices
from strata.session import read_table

#: Characters from which a block is long enough to be judged by its words.
LONG = 70
#: Share of words that are stop words from which a long block is content.
STOP_SHARE = 0.2
#: Share of characters inside links above which a block is boilerplate.
LINK_SHARE = 0.5

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be but by for from has have he in is it not of on or she that the they this to was were which with you
aber als auch auf aus bei das dem den der des die ein eine es für im ist mit nicht sich sie sind und von werden wie zu
au avec ce dans de du elle en est et il la le les mais ne ou par pas pour qu que qui se sont sur un une vous
al como con del el ella era esta la las lo los más no para pero por se ser sin su una y
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead title tr ul
""".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
FURNITURE_TAGS = frozenset("""
aside button dialog footer form menu nav object select svg template
""".split())
#: Words in a class, id or role that name something other than the article.
FURNITURE_NAMES = frozenset("""
ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disclaimer disqus footer menu modal nav navbar navigation newsletter notice
notices popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget
""".split())
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: ``has-sidebar`` tells about the page around, not about the element itself.
_ABOUT_PAGE = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")
_NAME = re.compile(r"[a-z]+")
_NAMING = re.compile(r"""(?<![^\s"'/])(?:class|id|role)=("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_TAG = re.compile(r"<!--|<[!?]|<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)|<(?=/|\Z)")
_REST_OF_TAG = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
#: Elements whose content is not markup, with what ends them.
RAW_TAGS = {t: re.compile(f"</{t}", re.IGNORECASE) for t in "script style textarea title iframe noscript".split()}


class Block(NamedTuple):
    text: str
    linked: float       #: share of its characters inside links
    prose: bool         #: a paragraph or heading by its tag
    heading: bool
    article: bool       #: inside the element that the page marks as its article
    furniture: bool     #: markup says that it is not the article


class Place(NamedTuple):
    """What the open elements say about the text inside them."""
    furniture: bool = False
    article: bool = False
    link: bool = False


class _Blocks:
    """Collects the blocks of a page from its tags and texts."""

    def __init__(self):
        self.found: list[Block] = []
        self.here = Place()
        self.tag = ""                                   # the last block-level tag
        self.stack: list[tuple[str, Place]] = []        # open elements, each with the place around it
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.linked / len(text), self.tag in PROSE_TAGS,
                                    self.tag[:1] == "h" and self.tag[1:].isdigit(),
                                    self.here.article, self.here.furniture))
        self.parts.clear()
        self.linked = 0

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and whatever was left open inside it."""
        while self.open[tag]:
            name, self.here = self.stack.pop()
            self.open[name] -= 1
            if name == tag:
                break

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_element("p")                     # a paragraph ends where the next block starts
            self.tag = tag
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.close_element("a")
        self.stack.append((tag, self.here))
        self.open[tag] += 1
        self.here = self.place_inside(tag, attributes)

    def place_inside(self, tag: str, attributes: str) -> Place:
        named = " ".join(_NAMING.findall(attributes)).lower()
        names = set(_NAME.findall(_ABOUT_PAGE.sub("", named))) if named else set()
        furniture, article, link = self.here
        if tag in ("html", "body", "main"):
            furniture = furniture and tag == "html"
        elif tag == "article":
            furniture = furniture or bool(names & COMMENT_NAMES)
        else:
            page_head = not article and (tag == "header" or "header" in names)
            furniture = furniture or tag in FURNITURE_TAGS or page_head or bool(names & FURNITURE_NAMES)
        return Place(furniture, article or (tag in ("article", "main") and not furniture), link or tag == "a")

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.tag = ""
        self.close_element(tag)

    def text(self, data: str) -> None:
        data = unescape(data)
        self.parts.append(data)
        if self.here.link:
            self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, read in one pass over it whatever its mistakes.

    A tag, comment or script that the page's end cuts off is dropped.
    """
    html = html or ""
    page = _Blocks()
    at, quotes = 0, True
    while at < len(html):
        tag = _TAG.search(html, at)
        if tag is None:
            page.text(html[at:])
            break
        page.text(html[at:tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            close = "-->" if tag[0] == "<!--" else ">"
            stop = html.find(close, at - 2 if tag[0] == "<!--" else at)
            if stop < 0:
                break
            at = stop + len(close)
            continue
        whole = _REST_OF_TAG.match(html, at) if quotes else None
        if whole is None:                               # a quote stays open: read the other tags without quotes
            quotes = False
            stop = html.find(">", at) + 1
            if not stop:
                break
        else:
            stop = whole.end()
        if tag["slash"]:
            page.end(name)
        elif name in RAW_TAGS:
            shut = RAW_TAGS[name].search(html, stop)
            if shut is None:
                break
            stop = shut.start()
        else:
            page.start(name, html[at:stop - 1])
        at = stop
    page.end_block()
    return page.found


def stop_share(text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOP_WORDS for w in words) / len(words) if words else 0.0


def content(blocks: list[Block]) -> list[Block]:
    """The blocks that belong to the main text."""
    article = [b for b in blocks if b.article and not b.furniture]
    marked = bool(article)                  # then only the article counts, and its edges count as content
    blocks = article or blocks
    fluent = [len(b.text) >= LONG and stop_share(b.text) >= STOP_SHARE for b in blocks]
    # A page without any such block is in a language whose stop words are not known.
    unknown_language = not any(f and not b.furniture for f, b in zip(fluent, blocks))

    def alone(block: Block, fluent: bool) -> bool | None:
        if block.furniture or block.linked > LINK_SHARE:
            return False
        if fluent or unknown_language and len(block.text) >= LONG:
            return True
        return None if marked or len(block.text) < LONG else False

    def last_decided(labels: list[bool | None]) -> list[bool]:
        out, last = [], marked
        for label in labels:
            out.append(last)
            last = last if label is None else label
        return out

    first = [alone(b, f) for b, f in zip(blocks, fluent)]
    before, after = last_decided(first), last_decided(first[::-1])[::-1]
    # Between content and boilerplate, text of an article, paragraphs and headings go with the content.
    return [block for block, label, a, b in zip(blocks, first, before, after)
            if (label if label is not None
                else a and b or (a or b) and (marked or block.prose and (b or not block.heading)))]


def main_text(html: str | None) -> str:
    """The main text of one page, a line per block; empty for a page without any."""
    return "\n".join(b.text for b in content(page_blocks(html)))


def extract(pages: DataFrame, column: str = "main_text") -> DataFrame:
    """``pages`` with the main text of ``html`` in a further ``column``.

    A null or empty page has an empty text. A column of that name is replaced; all
    others, and repeated rows, stay as they are.
    """
    rest = pages.drop(column)
    schema = rest.withColumn(column, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in slices(batches, "html"):
            texts = pa.array((main_text(h.as_py()) for h in rows.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, column])

    return rest.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract(read_table(spark, tables_dir, "pages"), "text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
