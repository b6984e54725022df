"""The main text of web pages, by comparing the pages of a site.

Pages of one host share a frame. Each page becomes a tree of its block
elements, in which a run of paragraphs or list entries is one slot. The trees
of a host are aligned by simple tree matching with the host's commonest tree.
A slot that holds the same text on one page after another belongs to the frame;
a slot whose text varies holds content. What pages say about themselves counts
too: elements such as ``nav`` and names such as "sidebar" are never content,
and the paragraphs and headings of an ``article`` always are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.session import materialize

#: A frame is learned from at least so many different pages, of which at least this share repeats a slot's text.
LEAST_PAGES = 3
REPEATED_PERCENT = 50

# Text in these elements isn't shown or isn't part of an article.
HIDDEN = set("button canvas datalist dialog iframe noscript object script select style svg template textarea title".split())
FRAME = set("aside footer form menu nav".split())
ARTICLE = {"article", "main"}
# Elements that stand alone on their lines. Several of the second kind in one parent are one slot.
CONTAINERS = set("address article aside body details div dl fieldset figure footer form header hgroup html main menu nav ol search section table ul".split())
LINES = set("blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = CONTAINERS | LINES
# An element of the first set ends where the named one begins, unless one of the second set lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Words of class names, ids and roles that tell a part of the frame.
FRAME_NAMES = set(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer
    gdpr masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion related
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus", "respond", "replies"}

MOST_LEVELS = 32
MOST_CONTAINERS = 8
_NAME = re.compile(r"[a-z]+")
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"


class Slot:
    """A place in the tree of a page that one element, or several alike, fill."""

    def __init__(self, tag: str, level: int) -> None:
        self.tag, self.level, self.number = tag, level, 0
        self.inner: dict[tuple[str, int], Slot] = {}
        self.texts: list[str] = []

    def child(self, tag: str, place: int) -> Slot:
        if self.level == MOST_LEVELS:
            return self
        return self.inner.setdefault((tag, place), Slot(tag, self.level + 1))

    def walk(self) -> Iterator[Slot]:
        yield self
        for slot in self.inner.values():
            yield from slot.walk()


class Element:
    def __init__(self, tag: str, slot: Slot, around: Element | None = None, dropped: str = "", article: bool = False) -> None:
        self.tag, self.slot, self.around = tag, slot, around
        #: Why the text inside isn't content: its "tag", a "name", "comments", or nothing.
        self.dropped = dropped
        self.article = article or (around is not None and around.article)
        #: The nearest element, this one included, whose text isn't content.
        self.dropper: Element | None = self if dropped or around is None else around.dropper
        self.seen: dict[str, int] = {}

    def is_dropped(self) -> bool:
        dropper = self.dropper
        while dropper.around is not None and not dropper.dropped:
            dropper = dropper.around.dropper
        return dropper.around is not None


class PageReader(HTMLParser):
    """Reads a page into ``blocks``: text, its slot, and the nearest element that decides whether it is content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Slot("", 0)
        self.open = [Element("", self.root)]
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[Slot, Element, bool, str]] = []
        self.text: list[tuple[Element, str]] = []

    def read(self, html: str) -> PageReader:
        self.feed(html)
        if self.rawdata.startswith("<!--"):  # a comment without an end hides the rest
            self.rawdata = ""
        self.close()
        self.end_block()
        return self

    def end_block(self) -> None:
        parts: dict[Element, list[str]] = {}
        for element, text in self.text:
            parts.setdefault(element.dropper, []).append(text)
        self.text.clear()
        for dropper, texts in parts.items():
            if text := " ".join("".join(texts).split()):
                self.blocks.append((self.open[-1].slot, dropper, self.open[-1].article, text))

    def leave(self, depth: int) -> None:
        if any(e.tag in BLOCKS for e in self.open[depth:]):
            self.end_block()
        self.count.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]

    def leave_tag(self, tags: set[str], unless: set[str]) -> None:
        """End the innermost open element of ``tags``, unless it is further out than one of ``unless``."""
        if any(self.count[tag] > 0 for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in tags:
                    return self.leave(depth)
                if self.open[depth].tag in unless:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.leave_tag({"p", "title"}, set())
        if tag in ARTICLE and not self.open[-1].article:
            # A menu that was never closed, or a form around the whole page.
            for part in ("button", "select", "menu", "nav", "form"):
                self.leave_tag({part}, set())
        if tag in SIBLINGS:
            self.leave_tag(*SIBLINGS[tag])
        around = self.open[-1]
        if tag in VOID:
            self.end_block() if tag == "hr" else self.text.append((around, " " if tag == "br" else ""))
            return
        given = dict(attrs)
        names = set(_NAME.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()))
        dropped = ""
        if tag in HIDDEN or tag in FRAME or (tag == "header" and not around.article) or "hidden" in given:
            dropped = "tag"
        elif names & COMMENT_NAMES and tag != "body":
            dropped = "comments"
        elif tag not in ("html", "body", *ARTICLE) and (names & FRAME_NAMES or ("header" in names and not around.article)):
            dropped = "name"
        slot = around.slot
        if tag in BLOCKS:
            self.end_block()
            place = around.seen[tag] = around.seen.get(tag, -1) + 1
            slot = slot.child(tag, min(place, MOST_CONTAINERS - 1) if tag in CONTAINERS else 0)
        elif tag in ("td", "th"):
            self.text.append((around, " "))
        article = tag in ARTICLE and not dropped
        if article and not around.article:
            # An element around the whole article can be called "with-sidebar".
            for outer in self.open:
                outer.dropped = "" if outer.dropped == "name" else outer.dropped
        self.open.append(Element(tag, slot, around, dropped, article))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.leave_tag({tag}, set() if tag in BLOCKS | HIDDEN else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def read_page(html: str | None) -> dict:
    """The tree of a page as ``shape``, its ``blocks``, and a digest of the text in each slot (``fills``)."""
    page = PageReader().read(html or "")
    slots = list(page.root.walk())
    for number, slot in enumerate(slots):
        slot.number = number
    judged = []
    for slot, dropper, article, text in page.blocks:
        slot.texts.append(text)
        judged.append((slot, article, dropper.is_dropped(), text))
    marked = any(article and not dropped for _, article, dropped, _ in judged)
    blocks = [
        {"slot": slot.number, "text": text, "certain": article and slot.tag in LINES}
        for slot, article, dropped, text in judged
        if not dropped and (article or not marked)
    ]
    return {
        "shape": " ".join(f"{slot.level}{slot.tag}" for slot in slots[1:]),
        "blocks": blocks,
        "fills": [{"slot": s.number, "fill": _digest("\n".join(s.texts))} for s in slots if s.texts],
        "body": _digest("\n".join(b["text"] for b in blocks)),
    }


def tree(shape: str) -> list:
    """``[tag, number, children]`` of the tree that ``shape`` writes down."""
    path = [["", 0, []]]
    for number, (level, tag) in enumerate(re.findall(r"(\d+)([a-z]+\d?)", shape), 1):
        node = [tag, number, []]
        del path[int(level) :]
        path[-1][2].append(node)
        path.append(node)
    return path[0]


def matched(a: list, b: list) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs with equal tags that keeps parents and order."""
    sizes: dict[tuple[int, int], list[list[int]]] = {}

    def size(x: list, y: list) -> int:
        if x[0] != y[0]:
            return 0
        if (x[1], y[1]) not in sizes:
            best = [[0] * (len(y[2]) + 1)]
            for inner in x[2]:
                row = [0]
                for k, other in enumerate(y[2]):
                    row.append(max(row[k], best[-1][k + 1], best[-1][k] + size(inner, other)))
                best.append(row)
            sizes[x[1], y[1]] = best
        return sizes[x[1], y[1]][-1][-1] + 1

    pairs, todo = {}, [(a, b)] if size(a, b) else []
    while todo:
        x, y = todo.pop()
        pairs[x[1]] = y[1]
        best, i, j = sizes[x[1], y[1]], len(x[2]), len(y[2])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((x[2][i], y[2][j]))
    return pairs


def _parsed(pages: DataFrame) -> DataFrame:
    blocks = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("certain", pa.bool_())]))
    fills = pa.list_(pa.struct([("slot", pa.int32()), ("fill", pa.int64())]))
    kinds = {"shape": pa.string(), "blocks": blocks, "fills": fills, "body": pa.int64()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_page(html.as_py()) for html in batch["html"]]
            columns = [pa.array([page[name] for page in read], kind) for name, kind in kinds.items()]
            own = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in own), *columns], [*own, *kinds])

    host = F.lower(F.nullif(F.regexp_extract("url", _HOST, 1), F.lit("")))
    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        parse,
        f"page_id {page_id}, url string, host string, shape string, blocks array<struct<slot: int, text: string, certain: boolean>>,"
        "fills array<struct<slot: int, fill: long>>, body long",
    )


def aligned_slots(shapes: DataFrame) -> DataFrame:
    """``host, shape, slot, place``: where each slot of every tree lies in the commonest tree of its host.

    ``shapes`` has ``host, shape, pages``. Slots without a partner get a place by their path, a negative number.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for shape, common in zip(batch["shape"].to_pylist(), batch["common"].to_pylist(), strict=True):
                own = tree(shape)
                pairs = matched(own, tree(common))
                own_places, todo = {}, [(own, "")]
                while todo:
                    (tag, number, inner), path = todo.pop()
                    path = f"{path}/{tag}"
                    own_places[number] = pairs.get(number, -abs(_digest(path)) - 1)
                    todo += [(node, path) for node in inner]
                places.append([own_places[n] for n in range(len(own_places))])
            column = pa.array(places, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["host"], batch["shape"], column], ["host", "shape", "places"])

    common = shapes.groupBy("host").agg(F.max(F.struct("pages", "shape")).alias("most")).select("host", F.col("most.shape").alias("common"))
    placed = shapes.select("host", "shape").join(common, "host").mapInArrow(align, "host string, shape string, places array<long>")
    return placed.select("host", "shape", F.posexplode("places").alias("slot", "place"))


def frame_slots(parsed: DataFrame) -> DataFrame:
    """``host, shape, frame``: the slots of each tree whose text the host's pages repeat.

    Pages with the same main text count once, so copies of an article don't make it a part of the frame.
    """
    pages = parsed.where("host IS NOT NULL")
    slots = materialize(aligned_slots(pages.groupBy("host", "shape").agg(F.count("*").alias("pages"))), "page-slots")
    once = pages.groupBy("host", "body").agg(F.min(F.struct("shape", "fills")).alias("page"))
    fills = once.select("host", F.col("page.shape").alias("shape"), F.inline("page.fills"))
    texts = fills.join(slots, ["host", "shape", "slot"]).groupBy("host", "place", "fill").agg(F.count("*").alias("pages"))
    repeated = F.sum(F.when(F.col("pages") > 1, F.col("pages")).otherwise(0))
    places = texts.groupBy("host", "place").agg(F.sum("pages").alias("pages"), repeated.alias("repeated"))
    frame = places.where((F.col("pages") >= LEAST_PAGES) & (100 * F.col("repeated") >= REPEATED_PERCENT * F.col("pages")))
    return slots.join(frame.select("host", "place"), ["host", "place"]).groupBy("host", "shape").agg(F.collect_set("slot").alias("frame"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. Pages without an article, NULL
    and empty ones have an empty text. Pages without a host in their ``url`` are
    judged by their own elements alone. Repeated rows stay; other columns are ignored.
    """
    parsed = materialize(_parsed(pages), "parsed-pages")
    # Stored, so that Spark knows its size and sends it to the texts where it is small.
    frames = materialize(frame_slots(parsed), "page-frames")
    open_blocks = F.exists("blocks", lambda b: ~b["certain"])
    judged = parsed.where(open_blocks).join(frames, ["host", "shape"], "left")
    content = F.filter("blocks", lambda b: b["certain"] | F.col("frame").isNull() | ~F.array_contains("frame", b["slot"]))
    kept = judged.withColumn("blocks", content).select("page_id", "url", "blocks")
    every = parsed.where(~open_blocks).select("page_id", "url", "blocks").unionByName(kept)
    return every.select("page_id", "url", F.array_join("blocks.text", "\n").alias("text"))
