"""The main text of web pages, from flat blocks and a decision tree.

A page is cut into blocks of text at its block elements. Each block has its number of
words, the share of them inside links, the same of the blocks before and after it, and
the region that the markup around it names. A decision tree, learned from the small
table below, tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Regions: marked as something else for good, marked so by the page's layout (which may
# wrap the main text too), not marked, and marked as main text.
OTHER, LAYOUT, UNMARKED, MAIN = range(4)

# Labelled pages, one a line. A block is written as its region (o: other, u: unmarked,
# m: main), its words, those inside links, and a star if it is main text.
LABELLED = """
o6/6 o8/0 m10/0* m12/0* m40/0* m5/0* m80/2* o9/0
o5/5 o3/1 m1/0* m3/0* m2/0* m60/0* o4/1 o12/0
o7/7 m6/0* m25/2* m4/4 m5/5 m70/3* m6/6 o30/0 o22/1
m8/0* m4/0* m3/0* m6/2* m2/0* m30/0* m3/3 m12/12
m9/0* m300/10* m1/0* m1/0* m2/0* m7/3* m150/0*
o40/0 o35/5 m12/0* m90/0* m15/6* m20/0* o50/2 o60/0 o45/0
m2/0* m1/0*
o1/0 m1/0* o1/0
o1/1 o2/2 m22/0*
o2/2 o1/1 m9/0* o1/1
o4/4 m1/0* m3/0* o2/2
m7/0* m40/0* m3/3 m2/0* m4/4 m35/0* m2/2
o1/1 m120/0* o3/3 m2/0* o3/3
m500/0*
m10/0* m15/1* m13/1* m18/1* m40/3* m12/1* m17/1*
u8/8 u2/2 u3/3 u7/0* u45/1* u60/0* u9/0* u38/2* u5/5 u12/1
u18/1 u4/4 u3/3 u9/0* u55/0* u7/0* u70/4* u10/3 u6/6
u1/1 u1/1 u2/2 u1/1 u6/0* u110/3* u85/0* u25/1* u4/4 u3/3 u8/0
u12/12 u5/0* u30/0* u4/0* u28/0* u33/2* u14/10 u9/9
u3/3 u20/15 u8/0* u200/5* u16/0* u90/0* u7/7 u11/2
u4/0* u35/0* u50/0*
u6/0* u20/0* u15/0* u40/1*
u5/0*
u1/0*
u250/4*
u2/2 u2/2 u400/9* u2/2
"""

FEATURES = ("region", "words", "linked", "words_before", "linked_before", "words_after", "linked_after")
BLOCKS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), *[T.StructField(name, T.DoubleType()) for name in FEATURES]]))

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their text is never shown as part of a page's text.
SILENT_TAGS = frozenset("button canvas datalist iframe noscript object option script select style svg template textarea title".split())
OTHER_TAGS = frozenset("aside dialog footer nav search".split())
MAIN_TAGS = frozenset(("article", "main"))

# Words in a class, id or role that name something other than the main text.
OTHER_WORDS = frozenset("""ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus gdpr modal navigation newsletter notice notification pager pagination
    popup promo promoted promotion related replies reply respond share sharing social sponsor sponsored subscribe toolbar
    tooltip widget""".split())
LAYOUT_WORDS = frozenset("banner footer form masthead menu nav navbar search sidebar topbar".split())
BESIDE_WORDS = frozenset(("has", "no", "with", "without"))
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())


def region_inside(tag: str, attributes: list[tuple[str, str | None]], around: int) -> int:
    """The region of an element's text, given the region around it."""
    if around == OTHER:
        return OTHER
    words: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for name, value in attributes:
            if name in ("class", "id", "role", "itemprop") and value:
                words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
                words.update(value.lower().split() if name == "itemprop" else ())
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                return OTHER
    if tag in OTHER_TAGS or words & OTHER_WORDS:
        return OTHER
    if tag in MAIN_TAGS:
        return MAIN
    # The head of an article has its title, that of a page has not.
    heads = (tag == "header" or "header" in words) and around != MAIN and not words & MAIN_WORDS
    # "with-sidebar" is said of what stands beside one.
    if tag == "form" or heads or (words & LAYOUT_WORDS and not words & BESIDE_WORDS):
        return LAYOUT
    return MAIN if words & MAIN_WORDS and around == UNMARKED else around


class BlockReader(HTMLParser):
    """Collects a page's blocks as (text, region, words, words inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int]] = []
        self.silent = self.links = 0
        self.text: list[str] = []
        self.linked: list[str] = []

    def region(self) -> int:
        return self.open[-1][1] if self.open else UNMARKED

    def end_block(self) -> None:
        if self.text:
            words = "".join(self.text).split()
            if words:
                linked = len("".join(self.linked).split())
                self.blocks.append((" ".join(words), self.region(), len(words), min(linked, len(words))))
            self.text, self.linked = [], []

    def close_to(self, place: int) -> None:
        """Close the open elements from this place on."""
        for tag, _ in self.open[place:]:
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.open[place:]

    def find_open(self, tag: str, within: frozenset[str]) -> int | None:
        """The place of the innermost open element ``tag``, not looking past ``within``."""
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                return place
            if self.open[place][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            # A paragraph ends where the next block starts, a list item at the next one.
            for ended, within in (("p", BLOCK_TAGS), *((("li", frozenset(("ul", "ol", "menu"))),) if tag == "li" else ())):
                if (place := self.find_open(ended, within)) is not None:
                    self.close_to(place)
        if tag in VOID_TAGS:
            self.handle_data(" ")
            return
        self.open.append((tag, region_inside(tag, attrs, self.region())))
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end of a tag means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        block = tag in BLOCK_TAGS
        if block:
            self.end_block()
        if (place := self.find_open(tag, frozenset() if block else BLOCK_TAGS)) is not None:
            self.close_to(place)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            # A space parts the words of two links.
            self.linked.append(data if self.links else " ")


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def with_neighbours(blocks: list[tuple[str, int, int, int]]) -> list[dict[str, Any]]:
    """The blocks with their :data:`FEATURES`; a missing neighbour has no words."""
    sizes = [(0.0, 0.0), *((float(words), linked / words) for *_, words, linked in blocks), (0.0, 0.0)]
    return [{"text": text, **dict(zip(FEATURES, (float(max(region, LAYOUT)), *sizes[i], *sizes[i - 1], *sizes[i + 1]), strict=True))}
            for i, (text, region, _, _) in enumerate(blocks, 1)]


def labelled_blocks() -> list[tuple[float, list[float]]]:
    """(1 for main text or else 0, features) for every block of :data:`LABELLED`."""
    rows = []
    for page in LABELLED.split("\n"):
        marks = re.findall(r"([oum])(\d+)/(\d+)(\*?)", page)
        blocks = with_neighbours([("", {"o": OTHER, "u": UNMARKED, "m": MAIN}[r], int(words), int(linked)) for r, words, linked, _ in marks])
        rows += [(float(bool(star)), [b[name] for name in FEATURES]) for b, (*_, star) in zip(blocks, marks, strict=True)]
    return rows


def fit_tree(spark: SparkSession, depth: int = 8) -> Any:
    """The root of the decision tree learned from the labelled blocks."""
    rows = spark.createDataFrame([(label, Vectors.dense(values)) for label, values in labelled_blocks()], ["label", "features"])
    return DecisionTreeClassifier(maxDepth=depth, maxBins=128, seed=1).fit(rows.coalesce(1))._call_java("rootNode")


def decision(node: Any, block: Column) -> Column:
    """The tree as one expression over a block: whether it is main text."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    return F.when(block[FEATURES[split.featureIndex()]] <= split.threshold(), decision(node.leftChild(), block)).otherwise(
        decision(node.rightChild(), block))


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with their main text in place of the HTML, as column ``text``: the blocks
    of main text in page order, joined by a space.

    A page without main text, a null one included, has an empty text. All other columns
    and all rows are kept; a column that is called ``text`` already is replaced."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]))
        for batch in batches:
            found = [with_neighbours(page_blocks(html.as_py() or "")) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["kept", "blocks"])

    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col(html_col).cast("string").alias("html"))
    rows = rows.mapInArrow(blocks, T.StructType([rows.schema["kept"]]).add("blocks", BLOCKS))
    tree = fit_tree(pages.sparkSession)
    chosen = F.transform(F.filter("blocks", lambda b: decision(tree, b)), lambda b: b["text"])
    return rows.select(*[F.col(f"kept.`{c}`") for c in kept], F.array_join(chosen, " ").alias("text"))
