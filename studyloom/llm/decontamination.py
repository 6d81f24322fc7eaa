"""Test items of a benchmark found inside documents.

Items are partitioned by size, and each keeps a MinHash sketch: the smallest hashes
among its word shingles, as many as its size class needs so that a document holding
the wanted share of an item must hold one of them. A sketch hash met in a document
makes a candidate, and the share of the item's shingles in the document decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


class WordHashes(dict):
    """Hashes of the words met so far; emptied when it grows large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def shingle_hashes(words: list[str], size: int, known: WordHashes) -> np.ndarray:
    """A hash for each run of ``size`` words, or one for all words if they are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ each[i:len(each) - size + 1 + i]) * FACTOR
        total ^= total >> np.uint64(29)
    return total


def shingles(words: list[str], size: int) -> set[str]:
    size = min(size, len(words))
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


class ItemIndex:
    """MinHash sketches of a bounded block of items."""

    def __init__(self, items: list[tuple[int, str]], size: int, threshold: float):
        self.items, self.size, self.threshold = items, size, threshold
        known, hashes, owners = WordHashes(), [], []
        for i, (_, text) in enumerate(items):
            own = np.unique(shingle_hashes(WORDS.findall(text.lower()), size, known))
            if len(own):
                size_class = 1 << (len(own) - 1).bit_length()
                sketch = own[:int((1 - threshold) * size_class + 1e-9) + 1]
                hashes.append(sketch)
                owners.append(np.full(len(sketch), i))
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.owners = np.concatenate(owners) if owners else np.empty(0, np.int64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, text: str | None, known: WordHashes) -> list[tuple[int, float]]:
        """(item id, share of its shingles in the text) for items at the threshold."""
        words = WORDS.findall((text or "").lower())
        found = shingle_hashes(words, self.size, known)
        found = np.unique(found[self.maybe[found >> np.uint64(64 - FILTER_BITS)]])
        low, high = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, side="right")
        candidates = sorted({int(self.owners[i]) for a, b in zip(low, high, strict=True) for i in range(a, b)})
        if not candidates:
            return []
        here, hits = shingles(words, self.size), []
        for i in candidates:
            wanted = shingles(WORDS.findall(self.items[i][1].lower()), self.size)
            share = len(wanted & here) / len(wanted)
            if share >= self.threshold:
                hits.append((self.items[i][0], share))
        return hits


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """All items with a text, in blocks of about ``block_chars`` characters."""
    block, chars = [], 0
    rows = items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contaminated_documents(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                           block_chars: int = 50_000_000, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, containment) for each document row and each item of which it holds
    at least ``threshold`` of the distinct word shingles.

    Case and punctuation don't count. A text with fewer words than a shingle is one
    shingle, so a very short item is found only where it is the whole document. Texts
    that are null or without words match nothing. Repeated rows and items each count.
    Items are sent out in blocks of bounded size; the documents are read once a block."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, item_id long, containment double"
    result = spark.createDataFrame([], schema)
    for block in item_blocks(items, item_id_col, item_text_col, block_chars):
        index = spark.sparkContext.broadcast(ItemIndex(block, shingle_words, threshold))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                        for hit in index.value.search(text.as_py(), known)]
                yield pa.record_batch([pa.array([h[i] for h in hits], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                      ["id", "item_id", "containment"])

        result = result.union(rows.mapInArrow(search, schema))
    return result


def without_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                         block_chars: int = 50_000_000, text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no item (see
    :func:`contaminated_documents`). Rows are filtered where they are read."""
    spark, place = docs.sparkSession, docs.columns.index(text_col)
    for block in item_blocks(items, item_id_col, item_text_col, block_chars):
        index = spark.sparkContext.broadcast(ItemIndex(block, shingle_words, threshold))

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                yield batch.filter(pa.array([not index.value.search(text.as_py(), known) for text in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
