"""Long passages that occur in more than one document, by a sparse suffix array.

Only suffixes that start at minimisers are kept: of every window of neighbouring seeds
(runs of words), the one with the smallest hash. Documents that share a long passage
share its minimisers. Around suffixes whose seed occurs in several documents, every run
of words as long as the shortest passage is hashed, and runs held by several documents
are put together. No order of suffixes decides what is compared, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.decontamination import WORDS, WordHashes
from studyloom.llm.workfolder import WorkFolder

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = (np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    up, down = (np.concatenate(([np.uint64(1)], np.multiply.accumulate(b[:-1]))) for b in both)
    return up, down


def seed_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` of the hashed words."""
    up, down = powers(1 << max(16, len(words).bit_length()))
    sums = np.concatenate(([np.uint64(0)], np.add.accumulate(words * up[:len(words)])))
    runs = (sums[size:] - sums[:-size]) * down[:len(words) - size + 1]
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def minimisers(seeds: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest seed of every window."""
    if len(seeds) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(seeds, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def sampled_suffixes(docs: DataFrame, size: int, window: int) -> DataFrame:
    """(doc, seed, place) for every minimiser; ``docs`` has doc and text."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = word_hashes(text.as_py(), known)
                if len(words) >= size + window - 1:
                    seeds = seed_hashes(words, size)
                    places = minimisers(seeds, window)
                    found.append((np.full(len(places), doc), seeds[places].view(np.int64), places.astype(np.int32)))
            yield pa.record_batch([np.concatenate(column) for column in zip(*found, strict=True)], ["doc", "seed", "place"])

    return docs.mapInArrow(sample, "doc long, seed long, place int")


def runs_around(docs: DataFrame, size: int, length: int) -> DataFrame:
    """(run, doc, first): the hash and first word of every run of ``length`` words that
    holds the seed at one of the wanted ``places`` of its document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = []
                part = batch.slice(start, 200)
                for doc, text, places in zip(part.column(0).to_pylist(), part.column(1), part.column(2), strict=True):
                    runs = seed_hashes(word_hashes(text.as_py(), known), length)
                    firsts = np.asarray(places.as_py())[:, None] - np.arange(length - size + 1)
                    held = np.zeros(len(runs), bool)
                    held[firsts[(firsts >= 0) & (firsts < len(runs))]] = True
                    firsts = np.flatnonzero(held)
                    found.append((runs[firsts].view(np.int64), np.full(len(firsts), doc), firsts.astype(np.int32)))
                yield pa.record_batch([np.concatenate(column) for column in zip(*found, strict=True)], ["run", "doc", "first"])

    return docs.mapInArrow(read, "run long, doc long, first int")


def in_several(rows: DataFrame, key: str) -> DataFrame:
    """(key, least, most) for keys that more than one document holds."""
    return rows.groupBy(key).agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least <> most")


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, words, other_id): each stretch of a document, counted in words from 0,
    that is covered by passages of at least ``min_words`` words of other documents, and
    one of these.

    Case and punctuation don't count. Every such passage is found. Rows with the same id
    and text are one document. Null and shorter texts have no passages; other columns are
    ignored."""
    work = WorkFolder(docs.sparkSession, "repeats")
    reach = min_words // 2 - 1
    size = min_words - reach
    text = F.col(text_col).cast("string")
    keyed = docs.select(F.xxhash64(F.col(id_col), text).alias("doc"), text.alias("text"), F.col(id_col).alias("id"))
    suffixes = work.stage(sampled_suffixes(keyed.select("doc", "text"), size, reach + 1))
    shared = work.stage(in_several(suffixes, "seed").select("seed"))
    wanted = work.stage(suffixes.join(shared, "seed").groupBy("doc").agg(F.collect_set("place").alias("places")))
    work.drop(suffixes)
    runs = work.stage(runs_around(keyed.join(wanted, "doc").select("doc", "text", "places"), size, min_words))
    other = F.when(F.col("least") == F.col("doc"), F.col("most")).otherwise(F.col("least"))
    matches = work.stage(runs.join(work.stage(in_several(runs, "run")), "run").select(
        "doc", "first", (F.col("first") + min_words).alias("last"), other.alias("other")))
    work.drop(runs)
    # Overlapping matches of a document become one stretch.
    by_place = Window.partitionBy("doc").orderBy("first", "last")
    so_far = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.withColumn("new", (F.coalesce(so_far, F.lit(-1)) < F.col("first")).cast("int"))
    spans = spans.withColumn("span", F.sum("new").over(by_place)).groupBy("doc", "span").agg(
        F.min("first").alias("start"), (F.max("last") - F.min("first")).alias("words"), F.min("other").alias("other"))
    ids = work.stage(keyed.select("doc", "id").distinct())
    others = ids.select(F.col("doc").alias("other"), F.col("id").alias("other_id"))
    return spans.join(ids, "doc").join(others, "other").select("id", "start", "words", "other_id")
