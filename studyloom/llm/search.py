"""Ranked lexical search over a length-stratified index.

A document's score for a term depends on its length only through a small integer, the
normaliser m. The index is written in segments of a bounded number of terms. A segment
numbers its documents by m, so documents of equal m form a stratum, and has one row per
term, whose postings are sorted by stratum and then by how often the term occurs (tf).

A search reads the rows of its terms only. In each segment it computes one impact per
stratum and tf, bounds each stratum by the best impacts found in it, visits strata from
the highest bound down, and stops when no later one can reach the results it has.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder

# ASCII letters and digits and all characters beyond ASCII make up terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_AS_TERM = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

# Terms, with repeats, that fill a segment: some tens of megabytes in a task.
SEGMENT_TERMS = 2_000_000
# Terms of items that one pass over the index searches for, on average: a few megabytes.
TERMS_AT_ONCE = 100_000

# A segment has one row without a term: its documents' ids and normalisers, by place.
INDEX = "segment long, term binary, place array<int>, tf array<int>, doc array<long>, m array<long>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with A to Z in lower case."""
    return text.translate(_AS_TERM).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class LexicalIndex:
    rows: DataFrame
    n_docs: int
    n_terms: int

    def weight(self, df: int) -> int:
        """The weight of a term that ``df`` documents hold."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * df + 1)))


def build_index(docs: DataFrame, work: WorkFolder, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index every row of ``docs`` with an id and a text. Texts without a term count for
    nothing; repeated rows are documents of their own. Other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    counted = docs.select(F.regexp_count("text", F.lit(TERM)).cast("long").alias("n"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers stay the same when a task is repeated.
        number = TaskContext.get().partitionId() << 32
        names: defaultdict[bytes, int] = defaultdict()
        names.default_factory = names.__len__
        ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = terms_of(text.as_py())
                if found:
                    ids.append(doc)
                    texts.append(np.fromiter(map(names.__getitem__, found), np.int64, len(found)))
                    held += len(found)
                if held >= SEGMENT_TERMS:
                    yield segment(number, list(names), ids, texts, n_docs, n_terms)
                    number, held, ids, texts = number + 1, 0, [], []
                    names.clear()
        if held:
            yield segment(number, list(names), ids, texts, n_docs, n_terms)

    texts = docs.select("id", F.encode("text", "UTF-8").alias("text"))
    return LexicalIndex(work.stage(texts.mapInArrow(segments, INDEX)), n_docs, n_terms)


def segment(number: int, names: list[bytes], ids: list[int], texts: list[np.ndarray], n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The index rows of some documents, given as the numbers of their terms."""
    n = np.array([len(t) for t in texts], np.int64)
    m = 10 + 90 * n * n_docs // n_terms
    by_m = np.argsort(m, kind="stable")
    places = np.empty_like(by_m)
    places[by_m] = np.arange(len(n))
    pairs, tf = np.unique(np.concatenate(texts) * len(n) + np.repeat(places, n), return_counts=True)
    term, place = np.divmod(pairs, len(n))
    order = np.lexsort((tf, m[by_m][place], term))
    # The row of the documents comes first and has no postings.
    starts = pa.array(np.concatenate([[0], np.searchsorted(term, np.arange(len(names) + 1))]), pa.int32())
    only_first = pa.array(np.concatenate([[0], np.full(len(names) + 1, len(n))]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * (len(names) + 1), pa.int64()), pa.array([None, *names], pa.binary()),
         pa.ListArray.from_arrays(starts, pa.array(place[order], pa.int32())),
         pa.ListArray.from_arrays(starts, pa.array(tf[order], pa.int32())),
         pa.ListArray.from_arrays(only_first, pa.array(np.array(ids, np.int64)[by_m])),
         pa.ListArray.from_arrays(only_first, pa.array(m[by_m]))],
        ["segment", "term", "place", "tf", "doc", "m"])


def best_in_segment(items: dict[int, list[tuple[bytes, int]]], k: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a segment's rows to the ``k`` best documents of each item, which
    is a list of terms and weights."""

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending")])  # nulls last: the row of the documents
        docs, m = (rows[name].combine_chunks()[-1].values.to_numpy() for name in ("doc", "m"))
        held = {term: i for i, term in enumerate(rows["term"].to_pylist())}
        place, tf = (rows[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("place", "tf"))
        length = rows["tf"].combine_chunks().value_lengths().to_numpy()
        ends = np.cumsum(length)
        strata, stratum_of = np.unique(m, return_inverse=True)
        stratum = stratum_of[place]
        # Postings of one row with the same stratum and tf stand together: one impact each.
        row = np.repeat(np.arange(len(length)), length)
        new_stratum = np.append(True, (np.diff(row) != 0) | (np.diff(stratum) != 0))[:len(place)]
        first = np.flatnonzero(new_stratum | np.append(True, np.diff(tf) != 0)[:len(place)])
        impacts = np.repeat(impact(tf[first], strata[stratum[first]]), np.diff(np.append(first, len(place))))
        # The last posting of a stratum has its highest tf, and so the row's best impact there.
        last = np.append(new_stratum[1:], True)[:len(place)]

        found: list[tuple[int, int, int]] = []
        for item, terms in items.items():
            wanted = [(held[t], w) for t, w in terms if t in held]
            if not wanted:
                continue
            at = np.concatenate([np.arange(ends[i] - length[i], ends[i]) for i, _ in wanted])
            values = impacts[at] * np.repeat([w for _, w in wanted], [length[i] for i, _ in wanted])
            top = last[at]
            # Sums stay far below 2 ** 53, so they are exact as floats too.
            bounds = np.bincount(stratum[at][top], values[top], len(strata))
            visits = np.argsort(-bounds, kind="stable")
            turn = np.empty_like(visits)
            turn[visits] = np.arange(len(visits))
            turns = turn[stratum[at]]
            done, step = 0, 4
            best_docs, best_scores = np.empty(0, np.int64), np.empty(0)
            while done < len(visits) and bounds[visits[done]] > 0 and (
                    len(best_scores) < k or bounds[visits[done]] >= best_scores[-1]):
                now = (turns >= done) & (turns < done + step)
                scores = np.bincount(place[at][now], values[now], len(docs))
                hits = np.flatnonzero(scores)
                if len(hits) > k:
                    hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
                best_docs, best_scores = np.append(best_docs, docs[hits]), np.append(best_scores, scores[hits])
                order = np.lexsort((best_docs, -best_scores))[:k]
                best_docs, best_scores = best_docs[order], best_scores[order]
                done, step = done + step, step * 2
            found += zip([item] * len(best_docs), best_docs.tolist(), best_scores.astype(np.int64).tolist(), strict=True)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in
                         zip(("item", "doc", "score"), zip(*found) if found else ([], [], []), strict=True)})

    return search


def search(index: LexicalIndex, items: DataFrame, k: int, work: WorkFolder, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """(item, rank, doc, score): the ``k`` best documents of the index for every item.

    A score is the sum, over the item's distinct terms, of weight times impact; only
    scores above 0 count, and the smaller document id goes first among equal ones. Rows
    with the same item id are one item with all their terms. Items without an id, a text
    or a known term have no results."""
    lower = F.translate(F.col(text_col).cast("string"), ascii_uppercase, ascii_lowercase)
    terms = items.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("term"))
    terms = work.stage(terms.select("item", F.encode("term", "UTF-8").alias("term")).distinct())
    holding = index.rows.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum(F.size("tf")).alias("df"))
    terms = work.stage(terms.join(holding, "term"))
    passes = terms.count() // TERMS_AT_ONCE + 1
    found = []
    for i in range(passes):
        mine = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i)
        wanted: dict[int, list[tuple[bytes, int]]] = {}
        for item, term, df in mine.select("item", "term", "df").collect():
            wanted.setdefault(item, []).append((bytes(term), index.weight(df)))
        # The terms of one pass: bounded as above.
        rows = index.rows.join(F.broadcast(mine.select("term").distinct()), "term", "left_semi").unionByName(index.rows.where("term is null"))
        found.append(work.stage(rows.groupBy("segment").applyInArrow(best_in_segment(wanted, k), "item long, doc long, score long")))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")
