"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from studyloom.llm import search as S
from studyloom.llm.jobs import benchmark_search

DOCS = "doc_id long, text string, term string, segment string"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate(LOWER))


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted: dict[int, set[str]] = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, held in wanted.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in held if c[t])
            scored += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def made_up(seed: int = 3) -> tuple[list[tuple], list[tuple]]:
    """Words of uneven frequency, copies, ties, odd texts, and clashing column names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=3)) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(i, docs[7][1]) for i in range(600, 900)]
    docs += [(900, None), (901, ""), (902, "  .,;"), (903, " x Y"), (904, "ÀB-c_d\x00e 9"), (905, text(30_000)), (1, docs[1][1])]
    items = [(i, text(12)) for i in range(40)] + [(40, None), (41, ""), (42, "unheardof"), (None, text(5)), (3, text(5)), (43, docs[7][1]),
                                                  (44, "àb Àb C e 9 x y")]
    return [(*d, "x", "y") for d in docs], items


def test_search_equals_plain_version(spark, tmp_path, monkeypatch):
    docs, items = made_up()
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = sorted(tuple(r) for r in benchmark_search(spark, str(tmp_path)).collect())
    assert got == expected(docs, items, 10)
    # Several passes over the items give the same.
    monkeypatch.setattr(S, "TERMS_AT_ONCE", 100)
    assert sorted(tuple(r) for r in benchmark_search(spark, str(tmp_path)).collect()) == got


def test_segments_of_few_documents():
    """Many small segments, where bounds end most visits early, give the same best ones."""
    docs, items = made_up(4)
    texts = [(doc, S.terms_of(text.encode())) for doc, text, *_ in docs if terms(text)]
    n_terms = sum(len(t) for _, t in texts)
    df = Counter(t for _, found in texts for t in set(found))
    index = S.LexicalIndex(None, len(texts), n_terms)
    wanted: dict[int, list] = {}
    for item, text in items:
        if item is not None:
            held = {t for t, _ in wanted.get(item, [])} | {t.encode() for t in terms(text)}
            wanted[item] = [(t, index.weight(df[t])) for t in held if t in df]
    found = []
    for start in range(0, len(texts), 50):
        part = texts[start:start + 50]
        names = {t: i for i, t in enumerate(dict.fromkeys(t for _, held in part for t in held))}
        rows = S.segment(start, list(names), [doc for doc, _ in part], [np.array([names[t] for t in held]) for _, held in part],
                         len(texts), n_terms)
        found += S.best_in_segment(wanted, 10)(pa.Table.from_batches([rows])).to_pylist()
    best = []
    for item in wanted:
        mine = sorted((-r["score"], r["doc"]) for r in found if r["item"] == item)
        best += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(mine[:10], 1)]
    assert sorted(best) == expected(docs, items, 10)


def test_no_documents_and_no_items(spark, tmp_path):
    docs, items = made_up()
    for name, d, i in (("a", [], items), ("b", docs[:5], []), ("c", [(1, None, "", "")], items)):
        spark.createDataFrame(d, DOCS).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame(i, "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
        assert benchmark_search(spark, str(tmp_path / name)).count() == 0
