"""The manifest against a plain version that builds every level in memory."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from studyloom.llm.jobs import checked_documents
from studyloom.llm.manifest import folded, proof_digest, row_digest, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, size string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node its siblings (before, after) level by level."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j, group in enumerate(members[i:i + 3]):
                for m in group:
                    steps[m].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(digest(*run))
            held.append(sum(members[i:i + 3], []))
        nodes, members = above, held
    return nodes[0], steps


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded, verified) for rows of the tests."""
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(*r[:5]), r))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([n for _, _, n, _ in sorted(by_source[s], key=lambda x: x[:3])]) for s in sources}
    root, top = tree([trees[s][0] for s in sources])
    found = []
    for s, upper in zip(sources, top, strict=True):
        subroot, steps = trees[s]
        for (_, _, node, r), own in zip(sorted(by_source[s], key=lambda x: x[:3]), steps, strict=True):
            text = r[4].replace("\n", "") if r[4] and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 else r[4]
            fold = leaf(*r[:4], text)
            for before, after in own + upper:
                fold = digest(before, fold, after)
            found.append((r[0], node, subroot, root, digest(*[b + a for b, a in own + upper]), fold, fold == root))
    return found


def documents(n: int) -> list[tuple]:
    """One source with most rows, small ones, null and repeated values."""
    rows = [(i, ("big" if i % 3 else f"s{i % 40}"), "en", i % 7, f"line {i}\nnext é{i % 5}", "x", "y") for i in range(n)]
    return rows + [(n, None, None, None, None, None, None), (n + 1, None, "de", 0, "", "", ""), (n + 2, "alone", "de", 5, "a\n", "", ""),
                   (3, "s3", "en", 1, "again", "", ""), (3, "s3", "en", 1, "again", "", ""), (None, "Zeta", "en", 1, "no id\n", "", "")]


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_manifest_equals_plain_version(spark, tmp_path, n):
    rows = documents(n)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in checked_documents(spark, str(tmp_path)).collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a")], "id long, source string")
    prove = lambda df: with_proofs(df, row_digest(F.col("id")), F.col("source"), F.col("id"), F.struct("id")).select(
        "row.id", "leaf", "roots", proof_digest(F.col("steps")).alias("proof"), folded(F.col("leaf"), F.col("steps")).alias("root"))
    row = prove(one).first()
    assert row["leaf"] == row["root"] == row["roots"][0] == row["roots"][1] == leaf(1)
    assert row["proof"] == digest("")
    assert prove(one.limit(0)).count() == 0
