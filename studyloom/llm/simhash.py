"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint is the bitwise majority over the hashes of a text's word shingles.
Fingerprints that differ in few bits are found without comparing all pairs: each
64-bit fingerprint is cut into two segments, and an index row is written for every
value within a small Hamming ball of one segment while the other stays as it is.
Fingerprints that meet in an index row are near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.components import connected_components
from studyloom.llm.workfolder import WorkFolder

SEGMENTS = ((0, 32), (32, 64))
# Index rows that one task groups in memory; beyond the largest number of tasks it spills.
INDEX_ROWS_PER_TASK = 500_000
MAX_INDEX_TASKS = 20_000
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)),
                         np.dtype("<u8"), len(words) - k + 1)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint as a long) for every row; a null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.record_batch([batch.column(0), found], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long")


def ball(value: Column, max_bits: int) -> Column:
    """An array of ``value`` and, for a limit above 0, the 64 values one bit away."""
    flipped = [F.transform(F.sequence(F.lit(first), F.lit(last - 1)),
                           lambda bit: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
               for first, last in SEGMENTS if max_bits]
    return F.concat(F.array(value), *flipped)


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (0 to 2).

    For two bits, both fingerprints write the value between them into the index. An
    index row holds at most one fingerprint per bit, however many copies a text has,
    and links its fingerprints to the smallest, each with its full distance checked."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    n_rows = fingerprints.count() * (65 if max_bits else 1)
    tasks = min(MAX_INDEX_TASKS, n_rows // INDEX_ROWS_PER_TASK + 1)
    # The table is small but its index is 65 times as long, so it is spread out first.
    # Nearly all keys are met once: rows are shuffled as they are, since combining them
    # before would only take memory.
    index = (fingerprints.repartition(tasks // 8 + 1, "fingerprint")
             .select(F.posexplode(ball(F.col("fingerprint"), max_bits)).alias("bit", "key")).repartition(tasks, "key"))
    changed = F.when(F.col("bit") > 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") - 1)).otherwise(F.lit(0).cast("long"))
    rows = index.groupBy("key").agg(F.bit_or(changed).alias("bits"), (F.min("bit") == 0).alias("itself"))
    rows = rows.where(F.bit_count("bits") + F.col("itself").cast("int") > 1)
    came_from = lambda value, i: F.when(i == 0, F.col("itself")).otherwise(F.getbit(F.col("bits"), i - 1) == 1)
    rows = rows.select("key", "itself", F.filter(ball(F.col("key"), max_bits), came_from).alias("met"))
    # Two fingerprints next to the same value may be two bits apart; for a limit of one
    # bit only those next to a fingerprint itself are linked, with it.
    rows = (rows.select(F.array_min("met").alias("a"), F.explode("met").alias("b")) if max_bits == 2 else
            rows.where("itself").select(F.col("key").alias("a"), F.explode("met").alias("b")))
    return rows.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: id, fingerprint (long) and component.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component is the smallest id reachable by links, the document itself included.
    Null and blank texts have fingerprint 0 and are linked like any other. Repeated
    rows are kept. A null id gets the smallest id of its component, which is null only
    if all ids there are null. Other columns are ignored."""
    work = WorkFolder(docs.sparkSession, "simhash")
    rows = work.stage(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = work.stage(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(near_links(distinct, max_bits), work)
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    placed = work.stage(placed)
    firsts = work.stage(placed.groupBy("root").agg(F.min("first").alias("component")))
    components = work.stage(placed.join(firsts, "root").select("fingerprint", "component"))
    return rows.join(components, "fingerprint").select("id", "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`, all columns kept.

    Rows are numbered once and written with their number, so repeated and null ids
    don't matter and the numbers stay when an executor is lost."""
    work = WorkFolder(docs.sparkSession, "simhash-filter")
    row = next(n for i in range(99) if (n := "_row" + "_" * i) not in docs.columns)
    numbered = work.stage(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(numbered, row, text_col, shingle_words, max_bits)
    dropped = work.stage(groups.where("id <> component").select(F.col("id").alias(row)))
    return numbered.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
