"""Packing of tokenised documents into fixed-length training sequences.

Exact-complement hashing: for the longest piece left, the table of lengths still
available is asked for one, two or three pieces that fill the rest of the sequence
exactly; only where none exist does the longest piece that fits go in (best fit).
The plan works on counts per length, so it is as large as the sequence length allows,
not as the corpus. Each plan entry serves all sequences of its kind at once.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.sharding import with_slots
from studyloom.llm.workfolder import WorkFolder

# The split pattern of byte-level BPE vocabularies of this kind.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs that the faster encoder is not made for.
LONG_RUN = re.compile(r"\s{2000}|\S{20000}")


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str):
    """A function from a text to its ids under a byte-level BPE tokenizer file.

    tiktoken gives the ids of the ``tokenizers`` library several times faster from
    the same vocabulary; texts with special tokens or very long runs without a break
    go through ``tokenizers`` itself."""
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write each byte as a printable character: itself, or
    # for the others the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = [token["content"] for token in spec["added_tokens"]]
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    quick = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or LONG_RUN.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: one if it fits, else full pieces after
    a first one that takes the remainder."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    id_col: str, text_col: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of each document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                rows += [(doc, i, start, length, zlib.crc32(ids[start:start + length].tobytes()))
                         for i, (start, length) in enumerate(cut(len(ids), capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, piece int, start long, length long, ids_crc32 long")


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    have = left[:gap + 1] > 0
    if have[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        low = np.arange(max(1, total - most), total // 2 + 1)
        low = low[have[low] & have[total - low]]
        for short in low[:2]:
            if total != 2 * short or left[short] > 1:
                return int(total - short), int(short)
        return None

    if found := pair(gap, gap - 1):
        return found
    for longest in np.flatnonzero(have[:gap - 1])[::-1]:
        if 3 * longest < gap:
            break
        found = pair(gap - int(longest), int(longest))
        if found and all(left[x] >= n for x, n in Counter((int(longest), *found)).items()):
            return (int(longest), *found)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Kinds of sequences, each as (pieces per length, number of such sequences),
    that use up all ``counts`` of pieces by length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    kinds = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            kind, gap = Counter([longest]), capacity - longest
            left[longest] -= 1
            while gap:
                fill = exact_fill(left, gap)
                if not fill:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    fill = (int(fits[-1]),)
                for length in fill:
                    kind[length] += 1
                    left[length] -= 1
                    gap -= length
            more = min(int(left[length]) // n for length, n in kind.items())
            for length, n in kind.items():
                left[length] -= n * more
            kinds.append((kind, 1 + more))
    return kinds


def plan_table(kinds: list[tuple[Counter, int]]) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within the length: from
    ``rank`` on, one to each of ``sequences`` sequences, then round again."""
    used: Counter = Counter()
    first, rows = 0, []
    for kind, n in kinds:
        offset = 0
        for length, copies in kind.items():
            rows.append((length, used[length], first, n, offset))
            used[length] += copies * n
            offset += copies * length
        first += n
    return pd.DataFrame(rows, columns=["length", "rank", "first", "sequences", "offset"]).sort_values(["length", "rank"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone. Only documents over ``capacity`` are cut. Repeated rows are packed each for
    itself, null ids kept; an empty table gives no rows. Other columns are ignored."""
    work = WorkFolder(docs.sparkSession, "packing")
    pieces = work.stage(document_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    # At most one row per possible length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_table(plan_sequences(counts, capacity))
    shift = 1 << 44
    starts = (plan["length"] * shift + plan["rank"]).to_numpy(np.int64)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            entry = plan.iloc[np.searchsorted(starts, frame["length"] * shift + frame["rank"], side="right") - 1]
            nth = frame["rank"].to_numpy() - entry["rank"].to_numpy()
            n = entry["sequences"].to_numpy()
            yield frame.drop(columns="rank").assign(
                sequence_id=entry["first"].to_numpy() + nth % n,
                offset=entry["offset"].to_numpy() + nth // n * frame["length"].to_numpy())

    ranked = with_slots(pieces, "length", work, "rank").select("id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInPandas(place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
