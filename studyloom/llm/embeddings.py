"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours found so far. Neighbours of the same
vector are likely neighbours of each other, so each pass compares the members of every
list and of those who list it, and keeps what is nearer. Pairs at the threshold become
links, and what they connect becomes a group. The search then starts again with lists of
vectors outside the own group only, so that many near neighbours never hide a link to
another group. In the end each group is compared in blocks, so link counts are exact there.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.components import connected_components
from studyloom.llm.workfolder import WorkFolder

PAIRS = "a long, b long, cosine double"
CHUNK = 256  # vectors compared with each other for the first lists
OFFERS = 4  # nearest pairs that one list offers to each of its members
BLOCK = 512  # vectors of a group that are compared at once


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector as the bytes of doubles of length 1) of the vectors that can
    have links: with a label, and neither null, zero nor with null or infinite parts."""
    def scale(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for vector in frame["vector"]:
                v = np.array(vector, np.float64)
                top = np.abs(v).max(initial=0.0)
                v = v / top if top and np.isfinite(top) else v * 0.0
                norm = np.sqrt(v @ v)
                out.append((v / norm).tobytes() if norm > 0 else None)
            frame = frame.assign(vector=out)
            yield frame[frame["vector"].notna()]

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = rows.where("id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null or isnan(x))")
    return sound.mapInPandas(scale, "id long, label string, vector binary")


def matrix(cells: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(cells), np.float64).reshape(len(cells), -1)


def nearest_pairs(ids: np.ndarray, vectors: np.ndarray, groups: np.ndarray, most: int) -> pd.DataFrame:
    """For each vector its ``most`` nearest ones of other groups, as rows of :data:`PAIRS`."""
    cosines = vectors @ vectors.T
    cosines[groups[:, None] == groups[None, :]] = -2.0
    most = min(most, len(ids) - 1)
    best = np.argpartition(-cosines, most - 1, axis=1)[:, :most] if most else np.empty((len(ids), 0), np.int64)
    own = np.repeat(np.arange(len(ids)), most)
    pairs = pd.DataFrame({"a": ids[own], "b": ids[best.ravel()], "cosine": cosines[own, best.ravel()]})
    return pairs[pairs["cosine"] > -2.0]


def first_lists(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Neighbours among vectors that lie close in the order of a random code."""
    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = np.zeros(len(frame), np.int64)
            widths = frame["vector"].map(len)
            for width in widths.unique():
                own = (widths == width).to_numpy()
                planes = np.random.default_rng(seed).standard_normal((width // 8, 24))
                codes[own] = (matrix(frame["vector"][own].tolist()) @ planes > 0) @ (1 << np.arange(24)[::-1])
            yield frame.assign(code=codes)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(["label", frame["vector"].map(len)], sort=False):
                for start in range(0, len(part), CHUNK):
                    chunk = part.iloc[max(0, min(start, len(part) - CHUNK)):start + CHUNK]
                    yield nearest_pairs(chunk["id"].to_numpy(), matrix(chunk["vector"].tolist()), chunk["component"].to_numpy(), size)

    coded = points.select("id", "label", "vector", "component").mapInPandas(
        code, "id long, label string, vector binary, component long, code long")
    ordered = coded.repartitionByRange("label", "code", "id").sortWithinPartitions("label", "code", "id")
    return ordered.mapInPandas(compare, PAIRS)


def best_lists(pairs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The ``size`` nearest of each vector; four times as many if all those are links."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    ranked = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("place", place)
    return ranked.where((F.col("place") <= size) | ((F.col("place") <= 4 * size) & (F.col("cosine") >= threshold))).drop("place")


def neighbours_of_neighbours(lists: DataFrame, near: DataFrame, points: DataFrame, size: int) -> DataFrame:
    """New pairs of different groups among the members of each list and those who list
    its owner. ``near`` holds neighbours inside the groups: they lead from one link
    between two groups to the next."""
    def join_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [nearest_pairs(*(np.array([m[c] for m in members]) if c != "vector" else matrix([m[c] for m in members])
                                     for c in ("id", "vector", "component")), OFFERS)
                     for members in frame["members"]]
            if found:
                yield pd.concat(found).drop_duplicates(["a", "b"])

    sides = [pairs.select("a", "b", F.lit(inside).alias("inside")) for pairs, inside in ((lists, False), (near, True))]
    both = sides[0].union(sides[1])
    both = both.union(both.select("b", "a", "inside")).distinct()
    # A vector that very many list meets a part of them, another one in each pass.
    turn = Window.partitionBy("a", "inside").orderBy(F.xxhash64("a", "b", F.rand(7)))
    both = both.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= F.when(F.col("inside"), size).otherwise(3 * size))
    members = both.join(points.select(F.col("id").alias("b"), "vector", "component"), "b").groupBy("a").agg(
        F.collect_list(F.struct(F.col("b").alias("id"), "vector", "component")).alias("members"))
    return members.select("members").mapInPandas(join_lists, PAIRS)


def join_groups(points: DataFrame, links: DataFrame, work: WorkFolder) -> DataFrame:
    """``points`` with one component for all components that ``links`` (a, b) connect."""
    joined = connected_components(links, work).toDF("component", "joined")
    return work.stage(points.join(joined, "component", "left").select(
        "id", "label", "vector", "copies", F.coalesce("joined", "component").alias("component")))


def links_in_groups(points: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """(id, links): for each vector of a group the number of vectors of the group at the
    threshold, copies included. A large group is compared block by block. ``sizes`` has
    the members of each component of two or more."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own, other in zip(frame["own"], frame["other"], strict=True):
                near = matrix([m["vector"] for m in own]) @ matrix([m["vector"] for m in other]).T >= threshold
                ids, others = (np.array([m["id"] for m in side]) for side in (own, other))
                near &= ids[:, None] != others[None, :]
                yield pd.DataFrame({"id": ids, "links": near @ np.array([m["copies"] for m in other])})

    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
    blocks = points.join(sizes, "component").groupBy("component", block.alias("block")).agg(
        F.collect_list(F.struct("id", "vector", "copies")).alias("own"))
    pairs = blocks.select("component", "own").join(blocks.select("component", F.col("own").alias("other")), "component")
    return pairs.select("own", "other").mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def group_sizes(points: DataFrame) -> DataFrame:
    return points.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")


def sampled_links(points: DataFrame, sizes: DataFrame, threshold: float, queries: int, seed: int) -> DataFrame:
    """(large, id, a, b, links): all links of sampled vectors, counted by the component a
    of the vector and b of the other end. About ``queries`` vectors come from large
    components and as many from outside them."""
    large = sizes.where(F.col("members") > BLOCK)
    sample = pd.concat([
        points.join(large, "component", how).orderBy(F.xxhash64("id", F.lit(seed))).limit(queries)
        .select("id", "label", "vector", "component", F.lit(how == "left_semi").alias("large")).toPandas()
        for how in ("left_semi", "left_anti")], ignore_index=True)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (label, width), part in frame.groupby(["label", frame["vector"].map(len)]):
                asked = sample[(sample["label"] == label) & (sample["vector"].map(len) == width)]
                if len(asked):
                    i, j = np.nonzero(matrix(asked["vector"].tolist()) @ matrix(part["vector"].tolist()).T >= threshold)
                    ends = asked[["large", "id", "component"]].iloc[i].rename(columns={"component": "a"})
                    ends = ends.assign(b=part["component"].to_numpy()[j])[ends["id"].to_numpy() != part["id"].to_numpy()[j]]
                    yield ends.groupby(["large", "id", "a", "b"]).size().reset_index(name="links")

    return points.select("id", "label", "vector", "component").mapInPandas(search, "large boolean, id long, a long, b long, links long")


def recall(links: DataFrame) -> float:
    """Share of its links that a sampled vector has within its component, on average;
    the lower one of large components and the rest."""
    inside = F.sum(F.when(F.col("a") == F.col("b"), F.col("links")).otherwise(0)) / F.sum("links")
    share = links.groupBy("large", "id").agg(inside.alias("share")).groupBy("large").agg(F.avg("share").alias("share"))
    lowest = share.agg(F.min("share")).first()[0]
    return 1.0 if lowest is None else lowest


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", size: int = 10, least_recall: float = 0.97, queries: int = 500,
                           report: Callable[[float], None] | None = None) -> DataFrame:
    """One row per vector: id, n_links, component and kept.

    Vectors with equal labels and a cosine of at least ``threshold`` are linked. The
    search for links between groups is repeated until it joins no more of them and
    sampled vectors, compared with all, have ``least_recall`` of their links on average;
    ``report`` receives that recall. Links that only the sample shows join groups too, so
    every search but the last leaves fewer groups. component is the smallest id reachable
    by links. Null labels and unusable vectors have no links; rows with a null id none
    either, and they are kept. Repeated ids share their links."""
    work = WorkFolder(vectors.sparkSession, "embeddings")
    every = work.stage(unit_vectors(vectors, id_col, vector_col, label_col))
    # Equal vectors are handled as one with a number of copies.
    same = every.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    same = work.stage(same)
    points = work.stage(same.select(F.col("first").alias("id"), "label", "vector", "copies", F.col("first").alias("component")))
    n = points.count()
    near = lists = work.stage(vectors.sparkSession.createDataFrame([], PAIRS))
    for search in itertools.count():
        pairs = functools.reduce(DataFrame.union, (first_lists(points, size, 3 * search + i) for i in (1, 2, 3)), lists)
        lists = work.stage(best_lists(pairs, size, threshold))
        changed = n * size
        while changed > 0.05 * size * n:
            better = work.stage(best_lists(lists.union(neighbours_of_neighbours(lists, near, points, size)), size, threshold))
            changed = better.join(lists, ["a", "b"], "left_anti").count()
            work.drop(lists)
            lists = better
        place = lambda end: points.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
        ends = lambda pairs: pairs.join(place("a"), "a").join(place("b"), "b")
        links = work.stage(ends(lists.where(F.col("cosine") >= threshold)).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
        settled = links.isEmpty()
        if not settled:
            points = join_groups(points, links, work)
        sizes = work.stage(group_sizes(points))
        sampled = work.stage(sampled_links(points, sizes, threshold, queries, search))
        share = recall(sampled)
        missed = sampled.where("a <> b").select("a", "b").distinct()
        if not missed.isEmpty():
            points = join_groups(points, missed, work)
            sizes = work.stage(group_sizes(points))
        if settled and share >= least_recall:
            break
        placed = work.stage(ends(near.union(lists)))
        near = work.stage(best_lists(placed.where("of_a = of_b").select("a", "b", "cosine"), size, 2.0))
        lists = placed.where("of_a <> of_b").select("a", "b", "cosine")
    if report:
        report(share)
    links = links_in_groups(points, sizes, threshold)
    groups = points.select(F.col("id").alias("node"), "component")
    found = same.join(links, F.col("first") == F.col("id"), "left").drop("id").join(groups, F.col("first") == F.col("node"), "left")
    found = work.stage(found.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                    F.coalesce("component", "first").alias("component")))
    placed = work.stage(every.join(found, ["label", "vector"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component")))
    out = vectors.select(F.col(id_col).cast("long").alias("id")).join(placed, "id", "left")
    component = F.coalesce("component", "id")
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
