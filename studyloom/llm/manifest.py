"""A Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

Every row is a leaf. Leaves of one group are put in order, and each three consecutive
nodes become their parent until one, the group's root, is left; the roots of all groups,
ordered by group, are joined in the same way to the root of the dataset.

Only every sixth level is kept. A proof needs the levels between too: they are
regenerated from the kept level below, one aligned subtree (at most 729 nodes) at a time,
and given up again. So no task holds more than a subtree, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder
from studyloom.operators.ids import with_dense_rank

FAN_OUT = 3
KEPT_EVERY = 6
SUBTREE = FAN_OUT ** KEPT_EVERY

STEPS = "array<struct<before string, after string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes, so that no two rows
    give the same text; a null is a dash."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def levels_above(nodes: int) -> int:
    """How many levels lie above this many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def subtree_levels(nodes: Sequence[str], size: int) -> Iterator[list[list[str]]]:
    """The levels of one aligned subtree, each as its runs of siblings, lowest first.
    ``size`` counts the nodes of the whole level, which decides where the tree ends."""
    for _ in range(min(KEPT_EVERY, levels_above(size))):
        runs = [list(nodes[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        yield runs
        nodes = [parent(run) for run in runs]


def parent(run: Sequence[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def next_kept(level: pa.Table) -> pa.Table:
    """The one node that a subtree of ``level`` adds to the next kept level."""
    level = level.sort_by("place")
    nodes, size = level["node"].to_pylist(), level["size"][0].as_py()
    runs = None
    for runs in subtree_levels(nodes, size):
        pass
    return pa.table({"tree": level["tree"][:1], "place": pa.array([level["block"][0].as_py()], pa.int64()),
                     "node": [parent(runs[0]) if runs else nodes[0]],
                     "size": pa.array([-(-size // SUBTREE)], pa.int64())})


def subtree_proofs(level: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one subtree with their siblings up to the root of all; ``above`` has
    the proof of the subtree's own root."""
    level = level.sort_by("place")
    if not level.num_rows:
        return level.select(["tree", "place", "node", "row"]).append_column("steps", pa.array([], arrow_steps())).append_column(
            "roots", pa.array([], pa.list_(pa.string())))
    steps: list[list[dict[str, str]]] = [[] for _ in range(level.num_rows)]
    width = 1
    for runs in subtree_levels(level["node"].to_pylist(), level["size"][0].as_py()):
        for i, found in enumerate(steps):
            run, own = divmod(i // width, FAN_OUT)
            found.append({"before": "".join(runs[run][:own]), "after": "".join(runs[run][own + 1:])})
        width *= FAN_OUT
    rest, roots = above["steps"][0].as_py(), above["roots"][0].as_py()
    return (level.select(["tree", "place", "node", "row"])
            .append_column("steps", pa.array([s + rest for s in steps], arrow_steps()))
            .append_column("roots", pa.array([roots] * len(steps), pa.list_(pa.string()))))


def arrow_steps() -> pa.DataType:
    return pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def in_subtrees(level: DataFrame) -> DataFrame:
    return level.withColumn("block", F.floor(F.col("place") / SUBTREE))


def grow(leaves: DataFrame, work: WorkFolder) -> list[DataFrame]:
    """The kept levels of all trees in ``leaves`` (tree, place, node, size), from the
    leaves to the level where each tree has one node. A finished tree stays as it is."""
    kept = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = in_subtrees(kept[-1].select("tree", "place", "node", "size")).groupBy("tree", "block")
        kept.append(work.stage(blocks.applyInArrow(next_kept, "tree long, place long, node string, size long")))
        largest = -(-largest // SUBTREE)
    return kept


def prove(kept: Sequence[DataFrame], above: DataFrame, work: WorkFolder) -> DataFrame:
    """(tree, place, node, row, steps, roots) for every leaf of the ``kept`` levels.
    ``above`` has (tree, place, steps, roots) for the highest level."""
    for i in reversed(range(len(kept) - 1)):
        level = kept[i] if "row" in kept[i].columns else kept[i].withColumn("row", F.lit(None).cast("int"))
        schema = f"tree long, place long, node string, row {level.schema['row'].dataType.simpleString()}, steps {STEPS}, roots array<string>"
        above = (in_subtrees(level).groupBy("tree", "block")
                 .cogroup(above.select("tree", "place", "steps", "roots").groupBy("tree", "place"))
                 .applyInArrow(subtree_proofs, schema))
        above = work.stage(above) if i else above
    return above


def with_proofs(rows: DataFrame, digest: Column, group: Column, order: Column, keep: Column) -> DataFrame:
    """One row per row of ``rows``: ``row`` (the struct ``keep``), ``leaf`` (its
    ``digest``), ``steps`` (the siblings before and after the node on each level, from the
    leaf up) and ``roots`` (of its group and of the dataset).

    Leaves are ordered by ``order`` within their ``group``, equal ones by digest, and
    groups by value; nulls come first and form a group of their own. Repeated rows are
    leaves of their own. An empty table gives no rows."""
    work = WorkFolder(rows.sparkSession, "manifest")
    leaves = rows.select(group.alias("group"), order.alias("order"), digest.alias("node"), keep.alias("row"))
    leaves = work.stage(with_dense_rank(leaves, [F.col("group"), F.col("order"), F.col("node")]))
    groups = leaves.groupBy("group").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = work.stage(with_dense_rank(groups, [F.col("group")], "tree").withColumnRenamed("group", "of"))
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "node", "size", "row")

    trees = grow(work.stage(leaves), work)
    n_groups = groups.count()
    top = grow(work.stage(trees[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "node",
                                           F.lit(n_groups).cast("long").alias("size"))), work)
    root = top[-1].select("tree", "place", "node", F.array().cast(STEPS).alias("steps"), F.array("node").alias("roots"))
    subroots = prove(top, root, work).select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "steps",
                                             F.concat(F.array("node"), "roots").alias("roots"))
    if len(trees) == 1:
        proofs = trees[0].join(subroots.select("tree", "steps", "roots"), "tree")
    else:
        proofs = prove(trees, work.stage(subroots), work)
    return proofs.select("row", F.col("node").alias("leaf"), "steps", "roots")
