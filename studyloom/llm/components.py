"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder


def connected_components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node that the links reach. Each pass gives a node
    the smallest label among its own, its neighbours' and that of the node its label
    names, so a chain of n links takes about log n passes. Labels are staged between
    passes; joins meet plain tables, so a node with very many neighbours is split.
    Links with a null end are ignored; an empty table gives no rows.
    """
    links = work.stage(links.where("a is not null and b is not null"))
    both = work.stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = work.stage(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.col("a")).alias("label"))
                        .withColumn("changed", F.lit(True)))
    while not labels.where("changed").isEmpty():
        named = labels.select(F.col("node").alias("b"), F.col("label").alias("near"))
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("near"))
        offers = (labels.select("node", "label", F.col("label").alias("near"))
                  .union(both.join(named, "b").select("a", F.lit(None), "near"))
                  .union(labels.join(parent, "label").select("node", F.lit(None), "near")))
        following = work.stage(offers.groupBy("node")
                               .agg(F.max("label").alias("old"), F.min("near").alias("label"))
                               .select("node", "label", (F.col("label") < F.col("old")).alias("changed")))
        work.drop(labels)
        labels = following
    return labels.select("node", F.col("label").alias("component"))
