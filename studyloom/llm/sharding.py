"""Shards by weighted rendezvous hashing of record keys.

Every shard draws a score from the record's key and its own number; the record goes
to the highest score. A new shard only wins records for itself, and a removed one
only gives up its own, so few records move when the number of shards changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (0, 1, ...) for ``key``; shard i gets a share of the records
    in proportion to ``weights[i]``, none if it is 0. All null keys share one shard."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, and one above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight:
            # The hash's upper 53 bits as a number strictly between 0 and 1.
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, group: str, work: WorkFolder, slot: str = "slot") -> DataFrame:
    """Add the row's place within its ``group``, without gaps from 0.

    Rows are numbered within (group, piece of the input), so no task sees a whole
    group; each piece starts where the earlier ones end. One small row per group and
    piece is summed for that."""
    pieces = work.stage(rows.withColumn("_piece", F.spark_partition_id()))
    sizes = pieces.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_piece").alias("_of"),
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(F.monotonically_increasing_id())) - 1
    return (pieces.withColumn("_place", place)
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_piece") == F.col("_of")))
            .withColumn(slot, F.col("_start") + F.col("_place"))
            .drop("_piece", "_place", "_group", "_of", "_start"))


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per record: its key, size, text checksum, shard, slot within the shard,
    and ``grown_shard``, its shard if one more of the last weight were added.

    Size is the text's UTF-8 bytes plus 1; a null text has size 1 and the checksum of
    the empty text. Repeated rows each get a slot. Other columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(key.alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       rendezvous_shard(key, weights).alias("shard"),
                       rendezvous_shard(key, [*weights, weights[-1]]).alias("grown_shard"))
    return with_slots(rows, "shard", WorkFolder(docs.sparkSession, "sharding"))
