"""Dense integer ids for new rows, assigned without a single-partition step.

A global ``row_number()`` runs on one partition and
``monotonically_increasing_id()`` is neither dense nor repeatable. Here the
rows are range-partitioned and sorted on the requested order, each partition
is counted (one small row per partition), and each row's id is its
partition's running offset plus its place inside the partition. The sorted
rows are checkpointed once so that the counts and the numbering see the same
partitions, even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.session import checkpoint_root


def with_dense_rank(df: DataFrame, order: list[Column], name: str = "rank",
                    offset: Column | int = 0) -> DataFrame:
    """Add ``name`` = offset + 1-based position of the row in ``order``.

    ``order`` must be a total order (end it with a unique column). ``offset``
    may be a column, e.g. the table's current maximum id joined in as one
    value."""
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    checkpoint_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    starts = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    # One row per partition: bounded by the partition count, never by the data.
    return (sorted_df.join(F.broadcast(starts.select("_pid", "_off", "_m0")), "_pid")
            .withColumn(name, (base + F.col("_off") + F.col("_mid") - F.col("_m0") + 1)
                        .cast("bigint"))
            .drop("_pid", "_mid", "_off", "_m0"))


def max_id(*frames_and_columns: tuple[DataFrame, str]) -> DataFrame:
    """One row, column ``_base``: the largest id over the given (frame, column)
    pairs, 0 when all are empty."""
    parts = [df.select(F.col(c).cast("bigint").alias("_id")) for df, c in frames_and_columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.coalesce(F.max("_id"), F.lit(0)).cast("bigint").alias("_base"))


def unreferenced_base(projects: DataFrame, references: list[DataFrame], n: int) -> int:
    """The largest project id, or a larger number when one of the ``n`` ids after it is
    already named as project_id in ``references``: rows left behind by a project that is
    gone must not become a new project's."""
    base = max_id((projects, "id")).first()[0]
    named = references[0].select("project_id")
    for more in references[1:]:
        named = named.union(more.select("project_id"))
    while (taken := named.filter(F.col("project_id").between(base + 1, base + n))
           .agg(F.max("project_id")).first()[0]) is not None:
        base = taken
    return base


def with_ids_above(df: DataFrame, order: list[Column], base: DataFrame,
                   name: str = "id") -> DataFrame:
    """Add ``name``: ids base+1, base+2, ... in ``order``. ``base`` is the
    one-row frame of :func:`max_id`. It is read here: as a subquery, its tables would be
    read again for every table written from the result."""
    return with_dense_rank(df, order, name, base.first()[0])
