"""Streaming jobs, run here until the landed input is used up
(``availableNow``); the same functions run continuously with another
trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.plans.harvest_jobs import HARVEST_COLUMNS
from studyloom.session import apply_runtime_conf, work_dir
from studyloom.sources.catalog import read_table
from studyloom.streaming import harvest_stream as HS
from studyloom.streaming import settlement as S


def run_attempts_stream_settlement(spark: SparkSession, root: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle pending manifest rows from attempts read as a stream."""
    apply_runtime_conf(spark)
    out = work_dir(spark, "attempts_stream_settlement")
    manifest = read_table(spark, root, "manifest")
    stored = read_table(spark, root, "stored_paths")
    query = S.start_settlement(S.read_stream(spark, root, "attempts", max_files_per_trigger),
                               manifest, stored, out, f"{out}/_checkpoint")
    query.awaitTermination()
    return S.settled_view(spark, manifest, stored, out)


def run_harvest_stream(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Harvest responses read as a stream; returns the current catalog's new
    projects (as the batch harvest of all sources returns them)."""
    apply_runtime_conf(spark)
    out = work_dir(spark, "harvest_stream")
    query = HS.start_harvest_stream(HS.read_stream_responses(spark, root, max_files_per_trigger),
                                    root, root, out, f"{out}/_checkpoint")
    query.awaitTermination()
    cols = HARVEST_COLUMNS[:1] + ("source",) + HARVEST_COLUMNS[1:]
    snapshot = HS.current_snapshot(spark, out)
    if snapshot is None:
        empty = read_table(spark, root, "projects").limit(0)
        return empty.withColumn("source", F.lit(None).cast("string")).select(*cols)
    return spark.read.parquet(f"{snapshot}/_batches/*/projects").select(*cols)
