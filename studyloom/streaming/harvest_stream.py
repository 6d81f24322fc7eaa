"""Incremental harvest over a stream of landed responses.

Each micro-batch lands its responses (exact repeats of rows already landed are dropped)
and brings the harvest's plan up to date: only the studies that the new responses touch
are planned again, all others are taken over from the last plan. The result is a new
snapshot, and a pointer row marks it complete. A batch that lands nothing new keeps the
current snapshot.

The catalog view is the newest complete snapshot. It equals a batch harvest of all landed
responses, whatever the batch boundaries or arrival order: a study whose detail arrives
after its listing is planned again with the detail, and a repeated response changes
nothing. Landed rows carry the number of the snapshot they came after. So a batch that
stopped between landing and its snapshot is taken up by the next one, and Spark's
checkpoint makes a restarted stream resume after its last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyloom.operators import ingest as I
from studyloom.session import path_exists, step_writer
from studyloom.sources.catalog import ALL_SCHEMAS

_ROW_KEY = "_row_key"
_ROW_NO = "_row_no"
_AFTER = "_after_snapshot"


def _with_row_key(df: DataFrame) -> DataFrame:
    cols = [f.name for f in ALL_SCHEMAS["responses"].fields]
    return df.select(*cols, F.sha2(F.to_json(F.struct(*cols)), 256).alias(_ROW_KEY))


def land_responses(spark: SparkSession, batch: DataFrame, landed_path: str, landing: str,
                   after: int) -> None:
    """Append the rows of ``batch`` that have not landed yet, each once, to the table at
    ``landed_path``, as rows that came after snapshot ``after``.

    The batch is written under ``landing`` first. Repeats are found there by key and row
    number alone, so bodies are neither sorted nor moved when few rows are repeated."""
    step = step_writer(spark, landing)
    staged = step(_with_row_key(batch).withColumn(_ROW_NO, F.monotonically_increasing_id()), "responses")
    keys = staged.select(_ROW_KEY, _ROW_NO)
    first = keys.groupBy(_ROW_KEY).agg(F.min(_ROW_NO).alias(_ROW_NO)).select(_ROW_NO)
    repeats = keys.join(first, _ROW_NO, "left_anti")
    if path_exists(spark, landed_path):
        seen = spark.read.parquet(landed_path).select(_ROW_KEY)
        repeats = repeats.unionByName(keys.join(seen, _ROW_KEY, "left_semi").select(*keys.columns))
    repeats = step(repeats.select(_ROW_NO), "repeats")
    (staged.join(repeats, _ROW_NO, "left_anti").drop(_ROW_NO).withColumn(_AFTER, F.lit(after))
     .write.mode("append").parquet(landed_path))


def landed_responses(spark: SparkSession, out_root: str) -> DataFrame:
    path = f"{out_root.rstrip('/')}/landed/responses"
    cols = [f.name for f in ALL_SCHEMAS["responses"].fields]
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALL_SCHEMAS["responses"])
    return spark.read.parquet(path).select(*cols)


def start_harvest_stream(responses_stream: DataFrame, inputs_root: str, catalog_root: str,
                         out_root: str, checkpoint_dir: str, profiles=I.DEFAULT_PROFILES,
                         run_ts=None, available_now: bool = True) -> StreamingQuery:
    """Start the incremental harvest. ``inputs_root`` holds the attempts and
    stored paths, ``catalog_root`` the catalog the harvest starts from."""
    from studyloom.plans.harvest_jobs import harvest_batch
    root = out_root.rstrip("/")
    landed_path = f"{root}/landed/responses"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = _current(spark, root)
        number = current["number"] if current else 0
        land_responses(spark, batch, landed_path, f"{root}/landing/{batch_id:012d}-{uuid.uuid4().hex}", number)
        landed = spark.read.parquet(landed_path)
        changed = landed.filter(F.col(_AFTER) == number)
        if changed.isEmpty():
            return
        snapshot = f"{root}/snapshots/{batch_id:012d}-{uuid.uuid4().hex}"
        stage = harvest_batch(spark, inputs_root, catalog_root, snapshot, profiles, run_ts,
                              responses=landed_responses(spark, root), changed=changed, last=current and current["stage"])
        spark.createDataFrame([(number + 1, snapshot, stage, landed.count())],
                              "number int, path string, stage string, n_landed bigint").write.mode(
            "append").parquet(f"{root}/_snapshots")

    writer = (responses_stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _current(spark: SparkSession, out_root: str) -> Row | None:
    """The pointer of the newest complete snapshot, or None."""
    pointers = f"{out_root.rstrip('/')}/_snapshots"
    if not path_exists(spark, pointers):
        return None
    return spark.read.parquet(pointers).orderBy(F.desc("number")).first()


def current_snapshot(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the newest complete snapshot (one small pointer value)."""
    current = _current(spark, out_root)
    return current["path"] if current else None


def read_stream_responses(spark: SparkSession, folder: str, max_files_per_trigger=None):
    from studyloom.streaming.settlement import read_stream
    return read_stream(spark, folder, "responses", max_files_per_trigger)
