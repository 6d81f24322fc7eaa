"""Settle pending downloads continuously as attempts arrive.

Attempts are read as a stream. A streaming aggregation keeps, per
(file_url, dest_path), the deciding attempt seen so far (highest attempt_no,
then latest attempted_at) in Spark's state store, so a late attempt with a
lower number cannot change the outcome, a repeated row changes nothing, and
a restart resumes from the checkpoint without loss. Each micro-batch joins
the keys it changed to the pending manifest rows and appends their current
outcome, tagged with the batch id, to an outcomes table; the newest outcome
per file wins when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyloom.operators import downloads as D
from studyloom.session import is_folder
from studyloom.sources.catalog import ALL_SCHEMAS

_ATTEMPT = ("attempt_no", "attempted_at", "http_status", "error")
SETTLED_COLUMNS = ("file_id", "project_id", "file_name", "file_type", "dest_path", "status")


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger=None):
    """Stream the Parquet files of table ``name``: those in the folder
    '<name>.parquet' or '<name>' when there is one, else the files named
    '<name>.parquet' directly in ``folder``."""
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for table_dir in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        if is_folder(spark, table_dir):
            return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def deciding_attempts(attempts_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the deciding attempt per (file_url, dest_path)."""
    return attempts_stream.groupBy("file_url", "dest_path").agg(
        F.max(F.struct(*_ATTEMPT)).alias("_a"))


def _pending(manifest: DataFrame, stored_paths: DataFrame) -> DataFrame:
    pending = manifest.filter(F.col("status").isNull()).drop("status")
    stored = stored_paths.select(F.col("dest_path").alias("_stored")).distinct()
    return (pending.join(stored, pending["dest_path"] == stored["_stored"], "left")
            .withColumn("_is_stored", F.col("_stored").isNotNull()).drop("_stored"))


def outcomes_of(updates: DataFrame, pending: DataFrame, batch_id: int) -> DataFrame:
    """Current outcome of each pending row whose key changed in a batch."""
    joined = pending.join(updates, ["file_url", "dest_path"], "inner")
    status = F.when(F.col("_is_stored"), F.lit(D.STATUS_SUCCEEDED)).otherwise(
        D.attempt_status(F.col("_a.http_status"), F.col("_a.error")))
    return joined.select(*SETTLED_COLUMNS[:-1], status.alias("status"),
                         F.lit(batch_id).cast("bigint").alias("batch_id"))


def start_settlement(attempts_stream: DataFrame, manifest: DataFrame, stored_paths: DataFrame,
                     out_dir: str, checkpoint_dir: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the settlement stream; outcomes are appended under
    ``out_dir/outcomes``."""
    pending = _pending(manifest, stored_paths)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        outcomes_of(updates, pending, batch_id).write.mode("append").parquet(
            f"{out_dir.rstrip('/')}/outcomes")

    writer = (deciding_attempts(attempts_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def settled_view(spark: SparkSession, manifest: DataFrame, stored_paths: DataFrame,
                 out_dir: str) -> DataFrame:
    """Every pending manifest row with its current outcome: the newest
    streamed outcome, else SUCCEEDED when stored, else NULL."""
    pending = _pending(manifest, stored_paths)
    path = f"{out_dir.rstrip('/')}/outcomes"
    from studyloom.session import path_exists
    if path_exists(spark, path):
        latest = spark.read.parquet(path).groupBy("file_id").agg(
            F.max_by("status", "batch_id").alias("_streamed"))
    else:
        latest = spark.createDataFrame([], "file_id bigint, _streamed string")
    out = pending.join(latest, "file_id", "left")
    status = F.coalesce(F.col("_streamed"),
                        F.when(F.col("_is_stored"), F.lit(D.STATUS_SUCCEEDED)))
    return out.select(*SETTLED_COLUMNS[:-1], status.alias("status"))
