"""Tables that a job writes and rereads between its steps.

Writing a step's result cuts its lineage: later steps read the files instead of
repeating the work, also after an executor is lost. The files lie in a new folder
under ``spark.checkpoint.dir``, which all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyloom.session import work_dir


class WorkFolder:
    """One run's folder of staged tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = work_dir(spark, job)
        self._staged: list[tuple[DataFrame, str]] = []

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the reread table."""
        target = f"{self.path}/{len(self._staged)}"
        df.write.parquet(target)
        staged = self.spark.read.schema(df.schema).parquet(target)
        self._staged.append((staged, target))
        return staged

    def drop(self, staged: DataFrame) -> None:
        """Delete a table that this folder staged and no later step reads."""
        target = next(path for table, path in self._staged if table is staged)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(target)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
