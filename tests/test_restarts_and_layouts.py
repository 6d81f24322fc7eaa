"""Half-staged harvest batches are ignored, and streams read every table layout."""

from __future__ import annotations

from studyloom.plans import harvest_jobs as H
from studyloom.sources.catalog import read_table
from studyloom.streaming.settlement import read_stream
from conftest import data_dir, sorted_rows


def test_half_staged_batch_is_not_appended(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    read_table(spark, root, "projects").limit(3).write.parquet(f"{out}/_batches/stopped/projects")
    assert H.finish_staged_batches(spark, root, out) == 0
    assert read_table(spark, out, "projects").count() == 0


def test_streams_read_files_and_folders(spark, tmp_path):
    attempts = read_table(spark, data_dir("sf0.001"), "attempts")
    attempts.write.parquet(str(tmp_path / "a" / "attempts.parquet"))
    attempts.write.parquet(str(tmp_path / "b" / "attempts"))
    for i, folder in enumerate((data_dir("sf0.001"), str(tmp_path / "a"), str(tmp_path / "b"))):
        query = (read_stream(spark, folder, "attempts").writeStream.format("memory").queryName(f"layout{i}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"layout{i}").count() == attempts.count()
